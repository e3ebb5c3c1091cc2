"""How many similar texts share a group, on texts made up for the tests."""

import random

import pytest

from windsock.llm import near_duplicates


def variant(words, changes, pick):
    words = list(words)
    for place in pick.sample(range(len(words)), changes):
        words[place] = f"n{pick.randrange(10**9)}"
    return words


def groups_of(spark, texts):
    rows = spark.createDataFrame([(at, " ".join(text)) for at, text in enumerate(texts)], "doc_id long, text string")
    return {row["doc_id"]: row["group_id"] for row in near_duplicates.group_near_duplicates(rows).collect()}


def test_pairs_with_up_to_a_fifth_changed_are_found_at_any_length(spark):
    pick = random.Random(4)
    cases = [(10, 1), (10, 2), (20, 3), (20, 4), (40, 8), (100, 10), (300, 30)]
    texts = []
    for length, changes in cases:
        for _ in range(60):
            one = [f"w{pick.randrange(10**9)}" for _ in range(length)]
            texts += [one, variant(one, changes, pick)]
    groups = groups_of(spark, texts)
    for number, case in enumerate(cases):
        pairs = range(120 * number, 120 * (number + 1), 2)
        assert sum(groups[at + 1] == at for at in pairs) >= 54, case
    # No two different pairs are joined.
    assert all(at - group <= 1 for at, group in groups.items())


@pytest.mark.parametrize("changes", [10, 24])
def test_variants_find_their_original_in_a_large_family(spark, changes):
    pick = random.Random(changes)
    original = [f"w{at}" for at in range(200)]
    groups = groups_of(spark, [original] + [variant(original, changes, pick) for _ in range(600)])
    assert sum(group == 0 for group in groups.values()) >= 540
