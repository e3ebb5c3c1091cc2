"""Linked documents against plain sets, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from windsock.llm import shingle_join
from windsock.llm.shingle_sets import signatures

SCHEMA = "doc_id long, text string, size string, low string, key string, family string"


def plain_components(texts, percent=85):
    """Size of every document's set and the smallest id that links lead to."""
    sets = {}
    for name, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[name] = {tuple(words[at:at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    group = {name: name for name in sets}
    for one in sets:
        for two in sets:
            if one < two and sets[one] and 100 * len(sets[one] & sets[two]) >= percent * len(sets[one] | sets[two]):
                old, new = sorted((group[one], group[two]), reverse=True)
                group = {name: new if at == old else at for name, at in group.items()}
    return {name: (len(sets[name]), group[name]) for name in sets}


def changed(words, times, pick):
    words = list(words)
    for _ in range(times):
        words[pick.randrange(len(words))] = f"n{pick.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    found = [None, "", "  \n", "One", "one", "one TWO three", "one two three", "É b c d", "é b c d", "a b " * 40]
    for length in (5, 9, 14, 60, 300, 2500):
        base = [f"w{pick.randrange(500)}" for _ in range(length)]
        # From equal to clearly different, and a chain whose ends are not similar.
        found += [" ".join(changed(base, times, pick)) for times in (0, 0, 1, 1, 2, length // 60, length // 40, length // 8)]
        for _ in range(4):
            base = changed(base, max(1, length // 60), pick)
            found.append(" ".join(base))
    passage = [f"p{at}" for at in range(200)]
    # A family of variants around the threshold.
    found += [" ".join(changed(passage, 4, pick)) for _ in range(80)]
    pick.shuffle(found)
    return list(enumerate(found, 7))


def test_links_are_those_of_all_pairs(spark, texts):
    rows = spark.createDataFrame([(*text, "x", "x", "x", "x") for text in texts], SCHEMA)
    found = {row[0]: (row[1], row[2]) for row in shingle_join.link_documents(rows).collect()}
    assert found == plain_components(texts)


def test_large_families_are_compared_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", 9)
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = {row[0]: (row[1], row[2]) for row in shingle_join.link_documents(rows).collect()}
    assert found == plain_components(texts)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, None), (2, "x")], "doc_id long, text string")
    found = sorted(map(tuple, shingle_join.link_documents(rows).collect()), key=str)
    assert found == sorted([(3, 1, 3), (3, 1, 3), (None, 1, 3), (None, 0, None), (2, 1, 2)], key=str)
    assert shingle_join.link_documents(rows.limit(0)).count() == 0


@pytest.mark.parametrize("size", [6, 7, 12, 13, 14, 40, 100, 500, 3000])
def test_sets_at_the_threshold_share_a_signature(size):
    pick = np.random.default_rng(size)
    for _ in range(60):
        larger = pick.integers(0, 2**64, size, "uint64")
        # As many replaced and left out as the similarity allows.
        gone = int(pick.integers(0, 15 * size // 100 + 1))
        new = max(0, int((size - gone) / 0.85 + 1e-9) - size)
        smaller = np.concatenate([larger[gone:], pick.integers(0, 2**64, new, "uint64")])
        if len(smaller):
            assert 100 * (size - gone) >= 85 * (size + new)
            assert set(signatures(np.sort(larger), 85)) & set(signatures(np.sort(smaller), 85)) or new == gone == 0
