"""The corpus jobs on small rows made up for the tests, odd ones included."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from windsock.llm import (
    context_tree, decontamination, mixing, near_duplicates, quality_rules, secret_scan, sharding, token_counts, url_rules)

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ta", "ri", "mo", "len", "ko"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1)
    changed = base.split()
    changed[30] = "changed"
    rows = [(1, base, "en", "a"), (2, base, "en", "a"), (3, " ".join(changed), "en", "b"), (4, prose(4), None, None),
            (5, None, "en", "b"), (6, "", None, "a"), (7, prose(7, 9000), "de", "b"), (8, prose(8), "en", "a"), (8, prose(8), "en", "a")]
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def test_near_duplicates_share_a_group(docs):
    groups = {row["doc_id"]: row["group_id"] for row in near_duplicates.group_near_duplicates(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 4, 5, 7, 8]


def test_similar_texts_meet_in_a_crowd_that_shares_their_passage(spark):
    # Made-up texts: all share 150 words; two by two they also share most of the other 60.
    pick = random.Random(5)
    passage = [f"p{i}" for i in range(150)]
    texts = []
    for pair in range(150):
        own = [f"w{pick.randrange(10**9)}" for _ in range(60)]
        texts += [passage + own, passage + own[:20] + [f"v{pick.randrange(10**9)}" for _ in range(18)] + own[38:]]
    rows = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    groups = {row["doc_id"]: row["group_id"] for row in near_duplicates.group_near_duplicates(rows).collect()}
    assert groups == {i: i - i % 2 for i in range(len(texts))}


def test_banded_alignment_counts_changed_words():
    def plain(one, two):
        row = list(range(len(two) + 1))
        for i, x in enumerate(one, 1):
            new = [i]
            for j, y in enumerate(two, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    pick = np.random.default_rng(1)
    for _ in range(1500):
        one, two = (pick.integers(0, 4, pick.integers(0, 14)) for _ in range(2))
        most = int(pick.integers(0, 9))
        assert near_duplicates.changed_words(one, two, most) == min(plain(one, two), most + 1)


def test_benchmark_passages_are_found_despite_a_changed_word(spark, docs):
    passage = prose(4).split()[10:40]
    passage[12] = "other"
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, prose(99)), (3, None)], "item_id long, text string")
    assert [(row["doc_id"], row["item_id"]) for row in decontamination.find_leaks(docs, benchmark).collect()] == [(4, 1)]
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count() - 1


def test_twelve_equal_words_are_found_wherever_up_to_three_are_changed():
    for changes in range(4):
        item = np.arange(1, 13 + changes)
        for places in itertools.combinations(range(len(item)), changes):
            passage = item.copy()
            passage[list(places)] += 1000
            text = np.concatenate([np.arange(2000, 2030), passage, np.arange(3000, 3030)])
            assert decontamination.best_overlap(text, item)[0] == 12, places
    # Eleven equal words, and twelve of sixteen, are too few.
    assert decontamination.best_overlap(np.where(np.arange(12) == 3, 99, np.arange(12)), np.arange(12))[0] == 0
    assert decontamination.best_overlap(np.where(np.isin(np.arange(16), [3, 6, 9, 12]), 99, np.arange(16)), np.arange(16))[0] == 0


def test_mix_takes_whole_targets(docs):
    rows = mixing.mix_sources(docs, mixing.alternating_weights, share=1.5, block_words=8).collect()
    assert len(rows) == docs.count()
    assert all(row["taken"] <= 2 * row["size"] for row in rows)
    assert abs(sum(row["taken"] for row in rows) - 1.5 * sum(row["size"] for row in rows)) <= 16
    assert mixing.draw_mix(docs, mixing.alternating_weights).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), mixing.alternating_weights).count() == 0


def test_many_sources_are_mixed_alike(docs, monkeypatch):
    def mixes():
        return [sorted(map(str, rows.collect())) for rows in (
            mixing.mix_sources(docs, mixing.alternating_weights, share=1.5), mixing.draw_mix(docs, mixing.alternating_weights))]

    few = mixes()
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert mixes() == few and all(few)


def test_slots_have_no_gaps(docs):
    rows = sharding.place_in_shards(docs, shards=3).collect()
    for shard in {row["shard"] for row in rows}:
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.place_in_shards(docs.limit(0)).count() == 0


def test_probabilities_of_next_bytes_add_up_to_one(spark):
    behind = int.from_bytes(b"abcde", "big") << 8
    counted = spark.createDataFrame([(behind | byte, 5 if byte == 102 else 0) for byte in range(256)], "key long, count long")
    total = context_tree.sequence_logs(counted).agg(F.sum(F.pow(F.lit(10.0), "value"))).first()[0]
    assert total == pytest.approx(1)


def test_texts_are_scored_whole(docs):
    rows = context_tree.score_texts(docs, F.col("doc_id") != 4).collect()
    assert len(rows) == docs.count() and all(row["score"] < 0 for row in rows)


def test_quality_counts(docs):
    rows = {row["doc_id"]: row for row in quality_rules.judge_quality(docs).collect()}
    assert rows[5]["base_failed"] and rows[1]["kept"] and rows[7]["n_words"] == 9000
    assert quality_rules.keep_readable(docs).columns == docs.columns


def test_rare_languages_are_judged_by_prose_in_general(spark):
    # Texts made up for the test, each in a language of its own.
    greek = prose(3, 200).translate(str.maketrans("tarimolenk", "ταριμολενκ"))
    noise = "".join(random.Random(4).choice("#$%&*|<>09AZ ") for _ in range(2000))
    texts = [("aa", prose(2, 200)), ("bb", greek), ("cc", noise), (None, noise)]
    rows = quality_rules.judge_quality(spark.createDataFrame(
        [(at, text, lang) for at, (lang, text) in enumerate(texts)], "doc_id long, text string, lang string"))
    assert [row["kept"] for row in sorted(rows.collect())] == [True, True, False, False]


def test_hard_values_cost_more_guesses():
    assert secret_scan.guess_cost("password123") < 4 < secret_scan.MIN_COST <= secret_scan.guess_cost("x9$Kp2!vLq")
    # A credential made up for the test.
    text = "pwd: x9$Kp2!vLq"
    assert secret_scan.written(secret_scan.find_spans(text, secret_scan.find_credentials(text))) == "guess:5:15"
    # Costs of long values stop at the highest one.
    assert secret_scan.guess_cost("x9$Kp2!vLq" * 100_000) == secret_scan.MOST_COST > secret_scan.guess_cost("a" * 10_000)


def test_credentials_under_fixed_patterns_are_scored_too(spark):
    # Credentials made up for the test.
    docs = spark.createDataFrame([(1, "password=changeme-changeme"), (2, "password=x9qKp2evLqT7")], "doc_id long, text string")
    easy, hard = sorted(secret_scan.scan_secrets(docs).collect())
    assert (easy["spans"], easy["n_placeholders"]) == ("assign:0:26", 1)
    assert (hard["spans"], hard["n_placeholders"]) == ("assign:0:21", 0)
    assert float(easy["guess_costs"].split(":")[2]) < secret_scan.MIN_COST < float(hard["guess_costs"].split(":")[2])


def test_guess_cost_alone_decides_on_credentials(spark):
    # Credentials made up for the test: one case only, and eight characters.
    texts = ["pwd=qzxkvjwpmtrb", "pwd: x9$Kp2!v", "pwd: Schmetterling", "Schmetterling, Schmetterling, Schmetterling",
             "pwd: vkqjxwzhtgpb", "pwd: vkqjxwzhtgpb", "pwd: vkqjxwzhtgpb", "password: required", None]
    rows = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [row["spans"] for row in sorted(rows)] == [
        "guess:4:16", "guess:5:13", "", "", *["guess:5:17"] * 3, "", ""]


def test_pieces_have_the_tokens_of_the_whole_text():
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, pieces = Tokenizer.from_file(path), token_counts.piece_lengths(path)
    for text in ["", "  a  b ", "a\n b", "a <|endoftext|> b", "it 's we've 12ab", "a\t b \tc", prose(1, 900)]:
        assert pieces.count([text]) == [len(whole.encode(text, add_special_tokens=False))]


def test_longest_rule_wins(spark):
    urls = spark.createDataFrame([(1, "http://A.example.net/en/1?x"), (2, "http://b.net/"), (3, "http://b.net"), (4, None)], "page_id long, url string")
    rules = spark.createDataFrame(list(url_rules.URL_RULES), "host string, path string, verdict string")
    found = {row["page_id"]: (row["rule"], row["verdict"]) for row in url_rules.judge_urls(urls, rules).collect()}
    assert found == {1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: (None, "allow"), 4: (None, "allow")}
