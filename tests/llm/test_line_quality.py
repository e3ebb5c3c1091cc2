"""The quality classifier on texts made up for the tests."""

import random

import pytest

from windsock.llm import line_quality


def lines(good, count, pick):
    # Good lines read like sentences, bad ones like leftovers of markup.
    if good:
        return [" ".join(pick.choice(["the", "river", "runs", "slowly", "home"]) for _ in range(9)).capitalize() + "." for _ in range(count)]
    return ["".join(pick.choice("#$%&*|<>09AZ ") for _ in range(30)) for _ in range(count)]


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(6)
    docs = [(at, "\n".join(lines(at % 2 == 0, pick.randrange(1, 30), pick)), "x") for at in range(300)]
    labels = [(at, 1 - at % 2) for at in range(150)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int"))


def test_unseen_documents_are_told_apart(tables):
    rows = line_quality.classify_quality(*tables).collect()
    assert len(rows) == 300 and all(0 <= row["score"] <= 1 for row in rows)
    unseen = [row for row in rows if row["doc_id"] >= 150]
    assert sum(row["predicted"] == 1 - row["doc_id"] % 2 for row in unseen) >= 0.98 * len(unseen)


def test_late_lines_are_learnt_from(spark):
    # Good and bad texts open alike and differ only behind their first hundred lines.
    pick = random.Random(7)
    docs = [(at, "\n".join(lines(True, 100, pick) + lines(at % 2 == 0, 200, pick))) for at in range(40)]
    labels = spark.createDataFrame([(at, 1 - at % 2) for at in range(20)], "doc_id long, quality int")
    rows = line_quality.classify_quality(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()
    assert all(row["predicted"] == 1 - row["doc_id"] % 2 for row in rows)


def test_null_empty_and_repeated_texts_and_empty_tables(spark, tables):
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "a"), (3, "word " * 200_000)], "doc_id long, text string")
    docs, labels = tables
    rows = line_quality.classify_quality(docs.select("doc_id", "text").unionByName(odd.selectExpr("doc_id + 1000 AS doc_id", "text")), labels).collect()
    scores = [row["score"] for row in rows if row["doc_id"] in (1001, 1002)]
    assert len(rows) == 305 and len(scores) == 3 and len(set(scores)) == 1
    assert line_quality.classify_quality(docs.limit(0), labels).count() == 0
    assert {row["score"] for row in line_quality.classify_quality(odd, labels.limit(0)).collect()} == {0.5}
