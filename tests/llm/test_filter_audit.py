"""The audit of filters against a plain count over all orders, on texts made up for the tests."""

import collections
import itertools
import re

import pytest

from windsock.llm import filter_audit
from windsock.streaming.common import run_to_end


def failed(rows):
    """The letters of the filters that each row fails."""
    first = {}
    for name, text, _ in rows:
        first[text or ""] = min(first.get(text or "", name), name)
    for name, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield part or "", name, "".join(letter for letter, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text), first[text] < name)) if fails)


def plain_audit(rows, labels):
    found, shapley = {}, collections.Counter()
    letters = list(failed(rows))
    for part in {part for part, _, _ in letters}:
        for order in map("".join, itertools.permutations("ABCDE")):
            alive = [(name, fails) for where, name, fails in letters if where == part]
            everyone = alive
            for step, letter in enumerate(order, 1):
                removed = [row for row in alive if letter in row[1]]
                alive = [row for row in alive if letter not in row[1]]
                shapley[part, letter] += len(removed)
                found[part, order, step] = [
                    len(alive), len(removed), sum(letter in fails for _, fails in everyone) - len(removed),
                    sum(fails == letter for _, fails in everyone),
                    *(sum(labels.get(name, (0, 0))[at] == 1 for name, _ in removed) for at in (0, 1))]
    return {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in found.items()}


@pytest.fixture(scope="module")
def rows():
    long = " ".join(f"w{at}" for at in range(250))
    texts = [long, long + " &", "same " * 300, long.upper(), "short", None, "", "A b", long + " |X" * 9, "ä" * 50]
    # Later files bring smaller ids for texts that were seen before.
    return [(900 - at, texts[at * 7 % len(texts)], [None, "", "web", "books"][at % 4]) for at in range(90)]


def test_smaller_ids_in_later_files_take_copies_back(spark, tmp_path, rows):
    labels = {name: (name % 2, name % 3 % 2) for name, _, _ in rows[::2]}
    known = spark.createDataFrame([(name, *marks) for name, marks in labels.items()], "doc_id long, quality int, toxic int")
    source, counters = str(tmp_path / "docs"), str(tmp_path / "counters")
    schema = "doc_id long, text string, source string"
    for stop in (60, 90):
        for start in range(stop - 60 if stop == 60 else 60, stop, 15):
            spark.createDataFrame(rows[start:start + 15], schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        run_to_end(filter_audit.start_audit(stream, known, counters, str(tmp_path / "checkpoint"), 3))
        found = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.report(spark, counters).collect()}
        assert found == plain_audit(rows[:stop], labels)


def test_equal_and_null_ids(spark, tmp_path):
    source, counters = str(tmp_path / "docs"), str(tmp_path / "counters")
    schema = "doc_id long, text string, source string, id string, failed string"
    spark.createDataFrame([(4, "a", "s", "x", "x"), (4, "a", "s", "x", "x"), (None, "a", "s", "x", "x"), (None, "b", "s", "x", "x")],
                          schema).write.parquet(source)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    run_to_end(filter_audit.start_audit(spark.readStream.schema(schema).parquet(source), labels, counters, str(tmp_path / "checkpoint"), 3))
    first = filter_audit.report(spark, counters).where("filter_order = 'EABCD' AND step = 1").collect()
    assert [(row["removed"], row["kept"]) for row in first] == [(1, 3)]


def test_no_documents_give_no_rows(spark, tmp_path):
    classes = spark.createDataFrame([], "part string, failed int, good boolean, toxic boolean, documents long")
    assert filter_audit.compare_orders(classes).count() == 0
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert filter_audit.audit_corpus(spark, str(tmp_path)).count() == 0
