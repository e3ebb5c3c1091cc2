"""Rearranged texts against a version with plain strings, on texts made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from windsock.llm import fill_in_middle as middle


def plain(name, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if name is None else name}".encode()).hexdigest()
    one, two, form, order = (int(digits[at:at + 8], 16) for at in range(0, 32, 8))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    before, inside, behind = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or form % 100 >= 90:
        return len(units), "plain", None, None, text
    if order % 100 < 20:
        return len(units), "spm", len(before), len(inside), f"<S>{behind}<P>{before}<M>{inside}"
    return len(units), "psm", len(before), len(inside), f"<P>{before}<S>{behind}<M>{inside}"


TEXTS = [None, "", "a", "é", "\n", "ab", "a<P>b", "<S>", "< P>", "<M", ">", "<", "<P", "x <", "<<S", "Ein süßer Text.", "日本語 text 🙂🙂 end",
         "word " * 30_000, "🙂" * 70_000, "one two  three", "a\0b"]


@pytest.fixture(scope="module")
def moved(spark):
    rows = [(at, TEXTS[at % len(TEXTS)], "x", "y") for at in range(20 * len(TEXTS))] + [(None, "no id", "x", "y"), (5, "twice", "x", "y"), (5, "twice", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string, output string")
    return rows, middle.fill_in_middle(docs).withColumn("restored", middle.restored_text(F.col("output"), F.col("form"))).collect()


def test_parts_stand_in_their_order(moved):
    rows, found = moved
    assert sorted((tuple(row)[:6] for row in found), key=str) == sorted(((row[0], *plain(*row[:2])) for row in rows), key=str)
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_texts_come_back_whole(moved):
    rows, found = moved
    assert sorted((str(row["doc_id"]), row["restored"]) for row in found) == sorted((str(row[0]), row[1] or "") for row in rows)


def test_no_documents_give_no_rows(spark):
    assert middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
