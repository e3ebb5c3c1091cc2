"""Near duplicates by order MinHash and banded alignment.

A text's runs of five words, numbered where they recur, are hashed; a sketch
keeps the two smallest hashes in the order in which they stand in the text, so
that equal sketches mean shared passages in the same order.  Texts with an
equal sketch and a similar length are compared with the most central one of
them, by an alignment of their words along the diagonal.  Pairs that differ
in at most a fifth of the longer text are linked, and linked texts form a group.

Two texts that are alike may both differ from that one.  The texts that were
compared with it are therefore also compared with each other, by the runs that they
have in common, and linked where these are four fifths of all runs in either.

Exact copies are one text from the start, so copies cost nothing but their count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsock.llm.linked_groups import linked_groups
from windsock.llm.shingle_join import compare_families
from windsock.llm.text import documents, stored
from windsock.llm.word_hashes import grouped, multipliers, windows, word_hashes

RUN = 5
SKETCHES = 24
SIMILARITY = 0.8
# Lower bits of a hash that hold the run's place in its text.
PLACE_BITS = 24

# Texts of fewer words are also sketched by shorter runs, as few longer ones survive a change.
SHORT_TEXT, SHORT_RUN = 64, 2

RUN_FACTORS = multipliers(RUN, 11)
MIXERS = multipliers(SKETCHES, 12)
PAIR_FACTORS = multipliers(3, 13)


def labelled_runs(values: np.ndarray, lengths: np.ndarray, span: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of words with the number of equal runs before them, and the runs per text."""
    starts, counts = windows(lengths, span)
    runs = np.zeros(len(starts), "int64")
    for place in range(span):
        runs += values[starts + place] * RUN_FACTORS[place]
    keys = runs ^ (np.repeat(np.arange(len(counts)), counts) * PAIR_FACTORS[2])
    order = np.argsort(keys, kind="stable")
    first = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])[:len(keys)]
    if not first.all():
        number = np.arange(len(keys)) - np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
        runs[order] += number * PAIR_FACTORS[2]
    return runs, counts


def order_sketches(values: np.ndarray, lengths: np.ndarray, span: int = RUN) -> np.ndarray:
    """One row of sketches per text; every text needs at least one run."""
    runs, counts = labelled_runs(values, lengths, span)
    starts = np.cumsum(counts) - counts
    last = runs.size - 1
    low = np.uint64((1 << PLACE_BITS) - 1)
    places = (np.arange(len(runs)) - np.repeat(starts, counts)).astype("uint64") & low
    sketches = np.empty((len(counts), SKETCHES), "int64")
    for column, mixer in enumerate(MIXERS):
        hashed = runs * mixer
        hashed ^= hashed >> 32
        hashed *= mixer
        ranked = (hashed.view("uint64") & ~low) | places
        one = starts + (np.minimum.reduceat(ranked, starts) & low).astype("int64")
        ranked[one] = np.uint64(2**64 - 1)
        two = np.minimum(starts + (np.minimum.reduceat(ranked, starts) & low).astype("int64"), last)
        two = np.where(counts > 1, two, one)
        sketches[:, column] = runs[np.minimum(one, two)] * PAIR_FACTORS[0] + runs[np.maximum(one, two)] * PAIR_FACTORS[1]
    return sketches


def sketch(arrays: pa.Array) -> pa.Array:
    """The sketches of every text, those by short runs behind the others; null for fewer than five words."""
    rows: list[np.ndarray | None] = []
    for values, lengths in grouped(arrays):
        found: list[list[np.ndarray]] = [[] for _ in lengths]
        for span, chosen in ((RUN, lengths >= RUN), (SHORT_RUN, (lengths >= RUN) & (lengths < SHORT_TEXT))):
            if chosen.any():
                sketches = order_sketches(values[np.repeat(chosen, lengths)], lengths[chosen], span)
                for text, one in zip(np.flatnonzero(chosen), sketches):
                    found[text].append(one)
        rows += [np.concatenate(parts) if parts else None for parts in found]
    return pa.array(rows, pa.list_(pa.int64()))


def all_runs(arrays: pa.Array) -> pa.Array:
    """The labelled runs of every text."""
    rows = []
    for values, lengths in grouped(arrays):
        runs, counts = labelled_runs(values.astype("int64"), lengths)
        rows += np.split(runs, np.cumsum(counts)[:-1])
    return pa.array(rows, pa.list_(pa.int64()))


def changed_words(one: np.ndarray, two: np.ndarray, most: int) -> int:
    """The words to insert, delete or replace between two texts, or ``most + 1`` if more than ``most``.

    Only cells within ``most`` of the diagonal are filled.  A column of them is
    held as two integers with a bit per cell, set where the count rises or
    falls by one from the cell above.
    """
    if len(one) > len(two):
        one, two = two, one
    if len(two) - len(one) > most:
        return most + 1
    same = min(len(one), len(two))
    differ = np.flatnonzero(one[:same] != two[:same])
    head = int(differ[0]) if len(differ) else same
    one, two = one[head:], two[head:]
    same = min(len(one), len(two))
    differ = np.flatnonzero(one[len(one) - same:][::-1] != two[len(two) - same:][::-1])
    tail = int(differ[0]) if len(differ) else same
    one, two = one[:len(one) - tail], two[:len(two) - tail]
    if not len(one):
        return len(two)

    places: dict[int, int] = {}
    for at, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    # Row r of the column for word c of ``two`` is held at bit r - c + most.
    width = 2 * most + 1
    band = (1 << width) - 1
    rises, falls = band & ~((1 << most) - 1), 0
    count = min(most, len(one))
    for column, word in enumerate(two.tolist()):
        found = places.get(word, 0)
        shift = column - most
        found = (found >> shift if shift > 0 else found << -shift) & band
        diagonal = ((((found & rises) + rises) ^ rises) | found | falls) & band
        across_up = falls | (band & ~(diagonal | rises))
        across_down = diagonal & rises
        below = diagonal >> 1
        rises = across_down | (band & ~(below | across_up))
        falls = across_up & below
        if column + most < len(one):
            count += 1 - (diagonal >> (width - 1) & 1)
        else:
            at = len(one) - 1 - column + most
            count += (across_up >> at & 1) - (across_down >> at & 1)
            if count - (len(two) - 1 - column) > most:
                return most + 1
    return min(count, most + 1)


def similar(ones: pa.Array, twos: pa.Array) -> pa.Array:
    """Whether two texts share all but a fifth of the longer one's words, in order."""
    def close(one: np.ndarray, two: np.ndarray) -> bool:
        most = int((1 - SIMILARITY) * max(len(one), len(two)) + 1e-9)
        return changed_words(one, two, most) <= most

    return pa.array([close(one.values.to_numpy(), two.values.to_numpy()) for one, two in zip(ones, twos)], pa.bool_())


def text_key(text: Column) -> Column:
    """Equal for equal texts; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """``one, two``: the most central text of each bucket with every other text in it.

    ``texts`` has ``key, words, sketches``.  A bucket holds the texts with an
    equal sketch whose lengths lie in one band; there are two rows of bands,
    shifted by half, so that similar lengths share a band in at least one.  The
    original of many variants meets more texts in its buckets than they do.
    """
    band = F.log("words") / (2 * math.log(1 / SIMILARITY))
    buckets = (texts.where("sketches IS NOT NULL")
               .select(F.xxhash64("key").alias("text"), F.posexplode("sketches").alias("number", "sketch"), band.alias("band"))
               .select("text", F.explode(F.array(*[
                   F.xxhash64("number", "sketch", F.lit(shift), F.floor(F.col("band") + shift)) for shift in (0.0, 0.5)])
               ).alias("bucket")))
    met = stored(buckets.select("*", F.count("*").over(Window.partitionBy("bucket")).alias("texts")).where("texts > 1"))
    central = met.groupBy("text").agg(F.struct(F.sum("texts").alias("met"), "text").alias("rank"))
    leaders = met.join(central, "text").groupBy("bucket").agg(F.max("rank").alias("rank")).select("bucket", F.col("rank.text").alias("leader"))
    pairs = met.join(leaders, "bucket").where("leader != text").select("leader", "text").distinct()
    for number, name in (("leader", "one"), ("text", "two")):
        pairs = pairs.join(texts.select(F.xxhash64("key").alias(number), F.col("key").alias(name)), number)
    return pairs.select("one", "two")


def _grouped_rows(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """``id, key`` of every row, and ``key, first`` of every text: its group's first document."""
    identity, key, text = F.xxhash64(id_column).alias("id_hash"), text_key(F.col(text_column)).alias("key"), F.col(text_column)
    rows = stored(docs.select(F.col(id_column).alias("id"), identity, key, word_hashes(text).alias("hashes"))
                  .select("id", "id_hash", "key", F.size("hashes").alias("words"),
                          F.arrow_udf(sketch, "array<long>")("hashes").alias("sketches")))
    first = F.struct("id", "id_hash", "key")
    texts = stored(rows.groupBy("key").agg(F.min(first).alias("first"), F.first("words").alias("words"),
                                           F.first("sketches").alias("sketches")))

    pairs = stored(candidate_pairs(texts))
    families = pairs.select(F.col("one").alias("family"), F.explode(F.array("one", "two")).alias("key")).distinct()
    families = stored(families.join(texts.select("key", F.col("words").alias("size"), "first.id_hash"), "key"))
    contents = stored(docs.select(identity, key, text.alias("text")).join(families.select("id_hash", "key").distinct(), ["id_hash", "key"])
                      .dropDuplicates(["id_hash", "key"]).select("key", word_hashes(F.col("text"), F.hash).alias("words")))
    one, two = (contents.select(F.col("key").alias(name), F.col("words").alias(f"{name}_words")) for name in ("one", "two"))
    aligned = pairs.join(one, "one").join(two, "two").where(F.arrow_udf(similar, "boolean")("one_words", "two_words")).select("one", "two")
    runs = contents.select("key", F.arrow_udf(all_runs, "array<long>")("words").alias("shingles"))
    links = aligned.unionByName(compare_families(families, runs, round(100 * SIMILARITY)))
    members = stored(linked_groups(links).join(texts.select("key", "first"), "key"))
    groups = members.groupBy("group").agg(F.min("first").alias("group_first"))
    found = members.join(groups, "group").select("key", "group_first")
    return rows.select("id", "key"), texts.join(found, "key", "left").select(
        "key", F.coalesce("group_first", "first").alias("first"))


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column, group_id``, the smallest id in its group.

    Exact copies always share a group, null texts count as empty.  Texts of
    fewer than five words have no other near duplicates.  Repeated rows stay
    repeated; null ids count as smallest.
    """
    rows, texts = _grouped_rows(docs, id_column, text_column)
    return rows.join(texts, "key").select(F.col("id").alias(id_column), F.col("first.id").alias("group_id"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The first document of every group, with all its columns; of repeated rows one is kept."""
    _, texts = _grouped_rows(docs, id_column, text_column)
    kept = texts.select("first.id_hash", "first.key").distinct()
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64(id_column).alias("id_hash"),
                         text_key(F.col(text_column)).alias("key"))
    return packed.join(kept, ["id_hash", "key"], "left_semi").dropDuplicates(["id_hash", "key"]).select("row.*")


def group_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return group_near_duplicates(documents(spark, folder))
