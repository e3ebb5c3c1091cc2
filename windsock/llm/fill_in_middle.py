"""Texts rearranged for training a model to fill in their middle, and back.

A text is cut into prefix, middle and suffix between words or single characters.
The parts of all texts in a batch move at once: each part's shift is written to
a difference array where the part begins, a running sum gives every byte its
shift, and one numpy scatter puts all bytes in place.  The way back reads the
marks between the parts and gathers the bytes by the inverse shifts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.llm.joined_texts import joined_bytes
from windsock.llm.text import documents

SEED = 1
# Of a hundred texts, those rearranged, and of these, those with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
PREFIX, SUFFIX, MIDDLE = (np.frombuffer(mark, "uint8") for mark in (b"<P>", b"<S>", b"<M>"))
PLAIN, PREFIX_SUFFIX_MIDDLE, SUFFIX_PREFIX_MIDDLE = "plain", "psm", "spm"

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True

MOVED = "n long, form string, prefix_chars long, middle_chars long, output string"


def marks_in(content: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where a mark begins in one of the texts that end at ``ends``."""
    found = np.flatnonzero((content[:-2] == PREFIX[0]) & (content[2:] == PREFIX[2])
                           & np.isin(content[1:-1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])) if len(content) > 2 else np.empty(0, "int64")
    return found[found + 2 < ends[np.searchsorted(ends, found, side="right")]]


def shifts(places: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """For ``count`` positions, the value of the last place at or before each; places rise."""
    change = np.zeros(count + 1, "int64")
    np.add.at(change, places, np.diff(values, prepend=0))
    return np.cumsum(change[:count])


def as_texts(content: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("int64")
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(content)]).cast(pa.string())


def rearrange_group(content: np.ndarray, lengths: np.ndarray, draws: np.ndarray) -> pa.StructArray:
    """Rearrange joined texts; ``draws`` has four random numbers per text."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    characters = (content & 0xC0) != 0x80
    inside = LETTER[content]
    inside[1:] &= inside[:-1].copy()
    inside[starts[lengths > 0]] = False
    units = np.flatnonzero(characters & ~inside)
    first = np.searchsorted(units, starts)
    counts = np.searchsorted(units, ends) - first
    one, two = draws[0] % (counts + 1), draws[1] % (counts + 1)
    units = np.append(units, len(content))
    cut, end = (np.where(at < counts, units[first + np.minimum(at, counts)], ends) for at in (np.minimum(one, two), np.maximum(one, two)))

    marked = np.isin(np.arange(len(ends)), np.searchsorted(ends, marks_in(content, ends), side="right"))
    plain = (lengths == 0) | marked | (draws[2] % 100 >= REARRANGED)
    suffix_first = ~plain & (draws[3] % 100 < SUFFIX_FIRST)
    prefix, middle, suffix = cut - starts, end - cut, ends - end

    sizes = np.where(plain, lengths, lengths + 9)
    targets = np.cumsum(sizes) - sizes
    moves = np.stack([np.where(suffix_first, 6 + suffix, 3), 9 + suffix, np.where(suffix_first, 3 - prefix - middle, 6 - middle)])
    moves = np.where(plain, 0, moves) + (targets - starts)
    output = np.empty(sizes.sum(), "uint8")
    output[np.arange(len(content)) + shifts(np.stack([starts, cut, end], 1).ravel(), moves.T.ravel(), len(content))] = content
    for mark, place in ((PREFIX, np.where(suffix_first, 3 + suffix, 0)), (SUFFIX, np.where(suffix_first, 0, 3 + prefix)),
                        (MIDDLE, 6 + prefix + suffix)):
        output[(targets + place)[~plain, None] + np.arange(3)] = mark

    before = np.concatenate([[0], np.cumsum(characters)])
    form = np.where(plain, PLAIN, np.where(suffix_first, SUFFIX_PREFIX_MIDDLE, PREFIX_SUFFIX_MIDDLE))
    return pa.StructArray.from_arrays([
        pa.array(counts), pa.array(form.astype(object), pa.string()), pa.array(before[cut] - before[starts], mask=plain),
        pa.array(before[end] - before[cut], mask=plain), as_texts(output, sizes)],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def rearrange(texts: pa.Array, *draws: pa.Array) -> pa.Array:
    numbers = np.stack([draw.to_numpy() for draw in draws])
    found, first = [], 0
    for content, lengths in joined_bytes(texts):
        found.append(rearrange_group(content, lengths, numbers[:, first:first + len(lengths)]))
        first += len(lengths)
    return pa.concat_arrays(found) if found else pa.array([], pa.struct(
        [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]))


def restore_group(content: np.ndarray, lengths: np.ndarray, form: np.ndarray) -> pa.Array:
    """The original texts of joined outputs."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    moved = form != PLAIN
    marks = marks_in(content, ends)
    one, two, three = marks[moved[np.searchsorted(ends, marks, side="right")]].reshape(-1, 3).T
    suffix_first = form[moved] == SUFFIX_PREFIX_MIDDLE
    prefix = np.where(suffix_first, two, one) + 3
    suffix = np.where(suffix_first, one, two) + 3
    prefix_size = np.where(suffix_first, three, two) - prefix
    middle_size = ends[moved] - three - 3

    sizes = np.where(moved, lengths - 9, lengths)
    targets = np.cumsum(sizes) - sizes
    places = np.repeat(targets[:, None], 3, axis=1)
    sources = np.repeat(starts[:, None], 3, axis=1)
    places[moved, 1] += prefix_size
    places[moved, 2] += prefix_size + middle_size
    sources[moved] = np.stack([prefix, three + 3, suffix], 1)
    gathered = np.arange(sizes.sum()) + shifts(places.ravel(), (sources - places).ravel(), int(sizes.sum()))
    return as_texts(content[gathered], sizes)


def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    form = forms.to_numpy(zero_copy_only=False)
    found, first = [pa.array([], pa.string())], 0
    for content, lengths in joined_bytes(outputs):
        found.append(restore_group(content, lengths, form[first:first + len(lengths)]))
        first += len(lengths)
    return pa.concat_arrays(found)


def draws(identity: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the seed and the id alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(identity.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * part + 1, 8), 16, 10).cast("long") for part in range(4)]


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = SEED) -> DataFrame:
    """One row per document: ``id_column, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the places between which a text may be cut: runs of ASCII letters
    and other single characters.  The form is ``psm`` or ``spm``, by the order of
    the parts, or ``plain`` for texts that stay as they are: a tenth of all, empty
    ones, and those that hold a mark themselves; their part sizes are null.  Null
    texts count as empty, null ids as an empty name; repeated rows stay repeated.
    """
    moved = F.arrow_udf(rearrange, MOVED)(F.coalesce(text_column, F.lit("")), *draws(F.col(id_column), seed))
    return docs.select(F.col(id_column), moved.alias("_moved")).select(id_column, "_moved.*")


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` gave this output and form."""
    return F.arrow_udf(restore, "string")(output, form)


def rearrange_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The form and cuts of every document, with digests of its output and of the text restored from it."""
    moved = fill_in_middle(documents(spark, folder))
    return moved.withColumn("restored", restored_text(F.col("output"), F.col("form"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
