"""Document quality from a conditional random field over lines.

Every line gets shares of character kinds, word statistics and flags for
repeats, together with those of its neighbours.  A linear chain with the two
states good and bad is fitted to labelled documents, whose label holds for
their lines.  A document's score is the mean chance of its lines to be good,
weighted by their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.llm.byte_words import FACTORS, find_words
from windsock.llm.text import documents
from windsock.sources.tables import read_table

# The fit uses at most so many labelled documents, drawn by hash.
TRAINING_DOCUMENTS = 4000
# It reads longer texts as several chains of so many lines.
CHAIN_LINES = 64
TRAINING_STEPS = 150
PENALTY = 1e-3
# Texts are measured in groups of about this many bytes.
GROUP_BYTES = 1 << 21

CHARACTER_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\x0b\f\r", b".,;:!?'\"()-", b"#*$%&|<>", bytes(range(128, 256)))
KIND_OF_BYTE = np.zeros(256, "uint8")
for _kind, _characters in enumerate(CHARACTER_KINDS, 1):
    KIND_OF_BYTE[list(_characters)] = _kind


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line: its features with its neighbours', its text's number, and its bytes with the line end."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), "uint8")
    kinds = KIND_OF_BYTE[joined]
    ends = np.flatnonzero(joined == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts + 1
    text_ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    owner = np.searchsorted(text_ends, ends)
    counts = [np.add.reduceat(kinds == kind, starts, dtype="int64") for kind in range(1, len(CHARACTER_KINDS) + 1)]

    word_starts, word_ends, hashes = find_words(joined, kinds == 3)
    words = np.zeros(len(starts), "int64")
    short, again, line_hash = words.copy(), words.copy(), words.copy()
    if len(word_starts):
        line = np.searchsorted(starts, word_starts, side="right") - 1
        words = np.bincount(line, minlength=len(starts))
        short = np.bincount(line, word_ends - word_starts <= 3, len(starts))
        both = hashes ^ (owner[line] * FACTORS[7])
        order = np.argsort(both, kind="stable")
        repeated = np.zeros(len(both), bool)
        repeated[order[1:]] = both[order[1:]] == both[order[:-1]]
        again = np.bincount(line, repeated & (word_ends - word_starts > 5), len(starts))
        number = np.arange(len(line)) - np.searchsorted(line, line)
        np.add.at(line_hash, line, hashes * FACTORS[(number + 11) & 4095])
    keys = line_hash ^ (owner * FACTORS[9])
    _, first = np.unique(keys, return_index=True)
    same_line = np.ones(len(keys))
    same_line[first] = 0

    some = np.maximum(words, 1)
    own = np.column_stack([*(count / lengths for count in counts), short / some, again / some, same_line * (words > 0),
                           np.log1p(lengths) / 10, np.minimum(lengths / some, 40) / 10])
    edge = np.concatenate([[True], owner[1:] != owner[:-1]])
    before = np.where(edge[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(np.roll(edge, -1)[:, None], 0, np.roll(own, -1, axis=0))
    return np.hstack([own, before, after, np.ones((len(own), 1))]), owner, lengths


def good_chances(emissions: np.ndarray, change: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over padded chains.

    ``emissions`` (chain, line) is the log odds of good against bad of each
    line alone, ``change`` the log weight of each pair of states.  Returns the
    chances of good, the expected number of each pair of states, and the log
    of each chain's total weight.
    """
    chains, lines = emissions.shape
    scores = np.stack([np.zeros_like(emissions), emissions], axis=2)
    forward = np.empty_like(scores)
    forward[:, 0] = scores[:, 0]
    for at in range(1, lines):
        forward[:, at] = scores[:, at] + np.logaddexp(*(forward[:, at - 1, state, None] + change[state] for state in (0, 1)))
    backward = np.zeros_like(scores)
    pairs = np.zeros((2, 2))
    totals = np.logaddexp(*forward[np.arange(chains), lengths - 1].T)
    for at in range(lines - 2, -1, -1):
        inside = at < lengths - 1
        after = scores[:, at + 1] + backward[:, at + 1]
        backward[:, at] = np.where(inside[:, None], np.logaddexp(*(change[:, state] + after[:, state, None] for state in (0, 1))), 0)
        both = np.exp(forward[:, at, :, None] + change + after[:, None, :] - totals[:, None, None])
        pairs += both[inside].sum(axis=0)
    chances = np.exp(forward[:, :, 1] + backward[:, :, 1] - totals[:, None])
    return chances, pairs, totals


def padded(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``values`` by chain and line, each chain's length, and each value's line."""
    lengths = np.bincount(owner)
    line = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), lengths.max()))
    out[owner, line] = values
    return out, lengths, line


def fit_chain(texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Weights of the features and of the changes of state, by gradient ascent with momentum."""
    features, owner, _ = line_features(texts)
    line = np.arange(len(owner)) - np.searchsorted(owner, owner)
    labels = labels[owner[line % CHAIN_LINES == 0]]
    owner = np.cumsum(line % CHAIN_LINES == 0) - 1
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    centre[-1], spread[-1] = 0, 1
    features = (features - centre) / spread
    truth = labels[owner].astype("float64")
    lines = np.bincount(owner)
    stays = np.diag([(lines - 1)[labels == 0].sum(), (lines - 1)[labels == 1].sum()]).astype("float64")
    weights, change = np.zeros(features.shape[1]), np.zeros((2, 2))
    moments = [np.zeros(weights.size + 4), np.zeros(weights.size + 4)]
    for step in range(1, TRAINING_STEPS + 1):
        emissions, lengths, line = padded(features @ weights, owner)
        chances, pairs, _ = good_chances(emissions, change, lengths)
        slope = np.concatenate([features.T @ (truth - chances[owner, line]), (stays - pairs).ravel()]) / len(labels)
        slope -= PENALTY * np.concatenate([weights, change.ravel()]) * 10
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, change = weights + move[:-4], change + move[-4:].reshape(2, 2)
    return {"weights": weights / spread, "shift": -(centre / spread) @ weights, "change": change}


def score_texts(texts: list[bytes], model: dict[str, np.ndarray]) -> np.ndarray:
    """The length-weighted chance of good lines of each text."""
    features, owner, size = line_features(texts)
    emissions = features @ model["weights"] + model["shift"]
    scores = np.empty(len(texts))
    counts = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    order = np.argsort(counts, kind="stable")
    # Chains of similar length are padded together.
    for group in np.split(order, np.flatnonzero(np.diff(np.ceil(np.log2(counts[order] + 1)))) + 1):
        lengths = counts[group]
        owners = np.repeat(np.arange(len(group)), lengths)
        rows = np.arange(lengths.sum()) + np.repeat(starts[group] - np.cumsum(lengths) + lengths, lengths)
        chain, _, line = padded(emissions[rows], owners)
        chances = good_chances(chain, model["change"], lengths)[0][owners, line]
        scores[group] = np.bincount(owners, chances * size[rows]) / np.bincount(owners, size[rows])
    return np.clip(scores, 0, 1)


def classify_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column, score, predicted``.

    ``labels`` has ``id_column`` and ``quality`` (1 for good); the fit draws up
    to ``TRAINING_DOCUMENTS`` of its rows by the id's hash.  Null and empty
    texts count as one empty line, and repeated rows get equal scores.  At
    least one labelled document of each quality is needed; without any, all
    scores are one half.
    """
    drawn = (labels.where("quality IS NOT NULL").select(id_column, "quality")
             .orderBy(F.xxhash64(id_column), "quality").limit(TRAINING_DOCUMENTS))
    sample = (docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("text")).join(F.broadcast(drawn), id_column)
              .select("text", "quality").toPandas().sort_values(["text", "quality"]))
    if sample.empty:
        return docs.select(id_column, F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    model = fit_chain([text.encode() for text in sample["text"]], sample["quality"].to_numpy())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found, group, size = [], [], 0
        for text in texts:
            group.append(text.as_py().encode())
            size += len(group[-1])
            if size > GROUP_BYTES:
                found.append(score_texts(group, model))
                group, size = [], 0
        if group:
            found.append(score_texts(group, model))
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return (docs.select(F.col(id_column), score(F.coalesce(text_column, F.lit(""))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def is_held_out(id_column: str = "doc_id") -> Column:
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def classify_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, fitted on labelled ones outside the held-out third."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    return (classify_quality(docs, labels)
            .select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", "predicted"))
