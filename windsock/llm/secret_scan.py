"""Secrets in texts: fixed patterns, and credential values that are hard to guess.

A value behind a word like ``password`` may be a placeholder or a real secret.
Its guess cost tells them apart: the cheapest way to put it together from known
words, dates, repeats, keyboard walks and single characters, found by dynamic
programming over the value's positions.  The known words are those that guessers
try first and the common words of the texts themselves, in whatever language, each
priced by its share of all words.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.llm.text import documents, stored

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

CONTEXT = re.compile(r"""(?:pass(?:word|wd|code|phrase)?|pwd|pin|secret|token|api[_-]?key|credentials?)["']?\x20*[:=]\x20*["']?([^\s"'<>,;]+)""",
                     re.IGNORECASE | re.ASCII)
CONTEXT_WORDS = ("pass", "pwd", "pin", "secret", "token", "api", "credential")

# Passwords and placeholders that guessers try first, commonest first.
GUESSED_WORDS = """password admin welcome login letmein qwerty dragon monkey master secret changeme default
example test user root guest hello sunshine princess football baseball shadow summer winter spring autumn
love iloveyou trustno superman batman access mustang jordan hunter ranger soccer hockey killer george charlie
andrew michelle pepper freedom computer internet service server database token value your here placeholder
string sample dummy none null true false company office pass word key api code required optional
authentication authorization authenticate generated encrypted protected forgotten incorrect invalid expired
undefined unknown available disabled enabled anonymous administrator username account security credentials
configuration environment variable parameter function object number integer boolean character characters
confirmation verification registration identifier application management development production information
something anything everything nothing whatever somebody everyone important different following
ingredient ingredients recipe marketing business strategy weapon garden society service agent""".split()
WORD_COST = {word: math.log10(rank + 2) for rank, word in enumerate(GUESSED_WORDS)}
# A word of the texts is known if it is at least one in so many words, so there are never more known words than that.
WORDS_PER_USE, LONGEST_WORD = 100_000, 32
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
DATE = re.compile(r"(?:19|20)\d\d|(?:19|20)\d\d[-./]?[01]\d[-./]?[0-3]\d|[0-3]\d[-./]?[01]\d[-./]?(?:19|20)?\d\d", re.ASCII)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in KEY_ROWS for way in (row, row[::-1]) for pair in zip(way, way[1:])}

# Costs are powers of ten: a digit, letter or sign, a switch to another kind of segment, a date, the start of a walk.
DIGIT, LETTER, SIGN = (math.log10(size) for size in (10, 26, 33))
SEGMENT, DATE_COST, WALK_COST = 0.3, 4.0, 1.5
MIN_COST = 10.0
# Costs are not told apart from here on.
MOST_COST = 30.0
MIN_LENGTH = 8


def character_cost(character: str) -> float:
    """What it takes to try the whole alphabet that the character comes from."""
    return DIGIT if character.isdigit() else LETTER if character.isalpha() else SIGN


def segments(value: str, words: dict[str, float]) -> Iterator[list[tuple[int, float]]]:
    """For each end in turn the ``start, cost`` of every word, date, repeat and walk, and of the single character."""
    lower = value.lower()
    plain = lower.translate(LOOKALIKES) if len(lower) == len(value) else value
    repeat = walk = 0
    for end in range(1, len(value) + 1):
        single = character_cost(value[end - 1])
        found = [(end - 1, single)]
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            cost = words.get(plain[start:end])
            if cost is not None:
                part = value[start:end]
                found.append((start, cost + SEGMENT * (1 + (part != part.lower()) + (part.lower() != plain[start:end]))))
        for start in range(max(0, end - 10), end - 3):
            if DATE.fullmatch(value, start, end):
                found.append((start, SEGMENT + (DATE_COST if end - start > 4 else DATE_COST / 2)))
        before = end - 2
        repeat = repeat + 1 if before >= 0 and value[before] == value[end - 1] else 0
        walk = walk + 1 if before >= 0 and tuple(value[before:end].lower()) in STEPS else 0
        if repeat >= 2:
            found.append((end - 1 - repeat, SEGMENT + single + math.log10(repeat + 1)))
        if walk >= 2:
            found.append((end - 1 - walk, SEGMENT + WALK_COST + math.log10(walk + 1)))
        yield found


def guess_cost(value: str, words: dict[str, float] = WORD_COST) -> float:
    """The logarithm to base ten of the guesses that the cheapest segmentation takes, up to ``MOST_COST``."""
    best = [0.0]
    for found in segments(value, words):
        best.append(min(best[start] + cost for start, cost in found))
        # What follows begins at one of the last places, or carries on a segment that ends here.
        if min(*best[-LONGEST_WORD:], *(best[start] for start, _ in found)) >= MOST_COST:
            return MOST_COST
    return min(best[-1], MOST_COST)


class Credential(NamedTuple):
    """The value behind a word like ``password``."""

    start: int
    end: int
    cost: float

    def is_secret(self) -> bool:
        """Long and costly to guess."""
        return self.end - self.start >= MIN_LENGTH and self.cost >= MIN_COST


def find_credentials(text: str, words: dict[str, float] = WORD_COST) -> list[Credential]:
    """Every credential value with its guess cost."""
    lower = text.lower()
    if not any(word in lower for word in CONTEXT_WORDS):
        return []
    return [Credential(*m.span(1), guess_cost(m[1], words)) for m in CONTEXT.finditer(text)]


def find_spans(text: str, credentials: list[Credential]) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every secret in order; kinds are places in ``KINDS``."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    guessed = [(start, 3, end) for start, end, _ in filter(Credential.is_secret, credentials)
               if all(end <= a or b <= start for a, _, b in spans)]
    return sorted(spans + guessed)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


FOUND = {"n_assign": "long", "n_access": "long", "n_hex": "long", "n_guess": "long", "n_placeholders": "long",
         "base_sha256": "string", "spans": "string", "guess_costs": "string"}


def scan(texts: pa.Array, words: dict[str, float]) -> pa.Array:
    rows = []
    for text in texts:
        credentials = find_credentials(text.as_py(), words)
        spans = find_spans(text.as_py(), credentials)
        counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))]
        base = written([span for span in spans if span[1] < 3])
        rows.append((*counts, sum(not value.is_secret() for value in credentials),
                     hashlib.sha256(base.encode()).hexdigest(), written(spans),
                     ",".join(f"{start}:{end}:{cost:.1f}" for start, end, cost in credentials)))
    columns = list(zip(*rows)) or [[]] * len(FOUND)
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64() if kind == "long" else pa.string()) for column, kind in zip(columns, FOUND.values())],
        list(FOUND))


def known_words(texts: DataFrame) -> dict[str, float]:
    """The guess cost of the common words in ``text``, by their share, and of the words that guessers try first.

    Credential values are left out, so that a secret in many copies does not
    become a word.  Every corpus is taken to hold ``WORDS_PER_USE`` further
    words, so that a word seen once in a small one stays hard to guess.
    """
    prose = F.lower(F.regexp_replace("text", f"(?i){CONTEXT.pattern}", " "))
    counts = stored(texts.select(F.explode(F.split(prose, r"[^\p{L}]+")).alias("word"))
                    .where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").count())
    total = (counts.agg(F.sum("count")).first()[0] or 0) + WORDS_PER_USE
    common = counts.where(F.col("count") * WORDS_PER_USE >= total).toPandas()
    return {word: math.log10(total / count) for word, count in zip(common["word"], common["count"])} | WORD_COST


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: counts by kind, a digest of the fixed patterns' spans, and all spans.

    Spans are ``kind:start:end`` in code points with an exclusive end, by start
    and then by kind.  A ``guess`` span is a credential value that is hard to
    guess and that no fixed pattern covers.  ``guess_costs`` has the
    ``start:end:cost`` of every credential value, covered or not, and
    ``n_placeholders`` counts those that are too short or easy to guess to be
    secrets.  Null texts count as empty; repeated rows stay repeated.
    """
    texts = docs.select(F.coalesce(text_column, F.lit("")).alias("text"))
    words = docs.sparkSession.sparkContext.broadcast(known_words(texts))
    find = F.arrow_udf(lambda rows: scan(rows, words.value),
                       ", ".join(f"{name} {kind}" for name, kind in FOUND.items()))
    return docs.select(F.col(id_column), find(F.coalesce(text_column, F.lit(""))).alias("found")).select(id_column, "found.*")


def scan_corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(documents(spark, folder))
