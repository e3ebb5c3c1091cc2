"""Quality rules: repetition limits, and divergence from a language's usual text.

Every document gets a histogram of character classes and one of its language's
commonest words.  The median histograms of a language's documents are its
reference; a document far from it by Jensen-Shannon distance does not read like
text of that language.  Short documents have unsteady histograms and are judged
by the repetition limits alone.  Languages with too few documents for a reference
of their own are compared with the usual make-up of prose in any script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.llm.text import SPACES, documents, let, stored, words
from windsock.session import run_dir

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# A histogram counts from this many characters or words on.
MIN_CHARACTERS = 200
MIN_WORDS_FOR_HISTOGRAM = 80
# A language needs so many documents for a reference.
MIN_REFERENCE_DOCUMENTS = 20
# References of up to so many languages (a few hundred bytes each) are sent to every executor.
MAX_BROADCAST_LANGUAGES = 10_000
# Limits for the distance of the character classes alone, and for the sum of both distances.
MAX_CLASS_DISTANCE = 0.35
MAX_DISTANCE = 0.45

# Character classes besides the lower-case ASCII letters and the remaining characters.
SYMBOLS = "[#*$%&|<>]+"
CHARACTER_CLASSES = (r"[\x20\x09-\x0D]+", "[A-Z]+", "[0-9]+", r"[.,;:!?'\"()-]+", r"[^\x00-\x7F]+", SYMBOLS)
# Shares of prose in any script: letters (small or not ASCII), white space, capitals, digits, punctuation, symbols, others.
PROSE = (0.78, 0.16, 0.025, 0.01, 0.025, 0.0, 0.0)

# Frequent function words by language code.
COMMON_WORDS = {
    "en": "the of and to a in is was that for it with as on be by".split(),
    "de": "der die und das in den von zu mit ist des auf ein eine nicht im".split(),
    "fr": "de la le et les des en un une du que est dans qui pour par".split(),
    "es": "de la que el en y los se del las un por con una su para".split(),
}


def symbol_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(tokens: Column) -> Column:
    """Words inside windows of eight that occur more than once, counted once each."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
        twice = let(placed, lambda rows: F.filter(rows, lambda row, i: (
            F.coalesce(F.when(i > 0, F.get(rows, i - 1))["value"] == row["value"], F.lit(False))
            | F.coalesce(F.get(rows, i + 1)["value"] == row["value"], F.lit(False)))))
        places = F.sort_array(F.transform(twice, lambda row: row["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(places, start, lambda seen, at: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")))["words"]

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1),
                              lambda at: F.xxhash64(F.slice(hashes, at, WINDOW)))
        return let(windows, lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))

    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(
        let(F.transform(tokens, lambda word: F.xxhash64(word)), count))


def class_histogram(text: Column) -> Column:
    """Shares of the character classes: lower-case letters, the listed ones, all others."""
    def shares(others: Column) -> Column:
        known = [F.length(others) - F.length(F.regexp_replace(others, pattern, "")) for pattern in CHARACTER_CLASSES]
        rest = F.length(others) - sum(known[1:], known[0])
        return F.array(*[n / F.length(text) for n in (F.length(text) - F.length(others), *known, rest)])

    return F.when(F.length(text) >= MIN_CHARACTERS, let(F.regexp_replace(text, "[a-z]+", ""), shares))


def word_histogram(tokens: Column, language: Column) -> Column:
    """Shares of the language's common words and of all other words; null for other languages."""
    lists = F.create_map(*[F.lit(part) for pair in COMMON_WORDS.items() for part in pair])

    def shares(listed: Column) -> Column:
        common = F.filter(tokens, lambda word: F.array_contains(listed, word))
        counts = let(common, lambda found: F.concat(
            F.transform(listed, lambda word: F.size(found) - F.size(F.array_remove(found, word))),
            F.array(F.size(tokens) - F.size(found))))
        return F.transform(counts, lambda n: n / F.size(tokens))

    return F.when((F.size(tokens) >= MIN_WORDS_FOR_HISTOGRAM) & language.isin(*COMMON_WORDS),
                  let(F.try_element_at(lists, language), shares))


def jensen_shannon(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance of two histograms, from 0 to 1."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term), F.lit(0.0)))


def measured(docs: DataFrame, carried: Column, text_column: str, lang_column: str) -> DataFrame:
    """``row`` (the ``carried`` column) with its document's counts and histograms."""
    content, tokens = F.col("content"), F.col("tokens")
    return (docs.select(carried.alias("row"), F.coalesce(F.col(lang_column), F.lit("")).alias("language"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("content"))
            .select("row", "language", "content", words(content).alias("tokens"))
            .select("row", "language",
                    F.size(tokens).cast("long").alias("n_words"),
                    F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                    symbol_count(content).cast("long").alias("n_symbols"),
                    repeated_lines(content).cast("long").alias("n_dup_lines"),
                    repeated_words(tokens).cast("long").alias("n_repeat_words"),
                    class_histogram(content).alias("classes"),
                    word_histogram(tokens, F.col("language")).alias("common"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
                100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))


def language_references(rows: DataFrame) -> DataFrame:
    """``language, usual_classes, usual_common``: the histograms of a usual document.

    They are medians, which odd documents hardly move.
    """
    def usual(name: str, length: int) -> Column:
        medians = F.array(*[F.percentile_approx(F.get(name, F.lit(i)), 0.5) for i in range(length)])
        total = F.aggregate(medians, F.lit(0.0), lambda total, share: total + share)
        return F.when(F.count(name) >= MIN_REFERENCE_DOCUMENTS, F.transform(medians, lambda share: share / total))

    return rows.groupBy("language").agg(
        usual("classes", len(CHARACTER_CLASSES) + 2).alias("usual_classes"),
        usual("common", len(COMMON_WORDS["en"]) + 1).alias("usual_common"))


def prose_distance(classes: Column) -> Column:
    """The distance from prose in general, with the letters of all scripts as one class."""
    small, space, upper, digits, marks, others, symbols, rest = (F.get(classes, F.lit(i)) for i in range(8))
    return jensen_shannon(F.array(small + others, space, upper, digits, marks, symbols, rest), F.array(*map(F.lit, PROSE)))


def judged(rows: DataFrame, references: DataFrame) -> DataFrame:
    """Add both distances (null where a guard applies) and ``kept``."""
    references = stored(references)
    if references.count() <= MAX_BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    return (rows.join(references, "language", "left")
            .withColumn("class_distance", F.when(F.col("usual_classes").isNull(), prose_distance(F.col("classes")))
                        .otherwise(jensen_shannon(F.col("classes"), F.col("usual_classes"))))
            .withColumn("word_distance", jensen_shannon(F.col("common"), F.col("usual_common")))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
                        & (F.coalesce(F.col("class_distance") + F.col("word_distance"), F.lit(0.0)) <= MAX_DISTANCE)))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang") -> DataFrame:
    """One row per document: its counts, both distances and ``kept``.

    Null texts count as empty and fail the limits; a null language is a
    language of its own without common words.  Repeated rows stay repeated.
    """
    rows = stored(measured(docs, F.struct(F.col(id_column).alias("id")), text_column, lang_column))
    return judged(rows, language_references(rows)).select(
        F.col("row.id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance")


def keep_readable(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    They are written beside their measurements first, so that each text is measured once.
    """
    path = f"{run_dir(docs.sparkSession, 'quality')}/measured.parquet"
    measured(docs, F.struct("*"), text_column, lang_column).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    return judged(rows, language_references(rows)).where("kept").select("row.*")


def judge_corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the quality verdict of every document."""
    return judge_quality(documents(spark, folder))
