"""Token counts of whole texts under a byte-level BPE vocabulary.

Before merging bytes, such a tokenizer splits a text in front of every single
space between two other characters.  Cutting texts there and encoding the
pieces alone therefore gives the same tokens, so that each different piece is
encoded once, in batches of similar bytes, and only lengths are kept.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.llm.text import documents

BATCH_CHARACTERS = 1 << 18
# Characters of the pieces that a Python worker remembers before it starts afresh; a piece counts as 32 at least.
REMEMBERED = 1 << 24
TOKEN_LIMIT = 1024

SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def pieces(text: str) -> list[str]:
    first, *rest = SAFE_SPACE.split(text)
    return [first, *map(" ".__add__, rest)]


def batches(texts: Iterable[str]) -> Iterator[list[str]]:
    """Successive texts of ``BATCH_CHARACTERS`` together; a longer text ends its batch."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_CHARACTERS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class PieceLengths(dict):
    """Token counts by piece, filled in batches of similar bytes."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.characters = 0

    def learn(self, pieces: set[str]) -> None:
        for batch in batches(pieces):
            found = self.tokenizer.encode_batch(batch, add_special_tokens=False)
            self.update(zip(batch, map(len, found)))
            self.characters += sum(map(len, batch))

    def count(self, texts: Iterable[str]) -> list[int]:
        """The tokens of each text; the new pieces of many texts are encoded together."""
        counts = []
        for group in batches(texts):
            cut = [pieces(text) for text in group]
            different = set().union(*cut)
            if self.characters > REMEMBERED or len(self) > REMEMBERED // 32:
                self.clear()
                self.characters = 0
            self.learn(different - self.keys())
            counts += [sum(map(self.__getitem__, parts)) for parts in cut]
        return counts


@functools.cache
def piece_lengths(path: str) -> PieceLengths:
    """The lengths known to this Python process."""
    return PieceLengths(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: ``id_column, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a ``tokenizers`` file of a byte-level BPE, readable
    on every executor.  No special tokens are added, those written in a text
    count as the library reads them.  Null texts count as empty; repeated rows
    stay repeated.
    """
    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(piece_lengths(tokenizer_file).count(text.as_py() for text in texts), pa.int64())

    text = F.coalesce(text_column, F.lit(""))
    return (docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which do not fit a context of 1,024."""
    return count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
