"""Token ids of a corpus as one long array in binary segments, with Elias-Fano document boundaries.

Layout of a stored corpus, all columns of one Parquet data set:

- ``shard``, ``segment``: order of the segments; shards follow rising document ids.
- ``tokens``: the ids of the segment's documents, end id included, side by side
  as unsigned 16-bit (small vocabularies) or 32-bit little-endian integers.
- ``ends``: Elias-Fano code of where each document ends within ``tokens``.
- ``documents``: Elias-Fano code of the document ids, counted from ``first_id``.
- ``before``: how many ids of the same shard precede the segment.

A document is never cut, so one row and two ``select`` calls give its ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astrorank.llm.eliasfano import EliasFano
from astrorank.session import new_run_id, warehouse_path
from astrorank.sources.tables import table_path

SEGMENT_TOKENS = 1 << 20
END_ID = 0
LAYOUT = ("shard int, segment int, before long, first_id long, wide boolean, "
          "documents binary, ends binary, tokens binary")

# Text between white space, with the white space before it.  A byte-level
# vocabulary never joins text across the start of such a stretch, so stretches
# can be encoded on their own, and each distinct one only once.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
KEPT_STRETCHES = 1_000_000

# A line feed, a word of Latin letters and the punctuation after it.  The tokenizer
# always cuts between the three, so its vocabulary can be asked for each directly.
PLAIN = re.compile("(\n?)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-&(-/:-@\\[-`{-~]*)")


class StretchEncoder(dict):
    """The packed ids of each stretch asked for, worked out once; remembers a bounded number of them."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.model
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.code = "H" if self.type is np.uint16 else "I"
        # The vocabulary writes each byte as one printable character.
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {i: level.pre_tokenize_str(chr(i))[0][0] for i in range(0x250)}

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= KEPT_STRETCHES:
            self.clear()
        plain = PLAIN.fullmatch(stretch)
        if not plain:
            packed = array(self.code, self.tokenizer.encode(stretch, add_special_tokens=False).ids).tobytes()
        elif stretch in plain.groups():
            packed = array(self.code, [t.id for t in self.vocabulary.tokenize(stretch.translate(self.written))]).tobytes()
        else:
            packed = b"".join([self[part] for part in plain.groups() if part])
        self[stretch] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as packed integers."""
        return b"".join(map(self.__getitem__, STRETCH.findall(text)))


@lru_cache(maxsize=1)
def encoder(definition: str) -> StretchEncoder:
    """The encoder of this Python process: tasks that run in it one after another share what it remembers."""
    return StretchEncoder(definition)


def write_tokens(docs: DataFrame, path: str, definition: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> None:
    """Encode every document and store the ids in rising ``key`` order, each followed by ``end_id``.

    ``definition`` is the tokenizer's JSON text.  A string that names a control token
    gets that token's id, as in the tokenizer's plain call.  A null text counts as empty
    and leaves just the end id.  Rows without a key cannot be addressed and are
    left out; rows that share a key are all stored.  Without rows, the stored
    corpus is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(shared.value)
        end, width = np.array([end_id], coder.type).tobytes(), coder.type().itemsize
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        keys: list[int] = []
        parts: list[bytes] = []
        sizes: list[int] = []

        def segment() -> pd.DataFrame:
            k = np.array(keys, np.int64)
            return pd.DataFrame({
                "shard": [shard], "segment": [number], "before": [before], "first_id": [keys[0]], "wide": [width == 4],
                "documents": [EliasFano.encode(k - k[0]).to_bytes()],
                "ends": [EliasFano.encode(np.cumsum(sizes)).to_bytes()], "tokens": [b"".join(parts)]})

        for batch in batches:
            for k, text in zip(batch["key"], batch["text"]):
                ids = coder.encode(text)
                keys.append(k)
                parts.append(ids + end)
                sizes.append(len(ids) // width + 1)
                if sizes[-1] >= SEGMENT_TOKENS or len(sizes) % 64 == 0 and sum(sizes) >= SEGMENT_TOKENS:
                    yield segment()
                    number, before = number + 1, before + sum(sizes)
                    keys, parts, sizes = [], [], []
        if keys:
            yield segment()

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInPandas(segments, LAYOUT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` holds the
    document's own as unsigned 32-bit little-endian integers.
    """
    stored = spark.read.schema(LAYOUT).parquet(path)
    sizes = stored.groupBy("shard").agg(F.max_by(F.struct("before", "ends"), "segment").alias("last"))

    def last_end(codes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in codes:
            yield batch.map(lambda c: (e := EliasFano.from_bytes(c)).select(e.count - 1))

    total = F.col("last.before") + F.pandas_udf(last_end, "long")(F.col("last.ends"))
    # One row for each shard, so that the running sum over all of them is small.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", total.alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                ends = EliasFano.from_bytes(r.ends).decode()
                starts = np.append(0, ends[:-1])
                tokens = np.frombuffer(r.tokens, "<u4" if r.wide else "<u2").astype("<u4")
                yield pd.DataFrame({
                    "doc_id": EliasFano.from_bytes(r.documents).decode() + r.first_id,
                    "start": starts + r.before + r.offset, "n_tokens": ends - starts,
                    "ids": [tokens[a:b].tobytes() for a, b in zip(starts, ends)]})

    return stored.join(F.broadcast(offsets), "shard").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def token_boundaries(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Store the token ids of all documents, read them back, and give each document's place and checksum.

    ``tokenizer`` is the path of a tokenizer's JSON file; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = warehouse_path(spark, "tokens", new_run_id())
    write_tokens(spark.read.parquet(table_path(base, "documents")), path, definition)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
