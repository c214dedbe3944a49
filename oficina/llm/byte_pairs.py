"""Byte-level BPE: texts to token ids and back.

A text is first split into pre-tokens (words, numbers, signs, white space), each of which is
encoded alone.  Texts longer than a chunk are divided into chunks that overlap, and the chunks
are split in parallel.  A chunk may start inside a pre-token, but what follows a boundary
depends only on the text after it: from the first boundary on that two neighbours share, both
agree.  There they are stitched, the pieces between the stitches are encoded in parallel, and
the ids of a text are put together in order.  Neighbours without a shared boundary, as in a
very long run of spaces, form one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.llm.common import cut, small_batches, table, task_count

#: Pre-tokens: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of the text after it that it shares with the next one.
CHUNK, OVERLAP = 32_768, 256
#: Characters after a boundary that may decide it.
AHEAD = 3


class Vocabulary:
    """The ranks of a vocabulary file."""

    #: Longest text that the library splits by itself; it gives up on very long runs of white space.
    LONGEST = 500_000

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.LONGEST:
            return self.encoding.encode_ordinary(text)
        words = (x.group().encode() for x in regex.finditer(SPLIT, text))
        return list(chain.from_iterable(map(self.encoding._core_bpe.encode_single_piece, words)))

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


@lru_cache(maxsize=2)
def vocabulary(file: str) -> Vocabulary:
    """The vocabulary of a file with a base64 word and its rank on each line."""
    with open(file, "rb") as lines:
        return Vocabulary({base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)})


def encoded(text: Column, file: str) -> Column:
    """The ids of a text as an array; null counts as empty."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own = vocabulary(file)
        return pa.array([own.encode(x or "") for x in texts.to_pylist()], pa.list_(pa.int32()))

    return ids(text)


def decoded(ids: Column, file: str) -> Column:
    """The bytes that an array of ids stands for; they need not be valid text."""
    @F.arrow_udf("binary")
    def words(lists: pa.Array) -> pa.Array:
        own, values = vocabulary(file), lists.flatten().to_numpy()
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        found = [own.decode(values[end - n:end].tolist()) for n, end in zip(sizes, np.cumsum(sizes))]
        return pa.array(found, pa.binary(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return words(ids)


def chunks(docs: DataFrame, size: int, overlap: int) -> DataFrame:
    """``row``, ``chunk`` and ``text``: every ``size`` characters of a text, and ``overlap`` more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(x.to_pylist() for x in batch.columns)):
                parts = [text[k:k + size + overlap] for k in range(0, len(text), size)]
                yield pa.record_batch([pa.array([row] * len(parts), pa.int64()), pa.array([doc_id] * len(parts), pa.int64()),
                                       pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.string())],
                                      names=["row", "doc_id", "chunk", "text"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, chunk long, text string")


def boundaries(parts: DataFrame, size: int) -> DataFrame:
    """Where pre-tokens end in the overlaps of each chunk, as places in the text.

    ``head`` lists those shared with the chunk before, ``tail`` those shared with the next.
    Places after white space are left out, since a run of it is split by what follows, and
    so are those so near to the end of the chunk that the text after it may decide them.
    """
    split = regex.compile(SPLIT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for chunk, text in zip(batch.column("chunk").to_pylist(), batch.column("text").to_pylist()):
                ends = [x.end() for x in split.finditer(text)]
                ends = [x for x in ends if x <= len(text) - AHEAD and not text[x - 1].isspace()]
                heads.append([chunk * size + x for x in ends if x < size])
                tails.append([chunk * size + x for x in ends if x >= size])
            places = pa.list_(pa.int64())
            yield pa.record_batch([batch.column("row"), batch.column("chunk"), pa.array(heads, places), pa.array(tails, places)],
                                  names=["row", "chunk", "head", "tail"])

    return parts.select("row", "chunk", "text").mapInArrow(run, "row long, chunk long, head array<long>, tail array<long>")


def pieces(docs: DataFrame, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Long texts as ``row``, ``doc_id``, ``piece`` and ``text``, cut only between pre-tokens."""
    parts = cut(chunks(docs, size, overlap))
    parts = parts.repartition(task_count(parts, parts.count(), 1000), "row", "chunk")
    text = Window.partitionBy("row").orderBy("chunk")
    shared = F.array_min(F.array_intersect(F.lag("tail").over(text), "head"))
    stitches = boundaries(parts, size).withColumn("start", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(shared))
    later = text.rowsBetween(1, Window.unboundedFollowing)
    stitches = stitches.select("row", "chunk", F.last(F.when(F.col("start").isNotNull(), F.col("chunk")), True).over(text).alias("piece"),
                               F.last("start", True).over(text).alias("start"), F.first("start", True).over(later).alias("end"))
    own = F.array_sort(F.collect_list(F.struct("chunk", "text")))
    joined = parts.join(cut(stitches), ["row", "chunk"]).groupBy("row", "piece").agg(
        F.min("doc_id").alias("doc_id"), F.min("start").alias("start"), F.min("end").alias("end"), own.alias("own"))
    # all but the last chunk of a piece without what they share with the next
    whole = F.concat(F.array_join(F.transform(F.slice("own", 1, F.size("own") - 1), lambda x: F.substring(x["text"], 1, size)), ""),
                     F.element_at("own", -1)["text"])
    first = F.col("start") - F.col("piece") * size
    length = F.coalesce(F.col("end") - F.col("start"), F.length(whole))
    return joined.select("row", "doc_id", "piece", F.substring(whole, (first + 1).cast("int"), length.cast("int")).alias("text"))


def encode(docs: DataFrame, file: str, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text`` of each row.

    Null text counts as empty and has no ids.  Repeated rows and rows without ``doc_id`` are
    encoded like any other; further columns are ignored.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long = F.coalesce(F.length("text") > size, F.lit(False))
    short = docs.where(~long).select("doc_id", encoded(F.col("text"), file).alias("ids"))
    parts = pieces(docs.where(long), size, overlap).select("row", "doc_id", "piece", encoded(F.col("text"), file).alias("ids"))
    joined = parts.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("own"))
    return short.unionByName(joined.select("doc_id", F.flatten(F.transform("own", lambda x: x["ids"])).alias("ids")))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of each document, with digests of its ids and of the text they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = encode(table(spark, root, "documents"), file)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(decoded(F.col("ids"), file), 256).alias("decoded_sha256"))
