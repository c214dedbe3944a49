"""Best-fit packing of tokenized documents into sequences of a fixed length.

Only lengths matter for the plan, and there are at most ``capacity`` of them, so it is made
from the number of pieces of each length, whatever the number of documents.  Pieces above
a third of the capacity go first, at most two to a sequence: from the longest down, each is
matched with the longest partner that fits.  Shorter pieces then fill the smallest gap that
holds them.  The plan says which places the first, second, ... piece of a length gets; the
pieces are numbered in parallel and look up their place.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oficina.llm.common import cut, small_batches, table

CAPACITY = 2048
END_ID = 0
#: Byte-level BPE: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary file writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(x for x in range(256) if x not in plain)}


@lru_cache(maxsize=2)
def encoder(file: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file in the JSON form of the tokenizers library."""
    with open(file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in word): k for word, k in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(os.path.basename(file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def plain_encoder(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


def tokenize(text: str | None, file: str) -> np.ndarray:
    """The ids of a text and the end mark after it."""
    try:
        ids = encoder(file).encode(text or "", allowed_special="all")
    except ValueError:  # the faster library gives up on very long runs of white space
        ids = plain_encoder(file).encode(text, add_special_tokens=False).ids
    return np.array([*ids, END_ID], dtype="<u4")


def cuts(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of ``n`` tokens: all full but perhaps the first."""
    first = n % capacity or capacity
    return [(0, first), *((k, capacity) for k in range(first, n, capacity))]


def pieces(docs: DataFrame, file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokenize(text, file)
                rows += [(doc_id, k, start, length, zlib.crc32(ids[start:start + length].tobytes()))
                         for k, (start, length) in enumerate(cuts(len(ids), capacity))]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"]) if rows else pa.record_batch(
                [pa.array([], t) for t in types], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Each entry (length, index, sequence, offset) holds for the piece of that number and,
    up to the next entry of the length, for those after it, one sequence further each.
    """
    left, used, places, n_sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room: runs of sequences (first, number)

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], sequence, offset))
        used[length] += number
        left[length] -= number

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            mate = next((x for x in large if x <= min(length, capacity - length) and left[x] > (x == length)), None)
            number = left[length] if mate is None else left[length] // 2 if mate == length else min(left[length], left[mate])
            place(length, number, n_sequences, 0)
            if mate is not None:
                place(mate, number, n_sequences, length)
            gaps.setdefault(capacity - length - (mate or 0), []).append((n_sequences, number))
            n_sequences += number
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            room = min((x for x in gaps if x >= length), default=None)
            if room is None:  # new sequences, as many as the rest of this length fills
                gaps[room := capacity] = [(n_sequences, number := -(-left[length] // (capacity // length)))]
                n_sequences += number
            first, free = gaps[room].pop()
            number = min(free, left[length])
            place(length, number, first, capacity - room)
            gaps.setdefault(room - length, []).append((first, number))
            if free > number:
                gaps[room].append((first + number, free - number))
            if not gaps[room]:
                del gaps[room]
    return places


def numbered(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``index`` among the pieces of one length, without gathering a common length:
    its pieces are dealt into cells, which are counted and numbered on their own."""
    cell_rows = max(64, int(sum(counts.values()) ** 0.5))
    cells = F.ceil(F.col("n") / cell_rows).cast("int")
    sizes = rows.sparkSession.createDataFrame(sorted(counts.items()), "length long, n long").select("length", cells.alias("cells"))
    dealt = rows.join(F.broadcast(sizes), "length").withColumn(  # at most one row for each length
        "cell", F.expr("pmod(xxhash64(doc_id, piece, copy), cells)")).drop("cells")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt.groupBy("length", "cell").agg(F.count("*").alias("n")).select(
        "length", "cell", F.coalesce(before, F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "copy")) - 1
    return dealt.withColumn("own", own).join(offsets, ["length", "cell"]).withColumn("index", F.col("own") + F.col("before"))


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of each document with its place: ``sequence_id`` and ``offset``.

    Null and empty texts are their end mark alone.  Rows that repeat a ``doc_id``, null
    included, are packed one by one.  An empty table gives no rows; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    rows = cut(pieces(docs, tokenizer_file, capacity).withColumn("copy", F.monotonically_increasing_id()))
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(plan(counts, capacity)), dtype=np.int64).reshape(-1, 4)
    shared = rows.sparkSession.sparkContext.broadcast(places)  # grows with capacity, not with rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        starts = (places[:, 0] << 44) + places[:, 1]
        for batch in batches:
            index = batch["index"].to_numpy()
            entry = np.searchsorted(starts, (batch["length"].to_numpy() << 44) + index, "right") - 1
            found = places[entry] if len(batch) else places[:0]
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(found[:, 2] + index - found[:, 1]), pa.array(found[:, 3])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (numbered(rows, counts).select("doc_id", "piece", "start", "length", "ids_crc32", "index")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the tokenizer in TOKENIZER_DIR."""
    return pack(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
