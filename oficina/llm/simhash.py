"""Near-duplicate documents by SimHash fingerprints, joined on a binary trie.

Two documents are linked when their 64-bit fingerprints differ in at most a few bits.
Equal fingerprints are first merged, so copies cost one row.  The rest meet in a trie
join: node pairs are descended together, the differing bits are added up, and a pair is
dropped once it has spent its budget.  To spread the trie over the cluster, its root is
fixed by pigeonhole: of ``bits + 1`` blocks of a fingerprint, one must be equal in both
partners, so each block leads one copy of the trie and every value of it is a subtree of
its own.  Subtrees with too many fingerprints are divided again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.common import as_bytes, cut, table, task_count
from oficina.operators.components import components

#: Fingerprints that one subtree may hold before it is divided.
SUBTREE_ROWS = 256
SEED = 42


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of lower-cased word shingles; 0 for a text without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    votes, n = np.zeros(64, dtype=np.int64), max(1, len(tokens) - words + 1)
    for start in range(0, n, 1 << 16):  # long texts in slices, to bound memory
        part = tokens[start:start + (1 << 16) + words - 1]
        shingles = [b" ".join(part)] if len(tokens) < words else map(b" ".join, zip(*(part[k:] for k in range(words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x, words) for x in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return as_bytes(docs, "doc_id").mapInArrow(run, "doc_id long, bits long")


def trie_pairs(group: np.ndarray, bits: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one group whose values differ in 1 to ``budget`` bits.

    Rows are sorted by group and value, values are distinct in a group.  A trie node is
    then a range of rows that share a prefix; all groups are descended at once.
    """
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    a0, a1 = edges[:-1], edges[1:]
    wide = a1 - a0 > 1
    a0, a1 = a0[wide], a1[wide]
    b0, b1, spent = a0, a1, np.zeros(len(a0), dtype=np.int8)
    for level in range(63, -1, -1):
        zeros = np.r_[0, np.cumsum((bits >> np.uint64(level)) & np.uint64(1) == 0)]
        am, bm, same = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0], a0 == b0
        other = ~same
        nodes = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
                 (am[other], a1[other], b0[other], bm[other], spent[other] + 1)]
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*nodes))
        keep = (a1 > a0) & (b1 > b0) & (spent <= budget) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, spent = a0[keep], a1[keep], b0[keep], b1[keep], spent[keep]
    return np.minimum(a0, b0), np.maximum(a0, b0)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row that it is linked to, directly or not."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _blocks(fixed: int, parts: int) -> list[int]:
    """Divide the free bits into ``parts`` blocks; each result also fixes one of them."""
    free = [k for k in range(64) if not fixed >> k & 1]
    return [fixed | sum(1 << k for k in x.tolist()) for x in np.array_split(free, parts)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``distinct`` has ``bits`` (no value twice) and ``node``.  Each task returns only the
    links that hold its rows together, never all pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            part = pa.concat_tables([rest, part]) if rest is not None else part
            fixed, key = part["fixed"].to_numpy(), part["key"].to_numpy()
            last = int(np.flatnonzero((fixed != fixed[-1]) | (key != key[-1])).max(initial=-1)) + 1
            yield link(part.slice(0, last))
            rest = part.slice(last)  # its subtree may go on in the next batch
        if rest is not None:
            yield link(rest)

    def link(part: pa.Table) -> pa.RecordBatch:
        node = part["node"].to_numpy()
        if len(node) > 1:
            fixed, key, bits = part["fixed"].to_numpy(), part["key"].to_numpy(), part["bits"].to_numpy().view(np.uint64)
            group = np.r_[0, np.cumsum((fixed[1:] != fixed[:-1]) | (key[1:] != key[:-1]))]
            order = np.lexsort((bits, group))
            root = smallest_linked(len(bits), *trie_pairs(group[order], bits[order], max_bits))
            node, linked = node[order], np.flatnonzero(root != np.arange(len(root)))
            a, b = node[linked], node[root[linked]]
        else:
            a = b = node[:0]
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    masks, found = _blocks(0, max_bits + 1), None
    rows = distinct.select("bits", "node", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("fixed"))
    while True:
        rows = cut(rows.withColumn("key", F.col("bits").bitwiseAND(F.col("fixed"))))
        large = cut(rows.groupBy("fixed", "key").agg(F.count("*").alias("n")).where(F.col("n") > SUBTREE_ROWS).drop("n"))
        divide = not large.isEmpty() and any(bin(m).count("1") < 56 for m in masks)
        small = rows.join(large, ["fixed", "key"], "left_anti") if divide else rows
        tasks = task_count(rows, rows.count(), 100_000)
        links = (small.repartition(tasks, "fixed", "key").sortWithinPartitions("fixed", "key")
                 .mapInArrow(run, "a long, b long"))
        found = links if found is None else found.unionByName(links)
        if not divide:
            return found
        finer = {m: _blocks(m, max_bits + 1) for m in masks}
        lists = F.create_map(*[x for m, own in finer.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(k)) for k in own]))])
        rows = (rows.join(large, ["fixed", "key"])
                .select("bits", "node", F.explode(lists[F.col("fixed")]).alias("fixed")))
        masks = [k for own in finer.values() for k in own]


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits.  Documents without words share fingerprint 0 and are
    linked like any other; null text counts as empty; a row without ``doc_id`` links
    nothing but gets the component of its fingerprint.  Other columns are ignored.
    """
    prints = cut(fingerprints(docs, words))
    distinct = cut(prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")))
    joined = components(near_links(distinct, max_bits))
    groups = cut(distinct.join(joined, "node", "left")
                 .select("bits", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(groups, "bits", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the smallest ``doc_id`` stays.

    Of several rows with that ``doc_id`` all stay; rows without ``doc_id`` stay.
    """
    drop = near_duplicates(docs, words, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(drop.distinct(), "doc_id", "left_anti").select(docs.columns)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(table(spark, root, "documents"))
