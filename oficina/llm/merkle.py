"""Merkle manifest of a table: digests that show whether any row was changed.

Rows are the leaves of one tree for each group, and the roots of the groups are the leaves of
a last tree.  Each node is labelled with the interval of leaf numbers that it covers.  Levels
are dealt into buckets: the nodes of a bucket under one ancestor are few, so a task computes
them together and finds the siblings of a node as what its parent's interval holds besides its
own.  A containment join then attaches the ancestors of the next bucket, so every leaf gets
its whole proof, but no task ever holds a whole tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina.llm.common import cut, table
from oficina.operators.keys import assign_surrogate_keys

#: Consecutive nodes that get one parent, and levels of a bucket.
RUN, LEVELS = 2, 6
#: For each level, the digests of the siblings before a node and after it.
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, in hex."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length before it, so that no two rows read the same; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: digest(step["before"], own, step["after"]))


def climb(nodes: list[tuple[int, int, str]], left: int) -> list[list[dict[str, str]]]:
    """Proof steps of the ``nodes`` (low, high, digest) under one ancestor, up to ``LEVELS`` levels.

    ``left`` is the number of nodes of the whole tree on this level; the root needs no step.
    """
    order = {low: k for k, (low, _, _) in enumerate(nodes)}
    steps: list[list[dict[str, str]]] = [[] for _ in nodes]
    for _ in range(LEVELS):
        if left <= 1:
            break
        parents = []
        for start in range(0, len(nodes), RUN):
            run = nodes[start:start + RUN]
            for low, high, _ in run:  # siblings: the parent's interval without the node's own
                step = {"before": "".join(x for _, end, x in run if end <= low), "after": "".join(x for first, _, x in run if first >= high)}
                for at in (order[x] for x in range(low, high) if x in order):
                    steps[at].append(step)
            parents.append((run[0][0], run[-1][1], sha256("".join(x for *_, x in run).encode()).hexdigest()))
        nodes, left = parents, -(-left // RUN)
    return steps


def proofs(nodes: DataFrame, most: int) -> DataFrame:
    """``nodes`` with their ``proof`` and the ``root`` of their tree.

    Nodes have ``tree``, the interval ``low`` to ``high`` of nodes they cover, one number
    each, the number ``nodes`` of their tree, at most ``most``, and a ``digest``.
    """
    width = RUN ** LEVELS

    def steps(part: pa.Table) -> pa.Table:
        part = part.sort_by("low")
        own = list(zip(*(part[c].to_pylist() for c in ("low", "high", "digest"))))
        return part.append_column("steps", pa.array(climb(own, part["nodes"][0].as_py()), PROOF_ARROW))

    blocks = nodes.withColumn("block", F.expr(f"low div {width}"))
    spread = blocks.repartition("tree", "block")  # else a tree may stay in one task
    inner = spread.groupBy("tree", "block").applyInArrow(steps, T.StructType([*blocks.schema, T.StructField("steps", PROOF)]))
    if most <= width:
        return inner.withColumnRenamed("steps", "proof").withColumn("root", fold(F.col("digest"), F.col("proof"))).drop("block")
    inner = cut(inner)
    tops = inner.groupBy("tree", "block").agg(F.min_by(F.struct("digest", "steps"), "low").alias("first"), F.min("nodes").alias("nodes"))
    tops = tops.select("tree", F.col("block").alias("low"), (F.col("block") + 1).alias("high"), F.ceil(F.col("nodes") / width).alias("nodes"),
                       fold(F.col("first.digest"), F.col("first.steps")).alias("digest"))
    above = proofs(tops, -(-most // width)).select(
        F.col("tree").alias("_tree"), F.col("low").alias("_block"), (F.col("low") * width).alias("_low"), (F.col("high") * width).alias("_high"),
        F.col("proof").alias("_proof"), "root")
    contained = (F.col("_low") <= F.col("low")) & (F.col("high") <= F.col("_high"))
    return (inner.join(above, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_block")) & contained)
            .withColumn("proof", F.concat("steps", "_proof")).drop("steps", "block", "_tree", "_block", "_low", "_high", "_proof"))


PROOF_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def planted(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (with ``tree`` and ``digest``) with their ``proof`` and ``root``, numbered by ``order`` in each tree."""
    placed = assign_surrogate_keys(leaves, ["tree", *order, "digest"], "number")
    trees = cut(placed.groupBy("tree").agg(F.min("number").alias("_first"), F.count("*").alias("nodes")))
    low = F.col("number") - F.col("_first")
    numbered = placed.join(trees, "tree").withColumn("low", low).withColumn("high", low + 1).drop("number", "_first")
    return proofs(numbered, trees.agg(F.max("nodes")).first()[0] or 0).drop("low", "high", "nodes")


def manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Every leaf with its proof, the ``subroot`` of its group and the ``root`` of the table.

    ``leaves`` have a ``digest``.  They ascend by ``order`` in their group, nulls first, and by
    digest where that ties, so repeated rows stand side by side; groups ascend as bytes, null
    first.  A last node without a partner is hashed alone; a single leaf is its own root.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")))
    own = cut(planted(named, order).withColumnRenamed("root", "subroot"))
    groups = own.groupBy("tree").agg(F.min("subroot").alias("digest")).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    last = planted(groups, ["name"]).select(F.col("name").alias("tree"), F.col("proof").alias("_proof"), "root")
    return own.join(last, "tree").withColumn("proof", F.concat("proof", "_proof")).drop("tree", "_proof")


def document_leaf(**values: Column) -> Column:
    """The digest of a document's five columns, some of them with other ``values``."""
    return digest(*[field(values.get(c, F.col(c))) for c in ("doc_id", "source", "lang", "n_chars", "text")])


def verify(proved: DataFrame, found: str) -> DataFrame:
    """A manifest with the ``folded_root`` that the leaves in column ``found`` lead to.

    ``found`` holds the digests of the rows as they are now.  ``verified`` tells whether the
    root is still that of the manifest; it isn't for a row that was changed.
    """
    return proved.withColumn("folded_root", fold(F.col(found), F.col("proof"))).withColumn("verified", F.col("folded_root") == F.col("root"))


def siblings(proof: Column) -> Column:
    """All digests of a proof put together, level by level."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, one tree for each language."""
    leaves = table(spark, root, "documents").select("doc_id", "lang", document_leaf().alias("digest"))
    return manifest(leaves, "lang", ["doc_id"])
