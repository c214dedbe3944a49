"""Quality classifier: naive Bayes support vectors over n-gram indicators.

An indicator says that an n-gram occurs in the text: single words, and runs of one to
three word shapes, where a shape keeps case, digits and signs but not the letters, and a
word that repeats the one before is a shape of its own.  Indicators are scaled by the log
of their frequency ratio between the classes; dual coordinate descent fits a linear
hinge-loss model on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.common import table
from oficina.llm.linear import Linear, calibrate, constant, fit_hinge, held_out, sample, score

#: Hash cells of the indicators.
CELLS = 1 << 18
#: Documents with a lower chance of good quality are rejected.
THRESHOLD = 0.3
COST = 0.1
_SHAPES = bytes(97 if 97 <= b < 123 or b > 127 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else b for b in range(256))


def indicators(text: bytes) -> np.ndarray:
    """The hash cells of the n-grams in a text, each once."""
    words = text.split()
    shapes = text.translate(_SHAPES)
    for run in (b"aa", b"AA", b"00"):
        while run in shapes:
            shapes = shapes.replace(run, run[:1])
    shape = [b"=" if a == b else s for s, a, b in zip(shapes.split(), words, [b"", *words])]
    grams = {*words, *((s,) for s in shape), *zip(shape, shape[1:]), *zip(shape, shape[1:], shape[2:])}
    cells = {crc32(x if isinstance(x, bytes) else b"\0".join((b"", *x))) % CELLS for x in grams}
    return np.fromiter(cells, np.int32, len(cells))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Linear:
    """Learn from a bounded sample of labelled documents, a fifth of it to calibrate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["label"], pa.array([indicators(x or b"") for x in batch["text"].to_pylist()],
                                                            pa.list_(pa.int32()))], names=["label", "cells"])

    known = sample(docs, labels, label).withColumn("text", F.col("text").cast("binary"))
    rows = known.select("label", "text").mapInArrow(run, "label int, cells array<int>").toArrow()
    if len(set(rows["label"].to_pylist())) < 2:
        return constant(rows["label"][0].as_py() if len(rows) else 0.5, CELLS)
    cells = [x.values.to_numpy() for x in rows["cells"]]
    return fit_rows(cells, rows["label"].to_numpy())


def fit_rows(cells: list[np.ndarray], label: np.ndarray) -> Linear:
    learn = np.arange(len(cells)) % 5 > 0
    counts = np.ones((2, CELLS))
    for x, one in zip(cells, label):
        counts[int(one), x] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    model = fit_hinge([x for x, a in zip(cells, learn) if a], np.where(label > 0, 1, -1)[learn],
                      np.full(learn.sum(), COST), ratio)
    return calibrate(model, [x for x, a in zip(cells, learn) if not a], label[~learn])


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the chance of good quality; null text counts as empty.

    Labels of held-out documents, null labels and other values than 0 and 1 are not used.
    Without labels every score is 0.5; with labels of one class only, near that class.
    """
    return docs.withColumn("score", score(docs.sparkSession, fit(docs, labels), indicators))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose chance of good quality reaches ``threshold``."""
    return docs.where(score(docs.sparkSession, fit(docs, labels), indicators) >= threshold)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the table of labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return scored(docs, table(spark, root, "labels")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
