"""Toxicity scores by weak supervision.

Many simple voters look at a text: each says whether one word or word beginning of a
lexicon, or one pattern, occurs.  The lexicon is drawn from the labelled documents, as
what is much more frequent in toxic ones.  A generative label model then estimates how
often each voter is right, and which voters repeat each other: every vote depends on the
hidden label and on one other vote, in the tree of the strongest correlations.  The given
labels are one more voter of known trust, not the truth.  A linear classifier learns from the posterior
labels and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.common import table
from oficina.llm.linear import Linear, calibrate, constant, fit_hinge, held_out, sample, score

#: Lengths of word beginnings; they stand for all inflections of a stem.
BEGINNINGS = (4, 5, 6)
#: Lexicon entries, at most, and least evidence (likelihood ratio) for one.
ENTRIES, EVIDENCE = 2000, 20.0
#: Lexicon entries that vote; the others only serve the classifier.
VOTERS = 96
#: Grams that a task counts before it hands them on.
COUNTED = 1_000_000
#: Share of given labels that is taken to be right.
TRUST = 0.98
COST = 1.0
THRESHOLD = 0.5
_WORD = re.compile(r"\w+")
PATTERNS = {
    "shouting": re.compile(r"\b[^\W\d_a-z]{4,}\W+[^\W\d_a-z]{4,}\b"),
    "marks": re.compile(r"[!?]{2,}"),
    "masked word": re.compile(r"\b\w+[*#$@%]{2,}\w*"),
    "address": re.compile(r"\byou(?:'re| are)? (?:an?|all|such)\b", re.IGNORECASE),
}


def grams(text: str) -> set[str]:
    """The words of a text and their beginnings, lower-cased."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:n] + "*" for n in BEGINNINGS for w in words if len(w) >= n}


def lexicon(texts: DataFrame) -> list[str]:
    """The grams most typical of ``label`` 1, strongest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                seen[label].update(grams(text or ""))
            if len(seen[0]) + len(seen[1]) > COUNTED:  # hand on what is counted, to bound memory
                yield from partial(seen)
        yield from partial(seen)

    def partial(seen: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for label, counts in enumerate(seen):
            yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(np.full(len(counts), label, np.int32)),
                                   pa.array(list(counts.values()), pa.int64())], names=["gram", "label", "n"])
            counts.clear()

    one, rows = (float(x or 0) for x in texts.agg(F.sum("label"), F.count("*")).first())
    if not 0 < one < rows:
        return []
    counted = texts.select("label", "text").mapInArrow(run, "gram string, label int, n long").groupBy("gram").agg(
        F.sum(F.col("label") * F.col("n")).cast("double").alias("a"), F.sum("n").cast("double").alias("n"))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    a, n = F.col("a"), F.col("n")
    ratio = 2 * (part(a, n * one / rows) + part(n - a, n * (rows - one) / rows)
                 + part(one - a, (rows - n) * one / rows) + part(rows - one - n + a, (rows - n) * (rows - one) / rows))
    best = (counted.where((a / one > 4 * (n - a) / (rows - one)) & (ratio > EVIDENCE))
            .orderBy(ratio.desc(), "gram").limit(ENTRIES))
    return [r["gram"] for r in best.select("gram").collect()]


def marks(text: str, entries: dict[str, int]) -> np.ndarray:
    """Numbers of the lexicon entries and, after them, the patterns that a text has."""
    found = {entries[g] for g in grams(text) if g in entries}
    found |= {len(entries) + k for k, p in enumerate(PATTERNS.values()) if p.search(text)}
    return np.array(sorted(found), dtype=np.int32)


def independent_voters(hits: np.ndarray, most: int) -> list[int]:
    """Columns in their order, without those that nearly always vote as an earlier one."""
    chosen: list[int] = []
    together = (wide := hits.astype(np.float32)).T @ wide
    for k in range(hits.shape[1]):
        both = together[k, chosen]
        either = together[chosen, chosen] + together[k, k] - both
        if len(chosen) < most and not (both > 0.9 * either).any():
            chosen.append(k)
    return chosen


def posterior(votes: np.ndarray, given: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The chance of the hidden label 1 for each row of 0/1 ``votes``.

    Expectation maximization, from the ``given`` labels, which keep their own weight.  ``parent`` is the maximum
    spanning tree of the votes' correlation given the label.
    """
    n, m = votes.shape
    own = np.where(given > 0, 1, -1) * np.log(TRUST / (1 - TRUST))
    v, p = votes.astype(np.float64), np.where(given > 0, TRUST, 1 - TRUST)
    parent = np.full(m, -1)
    strength = np.zeros((m, m))
    for weight in (p, 1 - p):
        mean = (weight @ v) / max(weight.sum(), 1e-9)
        spread = (v * weight[:, None]).T @ v / max(weight.sum(), 1e-9) - np.outer(mean, mean)
        strength += weight.mean() * np.abs(spread) / np.sqrt(np.outer(*(2 * [mean * (1 - mean) + 1e-6])))
    inside, best, link = np.zeros(m, dtype=bool), np.full(m, -1.0), np.full(m, -1)
    for _ in range(m):  # Prim's algorithm
        k = int(np.argmax(np.where(inside, -2.0, best)))
        inside[k], parent[k] = True, link[k]
        nearer = ~inside & (strength[k] > np.maximum(best, 0.05))
        best[nearer], link[nearer] = strength[k][nearer], k
    above = np.where(parent[None, :] >= 0, votes[:, parent], 0).astype(np.int64)
    for _ in range(rounds):
        logs = np.zeros((2, n))
        for y, weight in enumerate((1 - p, p)):
            for a in (0, 1):  # chance of a vote, given the label and the parent's vote
                rows = weight[:, None] * (above == a)
                chance = ((rows * v).sum(axis=0) + 0.1) / (rows.sum(axis=0) + 1.0)
                logs[y] += np.where(above == a, np.where(votes > 0, np.log(chance), np.log(1 - chance)), 0).sum(axis=1)
            logs[y] += np.log((weight.sum() + 1) / (n + 2))
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1] - own, -500, 500)))
        if np.abs(new - p).max() < 1e-4:
            return new
        p = new
    return p


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> tuple[Linear, dict[str, int]]:
    """The classifier and its lexicon, learned from a bounded sample of labelled documents."""
    known = sample(docs, labels, label)
    entries = {g: k for k, g in enumerate(lexicon(known))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [marks(x or "", entries) for x in batch["text"].to_pylist()]
            yield pa.record_batch([batch["label"], pa.array(found, pa.list_(pa.int32()))], names=["label", "marks"])

    rows = known.select("label", "text").mapInArrow(run, "label int, marks array<int>").toArrow()
    given = rows["label"].to_numpy() if len(rows) else np.zeros(0, dtype=int)
    if not entries:
        return constant(given.mean() if len(given) else 0.5, len(PATTERNS)), entries
    on = [x.values.to_numpy() for x in rows["marks"]]
    hits = np.zeros((len(on), len(entries) + len(PATTERNS)), dtype=np.int8)
    for k, x in enumerate(on):
        hits[k, x] = 1
    voters = independent_voters(hits[:, :len(entries)], VOTERS) + list(range(len(entries), hits.shape[1]))
    chance = posterior(hits[:, voters], given)
    learn = np.arange(len(on)) % 5 > 0
    model = fit_hinge([x for x, a in zip(on, learn) if a], np.where(chance > 0.5, 1, -1)[learn],
                      COST * np.abs(2 * chance - 1)[learn], np.ones(hits.shape[1]))
    return calibrate(model, [x for x, a in zip(on, learn) if not a], chance[~learn]), entries


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is toxic; null text counts as empty.

    Labels of held-out documents, null labels and other values than 0 and 1 are not used.
    Without labels every score is 0.5; if nothing tells the classes apart, their share.
    """
    model, entries = fit(docs, labels)
    return docs.withColumn("score", score(docs.sparkSession, model, lambda text: marks(text.decode("utf-8", "replace"), entries)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the table of labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return scored(docs, table(spark, root, "labels")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
