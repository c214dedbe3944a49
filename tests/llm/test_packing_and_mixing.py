"""Packing against the tokenizers library and a lower bound, mixing against its targets."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from oficina.llm import mixing, packing

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_file = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR has no vocabulary")
DOCS = "doc_id long, text string, source string, length string, shard int"


@needs_file
def test_ids_equal_the_tokenizers_library():
    model = Tokenizer.from_file(FILE)
    for text in ("", "Hello  world's\n\n end ", "ÄÖ é x 12³ \U0001F600", "a <|endoftext|> b", "x" * 5000, "\t \r\n " * 40,
                 "a <|endoftext|>" + " " * 1_000_000 + "b", "\n" * 1_000_000):
        assert packing.tokenize(text, FILE).tolist() == [*model.encode(text, add_special_tokens=False).ids, 0]


@needs_file
def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choice(["of", "tiger", "7", "Haus", "."]) for _ in range(rng.choice([3, 40, 400, 5000]))) for _ in range(150)]
    texts += [None, "", *["same text here"] * 300]
    rows = [(k if k != 77 else None, t, "s", "x", 1) for k, t in enumerate(texts)]
    rows += rows[:2]
    found = packing.pack(spark.createDataFrame(rows, DOCS), FILE, capacity=512).collect()
    sequences, tokens = defaultdict(list), 0
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    by_doc = defaultdict(list)
    for r in found:
        if r["doc_id"] is not None and r["doc_id"] > 1:
            by_doc[r["doc_id"]].append(r)
    for k, own in by_doc.items():
        ids, at = packing.tokenize(texts[k], FILE), 0
        for n, r in enumerate(sorted(own, key=lambda r: r["piece"])):
            part = ids[at:at + r["length"]]
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(part.tobytes()))
            assert n == 0 or r["length"] == 512
            at += len(part)
        assert at == len(ids)
    tokens = sum(r["length"] for r in found)
    assert len(by_doc) == len(texts) - 3 and len(sequences) <= 1.01 * tokens / 512 + 1
    assert packing.pack(spark.createDataFrame([], DOCS), FILE).count() == 0


def test_plan_places_every_piece_once():
    rng = random.Random(1)
    for _ in range(200):
        counts = {n: rng.randint(1, 30) for n in rng.sample(range(1, 101), rng.randint(1, 60))}
        rows, used = sorted(packing.plan(counts, 100)), defaultdict(list)
        for k, (length, index, sequence, offset) in enumerate(rows):
            end = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else counts[length]
            for n in range(end - index):
                used[sequence + n].append((offset, length))
        assert sum(len(x) for x in used.values()) == sum(counts.values())
        for places in used.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 100
            assert sum(3 * length > 100 for _, length in places) <= 2


def test_targets():
    assert mixing.targets({"a": 100, "b": 100, None: 0}) == {"a": 200 * 5 / 7, "b": 200 * 2 / 7, None: 0.0}
    got = mixing.targets({"a": 10, "b": 100, "c": 1000})
    assert got["a"] == 30 and got["b"] == 300 and got["c"] == 780


def test_mix(spark):
    rng = random.Random(2)
    sizes = {"a": 40, "b": 300, "c": 300, None: 100, "ä": 60}
    rows = [(None if rng.random() < 0.01 else len(s or "") * 100_000 + k, "w " * rng.randint(0, 60), s, "x", 1)
            for s, n in sizes.items() for k in range(n)]
    rows += [(1, None, "a", "x", 1), (2, "", "b", "x", 1), (3, "w " * 4000, "c", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    report = mixing.report(docs).collect()
    assert len(report) == len(rows) and sorted(map(str, report)) == sorted(map(str, mixing.report(docs).collect()))
    for source in sizes:
        own = [r for r in report if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.01 * own[0]["target"] + 5
        assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in own)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r["taken"] for r in report)
    assert mixing.report(docs.limit(0)).count() == mixing.mix(docs.limit(0)).count() == 0


def test_shards_share_out_all_draws():
    counts = np.array([1000, 0, 37, 512])
    parts = [mixing.shard_draws(k, 13, counts) for k in range(13)]
    assert (parts[0][0] == 0).all() and (parts[-1][1] == counts).all()
    assert all((a[1] == b[0]).all() for a, b in zip(parts, parts[1:]))
    assert max(e.sum() - s.sum() for s, e in parts) - min(e.sum() - s.sum() for s, e in parts) <= 4
