"""Chunked byte-level BPE against the tiktoken library, and its round trip."""

import os
import random

import pytest

from oficina.llm import byte_pairs

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR has no vocabulary")
ROWS = "doc_id long, text string, ids string, row long, chunk int"
PARTS = ["the", " house", "'ll", "'", "''", "'s", "x", "LL", " ", "  ", "\n", "\n\n", "\t ", "7", " 12", "³", "é", "é", " Straße",
         "!", " ...", "　", "\U0001F600", "日本語", "\x00", "a" * 40, " " * 45, "'" * 35, "9" * 33]


def made_up(rng, n):
    return "".join(rng.choice(PARTS) for _ in range(n))


@pytest.mark.parametrize("size,overlap", [(24, 12), (64, 8), (32_768, 256)])
def test_ids_equal_tiktoken_and_decode_to_the_text(spark, size, overlap):
    rng = random.Random(size)
    texts = [made_up(rng, rng.choice([1, 5, 40, 300])) for _ in range(150)]
    texts += [None, "", " ", "\n" * 500, " " * 999 + "x", "a" * 700, "'" * 100 + "s", "a<|endoftext|>b", texts[0], texts[149]]
    rows = [(k if k != 7 else None, x, "x", 1, 1) for k, x in enumerate(texts)]
    rows += [rows[3], rows[3]]
    found = byte_pairs.encode(spark.createDataFrame(rows, ROWS), FILE, size, overlap)
    found = found.select("doc_id", "ids", byte_pairs.decoded(found["ids"], FILE)).collect()
    plain = byte_pairs.vocabulary(FILE).encoding
    want = [(r[0], plain.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, ((a, b, bytes(c)) for a, b, c in found)), key=key) == sorted(want, key=key)


def test_long_texts_are_cut_where_neighbours_agree(spark):
    text = "It's a house. " * 500 + " " * 3000 + "word " * 100
    cut = byte_pairs.pieces(spark.createDataFrame([(1, text, "x", 1, 1)], ROWS), 1000, 50).orderBy("piece").collect()
    assert "".join(r["text"] for r in cut) == text
    assert len(cut) == 8 and max(len(r["text"]) for r in cut) > 3000  # the long run of spaces is not cut


def test_very_long_runs():
    own = byte_pairs.vocabulary(FILE)
    for text in (" " * 1_500_000 + "x", "ab" * 400_000):
        assert own.decode(own.encode(text)) == text.encode()


def test_empty_table(spark):
    assert byte_pairs.encode(spark.createDataFrame([], ROWS), FILE).count() == 0
