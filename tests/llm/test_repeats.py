"""Removal of repeated strings against a table of all strings; texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from wageline.llm import repeats

W = repeats.WINDOW


def by_table(texts):
    """(n_removed, n_spans, kept) of each text, by counting every string of W bytes."""
    data = [(t or "").encode() for t in texts]
    count = Counter(hashlib.md5(t[i:i + W]).digest() for t in data for i in range(len(t) - W + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - W + 1):
            if count[hashlib.md5(t[i:i + W]).digest()] > 1:
                gone[i:i + W] = b"\1" * W
        out.append((sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up_texts():
    rnd = random.Random(4)
    prose = lambda n: " ".join(rnd.choice(["river", "ö", "stone", "a", "lamp", "\0", "under", "of"]) + str(rnd.randrange(900)) for _ in range(n))
    shared, long = prose(90), prose(900)
    texts = [prose(rnd.randrange(300)) for _ in range(40)]
    texts += [prose(rnd.randrange(60)) + shared + prose(rnd.randrange(60)) for _ in range(30)]
    texts += [long, long[:3000] + "x" + long[3001:], long[900:], long, "a" * 2000, "a" * W, "a" * (W - 1), "ab" * 700, "b" * W]
    texts += [shared[:W], shared[:W - 1], None, "", "é" * 300, prose(50) + shared + prose(9) + shared, prose(700), None]
    return texts


@pytest.mark.parametrize("array_pieces", [1000, 3])
def test_removed_bytes_are_those_of_a_table_of_all_strings(spark, monkeypatch, array_pieces):
    monkeypatch.setattr(repeats, "ARRAY_PIECES", array_pieces)
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 20_000)
    texts = made_up_texts()
    frame = spark.createDataFrame([(n, t, 1, "x") for n, t in enumerate(texts)], "doc_id long, text string, copies int, digest string")
    rows = {r.text: r for r in repeats.without_repeats(frame).collect()}
    for text, (removed, spans, kept) in zip(texts, by_table(texts)):
        data = (text or "").encode()
        row = rows[hashlib.sha256(data).digest()[:16]]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), removed, spans)
        assert row.kept == (None if removed in (0, len(data)) else kept)
    assert repeats.without_repeats(frame.limit(0)).count() == 0


def test_query_digests(spark, tmp_path):
    texts = made_up_texts()[40:]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in repeats.repeats_query(spark, str(tmp_path)).collect()}
    assert found == {n: (len((t or "").encode()), removed, spans, hashlib.sha256(kept).hexdigest())
                     for n, (t, (removed, spans, kept)) in enumerate(zip(texts, by_table(texts)))}


def test_suffixes_are_sorted():
    rnd = random.Random(2)
    for letters in (b"ab", b"\0a\xff", bytes(range(256))):
        for n in (1, 2, 50, 3000):
            text = bytes(rnd.choice(letters) for _ in range(n)) + b"aaaa" * rnd.randrange(9)
            assert repeats.suffix_array(text, len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_long_texts_are_cut_in_steps(monkeypatch):
    monkeypatch.setattr(repeats, "STEP", 1000)
    text = np.random.default_rng(1).integers(0, 9, 7000, dtype=np.uint8).tobytes()
    starts = [at + i for _, _, at, n, _ in repeats.pieces_of(text) for i in range(n)]
    assert starts == list(range(len(text) - W + 1))
