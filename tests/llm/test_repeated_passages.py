"""Removal of repeated passages against a dictionary of all strings."""

import hashlib
import random

import pytest

from consultlake.llm import repeated_passages
from consultlake.llm.repeated_passages import remove_repeats


def expected(rows, size):
    """(n_bytes, n_removed, n_spans, digest) per row, rows with smaller ids first."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if data[i:i + size] in seen:
                gone[i:i + size] = b"\1" * size
            seen.add(data[i:i + size])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, size, **options):
    frame = spark.createDataFrame([(i, t, b"") for i, t in rows], "doc_id long, text string, row binary")
    return sorted((tuple(r) for r in remove_repeats(frame, size, **options).collect()), key=str)


def made_up_texts(rng):
    words = ["".join(rng.choices("abcdéfgh", k=rng.randint(2, 7))) for _ in range(500)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    common, passage = line(12), line(60)
    texts = [None, "", "short", "=" * 3000, "ab" * 900 + "=" * 500, line(5) + "\n" + (common + "\n") * 9, line(300)]
    for i in range(60):
        own = line(40).split()
        texts.append(" ".join(own[:20] + [common if i % 2 else passage[i:]] + own[20:]))
        own[rng.randrange(40)] = "changed"
        texts.append(" ".join(own))
    return texts + texts[6:9] * 2


@pytest.mark.parametrize("size, piece, batch", [(100, 1 << 20, 10_000), (40, 512, 7)])
def test_repeats_match_brute_force(spark, monkeypatch, size, piece, batch):
    # Small pieces and shares put borders everywhere.
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    texts = made_up_texts(random.Random(size))
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    try:
        assert found(spark, rows, size) == expected(rows, size)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeated_rows_and_null_ids(spark):
    text = "".join(f"{i} " for i in range(90))
    rows = [(3, text), (3, text), (None, "x" + text), (None, None), (1, text[50:])]
    assert found(spark, rows, 100) == expected(rows, 100)
    kept = remove_repeats(spark.createDataFrame(rows[:1] + rows[4:], "doc_id long, text string"), with_text=True).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in kept} == {1: text[50:], 3: text[:50]}


def test_no_documents(spark):
    assert found(spark, [], 100) == []
