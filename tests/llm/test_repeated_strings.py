"""Fragments with the same anchor are compared once, as their parts can differ from one time to the next."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from wordloom.llm import repeats, suffixes


def test_fragments_are_compared_once(spark, scratch, monkeypatch):
    compare = suffixes._compared

    def once(batches):
        held = list(batches)
        for batch in held[:1]:
            open(f"{scratch}/{batch.column('key')[0]}", "x").close()  # fails if it is there
        yield from compare(iter(held))

    monkeypatch.setattr(suffixes, "_compared", once)
    text = " ".join(f"word{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text), (2, "more " + text)], "doc_id long, text string")
    kept = {r.doc_id: r.n_removed for r in suffixes.remove_repeated_strings(docs).collect()}
    assert kept == {1: 0, 2: len(text)}


def test_texts_without_ids_keep_what_is_not_repeated(spark):
    """Made-up texts without ids: each passage of 25 words stands in two of them, and only one of the two loses it."""
    draw = random.Random(11)
    words = lambda n: " ".join(f"{draw.getrandbits(40):x}" for _ in range(n))
    texts = []
    for _ in range(1000):
        passage = words(25)
        texts += [f"{words(5)} {passage} {words(5)}", f"{words(3)} {passage} {words(4)}", words(30), words(30)]
    docs = spark.createDataFrame([(None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, version long").repartition(7)
    lost = [r.n_removed for r in repeats.remove_repeats(docs).collect()]
    assert sorted(lost) == [0] * 3000 + [25] * 1000
    for r in suffixes.remove_repeated_strings(docs).collect():
        assert r.doc_id is None and (r.n_removed == 0 or r.n_spans == 1)
        lost.append(r.n_removed)
    assert sum(n > 0 for n in lost[4000:]) == 1000


def near_copies() -> list[str]:
    """Made-up texts: copies of three long ones, each with a few letters changed."""
    draw = random.Random(5)
    texts = []
    for _ in range(3):
        base = "".join(draw.choice("abcdefgh ") for _ in range(6000))
        for _ in range(4):
            at = sorted(draw.sample(range(len(base)), 5))
            texts.append("".join(base[a:b] + "X" for a, b in zip([0, *at], [*at, len(base)])))
    draw.shuffle(texts)
    return texts


def test_near_copies_lose_what_an_earlier_one_has(spark):
    texts, seen, want = near_copies(), set(), {}
    for i, text in enumerate(texts):
        strings = [text[a : a + suffixes.LENGTH] for a in range(len(text) - suffixes.LENGTH + 1)]
        lost = {b for a, s in enumerate(strings) if s in seen for b in range(a, a + suffixes.LENGTH)}
        seen.update(strings)
        want[i] = "".join(c for b, c in enumerate(text) if b not in lost)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert {r.doc_id: r.kept.decode() for r in suffixes.remove_repeated_strings(docs).collect()} == want


def test_long_repeats_are_not_sent_in_fragments():
    texts = near_copies()
    columns = {"doc_id": pa.array(range(len(texts))), "version": pa.array([0] * len(texts), pa.int16()), "text": pa.array(texts)}
    piece = pa.RecordBatch.from_pydict(columns)
    lost = [r for batch in suffixes._runs(iter([piece])) for r in batch.to_pylist() if r["one"] is None]
    gone = [[{"start": r["start"], "n": r["n"]} for r in lost if r["doc_id"] == i] for i in range(len(texts))]
    kind = pa.list_(pa.struct({"start": pa.int32(), "n": pa.int32()}))
    left = suffixes._left_over(pa.RecordBatch.from_pydict(columns | {"gone": pa.array(gone, kind)}))
    assert len(left.start) < 0.7 * len(suffixes.Fragments(piece).start)


def test_texts_travel_compressed():
    texts = [*near_copies(), None, "", "é" * 3_000_000]
    columns = {"doc_id": pa.array(range(len(texts))), "version": pa.array([0] * len(texts), pa.int16()), "text": pa.array(texts)}
    closed = list(suffixes._closed(iter([pa.RecordBatch.from_pydict(columns)])))
    size = lambda batches: sum(len(t) for b in batches for t in b.column("text").cast("binary").to_pylist())
    opened = list(suffixes._opened(iter(closed)))
    assert [t.decode() for b in opened for t in b.column("text").to_pylist()] == [t or "" for t in texts]
    assert size(closed) < 0.6 * size(opened)


def test_fragments_do_not_end_with_a_block(monkeypatch):
    texts = near_copies()
    piece = pa.RecordBatch.from_pydict({"text": pa.array(texts)})
    whole = suffixes.Fragments(piece)
    monkeypatch.setattr(suffixes, "BLOCK", 1000)
    cut = suffixes.Fragments(piece)
    assert whole.n.sum() == sum(len(t) - suffixes.LENGTH + 1 for t in texts)
    for name in ("start", "n", "row", "anchor", "key"):
        assert (getattr(whole, name) == getattr(cut, name)).all()


def test_a_large_group_is_compared_in_little_memory(monkeypatch):
    """Made-up fragments of one anchor, all different, in more rows than are sorted together."""
    monkeypatch.setattr(suffixes, "MOST_ROWS", 20_000)
    n, draw = 30_000, np.random.default_rng(3)
    text = draw.integers(97, 123, (n, suffixes.COLUMNS), np.uint8)
    before = suffixes.PLACES - 1
    place = repeats.packed(suffixes.FRAGMENT_PLACE, n, start=np.zeros(n), n=np.full(n, suffixes.PLACES), before=np.full(n, before))
    key = repeats.versioned(np.full(n, 5 << 20, np.uint64), np.zeros(n, np.int16))
    rows = pa.RecordBatch.from_pydict({"place": place, "key": key, "doc_id": np.arange(n), "body": [t.tobytes() for t in text]})
    tracemalloc.start()
    try:
        strings = sum(batch.num_rows for batch in suffixes._compared(rows.slice(at, 10_000) for at in range(0, n, 10_000)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert strings == n * suffixes.PLACES
    assert peak < 100 << 20
