"""Remove passages that already stand earlier in the corpus.

Two equal windows of 20 words may start anywhere in their documents, yet
hashing each position of the corpus isn't needed.  A difference cover of a
period holds, for any distance between two positions, a pair of offsets that
lie so far apart.  Shorter windows are hashed only at those offsets of each
period; two equal passages always share one of them at the same place
inside.  Only around hashes that occur twice are the full windows compared.

Each task first merges what it has: of equal windows of one task only the
earliest is sent on, so the traffic of a passage that a third of all
documents share follows the number of tasks, not of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.batches import as_batch, pieces, whole_runs
from wordloom.llm.hashing import mixed, window_hashes, word_hashes, word_places
from wordloom.session import ship_package

#: Words of a passage that count as a repeat.
WINDOW = 20

#: Any distance modulo PERIOD is the difference of two members of COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)

#: The longest anchor that a full window holds at each of PERIOD successive offsets.
ANCHOR = WINDOW - PERIOD + 1

#: Rows without a doc_id are named by their text, from here downwards, until the result is put together.
LAST_ID = 2**63 - 1

# Rows of anchors and windows go through a shuffle by the million.  Its compression finds repeats of bytes, so what differs
# from row to row is packed side by side around the hash: numbers with the low byte last before it, doc_id after it.
# An anchor's key has 48 bits of its hash, which only chooses where windows are compared, below the row's version: so the version
# stands next to doc_id, and both are found as one repeat.
ANCHOR_PLACE = np.dtype([("known", "u1"), ("_", "V3"), ("at", ">i4")])
ANCHOR_ROWS = "place bigint, key bigint, doc_id bigint"
WINDOW_RUN = np.dtype([("n", "<i4"), ("lost", "u1"), ("_", "u1"), ("version", "<i2")])
WINDOW_PLACE = np.dtype([("start", ">i4"), ("two", "<u4")])
WINDOW_ROWS = "run bigint, place bigint, one bigint, doc_id bigint"
ANCHOR_HASH = "shiftleft(key, 16)"


def named_texts(docs: DataFrame) -> DataFrame:
    """Rows of doc_id, version, text and given_id; ``version`` tells texts with the same doc_id apart.

    The two name a row in everything that is shuffled about its words.  Ids
    that are near each other compress there, unlike hashes of whole rows.
    Texts without an id get one of the last 2^48 ids, so that their names
    have 63 bits of a hash.
    """
    hashed = F.xxhash64("text")
    name = F.coalesce("doc_id", F.lit(LAST_ID) - F.shiftrightunsigned(hashed, 16))
    version = hashed.bitwiseAND(F.lit(0x7FFF)).cast("smallint")
    return docs.select(name.alias("doc_id"), version.alias("version"), "text", F.col("doc_id").alias("given_id"))


def anchor_rows(key: np.ndarray, at: np.ndarray, known: np.ndarray, doc_id: np.ndarray, version: np.ndarray) -> pa.RecordBatch:
    """A row for each anchor: its hash, where it stands, and whether it is known to occur twice."""
    return as_batch(place=packed(ANCHOR_PLACE, len(at), at=at, known=known), key=versioned(key, version), doc_id=doc_id)


def versioned(key: np.ndarray, version: np.ndarray) -> np.ndarray:
    """The high 48 bits of ``key`` below ``version``."""
    return (key >> np.uint64(16) | version.astype(np.uint64) << np.uint64(48)).view(np.int64)


class Words:
    """The words of a piece of rows: hashes, the row of each word and its number there."""

    def __init__(self, piece: pa.RecordBatch):
        texts = [x.as_buffer() if x.is_valid else b"" for x in piece.column("text").cast("binary")]
        text = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        starts, ends = word_places(text)
        self.hashes = word_hashes(text, starts, ends)
        upto = np.searchsorted(starts, begins)
        self.first, self.count = upto[:-1], np.diff(upto)
        self.row = np.repeat(np.arange(len(texts)), self.count)
        self.number = np.arange(len(starts)) - self.first[self.row]
        self.left = self.count[self.row] - self.number


def packed(kind: np.dtype, length: int, **fields: np.ndarray) -> np.ndarray:
    """``fields`` as one 64-bit number a row, laid out as ``kind``."""
    out = np.zeros(length, kind)
    for name, values in fields.items():
        out[name] = values
    return out.view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each anchor: its hash, where it stands, and whether the piece has it twice.

    Of those that it has twice the first one keeps its hash as key, to meet
    equal anchors of other pieces; the rest are dealt out anywhere.
    """
    for piece in pieces(batches):
        words = Words(piece)
        at = np.flatnonzero(np.isin(words.number % PERIOD, COVER) & (words.left >= ANCHOR) & (words.count[words.row] >= WINDOW))
        if not len(at):
            continue
        key = window_hashes(words.hashes, at, ANCHOR)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        again = np.append(False, ordered[1:] == ordered[:-1])
        twice = again | np.append(again[1:], False)
        known, later = np.empty(len(at), bool), np.empty(len(at), bool)
        known[order], later[order] = twice, again
        doc_id, version = row_names(piece, words.row[at])
        key = np.where(later, mixed(key ^ doc_id.view(np.uint64) + at.astype(np.uint64)), key)
        yield anchor_rows(key, words.number[at], known, doc_id, version)


def repeated_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of anchors that occur at least twice, from rows sorted by ANCHOR_HASH."""
    hashed = (b.append_column("hash", pa.array(b.column("key").to_numpy() << 16)) for b in batches)
    for rows in whole_runs(hashed, "hash"):
        same = rows["hash"][1:] == rows["hash"][:-1]
        place = rows["place"].view(ANCHOR_PLACE)
        found = (place["known"] > 0) | np.append(False, same) | np.append(same, False)
        version = (rows["key"][found] >> 48).astype(np.int16)
        yield as_batch(doc_id=rows["doc_id"][found], version=version, at=place["at"][found].astype(np.int32))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full windows around repeated anchors.

    Of equal ones in a piece the earliest is sent on under its hashes; the
    others have lost already and are given as runs of ``n`` successive starts.
    """
    for piece in pieces(batches):
        words = Words(piece)
        anchors = piece.column("anchors")
        per_row = np.diff(anchors.offsets.to_numpy())
        # flatten() leaves out what a slice of the batch doesn't show.
        at = anchors.flatten().to_numpy() + np.repeat(words.first, per_row)
        # Another text of the same name may be longer; its places do no harm here, as whole windows are compared.
        at = at[at < len(words.hashes)]
        near = np.zeros(len(words.hashes) + 1, np.int32)
        first = words.first[words.row[at]]
        np.add.at(near, np.maximum(at - (WINDOW - ANCHOR), first), 1)
        np.add.at(near, at + 1, -1)
        start = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (words.left >= WINDOW))
        if not len(start):
            continue
        # 96 bits, as many as 10^14 windows need to have none in common by chance.
        one, two = (window_hashes(words.hashes, start, WINDOW, which) for which in (0, 1))
        two >>= np.uint64(32)
        row, number = words.row[start], words.number[start]
        doc_id, version = row_names(piece, row)
        order = np.lexsort((number, doc_id, two, one))
        lost = np.empty(len(start), bool)
        lost[order] = _later(*(x[order] for x in (one, two, doc_id, number)))
        sent = ~lost
        yield _window_rows(one[sent], two[sent], doc_id[sent], version[sent], number[sent], np.ones(sent.sum()), False)
        gone = start[lost]
        if len(gone):
            begin = np.flatnonzero(np.append(True, (np.diff(gone) != 1) | (np.diff(words.row[gone]) != 0)))
            n, row, number = np.diff(np.append(begin, len(gone))), words.row[gone[begin]], words.number[gone[begin]]
            spread = mixed(gone[begin].astype(np.uint64))
            yield _window_rows(spread, 0, *row_names(piece, row), number, n, True)


def row_names(piece: pa.RecordBatch, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What names each of ``rows``: its doc_id and version."""
    return piece.column("doc_id").to_numpy()[rows], piece.column("version").to_numpy()[rows]


def _window_rows(one, two, doc_id, version, start, n, lost: bool) -> pa.RecordBatch:
    return as_batch(
        run=packed(WINDOW_RUN, len(n), n=n, lost=lost, version=version), place=packed(WINDOW_PLACE, len(n), start=start, two=two),
        one=one.view(np.int64), doc_id=doc_id,
    )


def _later(one: np.ndarray, two: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which sorted windows have an equal one in an earlier place; the earliest place itself may be listed twice."""
    new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))
    first = np.maximum.accumulate(np.where(new, np.arange(len(one)), 0))
    return (doc_id != doc_id[first]) | (start != start[first])


def _losers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of window starts that have an equal window earlier, from rows sorted by hash."""
    for rows in whole_runs(batches, "one"):
        run, place = rows["run"].view(WINDOW_RUN), rows["place"].view(WINDOW_PLACE)
        out, start = run["lost"] > 0, place["start"].astype(np.int32)
        playing = np.flatnonzero(~out)
        if len(playing):
            columns = [x[playing] for x in (rows["one"], place["two"], rows["doc_id"], start)]
            order = np.lexsort(columns[::-1])
            out[playing[order]] = _later(*(x[order] for x in columns))
        yield as_batch(
            doc_id=rows["doc_id"][out], version=run["version"][out].astype(np.int16), start=start[out], n=run["n"][out].astype(np.int32)
        )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its words counted and the words of lost windows taken out."""
    for piece in pieces(batches):
        n_words, n_removed, kept = [], [], []
        for text, runs in zip(piece.column("text").cast("binary").to_pylist(), piece.column("runs").to_pylist()):
            words = (text or b"").split()
            cover = np.zeros(len(words) + 1, np.int64)
            for run in runs or ():
                cover[run["start"]] += 1
                cover[min(len(words), run["start"] + run["n"] - 1 + WINDOW)] -= 1
            stays = np.cumsum(cover[:-1]) == 0
            n_words.append(len(words))
            n_removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(words if stays.all() else [w for w, k in zip(words, stays.tolist()) if k]))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast("string")],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, kept_text.

    A word goes if a window of WINDOW words that covers it also starts in a
    document with a smaller doc_id, or earlier in the same document.  Windows
    are judged on the texts as given.  ``kept_text`` has the other words,
    joined by single spaces.  A null text has no words.  Texts with a null
    doc_id come after all others, each as a document of its own.  Rows with
    the same doc_id are the same document: a row that is repeated as a whole
    isn't a repeat of itself, and both stay.  Only doc_id and text are read.
    """
    ship_package(docs.sparkSession)
    texts = named_texts(docs)
    anchors = texts.mapInArrow(_anchors, ANCHOR_ROWS)
    hits = (
        anchors.repartition(F.expr(ANCHOR_HASH)).sortWithinPartitions(F.expr(ANCHOR_HASH))
        .mapInArrow(repeated_places, "doc_id bigint, version smallint, at int")
        .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("anchors"))
    )
    windows = texts.join(hits, ["doc_id", "version"]).mapInArrow(_windows, WINDOW_ROWS)
    runs = (
        windows.repartition("one").sortWithinPartitions("one")
        .mapInArrow(_losers, "doc_id bigint, version smallint, start int, n int")
        .groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    )
    return texts.join(runs, ["doc_id", "version"], "left").select(F.col("given_id").alias("doc_id"), "text", "runs").mapInArrow(
        _without, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )
