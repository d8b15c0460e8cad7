"""Remove strings of 50 bytes that an earlier document has too, by sorting suffixes column by column.

A suffix array of the whole corpus would tell which strings repeat, but no
task can hold it.  So the corpus is cut first.  Each string of 50 bytes is
named after the least hashed 16-byte string inside it, its anchor: equal
strings have equal anchors at the same place.  Successive strings with the
same anchor form a fragment of up to 84 bytes, and the fragments of one
anchor meet in one task, lined up at the anchor.

Most repeats are long, such as pages that differ in a few lines.  So runs of
fragments, which end where the text itself says so, are first compared as a
whole, by hash.  All strings of a run that a smaller document has too are
lost; only the other fragments go on.

There the collection's suffixes are sorted from the last column to the
first.  Each round adds one symbol of every fragment: the symbols, read in
the order so far, are the next column of the Burrows-Wheeler transform; a
stable sort by them gives the new order, and the lengths of the prefixes
that neighbours share follow from the ones before.  Neighbours that share 50
bytes have the same string.  The rounds read and write arrays of bounded
size in memory; what is too large for that is sorted and spilled by Spark's
shuffle in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.batches import PIECE_BYTES, pieces, whole_runs
from wordloom.llm.hashing import BASES, BYTE_VALUES, mixed, span_hashes, window_hashes
from wordloom.llm.repeats import ANCHOR_HASH, ANCHOR_ROWS, anchor_rows, named_texts, packed, repeated_places, row_names, versioned
from wordloom.session import ship_package

#: Bytes of a string that counts as a repeat.
LENGTH = 50
ANCHOR = 16

#: Places at which an anchor may stand in a string.
PLACES = LENGTH - ANCHOR + 1

#: Columns of lined-up fragments; the anchor starts in column PLACES - 1.
COLUMNS = PLACES - 1 + LENGTH

#: Text looked at at a time, so that its hashes fit in a core's cache; positions in it fit in PLACE_BITS.
BLOCK, PLACE_BITS = 1 << 15, 16

#: One fragment in so many ends a run that is compared as a whole.
RUN = 16

#: Fragments of one anchor that are sorted together.  Of more, parts are sorted, and what is left of each part is compared by hash.
MOST_ROWS = 200_000

#: Fragments that are lined up, or whose strings are hashed, at a time: both take many times their memory.
SOME_ROWS = 4096

#: Where a fragment stands, as one number: a shuffle of millions of rows is much smaller with few columns.
FRAGMENT_PLACE = np.dtype([("_", "V2"), ("start", ">i4"), ("n", "u1"), ("before", "u1")])


def _closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with each text compressed, for the shuffle, and its ``size``."""
    for piece in pieces(batches):
        texts = [x.as_buffer() if x.is_valid else b"" for x in piece.column("text").cast("binary")]
        closed = pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())
        piece = piece.set_column(piece.schema.get_field_index("text"), "text", closed)
        yield piece.append_column("size", pa.array([len(t) for t in texts], pa.int32()))


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that ``_closed`` gave with their texts as bytes, at most PIECE_BYTES of them at a time, or a single row."""
    for batch in batches:
        sizes = batch.column("size").to_pylist()
        begin = held = 0
        for end, size in enumerate([*sizes, PIECE_BYTES + 1]):
            if end > begin and held + size > PIECE_BYTES:
                piece = batch.slice(begin, end - begin)
                texts = [pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) for t, n in zip(piece.column("text"), sizes[begin:end])]
                yield piece.set_column(piece.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))
                begin, held = end, 0
            held += size


class Fragments:
    """The fragments of a piece of rows: first string, number of strings, anchor and its hash."""

    def __init__(self, piece: pa.RecordBatch):
        texts = [x.as_buffer() if x.is_valid else b"" for x in piece.column("text").cast("binary")]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.begins = np.cumsum([0, *map(len, texts)])
        strings = max(0, len(self.text) - LENGTH + 1)
        found = [self._block(at) for at in range(0, strings, BLOCK)]
        start, anchor, key = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else [()] * 3))
        # Fragments end with their text, not with a block.
        new = np.append(True, np.diff(anchor) != 0)[: len(start)]
        start, anchor, key = start[new], anchor[new], key[new]
        cuts = np.sort(np.append(start, self.begins[:-1][self.begins[:-1] < strings]), kind="stable")
        of = np.searchsorted(start, cuts, "right") - 1
        row = np.searchsorted(self.begins, cuts, "right") - 1
        n = np.minimum(np.append(cuts[1:], strings)[: len(cuts)], self.begins[row + 1] - LENGTH + 1) - cuts
        some = n > 0
        self.start, self.n, self.row, self.anchor, self.key = cuts[some], n[some], row[some], anchor[of[some]], key[of[some]]

    def _block(self, at: int) -> tuple[np.ndarray, ...]:
        """Where the anchor changes from one string to the next, with the new anchors and their hashes."""
        text = self.text[at : at + BLOCK + LENGTH - 1]
        count = len(text) - ANCHOR + 1
        # An anchor is two numbers of 8 bytes.
        eights = np.ndarray(count + 8, "<u8", text, strides=(1,))
        hashes = eights[:count] * np.uint64(BASES[0])
        hashes += eights[8:] * np.uint64(BASES[1])
        # The high bits decide, then the place, so the leftmost of equal hashes is the least.
        places = np.uint64((1 << PLACE_BITS) - 1)
        least = (hashes & ~places) | np.arange(count, dtype=np.uint64)
        width = 1
        while width < PLACES:
            step = min(width, PLACES - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & places).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        return first + at, anchor[first] + at, mixed(hashes[anchor[first]])

    def of(self, chosen: np.ndarray) -> Fragments:
        """Only the ``chosen`` fragments."""
        for name in ("start", "n", "anchor", "key", "row"):
            setattr(self, name, getattr(self, name)[chosen])
        return self


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of fragments with hashes of their bytes; without, if a smaller document of the same piece has the run too."""
    for piece in pieces(batches):
        found = Fragments(piece)
        if not len(found.start):
            continue
        last = np.flatnonzero(((found.key >> np.uint64(32)) % np.uint64(RUN) == 0) | np.append(np.diff(found.row) != 0, True))
        first = np.append(0, last[:-1] + 1)
        start, row = found.start[first], found.row[first]
        n = found.start[last] + found.n[last] - start
        doc_id, version = row_names(piece, row)
        values = BYTE_VALUES[found.text]
        one, two = (span_hashes(values, start, start + n + LENGTH - 1, which).view(np.int64) for which in (0, 1))
        order = np.lexsort((doc_id, two, one))
        new = np.append(True, (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0))
        lost = np.empty(len(order), bool)
        lost[order] = doc_id[order] != doc_id[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        start -= found.begins[row]
        yield _strings(*(x[lost] for x in (doc_id, version, start, n)))
        yield _strings(*(x[~lost] for x in (doc_id, version, start, n, one, two)))


def _late(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is lost: rows without hashes, and those whose hashes a smaller document has, from rows sorted by hashes and doc_id."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        known = batch.column("one").is_null().to_numpy(zero_copy_only=False)
        one, two = (batch.column(c).fill_null(0).to_numpy() for c in ("one", "two"))
        doc_id = batch.column("doc_id").to_numpy()
        new = np.append(True, (np.diff(one) != 0) | (np.diff(two) != 0) | (known[1:] != known[:-1]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(one)), 0))
        least = doc_id[first]
        if before and before[:3] == (known[0], one[0], two[0]):
            least[first == 0] = before[3]
        before = known[-1], one[-1], two[-1], least[-1]
        yield batch.filter(pa.array(known | (doc_id > least))).select(["doc_id", "version", "start", "n"])


def _lost(strings: DataFrame, name: str) -> DataFrame:
    """The lost ones of ``strings`` by text, as the column ``name``."""
    dealt = strings.repartition(F.coalesce("one", F.xxhash64("doc_id", "start"))).sortWithinPartitions("one", "two", "doc_id")
    late = dealt.mapInArrow(_late, "doc_id bigint, version smallint, start int, n int")
    return late.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n")).alias(name))


def _left_over(piece: pa.RecordBatch) -> Fragments:
    """The fragments that have a string outside the lost runs."""
    found = Fragments(piece)
    runs = piece.column("gone")
    sizes = np.diff(runs.offsets.to_numpy())
    flat = runs.flatten()
    if not len(flat) or not len(found.start):
        return found
    start = flat.field("start").to_numpy() + np.repeat(found.begins[:-1], sizes)
    end = start + flat.field("n").to_numpy()
    turns = np.zeros(len(found.text) + 1, np.int32)
    # Another text of the same name may be longer.
    np.add.at(turns, np.minimum(start, len(found.text)), 1)
    np.add.at(turns, np.minimum(end, len(found.text)), -1)
    lost = np.append(0, np.cumsum(np.cumsum(turns) > 0))
    return found.of(lost[found.start + found.n] - lost[found.start] < found.n)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each anchor; of equal ones in a piece, all but the first are known to repeat and dealt out anywhere."""
    for piece in _opened(batches):
        found = _left_over(piece)
        if not len(found.start):
            continue
        order = np.argsort(found.key, kind="stable")
        ordered = found.key[order]
        again = np.append(False, ordered[1:] == ordered[:-1])
        known, later = np.empty(len(order), bool), np.empty(len(order), bool)
        known[order], later[order] = again | np.append(again[1:], False), again
        doc_id, version = row_names(piece, found.row)
        # Neighbours may go to the same place, as equal keys take less room.
        key = np.where(later, mixed(doc_id.view(np.uint64) + (found.start >> 10).astype(np.uint64)), found.key)
        yield anchor_rows(key, found.anchor - found.begins[found.row], known, doc_id, version)


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fragments around repeated anchors.

    One that a smaller document of the same piece has as a whole is lost
    already; it is given without its bytes and dealt out anywhere.
    """
    for piece in _opened(batches):
        found = _left_over(piece)
        anchors = piece.column("anchors")
        marked = np.zeros(len(found.text) + 1, bool)
        places = anchors.flatten().to_numpy() + np.repeat(found.begins[:-1], np.diff(anchors.offsets.to_numpy()))
        marked[np.minimum(places, len(found.text))] = True  # another text of the same name may be longer
        chosen = np.flatnonzero(marked[found.anchor]) if len(found.anchor) else found.anchor
        if not len(chosen):
            continue
        start, n, row = found.start[chosen], found.n[chosen], found.row[chosen]
        end, before = start + n + LENGTH - 1, found.anchor[chosen] - start
        doc_id, version = row_names(piece, row)
        values = BYTE_VALUES[found.text]
        one, two = (span_hashes(values, start, end, which) for which in (0, 1))
        order = np.lexsort((doc_id, before, two, one))
        new = np.append(True, (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0) | (np.diff(before[order]) != 0))
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        lost = np.empty(len(order), bool)
        lost[order] = doc_id[order] != doc_id[order][first]
        raw = found.text.tobytes()
        body = [None if gone else raw[a:b] for gone, a, b in zip(lost.tolist(), start.tolist(), end.tolist())]
        key = np.where(lost, mixed(one + start.astype(np.uint64)), found.key[chosen])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(packed(FRAGMENT_PLACE, len(n), start=start - found.begins[row], n=n, before=before)),
                pa.array(versioned(key, version)), pa.array(doc_id), pa.array(body, pa.binary()),
            ],
            ["place", "key", "doc_id", "body"],
        )


def sorted_columns(symbols: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column, from the last to the first: its number, the rows by their suffixes from there, and shared prefixes.

    ``symbols`` has a row for each string, negative where it has no symbol.
    Rows of one ``group`` are neighbours and stay so.  ``shared[i]`` is how
    many symbols the i-th suffix has in common with the one before it.
    """
    order, shared = np.arange(len(symbols)), np.zeros(len(symbols) + 1, np.int32)
    group = group.astype(np.int64) << 9
    for column in range(symbols.shape[1] - 1, -1, -1):
        transform = symbols[order, column]
        ranked = group[order] + transform
        moved = np.argsort(ranked, kind="stable")
        ranked, transform = ranked[moved], transform[moved]
        # Neighbours with the same new symbol share what all suffixes between them shared, and one more.
        between = np.minimum.reduceat(shared, moved + 1)
        same = (ranked[1:] == ranked[:-1]) & (transform[1:] >= 0)
        order = order[moved]
        shared = np.concatenate([[0], np.where(same, between[:-1] + 1, 0), [0]]).astype(np.int32)
        yield column, order, shared[:-1]


def _lined_up(body: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The fragments as rows of symbols with their anchors in one column."""
    symbols = np.full((len(body), COLUMNS), -1, np.int16)
    for at in range(0, len(body), SOME_ROWS):
        some = body[at : at + SOME_ROWS]
        sizes = np.fromiter(map(len, some), np.int64, len(some))
        row = np.repeat(np.arange(len(some)), sizes)
        column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes - (PLACES - 1 - before[at : at + SOME_ROWS]), sizes)
        symbols[at + row, column] = np.frombuffer(b"".join(some), np.uint8)
    return symbols


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that a smaller document has; and, with hashes, strings that other parts of a large group may have."""
    hashed = (b.append_column("hash", pa.array(b.column("key").to_numpy() << 16)) for b in batches)
    for rows in whole_runs(hashed, "hash", MOST_ROWS):
        place = rows["place"].view(FRAGMENT_PLACE)
        rows |= {name: place[name].astype(np.int64) for name in ("start", "n", "before")}
        rows["version"] = (rows["key"] >> 48).astype(np.int16)
        gone = np.array([b is None for b in rows["body"]])
        if gone.any():
            yield _strings(rows["doc_id"][gone], rows["version"][gone], rows["start"][gone], rows["n"][gone])
        keys = rows["hash"]
        same = keys[1:] == keys[:-1]
        playing = np.flatnonzero(~gone & (rows["in_parts"] | np.append(False, same) | np.append(same, False)))
        if not len(playing):
            continue
        keys, doc_id, version, start, n, before = (
            rows[c][playing] for c in ("hash", "doc_id", "version", "start", "n", "before")
        )
        symbols = _lined_up(rows["body"][playing], before)
        group = np.cumsum(np.append(0, np.diff(keys) != 0))
        first = PLACES - 1 - before
        columns = np.arange(PLACES)
        strings = (columns >= first[:, None]) & (columns < (first + n)[:, None])
        lost = np.zeros((len(playing), PLACES), bool)
        for column, order, shared in sorted_columns(symbols, group):
            if column < PLACES:
                classes = np.flatnonzero(shared < LENGTH)
                ids = doc_id[order]
                least = np.repeat(np.minimum.reduceat(ids, classes), np.diff(np.append(classes, len(ids))))
                lost[order, column] = ids > least
        lost &= strings
        row, column = np.nonzero(lost)
        if len(row):
            begin = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(column) != 1)))
            of, length = row[begin], np.diff(np.append(begin, len(row)))
            yield _strings(doc_id[of], version[of], start[of] + column[begin] - first[of], length)
        left = strings & ~lost & rows["in_parts"][playing][:, None]
        for at in range(0, len(left), SOME_ROWS):
            row, column = np.nonzero(left[at : at + SOME_ROWS])
            if len(row):
                values = BYTE_VALUES[symbols[at : at + SOME_ROWS] & 255].ravel()
                hashes = [window_hashes(values, row * COLUMNS + column, LENGTH, which).view(np.int64) for which in (0, 1)]
                row += at
                yield _strings(doc_id[row], version[row], start[row] + column - first[row], np.ones(len(row)), *hashes)


def _strings(doc_id, version, start, n, one=None, two=None) -> pa.RecordBatch:
    """Runs of ``n`` strings, lost if they have no hashes."""
    none = pa.nulls(len(n), pa.int64())
    columns = [pa.array(doc_id), pa.array(version), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))]
    columns += [none if x is None else pa.array(x) for x in (one, two)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "start", "n", "one", "two"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the bytes of lost strings taken out."""
    for piece in _opened(batches):
        out = []
        for text, runs in zip(piece.column("text").cast("binary").to_pylist(), piece.column("runs").to_pylist()):
            text, parts, at, spans = text or b"", [], 0, 0
            for run in runs:  # by start
                begin, end = run["start"], run["start"] + run["n"] - 1 + LENGTH
                if begin > at or not spans:
                    parts.append(text[at:begin])
                    spans += 1
                at = max(at, end)
            parts.append(text[at:])
            kept = b"".join(parts)
            out.append((len(text), len(text) - len(kept), spans, kept))
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept (binary).

    A byte of the UTF-8 text goes if a string of LENGTH bytes that covers it
    is also in a document with a smaller doc_id.  Strings are judged on the
    texts as given and never reach over two documents.  ``n_spans`` counts
    the maximal removed runs, ``kept`` has the other bytes.  A null text is
    empty.  Texts with a null doc_id come after all others, each as a
    document of its own.  Rows with the same doc_id
    are one document and don't remove each other's bytes.
    """
    ship_package(docs.sparkSession)
    strings = "doc_id bigint, version smallint, start int, n int, one bigint, two bigint"
    none = F.array().cast("array<struct<start:int,n:int>>")
    name = ["doc_id", "version"]
    whole = named_texts(docs)
    gone = _lost(whole.mapInArrow(_runs, strings), "gone")
    closed = whole.mapInArrow(_closed, "doc_id bigint not null, version smallint not null, text binary, given_id bigint, size int")
    texts = closed.join(gone, name, "left").withColumn("gone", F.coalesce("gone", none))
    hits = (
        texts.mapInArrow(_anchors, ANCHOR_ROWS)
        .repartition(F.expr(ANCHOR_HASH)).sortWithinPartitions(F.expr(ANCHOR_HASH))
        .mapInArrow(repeated_places, "doc_id bigint, version smallint, at int")
        .groupBy(name).agg(F.sort_array(F.collect_set("at")).alias("anchors"))
    )
    compared = (
        texts.join(hits, name)
        .mapInArrow(_fragments, "place bigint, key bigint, doc_id bigint, body binary")
        .repartition(F.expr(ANCHOR_HASH)).sortWithinPartitions(F.expr(ANCHOR_HASH))
        .mapInArrow(_compared, strings)
    )
    runs = F.sort_array(F.concat("gone", F.coalesce("runs", none))).alias("runs")
    return texts.join(_lost(compared, "runs"), name, "left").select(F.col("given_id").alias("doc_id"), "text", "size", runs).mapInArrow(
        _without, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
