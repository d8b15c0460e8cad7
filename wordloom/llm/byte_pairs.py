"""Byte-level byte-pair encoding of texts, and its way back.

A text is split into pieces by a pattern; a piece is encoded once and then
remembered, until there are too many.  Pieces of similar length stand as rows of one matrix, a token
id in each cell.  In each round every row merges its leftmost pair of least
rank and closes the gap, so all rows get shorter by one; rows without a pair
left are done.  Which pairs merge is looked up for all rows at once in a hash
table.  A piece of over LONGEST bytes is a row of its own, and merges all
places of its least pair in a round.

Token ids are packed as little-endian unsigned 32-bit integers, the form in
which training jobs map them into memory.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wordloom.session import ship_package

#: Ranks of the byte strings that are tokens, one a line: base64, a space, the rank.
RANKS = "byte_bpe_50k.tiktoken"

#: The split pattern that belongs to RANKS.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPLIT = regex.compile(PATTERN)

#: The same for texts of ASCII characters only, where the standard library's patterns do and take half the time.
ASCII_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\s0-9A-Za-z]+|\s+(?!\S)|\s+", re.ASCII)

#: Where no piece of PATTERN can go on: white space after another character.
BREAK = regex.compile(r"(?<=\S)\s")

#: Characters that are encoded at a time.
BLOCK = 1 << 19

#: Pieces that are remembered before all are forgotten.
REMEMBERED = 1 << 18

#: Bytes of the longest piece that shares a matrix with others.
LONGEST = 256

#: Stands for a pair that doesn't merge.
NEVER = np.int32(2**31 - 1)


class PairTable:
    """Which token a pair of tokens becomes, by open addressing with linear probing."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(4 * len(pairs) + 1).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NEVER, np.int32)
        slot, left = self._slots(pairs), np.arange(len(pairs))
        while len(left):
            free = left[self.keys[slot[left]] == -1]
            self.keys[slot[free]] = pairs[free]  # of several for one slot, the last stays
            self.values[slot[free]] = merged[free]
            left = left[self.keys[slot[left]] != pairs[left]]
            slot[left] = (slot[left] + 1) % size

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def merged(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The token that each pair becomes, which is also its rank, or NEVER; an id of -1 merges with none."""
        pairs = np.where(second < 0, -2, (first.astype(np.int64) << 32) | second)
        slot = self._slots(pairs)
        found, out = self.keys[slot], self.values[slot]
        off = np.flatnonzero((found != pairs) & (found != -1))
        while len(off):
            slot[off] = (slot[off] + 1) % len(self.keys)
            found, out[off] = self.keys[slot[off]], self.values[slot[off]]
            off = off[(found != pairs[off]) & (found != -1)]
        return out


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start : start + size]`` for each start, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)]


class Vocabulary:
    """The tokens of a rank file."""

    def __init__(self, ranks: bytes):
        entries = (line.split() for line in ranks.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in entries}
        tokens = [b""] * (max(self.rank.values()) + 1)
        for token, rank in self.rank.items():
            tokens[rank] = token
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        pairs = {
            (self.rank[token[:cut]] << 32) | self.rank[token[cut:]]: rank
            for token, rank in self.rank.items()
            for cut in range(1, len(token))
            if token[:cut] in self.rank and token[cut:] in self.rank
        }
        self.pairs = PairTable(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32))
        self._forget()

    def _forget(self) -> None:
        """Start anew with pieces: each has a number, and its ids are a span of ``ids_known``."""
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.ids_known, self.spans = np.empty(0, np.int32), np.empty((2, 0), np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if not texts:
            return []
        if len(self.number) > REMEMBERED:
            self._forget()
        before = len(self.number)
        split = ((ASCII_SPLIT if text.isascii() else SPLIT).findall(text) for text in texts)
        found = [np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces)) for pieces in split]
        ids, starts, sizes = self._encode_pieces(list(islice(self.number, before, None)))
        self.spans = np.hstack([self.spans, [starts + len(self.ids_known), sizes]])
        self.ids_known = np.concatenate([self.ids_known, ids])
        starts, sizes = self.spans[:, np.concatenate(found)]
        ends = np.append(0, np.cumsum(sizes))
        return np.split(gather(self.ids_known, starts, sizes), ends[np.cumsum([len(f) for f in found])[:-1]])

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, with the start and the number of each piece's."""
        encoded = [piece.encode() for piece in pieces]
        whole = np.fromiter((self.rank.get(piece, -1) for piece in encoded), np.int32, len(encoded))
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        done = [(np.flatnonzero(whole >= 0), whole[whole >= 0], np.ones(int((whole >= 0).sum()), np.int64))]
        width = 4
        while width < LONGEST:
            width *= 2
            rows = np.flatnonzero((whole < 0) & (length <= width) & (length > (width // 2 if width > 8 else 0)))
            # As many rows at a time as keep the matrix small.
            for at in range(0, len(rows), BLOCK // width):
                some = rows[at : at + BLOCK // width]
                text = np.frombuffer(b"".join(encoded[i] for i in some), np.uint8)
                cells = np.full((len(some), width), -1, np.int32)
                cells[np.arange(width) < length[some, None]] = self.of_byte[text]
                done += [(some[row], ids, sizes) for row, ids, sizes in self._merge_rows(cells)]
        for i in np.flatnonzero((whole < 0) & (length > LONGEST)):
            ids = self._merge_long(self.of_byte[np.frombuffer(encoded[i], np.uint8)])
            done.append((np.array([i]), ids, np.array([len(ids)])))
        order = np.concatenate([row for row, _, _ in done])
        by_turn = np.concatenate([size for _, _, size in done])
        starts, sizes = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        sizes[order] = by_turn
        starts[order] = np.cumsum(by_turn) - by_turn
        return np.concatenate([ids for _, ids, _ in done]), starts, sizes

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows that are done, with their ids one after another and the number of each row's."""
        rows = np.arange(len(ids))
        end = np.full((len(ids), 1), NEVER, np.int32)
        ranks = np.hstack([self.pairs.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1), end])
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            if (least == NEVER).any():
                out = ids[least == NEVER]
                yield rows[least == NEVER], out[out >= 0], (out >= 0).sum(axis=1)
                left = least != NEVER
                rows, ids, ranks, at, least = rows[left], ids[left], ranks[left], at[left], least[left]
            if not len(rows):
                return
            here = np.arange(len(rows))
            ids[here, at] = least
            kept = np.ones(ids.shape, bool)
            kept[here, at + 1] = False
            ids, ranks = ids[kept].reshape(len(rows), -1), ranks[kept].reshape(len(rows), -1)
            # Only the pairs with the new token have changed.
            after = np.where(at + 1 < ids.shape[1], ids[here, np.minimum(at + 1, ids.shape[1] - 1)], -1)
            ranks[here, at] = self.pairs.merged(least, after)
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self.pairs.merged(ids[inner, at[inner] - 1], least[inner])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The ids of one long row.

        All places of the least pair merge at once, from the left.  If that
        would make a pair of lower rank, which comes first, only the leftmost
        place merges.
        """
        while len(ids) > 1:
            ranks = self.pairs.merged(ids[:-1], ids[1:])
            least = ranks.min()
            if least == NEVER:
                break
            places = np.flatnonzero(ranks == least)
            # In a run of overlapping places, every second one merges.
            run = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            merged = ids.copy()
            merged[places] = least
            new = np.delete(merged, places + 1)
            at = places - np.arange(len(places))
            before, after, old = at[at > 0] - 1, at[at + 1 < len(new)], places[places + 2 < len(ids)]
            made = [
                self.pairs.merged(new[before], new[before + 1]),
                self.pairs.merged(new[after], new[after + 1]),
                self.pairs.merged(merged[old], ids[old + 2]),  # until the next place has merged, too
            ]
            if min((x.min() for x in made if len(x)), default=NEVER) < least:
                ids[places[0]] = least
                new = np.delete(ids, places[0] + 1)
            ids = new
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, one after another."""
        parts = (ids[at : at + BLOCK] for at in range(0, len(ids), BLOCK))
        return b"".join(gather(self.bytes, self.starts[part], self.sizes[part]).tobytes() for part in parts)


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def blocks(text: str) -> Iterator[str]:
    """``text`` cut where no piece goes on, into parts of about BLOCK characters."""
    at = 0
    while len(text) - at > BLOCK and (cut := BREAK.search(text, at + BLOCK)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_texts(texts: Iterable[str | None], known: Vocabulary) -> Iterator[bytes | None]:
    """The packed token ids of each text, about BLOCK characters at a time."""
    group: list[str] = []
    size = 0
    for text in texts:
        if text is None or len(text) > BLOCK or size + len(text) > BLOCK:
            yield from (ids.astype("<u4").tobytes() for ids in known.encode(group))
            group, size = [], 0
        if text is None:
            yield None
        elif len(text) > BLOCK:
            yield b"".join(known.encode([block])[0].astype("<u4").tobytes() for block in blocks(text))
        else:
            group.append(text)
            size += len(text)
    yield from (ids.astype("<u4").tobytes() for ids in known.encode(group))


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file RANKS of ``tokenizer_dir``, by default the environment's TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def token_ids(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Packed token ids of each text as binary: four bytes a token, lowest first.

    ``ranks`` is the content of a rank file (see ``read_ranks``), sent to
    every executor once.  No special tokens are recognised.  An empty text
    has no ids, a null one gives null; bytes that aren't UTF-8 count as
    U+FFFD.  Rows are encoded independently, so repeated rows get the same
    ids, and the caller names the result, so no column can clash.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        given = (t.as_buffer() if t.is_valid else None for t in texts.cast(pa.large_binary()))
        decoded = (None if t is None else t.to_pybytes().decode("utf-8", "replace") for t in given)
        return pa.array(encode_texts(decoded, vocabulary(shared.value)), pa.binary())

    return encoded(text)


def token_bytes(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for: the way back from ``token_ids``.

    Null ids give null; an id that ``ranks`` doesn't have is an error.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        known = vocabulary(shared.value)
        return pa.array(
            (known.decode(np.frombuffer(p.as_buffer(), "<u4").astype(np.int64)) if p.is_valid else None for p in packed), pa.binary()
        )

    return decoded(ids)
