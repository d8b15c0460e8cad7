"""A latent space of passages: TF-IDF weights and the leading right singular vectors of all passages.

Each word is hashed to one of FEATURES columns.  Every document is cut into
blocks of BLOCK words, and the matrix of all blocks is never stored: a task
adds up, over its own blocks, how many of them have each column, or their
part of the matrix's product with its transpose and a random sketch.  Both
have a fixed size, so what reaches the driver doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.batches import pieces
from wordloom.llm.hashing import word_hashes, word_places
from wordloom.session import ship_package

FEATURES = 1 << 14
#: Leading directions, those that the sketch has for finding them, and random directions for what they leave.
RANK, OVERSAMPLED, RESIDUAL = 32, 48, 96

#: The part of a typical block's squared length that lies in the leading directions after scaling.
LATENT_SHARE = 0.2
BLOCK = 16

#: Words whose vectors are held at a time; they should fit in a core's cache.
_WORDS = 1 << 9

#: Blocks that are summed at a time, for the same reason.
_BLOCKS = 1 << 8

#: Rows of a summed matrix that travel as one row of a DataFrame.
_ROWS = 256

#: Lower-case words are runs of letters, digits and any character beyond ASCII.
_TO_SPACE = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def plain_text(text: str | None) -> bytes:
    """``text`` in lower case with a space for each ASCII character that is neither a letter nor a digit."""
    return (text or "").lower().encode().translate(_TO_SPACE)


class Blocks(NamedTuple):
    """Column numbers of all words, and where each block and each text's blocks begin."""

    columns: np.ndarray
    begins: np.ndarray
    first: np.ndarray


def blocks_of(texts: list[bytes]) -> Blocks:
    """The blocks of plain texts; a text without words has none."""
    joined = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    starts, ends = word_places(joined)
    columns = (word_hashes(joined, starts, ends) % np.uint64(FEATURES)).astype(np.int64)
    upto = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    n = -(-np.diff(upto) // BLOCK)
    first = np.concatenate([[0], np.cumsum(n)])
    begins = np.repeat(upto[:-1], n) + BLOCK * (np.arange(first[-1]) - np.repeat(first[:-1], n))
    return Blocks(columns, begins, first)


def summed(table: np.ndarray, blocks: Blocks) -> np.ndarray:
    """For each block, the sum of its words' rows of ``table``."""
    out = np.zeros((len(blocks.begins), table.shape[1]), np.float32)
    sizes = np.diff(np.append(blocks.begins, len(blocks.columns)))
    full, short = np.flatnonzero(sizes == BLOCK), np.flatnonzero(sizes < BLOCK)
    for at in range(0, len(full), _BLOCKS):
        some = full[at : at + _BLOCKS]
        # One word of all blocks at a time, added in the order of ``reduceat``, so that all blocks are rounded alike.
        word = lambda i: table[blocks.columns[blocks.begins[some] + i]]
        total = (word(1) + word(2)) + (word(3) + word(4))
        total += (word(5) + word(6)) + (word(7) + word(8))
        for i in range(9, BLOCK):
            total += word(i)
        out[some] = word(0) + total
    for at in range(0, len(short), _BLOCKS):
        some = short[at : at + _BLOCKS]
        begins = np.cumsum(sizes[some]) - sizes[some]
        words = np.repeat(blocks.begins[some] - begins, sizes[some]) + np.arange(sizes[some].sum())
        out[some] = np.add.reduceat(table[blocks.columns[words]], begins, axis=0)
    return out


def _add_up(parts: DataFrame, width: int) -> np.ndarray:
    """The sum of matrices of FEATURES rows that the tasks gave in strips (strip, values)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for strip, values in zip(batch.column("strip").to_pylist(), batch.column("values")):
                total[strip] = total.get(strip, 0) + np.frombuffer(values.as_buffer(), np.float64)
        yield _strips(total.items())

    out = np.zeros((FEATURES, width))
    for row in parts.repartition("strip").mapInArrow(add, "strip int, values binary").collect():
        out[row["strip"] * _ROWS : (row["strip"] + 1) * _ROWS] = np.frombuffer(row["values"]).reshape(-1, width)
    return out


def _strips(items) -> pa.RecordBatch:
    strips = list(items)
    values = pa.array([v.astype(np.float64).tobytes() for _, v in strips], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in strips], pa.int32()), values], ["strip", "values"])


def _in_strips(matrix: np.ndarray) -> pa.RecordBatch:
    return _strips((k, matrix[k * _ROWS : (k + 1) * _ROWS]) for k in range(FEATURES // _ROWS))


def _once_a_block(blocks: Blocks) -> np.ndarray:
    """The column numbers of all blocks, each once for a block."""
    ends = np.append(blocks.begins[1:], len(blocks.columns))
    at = blocks.begins[:, None] + np.arange(BLOCK)
    columns = np.where(at < ends[:, None], blocks.columns[np.minimum(at, len(blocks.columns) - 1)], -1).astype(np.int16)
    columns.sort(axis=1)
    new = columns >= 0
    new[:, 1:] &= columns[:, 1:] != columns[:, :-1]
    return columns[new]


def block_weights(docs: DataFrame) -> tuple[np.ndarray, int]:
    """The inverse document frequency of each column over all blocks of ``docs`` (text), and the number of blocks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((FEATURES, 2))
        for piece in pieces(batches):
            blocks = blocks_of([plain_text(t) for t in piece.column("text").to_pylist()])
            if len(blocks.begins):
                found[:, 0] += np.bincount(_once_a_block(blocks), minlength=FEATURES)
                found[0, 1] += len(blocks.begins)
        yield _in_strips(found)

    found = _add_up(docs.select("text").mapInArrow(count, "strip int, values binary"), 2)
    n_blocks = int(found[0, 1])
    return np.log((1 + n_blocks) / (1 + found[:, 0])) + 0.1, n_blocks


def latent_vectors(docs: DataFrame) -> np.ndarray:
    """A float32 row for each column; a block's place in the latent space is the sum over its words.

    Randomised SVD in one pass: with the blocks' TF-IDF matrix A and a random
    sketch S, the products G = A'AS and S'G give the eigenvectors of A'A,
    which are A's right singular vectors (Nyström).  The leading ones tell
    languages and topics, and all passages of a topic are close in them, so
    each is scaled to unit variance.  What tells one passage from another of
    its topic is the rest, which is kept in RESIDUAL random directions.
    """
    ship_package(docs.sparkSession)
    weights, n_blocks = block_weights(docs)
    sketch = np.random.default_rng(7).standard_normal((FEATURES, OVERSAMPLED))
    shared = docs.sparkSession.sparkContext.broadcast((weights[:, None] * sketch).astype(np.float32))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, product = shared.value, np.zeros((FEATURES, OVERSAMPLED))
        for piece in pieces(batches):
            blocks = blocks_of([plain_text(t) for t in piece.column("text").to_pylist()])
            if not len(blocks.begins):
                continue
            images = summed(table, blocks)
            of = np.repeat(np.arange(len(images)), np.diff(np.append(blocks.begins, len(blocks.columns))))
            order = np.argsort(blocks.columns.astype(np.int16), kind="stable")  # a radix sort, as they have 16 bits
            # The transpose: each column adds the images of the blocks that have it.
            for part in np.array_split(order, -(-len(order) // _WORDS)):
                columns = blocks.columns[part]
                begin = np.flatnonzero(np.append(True, np.diff(columns) != 0))
                product[columns[begin]] += np.add.reduceat(images[of[part]], begin, axis=0)
        yield _in_strips(product)

    product = weights[:, None] * _add_up(docs.select("text").mapInArrow(multiply, "strip int, values binary"), OVERSAMPLED)
    inner = sketch.T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > max(values.max(), 1e-9) * 1e-9
    half = product @ (vectors[:, good] / np.sqrt(values[good]))
    right, spread, _ = np.linalg.svd(half, full_matrices=False)
    some = spread[:RANK] > 1e-6 * max(spread.max(initial=0), 1e-9)
    right = right[:, :RANK][:, some]
    latent = right * np.sqrt(LATENT_SHARE * (weights**2).mean() * BLOCK / max(1, some.sum())) / (spread[:RANK][some] / np.sqrt(n_blocks))
    random = np.random.default_rng(11).standard_normal((FEATURES, RESIDUAL)) / np.sqrt(RESIDUAL)
    rest = random - right @ (right.T @ random)
    return (weights[:, None] * np.hstack([latent, rest])).astype(np.float32)
