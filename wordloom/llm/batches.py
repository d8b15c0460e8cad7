"""Helpers for functions that get a partition as a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text that is worked on at a time; a longer single text makes a larger piece.
PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most PIECE_BYTES of ``text``, or a single row."""
    for batch in batches:
        sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(text).cast("binary")], np.int64)
        ends = np.cumsum(sizes)
        begin = 0
        while begin < batch.num_rows:
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + PIECE_BYTES, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[dict[str, np.ndarray]]:
    """Columns of rows sorted by ``key``, cut so that rows of equal ``key`` come together.

    Only the last key of a batch is held back until the next one has come.
    With ``most``, a run of more rows is given in parts, and the column
    ``in_parts`` is true for its rows.
    """
    held: dict[str, np.ndarray] = {}
    cut_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        held = {name: np.concatenate([held[name], x]) if held else x for name, x in new.items()}
        keys = held[key]
        ready = int(np.searchsorted(keys, keys[-1]))
        if most and len(keys) - ready >= most:
            yield held | {"in_parts": (keys == keys[-1]) | (keys == cut_key)}
            cut_key, held = keys[-1], {}
        elif ready:
            yield {name: x[:ready] for name, x in held.items()} | ({"in_parts": keys[:ready] == cut_key} if most else {})
            held = {name: x[ready:] for name, x in held.items()}
    if held:
        yield held | ({"in_parts": held[key] == cut_key} if most else {})


def as_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))
