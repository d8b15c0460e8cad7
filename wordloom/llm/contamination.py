"""Find documents that hold benchmark items, also reworded ones.

Passages and items are compared in a latent space first.  What comes close
is then read word by word: the longest common subsequence of the item and
the passage's surroundings must cover most of the item, and its answer too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.latent import BLOCK, blocks_of, latent_vectors, plain_text, summed
from wordloom.session import ship_package

#: The cosine in latent space from which a passage is read.
LEAST_COSINE = 0.45

#: Shares of the item's and of its answer's words that the passage must have in their order.
LEAST_SHARED, LEAST_ANSWER = 0.7, 0.6

#: Items that are compared at a time; more are compared in further rounds.
ITEMS = 4096

#: Passages that are compared with all items at a time.
_PASSAGES = 2048


def common_words(places: dict[bytes, int], words: list[bytes]) -> int:
    """The length of the longest common subsequence, with the bit set of each word's places in the other text.

    The cleared bits of ``row`` count what has been matched so far.
    """
    row = full = (1 << sum(p.bit_count() for p in places.values())) - 1
    for word in words:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return full.bit_count() - row.bit_count()


def _places(words: list[bytes]) -> dict[bytes, int]:
    out: dict[bytes, int] = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


def _passages(vectors: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of two successive blocks of a text each (of one, where it has no more), and their first blocks."""
    last = np.zeros(len(vectors), bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    alone = np.zeros(len(vectors), bool)
    alone[first[:-1][np.diff(first) == 1]] = True
    both = vectors.copy()
    both[:-1] += np.where(last[:-1, None], 0, vectors[1:])
    at = np.flatnonzero(~last | alone)
    both = both[at]
    return both / np.maximum(np.linalg.norm(both, axis=1, keepdims=True), 1e-9), at


class Items:
    """Up to ITEMS benchmark items, ready for comparison."""

    def __init__(self, rows: list, table: np.ndarray):
        texts = [plain_text(r["text"]) for r in rows]
        blocks = blocks_of(texts)
        self.ids = [r["item_id"] for r in rows]
        self.words = [t.split() for t in texts]
        self.places = [_places(w) for w in self.words]
        self.answers = [plain_text(r["answer"]).split() for r in rows]
        self.vectors, at = _passages(summed(table, blocks), blocks.first)
        self.item = np.searchsorted(blocks.first, at, "right") - 1

    def leaks(self, words: list[bytes], near: list[tuple[int, int, float]]) -> list[dict]:
        """The items that ``near`` passages (first block, item, cosine) really hold, the best place of each."""
        found: dict[int, dict] = {}
        for block, item, cosine in near:
            size = len(self.words[item])
            around = words[max(0, block * BLOCK - size) : block * BLOCK + 2 * BLOCK + size]
            known, places = 0, self.places[item]
            for word in places.keys() & set(around):
                known |= places[word]
            if known.bit_count() < LEAST_SHARED * size:  # no order can have more in common
                continue
            shared = common_words(places, around) / size
            if shared < LEAST_SHARED or item in found and found[item]["shared"] >= shared:
                continue
            answer = self.answers[item]
            if not answer or common_words(_places(answer), around) / len(answer) >= LEAST_ANSWER:
                found[item] = {"item_id": self.ids[item], "cosine": cosine, "shared": shared}
        return [found[i] for i in sorted(found)]


def _last_sentence(text: str | None) -> str:
    """What answers an item that names no answer: its last sentence."""
    return ([s for s in re.split(r"(?<=[.!?])\s+", text or "") if s.strip()] or [""])[-1]


def _blocks_of_items(benchmark: DataFrame) -> Iterator[list[dict]]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).toLocalIterator()
    items = (r.asDict() | {"answer": r["answer"] or _last_sentence(r["text"])} for r in rows if plain_text(r["text"]).split())
    while some := list(islice(items, ITEMS)):
        yield some


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: an array of struct<item_id, cosine, shared> of the benchmark items in each whole text.

    ``benchmark`` has item_id, text and, if known, answer.  ``shared`` is the
    share of the item's words found in order.  Items and documents without
    words match nothing; repeated items are each listed, repeated rows judged
    alike.  Documents aren't shuffled; a column ``leaks`` is replaced.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rest = docs.drop("leaks")
    kind = f"array<struct<item_id:{benchmark.schema['item_id'].dataType.simpleString()},cosine:double,shared:double>>"
    found = [F.array().cast(kind)]
    table = None
    for rows in _blocks_of_items(benchmark):
        table = context.broadcast(latent_vectors(rest)) if table is None else table
        found.append(_finder(table, context.broadcast(rows), kind)(F.col("text")))
    return rest.withColumn("leaks", F.concat(*found))


def _finder(table, rows, kind: str):
    @F.pandas_udf(kind)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = Items(rows.value, table.value)
        for texts in batches:
            out = []
            for at in range(0, len(texts), 256):
                out += _leaks_of(items, table.value, texts.iloc[at : at + 256].tolist())
            yield pd.Series(out, dtype=object)

    return leaks.asNondeterministic()  # else a filter on the result would run it once more


def _leaks_of(items: Items, table: np.ndarray, texts: list[str | None]) -> list[list[dict]]:
    plain = [plain_text(t) for t in texts]
    blocks = blocks_of(plain)
    out: list[list[dict]] = [[] for _ in texts]
    if not len(blocks.begins):
        return out
    passages, first = _passages(summed(table, blocks), blocks.first)
    text_of = np.searchsorted(blocks.first, first, "right") - 1
    near: dict[int, list] = {}
    for at in range(0, len(passages), _PASSAGES):
        cosine = passages[at : at + _PASSAGES] @ items.vectors.T
        for p, q in zip(*np.nonzero(cosine >= LEAST_COSINE)):
            of = int(text_of[at + p])
            near.setdefault(of, []).append((int(first[at + p] - blocks.first[of]), int(items.item[q]), float(cosine[p, q])))
    for of, places in near.items():
        out[of] = items.leaks(plain[of].split(), places)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return find_leaks(docs.select(F.struct("*").alias("row"), "text"), benchmark).where(F.size("leaks") == 0).select("row.*")
