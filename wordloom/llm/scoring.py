"""Score texts by how likely they are under word counts and under a language model.

The model's probability of a word mixes its share of the training words with
what a causal self-attention model over subword ids gives its spelling after
the ids before it.  Both take in all text of every training document.  The
attention model is trained in rounds: all tasks start from the same
parameters, each learns from its own documents, and what they learnt is
averaged.
Frequent words' counts are sent to all tasks as a table of bounded size; the
other words' counts are joined.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm import attention
from wordloom.llm.batches import as_batch, pieces
from wordloom.session import checkpoint_root, ship_package

#: Stands for the end of a text among the words, which have no space.
END = " "

#: The most frequent words, whose counts every task holds.
FREQUENT = 1 << 17

#: Training rounds, after each of which the tasks' parameters are averaged.
ROUNDS = 2

#: The weight of a word's spelling in its probability; the rest is its share of the training words.
SPELLED = 0.5

#: Rows of a parameter that travel together.
STRIP = 1024

RANKS = "byte_bpe_50k.tiktoken"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Spelling:
    """Subword ids of words, remembered for the words seen last."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.encode = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.mark = len(ranks)  # before the first word and after the last
        #: True for ids that begin a word or end the text.
        self.first = np.ones(self.mark + 1, bool)
        self.first[list(ranks.values())] = [piece.startswith(b" ") for piece in ranks]
        self.known: dict[bytes, list[int]] = {}

    def ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text, marks included, and where each word's begin; the last to begin is the end mark."""
        if len(self.known) > 400_000:
            self.known.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = self.encode(" " + word.decode())
        parts = [self.known[word] for word in words]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ids = np.fromiter(chain([self.mark], chain.from_iterable(parts), [self.mark]), np.int64, int(sizes.sum()) + 2)
        return ids, np.concatenate([[0], np.cumsum(sizes)])


@lru_cache(maxsize=2)
def _spelling(path: str) -> Spelling:
    return Spelling(path)


def _texts(piece: pa.RecordBatch) -> list[list[bytes]]:
    return [(t or b"").lower().split() for t in piece.column("text").cast("binary").to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and ends of texts with their counts, added up while they fit in memory."""
    found: Counter[bytes] = Counter()

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()).cast("string"), pa.array(found.values(), pa.int64())], ["word", "n"]
        )

    for piece in pieces(batches):
        for words in _texts(piece):
            found.update(words)
            found[END.encode()] += 1
        if len(found) > 300_000:
            yield told()
            found.clear()
    yield told()


def _spelled(path: str):
    """The subword ids of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [_spelling(path).ids(words)[0].astype(np.int32).tobytes() for words in _texts(piece)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["ids"])

    return run


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in pieces(batches, "ids"):
        found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.int32), minlength=len(total))
        found[: len(total)] += total
        total = found
    used = np.flatnonzero(total)
    yield as_batch(id=used, n=total[used])


def _trainer(start, number: np.ndarray):
    """Learns from texts and gives the changes that ``attention.joined`` needs the sums of, in strips."""

    def steps_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: list[tuple] = []
        random = np.random.default_rng(3)
        for batch in pieces(batches, "ids"):
            held += [attention.windows(number[np.frombuffer(x, np.int32)]) for x in batch.column("ids").to_pylist()]
            if held:
                whole = [np.concatenate(x) for x in zip(*held)]
                # A step learns from windows of many texts.
                mixed = random.permutation(len(whole[0]))
                whole = [x[mixed] for x in whole]
                full = len(whole[0]) // attention.STEP * attention.STEP
                for at in range(0, full, attention.STEP):
                    yield tuple(x[at : at + attention.STEP] for x in whole)
                held = [tuple(x[full:] for x in whole)]
        if held and len(held[0][0]):
            yield held[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes, steps = attention.train(start.value, steps_of(batches))
        if steps:
            strips = [(name, at, x[at : at + STRIP]) for name, x in changes.items() for at in range(0, len(x), STRIP)]
            yield _sums((name, at, steps, x.astype(np.float64).tobytes()) for name, at, x in strips if x.any())

    return run


def _sums(rows) -> pa.RecordBatch:
    kinds = {"name": pa.string(), "at": pa.int64(), "steps": pa.int64(), "sums": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds.values())], list(kinds))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the tasks' changes by name and strip."""
    steps, sums = Counter(), {}
    for batch in batches:
        for name, at, n, values in zip(*(batch.column(c).to_pylist() for c in ("name", "at", "steps", "sums"))):
            steps[name, at] += n
            sums[name, at] = sums.get((name, at), 0) + np.frombuffer(values)
    if sums:
        yield _sums((*key, steps[key], values.tobytes()) for key, values in sums.items())


def train_model(texts: DataFrame, path: str) -> tuple[attention.Parameters, np.ndarray]:
    """The attention model of ``texts`` (text), and the numbers under which it knows the subword ids."""
    context = texts.sparkSession.sparkContext
    spelled = texts.mapInArrow(_spelled(path), "ids binary").checkpoint()
    by_id = spelled.mapInArrow(_count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(_spelling(path).mark + 1)
    frequency[by_id["id"].to_numpy(np.int64)] = by_id["n"].to_numpy()
    order = np.argsort(-frequency, kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    model = attention.start(frequency[order])
    kind = "name string, at bigint, steps bigint, sums binary"
    for _ in range(ROUNDS):
        parts = spelled.mapInArrow(_trainer(context.broadcast(model), number), kind)
        sums, steps = {name: np.zeros(x.shape) for name, x in model.items()} | {"seen": np.zeros(len(number))}, 0
        for row in parts.repartition("name", "at").mapInArrow(_add_up, kind).collect():
            strip = sums[row["name"]][row["at"] : row["at"] + STRIP]
            strip[:] = np.frombuffer(row["sums"]).reshape(strip.shape)
            steps = max(steps, row["steps"])
        if steps:
            model = attention.joined(model, sums, steps)
    return model, number


def _word_logs(logs: np.ndarray, starts: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Log probabilities of a text's words from those of its ids.

    ``starts`` has the log probability that a word starts at an id's place.
    That one does is certain at a word's first id, and ends the word before.
    """
    out = np.add.reduceat(logs, begins) - starts[begins]
    out[:-1] += starts[begins[1:]]
    return out


def _scorer(model, number: np.ndarray, frequent, path: str, base_of, score_of):
    """A row for each text with what frequent words give, and a row for each other word, to be joined with its count."""
    names = ["row_key", "doc_id", "word", "texts", "n_tokens", "n_known", "base", "score", "spelled"]

    def rows(piece: pa.RecordBatch, texts: list[list[bytes]], firsts: np.ndarray) -> pa.RecordBatch:
        known = frequent.value
        ids, begins = zip(*map(_spelling(path).ids, texts))
        logs = attention.log_probabilities(model.value, [number[x] for x in ids], firsts)
        cuts = np.cumsum([len(x) - 1 for x in ids])[:-1]
        spelled = np.concatenate([_word_logs(*x) for x in zip(*(np.split(x.astype(np.float64), cuts) for x in logs), begins)])
        sizes = np.array([len(w) + 1 for w in texts])
        row = np.repeat(np.arange(len(texts)), sizes)
        tokens = list(chain.from_iterable(chain(w, [END.encode()]) for w in texts))
        n = np.fromiter((known.get(t, -1) for t in tokens), np.int64, len(tokens))
        here, rare = n >= 0, np.flatnonzero(n < 0)
        add = lambda values: np.bincount(row[here], values[here], minlength=len(texts))
        # A text's own row gets a word that no text has, so these rows spread over all tasks of the join.
        own = [f" {k}" for k in piece.column("row_key").to_pylist()]
        zeros, none = np.zeros(len(rare)), np.zeros(len(rare), np.int64)
        keys, doc_ids = piece.column("row_key"), piece.column("doc_id")
        columns = [
            pa.concat_arrays([keys, keys.take(pa.array(row[rare]))]),
            pa.concat_arrays([doc_ids, doc_ids.take(pa.array(row[rare]))]),
            pa.concat_arrays([pa.array(own, pa.string()), pa.array([tokens[i] for i in rare], pa.binary()).cast("string")]),
            pa.array(np.concatenate([np.ones(len(texts), np.int64), none])),
            pa.array(np.concatenate([sizes, none])),
            pa.array(np.concatenate([add((n > 0).astype(float)).astype(np.int64), none])),
            pa.array(np.concatenate([add(base_of(n)), zeros])),
            pa.array(np.concatenate([add(score_of(n, spelled)), zeros])),
            pa.array(np.concatenate([np.zeros(len(texts)), spelled[rare]])),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(len(number), bool)
        first[number] = _spelling(path).first
        firsts = model.value["table"][first].sum(axis=0)
        for piece in pieces(batches):
            texts = _texts(piece)
            for at in range(0, len(texts), 64):
                yield rows(piece.slice(at, 64), texts[at : at + 64], firsts)

    return run


def is_held_out(doc_id: Column) -> Column:
    """True for about a fifth of the ids; a null one isn't held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def score_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    A text's tokens are its words, A-Z lower-cased, and one end; a null text
    has only the end.  ``base_score`` adds up log10 of each token's smoothed
    share of the training tokens, ``score`` is the model's log10 probability
    of the text.  Documents that are held out teach neither.  Repeated rows
    count each time and get the same scores.  ``tokenizer_dir`` holds the
    subword ranks RANKS; by default it is the environment's TOKENIZER_DIR.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    taught = docs.where(~is_held_out(F.col("doc_id"))).select("text")
    counts = taught.mapInArrow(_count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    tokens, smoothed = totals["tokens"], totals["tokens"] + 0.5 * (totals["words"] + 1)
    model, number = train_model(taught, path)
    frequent = {r["word"].encode(): r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toLocalIterator()}
    base_of = lambda n: np.log10((np.maximum(n, 0) + 0.5) / smoothed)
    score_of = lambda n, spelled: np.log10((1 - SPELLED) * np.maximum(n, 1) / max(1, tokens) + SPELLED * np.exp(spelled))
    scored = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInArrow(
        _scorer(context.broadcast(model), number, context.broadcast(frequent), path, base_of, score_of),
        "row_key bigint, doc_id bigint, word string, texts bigint, n_tokens bigint, n_known bigint, base double, score double, spelled double",
    )
    rare, n = F.col("texts") == 0, F.coalesce("n", F.lit(0))
    # A new word has its spelling only, which can be too unlikely for anything but its logarithm.
    new = math.log10(SPELLED) + F.col("spelled") / math.log(10)
    mixed = F.when(n == 0, new).otherwise(F.log10((1 - SPELLED) * n / max(1, tokens) + SPELLED * F.exp("spelled")))
    by_text = (
        scored.join(counts, "word", "left")
        .groupBy("row_key", "doc_id")
        .agg(
            F.sum("texts").alias("texts"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.when(rare, (n > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
            F.sum(F.when(rare, F.log10((n + 0.5) / smoothed)).otherwise(F.col("base"))).alias("base"),
            F.sum(F.when(rare, mixed).otherwise(F.col("score"))).alias("score"),
        )
    )
    # Equal rows were added up together.
    each = by_text.withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), "texts")))
    return each.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        *[(F.col(c) / F.col("texts")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("texts")).alias("base_score"),
        (F.col("score") / F.col("texts")).alias("score"),
    )
