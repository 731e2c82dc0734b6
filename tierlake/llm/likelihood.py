"""Masked pseudo-likelihood of documents under a bidirectional window network.

The network predicts every token from the tokens to its left and right: with
one vector per left neighbour, per right neighbour and per predicted token,

    p(v | l, r) = exp((L[l] + R[r]) . C[v] + b[v]) / Z(l, r).

A document's score is the sum of its tokens' conditional log-probabilities.

Tokens are words.  The most frequent words of the corpus have a class of their
own; every other word belongs to one of a number of classes by a hash of its
spelling.  Its probability is its class's times its share of the class's tokens
in the corpus, so every word of the corpus has one of its own.  These shares are
as many as the corpus has words; they stay in a table that is joined to the
words of the texts.

Training needs no pass over the texts per step.  The gradient over the whole
corpus depends on the texts only through two matrices: how often class ``j``
follows class ``i`` directly, and how often it follows with one token between.
Spark counts both over all documents; their size is set by the number of
classes, whatever the size of the corpus.  Numpy then trains on every token at
once, since the normaliser of all pairs (l, r) is one matrix product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import bounded, keep, words_of

MOST_WORDS = 500_000


class Classes(dict):
    """Class numbers of words: 0 is the edge of a document, then come the
    frequent words, then ``rare`` classes for all others."""

    def __init__(self, frequent: list[bytes], rare: int):
        super().__init__((w, i) for i, w in enumerate(frequent, 1))
        self.frequent, self.rare = frequent, rare
        self.size = 1 + len(frequent) + rare

    def __missing__(self, word: bytes) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
            self.update((w, i) for i, w in enumerate(self.frequent, 1))
        self[word] = found = 1 + len(self.frequent) + crc32(word) % self.rare
        return found

    def __reduce__(self):
        return Classes, (self.frequent, self.rare)

    def sequence(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' classes in one array, each text led by an edge and an
        edge at the end; and the texts' numbers of tokens."""
        parts, sizes = [], []
        for text in texts:
            words = words_of(text)
            parts.append(0)
            parts += map(self.__getitem__, words)
            sizes.append(len(words))
        return np.array([*parts, 0], dtype=np.int64), np.array(sizes, dtype=np.int64)

    def rare_words(self, texts: list[str | None]) -> pa.ListArray:
        """Each text's distinct words without a class of their own, and how
        often it has them."""
        words, times, ends = [], [], [0]
        for text in texts:
            for word, n in Counter(words_of(text)).items():
                if self[word] > len(self.frequent):
                    words.append(word)
                    times.append(n)
            ends.append(len(words))
        found = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)


@dataclass
class WindowNetwork:
    """Tables of the trained network: the left neighbour's share of a token's
    score with its bias, the right neighbour's share, and log Z."""

    classes: Classes
    left: np.ndarray
    right: np.ndarray
    log_z: np.ndarray

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of tokens and summed log-probabilities of ``texts``."""
        seq, sizes = self.classes.sequence(texts)
        l, v, r = seq[:-2], seq[1:-1], seq[2:]
        each = np.where(v > 0, self.left[l, v] + self.right[r, v] - self.log_z[l, r], 0.0)
        total = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
        # Text i begins behind its edge, at place start[i] of ``each``.
        start = np.cumsum(sizes + 1) - sizes - 1
        return sizes, total[start + sizes] - total[start]


@dataclass
class WordModel:
    """The network over classes; ``counts``, how often the corpus has each
    ``word`` (``n``); and the number of tokens in each of the rare classes."""

    network: WindowNetwork
    counts: DataFrame
    totals: np.ndarray

    def share(self) -> Column:
        """Log-probability of ``word`` within its rare class, from its ``n``.
        A word that the corpus lacks counts as one that it has once."""
        logs = F.array(*[F.lit(float(x)) for x in np.log(np.maximum(self.totals, 1))])
        return F.log(F.coalesce("n", F.lit(1)).cast("double")) - F.get(logs, (F.crc32("word") % len(self.totals)).cast("int"))


def _tables(left, right, out, bias):
    """Score tables by (left, v) and (right, v) and the normaliser by (left, right)."""
    a, b = left @ out.T + bias, right @ out.T
    b[:, 0] = -np.inf  # the edge of a document is never predicted
    top_a, top_b = a.max(1, keepdims=True), b.max(1, keepdims=True)
    ea, eb = np.exp(a - top_a), np.exp(b - top_b)
    return a, b, ea, eb, np.maximum(ea @ eb.T, 1e-30), top_a + top_b.T


def train(
    follows: np.ndarray, around: np.ndarray, width: int = 32, rounds: int = 60,
    rate: float = 0.05, seed: int = 7,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the network by gradient ascent (Adam) on the whole corpus at once.

    ``follows[i, j]`` counts tokens j right behind i, ``around[l, r]`` counts
    tokens between l and r; class 0 is the edge.  Returns ``WindowNetwork``'s
    three tables.
    """
    size, rng = len(follows), np.random.default_rng(seed)
    total = max(float(around.sum()), 1.0)
    behind = (follows / total).astype(np.float32)
    ahead = behind.T.copy()  # by right neighbour and token
    behind[:, 0], ahead[:, 0] = 0, 0
    around = (around / total).astype(np.float32)
    seen = behind.sum(0)
    bias = np.log(seen + 1e-2 / size).astype(np.float32)
    w = [rng.normal(0, 0.1, (size, width)).astype(np.float32) for _ in range(3)] + [bias]
    first, second = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, rounds + 1):
        _, _, ea, eb, z, _ = _tables(*w)
        share = around / z
        from_left = behind - ea * (share @ eb)
        from_right = ahead - eb * (share.T @ ea)
        grads = [from_left @ w[2], from_right @ w[2], from_left.T @ w[0] + from_right.T @ w[1], from_left.sum(0)]
        for x, g, m, s in zip(w, grads, first, second):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    a, b, _, _, z, top = _tables(*w)
    b[:, 0] = 0
    return a, b, (np.log(z) + top).astype(np.float32)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every ``word`` of all documents and its number ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush():
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"]
            )
            seen.clear()
            return batch

        for batch in bounded(batches, 0):
            for text in batch.column(0).to_pylist():
                seen.update(words_of(text))
            if len(seen) > MOST_WORDS:
                yield flush()
        yield flush()

    return docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[bytes]:
    """The ``most`` commonest words of ``counts``, ties by spelling."""
    return [bytes(r.word) for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def neighbour_counts(docs: DataFrame, classes: Classes, text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """``follows`` and ``around`` of ``train``, counted over all documents."""
    shared, size = docs.sparkSession.sparkContext.broadcast(classes), classes.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(2 * size * size, dtype=np.int64)
        for batch in bounded(batches, 0):
            seq, _ = shared.value.sequence(batch.column(0).to_pylist())
            cells[: size * size] += np.bincount(seq[:-1] * size + seq[1:], minlength=size * size)
            token = seq[1:-1] > 0
            around = seq[:-2][token] * size + seq[2:][token]
            cells[size * size :] += np.bincount(around, minlength=size * size)
        found = np.flatnonzero(cells)
        for at in range(0, len(found), 1 << 16):
            part = found[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(cells[part])], ["cell", "n"])

    counted = docs.select(text_col).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most 2 * size * size rows
    cells = np.zeros(2 * size * size, dtype=np.float64)
    cells[table["cell"].to_numpy()] = table["n"].to_numpy()
    return cells[: size * size].reshape(size, size), cells[size * size :].reshape(size, size)


def fit_network(
    docs: DataFrame, frequent: int = 767, rare: int = 256, text_col: str = "text", **training
) -> WordModel:
    """Count all of ``docs`` and train the network on the counts."""
    counts = keep(word_counts(docs, text_col), "words")
    classes = Classes(frequent_words(counts, frequent), rare)
    follows, around = neighbour_counts(docs, classes, text_col)
    network = WindowNetwork(classes, *train(follows, around, **training))
    return WordModel(network, counts, follows.sum(0)[1 + len(classes.frequent) :])


def score_documents(
    docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``log_likelihood`` (the sum
    over its tokens) and ``mean_log_likelihood``.

    A NULL or empty text has no tokens, the sum 0 and a NULL mean; repeated
    rows give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.network)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            texts = batch.column(1).to_pylist()
            sizes, sums = shared.value.score(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(sums), shared.value.classes.rare_words(texts)],
                ["id", "n_tokens", "by_class", "rare"],
            )

    scored = source.mapInArrow(
        run, f"id {kind}, n_tokens long, by_class double, rare array<struct<word: binary, times: long>>"
    )
    # Ids may repeat or be NULL, so rows are told apart by a number that is
    # written with them.
    scored = keep(scored.withColumn("row", F.monotonically_increasing_id()), "likelihood")
    words = scored.select("row", F.explode("rare").alias("x")).select("row", "x.*")
    within = words.join(model.counts, "word", "left").groupBy("row").agg(F.sum(F.col("times") * model.share()).alias("within"))
    total = F.col("by_class") + F.coalesce("within", F.lit(0.0))
    mean = F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
    joined = scored.drop("rare").join(within, "row", "left").select(F.col("id").alias(id_col), "n_tokens", total.alias("log_likelihood"))
    return joined.withColumn("mean_log_likelihood", mean)
