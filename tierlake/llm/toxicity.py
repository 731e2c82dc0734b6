"""Toxic sentences learned from labels of whole documents.

Multiple-instance learning: a document is a bag of sentences, and it is toxic
if at least one of them is.  Each sentence gets a probability from a logistic
model of its words and word beginnings; the noisy-or of these,
``1 - prod(1 - p)``, is the document's score and is what the labels train.  The
bag holds each sentence once, and only sentences with a learned feature: others
are no evidence, however many a long text has.
The sentence probabilities then show where the offence lies.

The model is fitted in numpy on a bounded sample of labelled documents and
holds a bounded number of weights, so it is sent to the tasks as it is.
Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import WORD_BYTES, bounded

# As WORD_BYTES, but the ends of sentences stay apart from other blanks.
SENTENCE_BYTES = bytes(10 if b in b".!?\n" else WORD_BYTES[b] for b in range(256))
STEMS = (4, 5, 6)
MOST_WORDS = 500_000


def features(word: bytes) -> list[bytes]:
    """A word and its beginnings, which inflected forms share."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) > n)]


def sentences(text: str | None) -> list[bytes]:
    """Sentences in normal form, byte for byte as long as in the text."""
    return (text or "").encode().translate(SENTENCE_BYTES).split(b"\n")


class _WordWeights(dict):
    """Summed feature weights of each word met so far."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= MOST_WORDS:
            self.clear()
        get = self.weights.get
        self[word] = found = sum(get(f, 0.0) for f in features(word))
        return found


@dataclass
class SentenceModel:
    """``weights`` by feature and the ``bias`` of every sentence with one."""

    weights: dict[bytes, float]
    bias: float

    def scorer(self):
        """A function from a text to (score, [(start, end, probability)]):
        the document's score and its sentences that are likelier toxic than
        not, by code points with the end exclusive."""
        known, bias = _WordWeights(self.weights), self.bias

        def score(text: str | None):
            whole = (text or "").encode().translate(SENTENCE_BYTES)
            if not any(map(known.__getitem__, whole.split())):
                return 0.0, []
            clean, at, found, seen = 0.0, 0, [], set()
            for part in whole.split(b"\n"):
                words = part.split()
                weights = [known[w] for w in set(words)]
                if any(weights):
                    z = bias + sum(weights)
                    if (sentence := b" ".join(words)) not in seen:
                        seen.add(sentence)
                        clean += math.log1p(math.exp(min(z, 500.0)))
                    if z > 0:
                        found.append((at, at + len(part), 1 / (1 + math.exp(-z))))
                at += len(part) + 1
            if found:
                raw = text.encode()
                found = [(len(raw[:a].decode()), len(raw[:b].decode()), p) for a, b, p in found]
            return -math.expm1(-clean), found

        return score


def _likelihood_ratio(k1: np.ndarray, k0: np.ndarray, n1: float, n0: float) -> np.ndarray:
    """Twice the log-likelihood gained by separate document frequencies for
    the labels, where the frequency is higher with label 1, else 0."""
    both = (k1 + k0) / max(n1 + n0, 1)
    fit_of = lambda k, n, p: k * np.log(np.maximum(p, 1e-12)) + (n - k) * np.log(np.maximum(1 - p, 1e-12))
    gain = fit_of(k1, n1, k1 / max(n1, 1)) + fit_of(k0, n0, k0 / max(n0, 1)) - fit_of(k1, n1, both) - fit_of(k0, n0, both)
    return np.where(k1 * n0 > k0 * n1, 2 * gain, 0.0)


def fit(
    texts: list[str | None], labels: list[int], most_features: int = 5_000,
    rounds: int = 300, rate: float = 0.1, penalty: float = 2e-4,
) -> SentenceModel:
    """Train on documents and their 0/1 labels by gradient descent (Adam).

    Features are the words and beginnings that speak for the label 1: the
    likelihood ratio of their document frequencies exceeds what the best of as
    many chance features would reach.  With only one label present there are
    none, and the model scores all documents 0.
    """
    y = np.array(labels, dtype=float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels):
        words = {w for s in sentences(text) for w in s.split()}
        seen[label].update({f for w in words for f in features(w)})
    names = sorted(f for f, k in seen[1].items() if k > 1)
    ratio = _likelihood_ratio(
        np.array([seen[1][f] for f in names], float), np.array([seen[0][f] for f in names], float), y.sum(), (1 - y).sum()
    )
    limit = 2 * np.log(len(names) + 1)
    vocabulary = {names[i]: n for n, i in enumerate(np.argsort(-ratio, kind="stable")[:most_features]) if ratio[i] > limit}

    doc, row, col = [], [], []
    for d, text in enumerate(texts):
        for sentence in sorted({b" ".join(s.split()) for s in sentences(text)}):
            found = sorted({vocabulary[f] for w in sentence.split() for f in features(w) if f in vocabulary})
            if found:
                row += [len(doc)] * len(found)
                col += found
                doc.append(d)
    doc, row, col = (np.array(x, dtype=np.int64) for x in (doc, row, col))
    # The last weight is the bias.
    w = np.zeros(len(vocabulary) + 1)
    w[-1] = np.log(share / (1 - share)) - np.log(max(1.0, len(doc) / max(1, len(y))))
    if 0 < y.sum() < len(y):
        first, second = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, rounds + 1):
            z = w[-1] + np.bincount(row, w[col], len(doc))
            clean = np.maximum(np.bincount(doc, np.logaddexp(0, z), len(y)), 1e-9)
            # d loss / d clean, with log(1 - score) = -clean
            slope = np.where(y == 1, -1 / np.expm1(np.minimum(clean, 50)), 1.0) / len(y)
            by_sentence = slope[doc] / (1 + np.exp(-z))
            grad = np.append(np.bincount(col, by_sentence[row], len(w) - 1), by_sentence.sum())
            grad[:-1] += penalty * w[:-1]
            first += 0.1 * (grad - first)
            second += 0.01 * (grad**2 - second)
            w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({f: float(w[i]) for f, i in vocabulary.items()}, float(w[-1]))


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, most_per_label: int = 1500, among: Column | None = None,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> SentenceModel:
    """``fit`` on at most ``most_per_label`` documents of each label, chosen by
    a hash of their id among the labelled rows that ``among`` (a condition on
    ``labels``) admits.  Rows without an id or a 0/1 label take no part; of rows
    that share an id, the smallest text does."""
    usable = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    usable = usable if among is None else usable.filter(among)
    usable = usable.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    order = [F.xxhash64("id"), F.col("id")]
    parts = [usable.filter(F.col("label") == k).orderBy(*order).limit(most_per_label) for k in (0, 1)]
    # At most 2 * most_per_label ids: small enough to send to every task.
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(chosen, "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    rows = sorted(sample.collect(), key=lambda r: (r.id, r.label, r.text or ""))
    return fit([r.text for r in rows], [r.label for r in rows])


def score_documents(
    docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``score`` from 0 to 1, and ``offending``,
    the sentences that are likelier toxic than not.

    A NULL or empty text scores 0; repeated rows give repeated results; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in bounded(batches, 1):
            scores, found = zip(*map(score, batch.column(1).to_pylist()))
            spans = [[dict(zip(("start", "end", "score"), s)) for s in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(spans, pa.list_(span))],
                ["id", "score", "offending"],
            )

    scored = source.mapInArrow(
        run, f"id {kind}, score double, offending array<struct<start: int, end: int, score: double>>"
    )
    return scored.withColumnRenamed("id", id_col)


def drop_toxic(
    docs: DataFrame, model: SentenceModel, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score below
    ``threshold``."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in bounded(batches, at):
            yield batch.filter(pa.array([score(t)[0] < threshold for t in batch.column(at).to_pylist()]))

    return docs.mapInArrow(run, docs.schema)
