"""Token counts under a unigram vocabulary, with shared prefixes scored once.

A text's words (separated by white space, each led by the word mark) are
segmented into vocabulary pieces so that the summed log-probability is
largest; ties go to fewer pieces.  The best score of a word's first ``i``
characters depends on those characters alone.  The distinct new words of a
batch are therefore walked as a trie, depth first: a word that shares a prefix
with the one before it goes on from the scores already on the path, and the
number of pieces at its end is stored for every later occurrence.

No rows are shuffled.  A task keeps at most ``MOST_WORDS`` stored counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import bounded

WORD_MARK = "▁"
MOST_WORDS = 500_000


def zipf_vocabulary(pieces: Iterable[str]) -> dict[str, float]:
    """Log-probabilities of ``pieces``, given in order of falling frequency,
    by Zipf's law: the n-th is n times rarer than the first."""
    ranked = dict.fromkeys(p for p in pieces if p)
    total = math.log(sum(1 / n for n in range(1, len(ranked) + 1)) or 1)
    return {p: -math.log(n) - total for n, p in enumerate(ranked, 1)}


def sentencepiece_vocabulary(model_file: str) -> dict[str, float]:
    """``zipf_vocabulary`` of a SentencePiece model's ordinary pieces, which
    such a file lists by falling frequency."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    return zipf_vocabulary(model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i))


class PrefixCounter:
    """Piece counts of words; the path of the current word in the trie holds
    (score, minus pieces) for each of its prefixes.

    A character at which no piece ends becomes its UTF-8 bytes, one token
    each, every byte less likely than any piece.
    """

    def __init__(self, vocabulary: dict[str, float]):
        self.byte = min(vocabulary.values(), default=0.0) - 1.0
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.counts: dict[str, int] = {}

    def add(self, words: Iterable[str]) -> None:
        """Store the counts of ``words``."""
        ends = self.pieces.iter if len(self.pieces) else lambda word: ()
        path, last = [(0.0, 0)], ""
        for word in sorted(words):
            known = shared = len(commonprefix((last, word)))
            del path[shared + 1 :]
            for at, (size, score) in ends(word):
                if at >= shared:
                    if known < at:
                        self._spell(word, path, at)
                    before = path[at + 1 - size]
                    found = (before[0] + score, before[1] - 1)
                    if known <= at:
                        path.append(found)
                        known = at + 1
                    elif found > path[known]:
                        path[known] = found
            if known < len(word):
                self._spell(word, path, len(word))
            self.counts[word] = -path[-1][1]
            last = word

    def _spell(self, word: str, path: list[tuple[float, int]], end: int) -> None:
        """Go on along the path to ``end`` byte by byte."""
        for char in word[len(path) - 1 : end]:
            size = len(char.encode())
            path.append((path[-1][0] + size * self.byte, path[-1][1] - size))

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(words, tokens) of each text."""
        split = [[WORD_MARK + w for w in (text or "").split()] for text in texts]
        if len(self.counts) > MOST_WORDS:
            self.counts.clear()
        self.add(set().union(*split).difference(self.counts))
        return [(len(words), sum(map(self.counts.__getitem__, words))) for words in split]


def count_tokens(
    docs: DataFrame, vocabulary: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_words`` and ``n_tokens``.

    A NULL or blank text has none of either; repeated rows give repeated
    results; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(shared.value)
        for batch in bounded(batches, 1):
            words, tokens = zip(*counter.count(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["id", "n_words", "n_tokens"],
            )

    kind = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(count, f"id {kind}, n_words long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
