"""Documents packed into training sequences of several context lengths.

Documents become token ids, each followed by an end token.  Whole windows of
the longest length are cut off first; what remains goes to the shortest tier
that holds it (a tier is a context length, each half the next).  Every tier is
then packed, the longest first: an item opens a window, and the gap behind it
is filled from shorter tiers, with whole items as long as one fits and else
with the beginning of one, whose rest returns to the tiers.  Windows are
therefore full, except for the last one of a task.

Windows of a tier are grouped into training steps with equally many tokens.
Within a step they are dealt to the step's groups by attention cost (the sum
of squared piece lengths), so that no group waits long for another.

Each task packs the documents it reads; no text is shuffled.
"""

from __future__ import annotations

import base64
import json
import re
import uuid
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import bounded

TIERS = (128, 256, 512, 1024)
# The split pattern of the byte-level vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that Unicode calls white space.  No piece goes on from another
# character to one of these, so a text may be cut there first.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
MOST_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids from a rank file: lines of a base64 token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_special_tokens(path: str) -> dict[str, int]:
    """Texts that are one token wherever they occur, with their ids, from a
    tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Encoder(dict):
    """Token ids of texts, as unsigned 32-bit little-endian bytes.

    The ids of a word do not depend on its neighbours, and most words of a
    corpus recur, so each word's ids are kept (up to ``MOST_WORDS`` words) and
    a text's ids are joined from those.  ``special`` texts are tokens of their
    own; what stands before and after one is encoded by itself.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        super().__init__()
        self.special = {text: array("I", [token]).tobytes() for text, token in special.items()}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.cuts = re.compile(f"({'|'.join(longest_first)})" if special else r"(?!)")
        self.encode = tiktoken.Encoding(
            "ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = ids = array("I", self.encode(word)).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        plain = lambda part: b"".join(map(self.__getitem__, WORDS.findall(part)))
        if not self.cuts.search(text):
            return plain(text)
        return b"".join(self.special[part] if part in self.special else plain(part) for part in self.cuts.split(text))


# The encoder of the last broadcast vocabulary: a worker process that runs
# several tasks goes on with the words it knows.
_encoders: dict[int, Encoder] = {}


def _encoder(key: int, ranks: dict[bytes, int], special: dict[str, int]) -> Encoder:
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks, special)
    return _encoders[key]


class Packer:
    """Packs items ``(length, document, start)`` into windows of ``tiers``.

    A window is a list of items that lie in it one after the other.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tuple(sorted(tiers))
        self.waiting: dict[int, list[tuple[int, int, int]]] = {t: [] for t in self.tiers}

    def add(self, document: int, length: int) -> Iterator[tuple[int, list]]:
        """Take a document in; full windows of the longest tier come out."""
        longest = self.tiers[-1]
        for start in range(0, length - longest + 1, longest):
            yield longest, [(longest, document, start)]
        self._route(length % longest, document, length - length % longest)

    def _route(self, length: int, document: int, start: int) -> None:
        if length:
            tier = self.tiers[bisect_left(self.tiers, length)]
            insort(self.waiting[tier], (length, document, start))

    def _fill(self, gap: int, below: int) -> tuple[int, int, int] | None:
        """The longest item of tiers up to ``below`` that fits into ``gap``,
        or else the beginning of the shortest one."""
        tiers = [t for t in self.tiers if t <= below and self.waiting[t]]
        for tier in reversed(tiers):
            items = self.waiting[tier]
            if items[0][0] <= gap:
                return items.pop(bisect_left(items, (gap + 1,)) - 1)
        if not tiers:
            return None
        length, document, start = self.waiting[tiers[0]].pop(0)
        self._route(length - gap, document, start + gap)
        return gap, document, start

    def windows(self) -> Iterator[tuple[int, list]]:
        """Pack all that waits.  What is left in a tier's last window, with no
        shorter item to fill it, comes out as it is."""
        for tier in reversed(self.tiers):
            while self.waiting[tier]:
                window = [self.waiting[tier].pop()]
                gap = tier - window[0][0]
                while gap and (item := self._fill(gap, tier)):
                    window.append(item)
                    gap -= item[0]
                yield tier, window


class Steps:
    """Numbers windows and deals them to steps and to groups within a step."""

    def __init__(self, first: int, groups: int, step_tokens: int):
        self.next, self.step, self.groups, self.step_tokens = first, first, groups, step_tokens
        self.open: dict[int, list[list]] = {}

    def add(self, tier: int, window: list) -> Iterator[tuple]:
        windows = self.open.setdefault(tier, [])
        windows.append(window)
        if len(windows) * tier >= self.step_tokens:
            yield from self.close(tier)

    def close(self, tier: int) -> Iterator[tuple]:
        """(sequence, tier, step, group, window) of a tier's open windows."""
        cost = lambda window: -sum(n * n for n, *_ in window)
        for n, window in enumerate(sorted(self.open.pop(tier, []), key=cost)):
            turn, group = divmod(n, self.groups)
            yield self.next, tier, self.step, group if turn % 2 == 0 else self.groups - 1 - group, window
            self.next += 1
        self.step += 1


def pack_documents(
    docs: DataFrame, ranks: dict[bytes, int], end_id: int = 0, tiers: tuple[int, ...] = TIERS,
    groups: int = 8, step_tokens: int = 1 << 16, batch_bytes: int = 8 << 20,
    id_col: str = "doc_id", text_col: str = "text", special: dict[str, int] | None = None,
) -> DataFrame:
    """One row per piece of a document: its id, ``start`` in the document,
    ``length``, ``ids`` (unsigned 32-bit little-endian token ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``tier``
    (the sequence's context length), ``step`` and ``step_group``.

    ``special`` gives texts that are one token and their ids; without it they are
    text like any other.  Each token lies in exactly one piece.  A NULL or empty text is the end
    token alone.  Repeated rows are packed as often as they occur; other
    columns are not read.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast((ranks, special or {})), uuid.uuid4().int
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "tier", "step", "step_group"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(key, *shared.value).ids, np.array([end_id], dtype="<u4").tobytes()
        # Task numbers above the lower 40 bits keep sequence ids apart.
        steps = Steps(TaskContext.get().partitionId() << 40, groups, step_tokens)
        for batch in bounded(batches, 1, batch_bytes):
            packer, tokens, rows = Packer(tiers), [], []

            def emit(dealt, tokens=tokens, rows=rows):
                for sequence, tier, step, group, window in dealt:
                    offset = 0
                    for length, document, start in window:
                        ids = tokens[document]
                        rows.append((document, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset, tier, step, group))
                        offset += length

            for document, text in enumerate(batch.column(1).to_pylist()):
                tokens.append(encode(text or "") + end)
                for tier, window in packer.add(document, len(tokens[-1]) // 4):
                    emit(steps.add(tier, window))
            for tier, window in packer.windows():
                emit(steps.add(tier, window))
            for tier in tiers:
                emit(steps.close(tier))
            document, *columns = zip(*rows)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(document)), *map(pa.array, columns, kinds)], names
            )

    packed = source.mapInArrow(
        run,
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
        "tier int, step long, step_group int",
    )
    return packed.withColumnRenamed("id", id_col)
