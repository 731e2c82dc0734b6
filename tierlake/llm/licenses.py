"""License statements found by ordered signature rules.

Every rule (``license_rules``) is a regular expression over a text's words in
normal form (lower case, one blank between words), with a label and a priority.
A rule runs only if its keyword is one of the text's words.  Of two detections, one of which lies inside
the other's interval, the rule of higher priority stays; at equal priority the
longer one does.  So "GNU Lesser General Public License version 3" is reported
as such and not as several licenses whose names it contains.

The work is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm import license_rules
from tierlake.llm.batches import bounded, words_of

# Phrases that always count, wherever they stand, and the labels they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The highest priority of a rule.
CLEAREST = 5


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern
    priority: int


def signature_rules(lines: str = license_rules.RULES) -> list[Rule]:
    """The rules that ``lines`` state, highest priority first."""
    rules = []
    for line in lines.splitlines():
        if line and not line.startswith("#"):
            priority, keywords, label, pattern = line.split(" ", 3)
            for name, fragment in license_rules.FRAGMENTS.items():
                pattern = pattern.replace(name, fragment)
            whole = re.compile(rf"(?<!\S)(?:{pattern})(?!\S)".encode())
            rules.append(Rule(label, frozenset(keywords.encode().split(b"|")), whole, int(priority)))
    return sorted(rules, key=lambda r: -r.priority)


def detect(words: list[bytes], rules: list[Rule]) -> list[tuple[int, int, str, int]]:
    """(first word, end word, label, priority) of every detection that no other
    one contains and outranks, in order of place."""
    present = frozenset().union(*(r.keywords for r in rules)).intersection(words)
    if not present:
        return []
    text = b" ".join(words)
    found = {
        (m.start(), m.end(), rule.label, rule.priority)
        for rule in rules if not present.isdisjoint(rule.keywords) for m in rule.pattern.finditer(text)
    }
    # None of the intervals kept so far contains another, so their starts and
    # their ends rise together, and only the neighbours of a hit can clash.
    starts: list[int] = []
    kept: list[tuple[int, int, str, int]] = []
    for hit in sorted(found, key=lambda h: (-h[3], h[0] - h[1], h)):
        after, behind = bisect_left(starts, hit[0]), bisect_right(starts, hit[0])
        inside = behind and kept[behind - 1][1] >= hit[1]
        around = after < len(kept) and kept[after][1] <= hit[1]
        if not inside and not around:
            starts.insert(behind, hit[0])
            kept.insert(behind, hit)
    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    word = lambda at: int(np.searchsorted(blanks, at))
    return [(word(a), word(b) + 1, label, priority) for a, b, label, priority in kept]


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(first word, label) wherever the words of a phrase stand in a row."""
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.encode().split()
        at = -1
        try:
            while True:
                at = words.index(parts[0], at + 1)
                if words[at : at + len(parts)] == parts:
                    found.append((at, label))
        except ValueError:
            continue
    return sorted(found)


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("priority", pa.int32())])
PLACE = pa.struct([("start", pa.int64()), ("label", pa.string())])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``phrases`` (start, label)
    and ``detections`` (start, end, label, priority); places count words from
    0, ends are exclusive.

    A NULL text is an empty one, without words or detections; a very long text
    takes time in proportion to its length; repeated rows give repeated results;
    other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        for batch in bounded(batches, 1):
            counts, phrases, detections = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                counts.append(len(words))
                phrases.append([{"start": a, "label": b} for a, b in phrase_places(words)])
                detections.append([dict(zip(("start", "end", "label", "priority"), h)) for h in detect(words, rules)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(phrases, pa.list_(PLACE)),
                 pa.array(detections, pa.list_(SPAN))],
                ["id", "n_words", "phrases", "detections"],
            )

    scanned = source.mapInArrow(
        run,
        f"id {kind}, n_words long, phrases array<struct<start: long, label: string>>, "
        "detections array<struct<start: long, end: long, label: string, priority: int>>",
    )
    return scanned.withColumnRenamed("id", id_col)
