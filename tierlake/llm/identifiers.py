"""Personal identifiers in texts: known formats, and others by their context.

Formats with a pattern of their own (addresses of mail and of hosts, payment
cards, phone numbers) are found first.  They are the seeds.  The words around a
seed are lexical patterns ("reach me at _"), and other tokens with digits in the
same place are candidates.  Patterns and tokens form a graph that is scored for a
few rounds: a pattern is accepted if enough of the tokens in its place are known
identifiers, and these tokens are trusted as much as the best accepted pattern
around them.  Tokens that reach high trust count as seeds from then on, so that
they induce patterns of their own.

Everything is DataFrame functions.  The texts are read once; what is joined and
aggregated later are the few tokens with digits.

Repetitions in the patterns are possessive: they match the same texts and need
neither backtracking nor a stack that grows with the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import keep

LOCAL = "A-Za-z0-9._%+-"
NUMBER = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Kinds in their order, with their patterns.  An address starts where its run
# of characters does, or where the address before it ended.
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CONTEXT = "context"
KINDS = [*PATTERNS, CONTEXT]
# A token with a digit or an @ in it.
TOKEN = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, first: Column, combine: Callable[[Column, Column], Column], block: int = 64) -> Column:
    """For each of ``values`` what ``combine`` makes of ``first`` and all values
    before it; ``combine`` is a sum or a maximum, or works like these.

    Adding to an array copies it, so that only short ones are built that way:
    the totals of whole blocks first, then the places within each block.
    """

    def plain(items: Column, start: Column) -> Column:
        add = lambda done, item: F.concat(done, F.array(combine(F.element_at(done, -1), item)))
        return F.slice(F.aggregate(items, F.array(start), add), F.lit(1), F.size(items))

    def blocked(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(block))
        blocks = F.transform(starts, lambda at: F.slice(items, at, F.lit(block)))
        total = lambda b: F.aggregate(F.slice(b, F.lit(2), F.lit(block)), F.get(b, F.lit(0)), lambda x, y: combine(x, y))
        totals = F.transform(blocks, total)
        return F.flatten(F.zip_with(blocks, plain(totals, first), plain))

    return _with(values, lambda items: F.when(F.size(items) > block, blocked(items)).otherwise(plain(items, first)))


def matches(text: Column, pattern: str) -> Column:
    """All matches in ``text``, leftmost first and without overlaps: ``start``
    (in characters, from 0), ``end``, ``found``, and ``before`` and ``after``, the
    text up to the neighbouring matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(pieces: Column) -> Column:
        sizes = F.transform(pieces, lambda p: F.length(p["before"]) + F.length(p["found"]))
        return F.zip_with(pieces, running(sizes, F.lit(0), lambda a, b: a + b), lambda p, at: F.struct(
            (at + F.length(p["before"])).alias("start"), (at + F.length(p["before"]) + F.length(p["found"])).alias("end"),
            p["found"].alias("found"), p["before"].alias("before"), p["after"].alias("after"),
        ))

    def pieces(found: Column) -> Column:
        return _with(F.split(text, pattern, -1), lambda between: F.transform(found, lambda f, i: F.struct(
            F.get(between, i).alias("before"), f.alias("found"), F.get(between, i + 1).alias("after")
        )))

    return _with(found, lambda f: _with(pieces(f), place))


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{NUMBER}(?:\.{NUMBER}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["found"]))
    number = F.lit(KINDS.index(kind))
    return F.transform(valid, lambda m: F.struct(m["start"], number.alias("kind"), m["end"]))


def known_formats(text: Column) -> Column:
    """Spans (``start``, ``kind`` as a number in ``KINDS``, ``end``) of the
    formats with a pattern, in order of place and kind."""
    none = F.lit([]).cast("array<struct<start: int, kind: int, end: int>>")
    # A text without the character that every match contains isn't searched.
    needs = {"email": "@", "ip": ".", "phone": "+"}
    spans = [
        F.when(F.contains(text, F.lit(needs[kind])), _spans(text, kind)).otherwise(none) if kind in needs else _spans(text, kind)
        for kind in PATTERNS
    ]
    return F.array_sort(F.concat(*spans))


def _tokens(text: Column) -> Column:
    """Tokens with a digit or an @, without punctuation around them: ``start``,
    ``end``, ``token`` in lower case, and ``patterns``, in lower case: the two words
    before it, the words on both sides, and the word before it alone if it is a
    label ("Passport:").  A single common word next to a token says nothing."""
    edge = r"^[^A-Za-z0-9@+]++"

    def patterns(m: Column) -> Column:
        # The text before a token begins behind another token or at the start.
        last = F.nullif(F.regexp_extract(m["before"], r"(?<!\S)(\S++)\s*+$", 1), F.lit(""))
        two = F.nullif(F.regexp_extract(m["before"], r"(?<!\S)(\S++)\s++\S++\s*+$", 1), F.lit(""))
        behind = F.nullif(F.regexp_extract(m["after"], r"^\s*+(\S++)", 1), F.lit(""))
        label = F.when(last.rlike("[A-Za-z][:=]$"), last)
        return F.array(F.concat(two, F.lit(" "), last, F.lit(" _")), F.concat(last, F.lit(" _ "), behind), F.concat(label, F.lit(" _")))

    def describe(m: Column) -> Column:
        open_at = F.length(m["found"]) - F.length(F.regexp_replace(m["found"], edge, ""))
        token = F.regexp_replace(F.regexp_replace(m["found"], edge, ""), r"[^A-Za-z0-9]++$", "")
        return F.struct(
            (m["start"] + open_at).alias("start"), (m["start"] + open_at + F.length(token)).alias("end"),
            F.lower(token).alias("token"), F.transform(F.array_compact(patterns(m)), F.lower).alias("patterns"),
        )

    found = F.transform(matches(text, TOKEN), describe)
    return F.filter(found, lambda t: t["end"] > t["start"])


def _seeds(tokens: Column, known: Column) -> Column:
    """``tokens`` with ``seed``: whether one of the ``known`` spans overlaps it."""
    far = F.lit(2**31 - 1)
    events = F.array_sort(F.concat(
        F.transform(known, lambda k: F.struct(
            k["start"].alias("at"), F.lit(-1).alias("token"), k["end"].alias("end"))),
        F.transform(tokens, lambda t, i: F.struct(t["start"].alias("at"), i.alias("token"), t["end"].alias("end"))),
    ))

    def mark(events: Column) -> Column:
        # The furthest end of the known spans up to here, and the next one's start.
        ends = running(F.transform(events, lambda e: F.when(e["token"] < 0, e["end"]).otherwise(0)), F.lit(0), F.greatest)
        starts = F.transform(F.reverse(events), lambda e: F.when(e["token"] < 0, e["at"]).otherwise(far))
        following = F.reverse(running(starts, far, F.least))
        near = F.zip_with(ends, following, lambda e, f: F.struct(e.alias("reach"), f.alias("next")))
        marked = F.zip_with(events, near, lambda e, n: F.struct(
            e["token"].alias("token"), ((n["reach"] > e["at"]) | (n["next"] < e["end"])).alias("seed")))
        # Tokens are in order of place, and so are their events.
        return F.filter(marked, lambda m: m["token"] >= 0)

    return F.zip_with(tokens, _with(events, mark), lambda t, m: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), t["token"].alias("token"), t["patterns"].alias("patterns"),
        m["seed"].alias("seed"),
    ))


def reliable_patterns(
    occurrences: DataFrame, rounds: int = 4, confidence: float = 0.5, seeds: int = 3, trusted: float = 0.7
) -> DataFrame:
    """The ``pattern``s that surround identifiers, from ``occurrences``
    (``pattern``, ``token``, ``seed``: whether the token has a known format).

    A pattern must reach ``confidence`` and surround at least ``seeds`` different
    tokens that are seeds or have reached the trust ``trusted`` in an earlier round.
    """
    edges = keep(
        occurrences.groupBy("pattern", "token").agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed")), "patterns"
    )
    # A token's weight is the logarithm of its count, so that one that is
    # repeated very often doesn't decide alone.
    weight = F.log1p(F.col("n").cast("double"))
    tokens = edges.filter("seed").select("token", F.lit(1.0).alias("trust")).distinct()
    for _ in range(rounds):
        trust = F.coalesce(F.col("trust"), F.lit(0.0))
        patterns = edges.join(tokens, "token", "left").groupBy("pattern").agg(
            (F.sum(weight * trust) / F.sum(weight)).alias("confidence"), F.count_if(trust >= trusted).alias("seeds")
        )
        patterns = keep(patterns.filter((F.col("confidence") >= confidence) & (F.col("seeds") >= seeds)), "patterns")
        tokens = edges.join(patterns.select("pattern", "confidence"), "pattern", "left").groupBy("token").agg(
            F.greatest(F.max(F.col("seed").cast("double")), F.max("confidence")).alias("trust")
        ).filter("trust > 0")
    return patterns.select("pattern", "confidence")


def find_identifiers(
    docs: DataFrame, confidence: float = 0.5, seeds: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``text_hash``, and ``spans`` (``start``,
    ``kind`` as a number in ``KINDS``, ``end``) in order of place and kind.

    A NULL text is an empty one, without spans.  A very long text takes little
    more time than its share of the corpus.  Repeated rows give repeated results;
    other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    digits = F.col("text").rlike("[0-9@]")
    found = keep(
        read.select(
            "id", "text_hash",
            F.when(digits, known_formats(F.col("text"))).alias("base"), F.when(digits, _tokens(F.col("text"))).alias("tokens"),
        ),
        "identifiers",
    )
    near = found.select("id", "text_hash", F.explode(_seeds(F.col("tokens"), F.col("base"))).alias("t"))
    near = near.select("id", "text_hash", "t.start", "t.end", "t.token", "t.seed", F.explode("t.patterns").alias("pattern"))
    patterns = reliable_patterns(near, confidence=confidence, seeds=seeds)
    span = F.struct("start", F.lit(KINDS.index(CONTEXT)).alias("kind"), "end")
    unseen = near.filter(~F.col("seed")).join(patterns, "pattern").groupBy("id", "text_hash").agg(F.collect_set(span).alias("more"))
    unseen = unseen.select(F.col("id").alias("other_id"), F.col("text_hash").alias("other_hash"), "more")
    none = F.lit([]).cast("array<struct<start: int, kind: int, end: int>>")
    joined = found.join(unseen, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("text_hash") == F.col("other_hash")), "left")
    spans = F.array_sort(F.concat(F.coalesce("base", none), F.coalesce("more", none)))
    return joined.select(F.col("id").alias(id_col), "text_hash", spans.alias("spans"))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redacted(text: Column, spans: Column, block: int = 1024) -> Column:
    """``text`` with each of ``spans`` replaced by its kind in brackets;
    overlapping spans become one, named after the first."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        # Characters are counted from the start of a block, not of the text.
        first = F.floor(start / block).cast("int")
        part = F.array_join(F.slice(blocks, first + 1, F.floor(end / block).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(part, start - first * block + 1, end - start)).otherwise("")

    def join(blocks: Column) -> Column:
        # Where the text goes on behind the spans before each one.
        behind = running(F.transform(spans, lambda s: s["end"]), F.lit(0), F.greatest)
        parts = F.zip_with(spans, behind, lambda s, b: F.concat(
            cut(blocks, b, s["start"]), F.when(s["start"] >= b, F.get(names, s["kind"])).otherwise("")))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), cut(blocks, last, F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{block}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _with(blocks, join)).otherwise(text)


def redact_identifiers(
    docs: DataFrame, confidence: float = 0.5, seeds: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with the identifiers in their texts replaced."""
    found = find_identifiers(docs, confidence, seeds, id_col, text_col).filter(F.size("spans") > 0)
    # The columns of ``docs`` go into a struct, so that no name can clash.
    found = found.select(F.col(id_col).alias("id"), "text_hash", "spans").dropDuplicates(["id", "text_hash"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row").getField(text_col)
    same = F.col("row").getField(id_col).eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_hash"))
    clean = F.when(F.col("spans").isNull(), text).otherwise(redacted(text, F.col("spans")))
    joined = rows.join(found, same, "left")
    return joined.select(*[(clean if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
