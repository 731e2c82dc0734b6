"""Repair of conversations and runs within texts against brute force.  All turns
and texts are made up."""

import re
from heapq import heappop, heappush

import numpy as np

from tierlake.llm import tandem_runs, turn_repair

# "edit" and "runs" clash with names that the operators use.
TURNS = "conv_id string, turn int, role string, text string, edit map<string,int>"


def cheapest(turns):
    """Dijkstra over whole sequences of edits."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, roles = heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        options = [(3, "I", i, roles + r) for r in "ua"]
        if i < len(turns):
            initial, fault = turns[i]
            more = 3 if fault == turn_repair.TRUNCATED else 0
            options.append((4, "D", i + 1, roles))
            if fault not in (turn_repair.BLANK, turn_repair.DUPLICATE):
                options += [(more, "K", i + 1, roles + initial)] + [(3 + more, "R", i + 1, roles + r) for r in "ua"]
        for more, letter, j, new in options:
            if re.fullmatch("(s?(ua)*u?)?", new):
                heappush(heap, (cost + more, audit + letter, j, new))


def test_cheapest_edits_in_stretches_of_any_length():
    rng = np.random.default_rng(1)
    for _ in range(400):
        turns = tuple((str(r), int(f)) for r, f in zip(rng.choice(list("suuaat"), 9), rng.choice([0, 0, 0, 1, 2, 3], 9)))
        for size in (1, 4, 9):
            ends, moves = turn_repair.COMPLETE, []
            for start in sorted(range(0, 9, size), reverse=True):
                found, ends = turn_repair.cheapest_edits(turns[start : start + size], ends)
                moves = found + moves
            audit, state = "", turn_repair.START
            for move in moves:
                audit, state = audit + move[state][:-1], int(move[state][-1])
            audit += "I" * len(turn_repair._endings(state))
            assert (ends[turn_repair.START], audit) == cheapest(turns)


def test_conversations_are_repaired(spark):
    rows = [
        ("fine", 0, "system", "Be brief."), ("fine", 1, "user", "Why?"), ("fine", 2, "assistant", "So."),
        ("gap", 5, "assistant", "Yes."), ("gap", 1, "user", "Is it"), ("gap", 5, "assistant", "Yes."),
        ("blank", 0, None, None), ("blank", None, "user", " \n"),
        ("tool", 0, "user", "Sum?"), ("tool", 1, "tool", "4!"),
        (None, 7, "user", "Alone?"),
    ]
    table = spark.createDataFrame([(*r, {"x": 1}) for r in rows], TURNS)
    found = {r.conv_id: r for r in turn_repair.repair_conversations(table).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert counts == {
        "fine": (0, 0, 0, 0, 0, 0, "KKK"),
        "gap": (3, 0, 1, 1, 1, 7, "KKD"),
        "blank": (0, 2, 0, 0, 1, 8, "DD"),
        "tool": (0, 0, 0, 0, 1, 3, "KR"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    turns = {(r.conv_id, r.place): (r.role, r.text, r.edit) for r in turn_repair.repaired_turns(table).collect()}
    assert turns["tool", 1] == ("assistant", "4!", "R")
    assert turns[None, 1] == ("assistant", "", "I")
    assert ("blank", 0) not in turns and len(turns) == 9
    assert turn_repair.repair_conversations(table.limit(0)).collect() == []


def test_long_conversation_goes_through_in_batches(spark):
    rows = spark.range(30_000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    (row,) = turn_repair.repair_conversations(rows.where("id != 9000")).collect()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3) and len(row.audit) == 30_000


def plain_runs(words, length, periods):
    found = {}
    for q in range(1, len(words) // periods + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(length, periods * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = np.random.default_rng(2)
    for trial in range(1500):
        words = rng.integers(0, rng.integers(1, 4), rng.integers(0, 60))
        if trial % 3 == 0:
            words = np.tile(words, 4)
        length, periods = [(6, 4), (4, 2), (2, 2), (9, 3)][trial % 4]
        assert list(map(tuple, tandem_runs.runs_of(words, length, periods).tolist())) == plain_runs(words.tolist(), length, periods)


def test_runs_of_documents(spark):
    texts = [None, "", " \n", "na " * 6, "x " + "do re mi " * 5 + "fa", "a b c", "ü " * 200_000, "a b c"]
    docs = spark.createDataFrame([(i, t, {"x": 1}) for i, t in enumerate(texts)], "doc_id int, text string, runs map<string,int>")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in tandem_runs.find_runs(docs).collect()}
    assert found == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 6, 1)], "na"), 4: ([(1, 15, 3)], "x do re mi fa"),
        5: ([], "a b c"), 6: ([(0, 200_000, 1)], "ü"), 7: ([], "a b c"),
    }
    assert tandem_runs.find_runs(docs.limit(0)).collect() == []
