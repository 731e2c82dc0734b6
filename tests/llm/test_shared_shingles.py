"""Groups of documents with common shingles against all pairs.  All texts are
made up."""

from collections import defaultdict

import numpy as np

from tierlake.llm import hyperminhash


def plain_groups(rows, percent, size):
    """(id, shingles, smallest linked id) by comparing all pairs of sets."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        runs = zip(*(words[k:] for k in range(size))) if len(words) >= size else [words] if words else []
        sets[i] = frozenset(map(tuple, runs))
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(s), find(i)) for i, s in sets.items())


def check(spark, texts, percent=85, shingle=3):
    docs = spark.createDataFrame([(i, t, {"x": 1}) for i, t in enumerate(texts)], "doc_id long, text string, n map<string,int>")
    rows = hyperminhash.near_duplicates(docs, percent, shingle).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == plain_groups(enumerate(texts), percent, shingle)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        place = rng.integers(len(words))
        words[place : place + 1] = [f"w{n}" for n in rng.integers(0, 9_999, rng.integers(0, 3))]
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    odd = [None, "", " \n", "one", "ONE", "one two", "a b c", "A b\tc", "ü " * 9, "x" * 50_000, "long " * 50_000]
    bases = [[f"w{n}" for n in rng.integers(0, 9_999, size)] for size in (4, 9, 14, 20, 60, 300, 2_000)]
    check(spark, odd + [edited(rng, base, edits) for base in bases for edits in (0, 0, 1, 1, 2, 3, 9)])


def test_crowd_of_near_copies(spark):
    """Most copies are linked only through the text they come from, or not at all."""
    rng = np.random.default_rng(4)
    base = [f"w{n}" for n in rng.integers(0, 9_999, 80)]
    texts = [edited(rng, base, rng.integers(1, 5)) for _ in range(400)]
    check(spark, texts)
    # Two of the copies as the starts of crowds of their own, and the base itself.
    check(spark, [edited(rng, t.split(), n) for t in texts[:2] for n in rng.integers(0, 4, 120)] + [" ".join(base)], 80, 2)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "e f g h"), (None, "a b c d"), (None, "x y z"), (0, "E f g h")]
    found = hyperminhash.near_duplicates(spark.createDataFrame(rows, "id int, body string"), id_col="id", text_col="body")
    assert sorted(map(str, ((r.id, r.component_id) for r in found.collect()))) == sorted(
        map(str, [(1, 1), (1, 0), (None, 1), (None, None), (0, 0)])
    )
    assert hyperminhash.near_duplicates(found.selectExpr("id doc_id", "'' text").limit(0)).collect() == []


def test_estimate_follows_the_share_of_common_shingles():
    rng, stand_ins = np.random.default_rng(5), hyperminhash._stand_ins()
    for size in (40, 3_000):
        estimates = []
        for _ in range(60):
            hashes = rng.integers(0, 1 << 63, size * 12 // 10).astype(np.uint64)
            a, b = (hyperminhash.registers(np.sort(h), stand_ins)[None] for h in (hashes[:size], hashes[-size:]))
            estimates.append(hyperminhash.estimated_similarity(a, b, *np.full((2, 1), size))[0])
        assert abs(np.mean(estimates) - 8 / 12) < 0.03
