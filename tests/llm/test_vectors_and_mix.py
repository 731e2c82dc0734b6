"""Vector searches and the source mix against brute force, and the pipeline."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierlake.llm import collision_search, mixing, threshold_search

VECTORS = "vec_id long, embedding array<float>, rank string, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    rows = (centres[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    rows[100:140] = rows[100]  # copies, so that ties are decided by id
    found = {i: r for i, r in enumerate(rows.tolist())}
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [float("inf")] * 16), (None, found[0]), (7, found[7])]
    return spark.createDataFrame([(i, v, "x", None) for i, v in [*found.items(), *odd]], VECTORS), found


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_collision_search_recall(vectors):
    table, found = vectors
    ids, m = np.array(list(found)), np.array(list(found.values()))
    rows = by_query(collision_search.nearest_by_collisions(table, F.col("id") % 50 == 0, 5).collect())
    assert sorted(rows) == [i for i in found if i % 50 == 0]
    hits = 0
    for q, near in rows.items():
        cosine = m @ m[q] / np.sqrt((m * m).sum(1) * (m[q] @ m[q]))
        cosine[q] = -2
        best = np.lexsort((ids, -np.round(cosine, 12)))[:5].tolist()
        hits += len(set(best) & {i for i, _ in near})
        assert np.allclose([s for _, s in near], cosine[[i for i, _ in near]])
    assert hits >= 0.9 * 5 * len(rows)
    assert [i for i, _ in rows[100]] == [101, 102, 103, 104, 105]


def test_threshold_search_is_exact(vectors):
    table, found = vectors
    whole = np.floor(64 * np.array(list(found.values()))).astype(int)
    rows = by_query(threshold_search.largest_products(table, F.col("id") % 20 == 0, 20).collect())
    assert 5001 not in rows and 5000 not in rows
    for q in range(0, 3000, 20):
        score = np.append(whole @ whole[q], 0)  # the zero vector takes part
        score[q] = -(10**9)
        best = np.lexsort((np.arange(3001), -score))[:20]
        assert rows[q] == [(5001 if i == 3000 else int(i), int(score[i])) for i in best]


def test_large_and_empty_vectors_take_part_or_not(spark):
    # Whole 64ths whose products are beyond what doubles tell apart.
    rows = [(0, [2.0**24, 1 / 64]), (1, [2.0**24, 0.0]), (2, [2.0**24, 1 / 64]), (3, [2.0**24, 2 / 64]), (4, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = threshold_search.largest_products(table, F.col("id") % 4 == 0, 3).collect()
    assert [(r.vec_id, r.score) for r in sorted(found)] == [(3, 2**60 + 2), (2, 2**60 + 1), (1, 2**60)]


def test_searches_of_few_or_no_vectors(spark, vectors):
    few = spark.createDataFrame([(0, [1.0, 2.0], "", ""), (1, [2.0, 1.0], "", "")], VECTORS)
    for search in (collision_search.nearest_by_collisions, threshold_search.largest_products):
        assert [(r.query_id, r.vec_id) for r in search(few, F.col("id") == 0, 5).collect()] == [(0, 1)]
        assert search(few.limit(0), F.col("id") == 0, 5).count() == 0


def test_share_out_caps_and_reshares():
    assert mixing.share_out([10, 100, 100], [5, 1, 1], 3) == [30, 90, 90]
    assert mixing.share_out([100, 100], [1, 3], 3) == [50, 150]


def test_permutation_and_quotas():
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permute(np.arange(n), n, 5)) == list(range(n))
    dealt = mixing.split_quotas([1000, 0, 333], 7, 1)
    assert dealt.sum(0).tolist() == [1000, 0, 333]
    assert dealt.sum(1).max() - dealt.sum(1).min() <= 3


def test_mix_meets_targets_to_the_word(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(["w"] * int(n)), str(rng.choice(["a", "b", "c"])), "x") for i, n in enumerate(rng.integers(0, 900, 300))]
    rows += [(300, None, "a", "x"), (301, "one two", None, "x"), (302, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mixing.mix_sources(docs, block_words=64, shard_words=5000)
    found = {r.doc_id: r for r in mixed.collect()}
    taken, target = Counter(), {}
    for i, text, source, _ in rows:
        assert found[i].taken <= 3 * found[i].size == 3 * len((text or "").split())
        taken[source] += found[i].taken
        target[source] = found[i].target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    again = mixing.mix_sources(docs.repartition(7), block_words=64, shard_words=5000).collect()
    assert {r.doc_id: r for r in again} == found
    texts = Counter()
    for r in mixing.mixed_documents(docs, mixed).collect():
        texts[r.doc_id] += len(re.findall(r"\S+", r.text))
    assert texts == Counter({i: r.taken for i, r in found.items() if r.taken})
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_takes_each_row_by_its_own_plan(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{i}_{k}" for k in range(n)) for i, n in enumerate(rng.integers(1, 400, 60).tolist())]
    rows = [(None if i % 2 else 5, t, "ab"[i % 3 == 0]) for i, t in enumerate(texts)]
    rows += [rows[1], rows[1], (None, None, "a"), (None, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, block_words=16, shard_words=2000)
    words = sum(len(r.text.split()) for r in mixing.mixed_documents(docs, mixed).collect())
    assert words == sum(r.taken for r in mixed.collect()) > 0


def test_pipeline_on_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(200)]
    texts = [None, "", "word"] + [" ".join(rng.choice(words, 60)) for _ in range(40)]
    # A made-up insult marks the toxic documents.
    texts += [" ".join([*rng.choice(words, 20), "grobnak", "grobnak"]) for _ in range(20)] + texts[5:8]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int("grobnak" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert not any("grobnak" in (texts[i] or "") for i in kept) and not kept & {63, 64, 65}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
