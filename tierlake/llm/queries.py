"""The operators applied to a folder of corpus tables.

Each function takes the session and a folder with ``documents``, ``embeddings``
and ``labels`` as ``<name>.parquet``, works on whole tables and returns one
DataFrame.  Vocabulary files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import (
    collision_search,
    hyperminhash,
    identifiers,
    licenses,
    likelihood,
    mixing,
    packing,
    simhash,
    threshold_search,
    token_counts,
    toxicity,
)

TOXIC_FROM = 0.7


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def masked_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is to a network trained on all of them."""
    docs = _table(spark, sf_dir, "documents")
    return likelihood.score_documents(docs, likelihood.fit_network(docs))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents packed into training sequences of up to 1024 tokens, with a
    checksum of every piece's token ids."""
    ranks = packing.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))
    special = packing.read_special_tokens(vocabulary_file("byte_bpe_50k.json"))
    packed = packing.pack_documents(_table(spark, sf_dir, "documents"), ranks, special=special)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "tier", "step", "step_group",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector by cosine."""
    return collision_search.nearest_by_collisions(_table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0, 5)


def largest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector with the
    others, over components in whole 64ths."""
    return threshold_search.largest_products(_table(spark, sf_dir, "embeddings"), F.col("id") % 20 == 0, 20)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose fingerprints of three-word shingles are linked by steps
    of at most two bits."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def shared_shingle_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by steps of at least 85 % of their three-word shingles in
    common."""
    return hyperminhash.near_duplicates(_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the
    labels of the held-out third, and its offending sentences."""
    docs, held_out = _table(spark, sf_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_on_sample(docs, _table(spark, sf_dir, "labels"), among=~held_out)
    scored = toxicity.score_documents(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending"
    )


def personal_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal identifiers in each document: numbers by known format, a digest
    of these, and all places."""
    found = identifiers.find_identifiers(_table(spark, sf_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < len(identifiers.PATTERNS))
    count = lambda number: F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")
    return found.select(
        "doc_id",
        *[count(number).alias(f"n_{kind}") for number, kind in enumerate(identifiers.PATTERNS)],
        F.sha2(identifiers.describe_spans(known), 256).alias("base_sha256"),
        identifiers.describe_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3
    in turn and are repeated three times at most."""
    mixed = mixing.mix_sources(_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "parts")


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that each document names, with the places of three common
    phrases and the priority of the clearest statement as a score."""
    found = licenses.scan_licenses(_table(spark, sf_dir, "documents"))
    labels = lambda column: F.array_sort(F.array_distinct(F.transform(column, lambda x: x["label"])))
    starts = F.transform("phrases", lambda x: x["start"])
    clearest = F.array_max(F.transform("detections", lambda x: x["priority"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(labels("phrases"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels("phrases"), labels("detections"))), ",").alias("labels"),
        (F.coalesce(clearest, F.lit(0)) / licenses.CLEAREST).alias("score"), "detections",
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of each document under a unigram vocabulary."""
    vocabulary = token_counts.sentencepiece_vocabulary(vocabulary_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), vocabulary)
