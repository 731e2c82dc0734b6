"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order.  Each takes (spark, docs, sf_dir) and
returns a DataFrame; ``run`` writes every result to the shared folder and hands
it to the next stage, so a stage starts from files and not from the work of
executors that may be gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.llm import identifiers, mixing, packing, simhash, toxicity
from tierlake.llm.batches import keep
from tierlake.llm.queries import TOXIC_FROM, vocabulary_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labels does not take for toxic."""
    model = toxicity.fit_on_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash.keep_one_of_each(docs)


def redact_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal identifiers replaced by their kind."""
    return identifiers.redact_identifiers(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or cut so that sources have their target weights."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in training sequences."""
    ranks = packing.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))
    special = packing.read_special_tokens(vocabulary_file("byte_bpe_50k.json"))
    return packing.pack_documents(docs, ranks, special=special)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("redact identifiers", redact_identifiers),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), "corpus")
    return docs
