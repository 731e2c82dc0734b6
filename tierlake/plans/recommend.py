"""Products that customers may want next."""

from __future__ import annotations

import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.plans.common import Tables, with_order_day
from tierlake.session import workspace

RESULT = "CustomerKey BIGINT, rank INT, ProductKey BIGINT"
LARGEST = 2**31 - 1  # number of a customer or product in a factorisation


def _numbered(pairs: DataFrame, key: str, path: str, buckets: int = 1024) -> DataFrame:
    """The distinct values of ``key``, each with a small ``number`` of its own."""
    keys = pairs.select(key).distinct().withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    keys.select(key, (place * buckets + F.col("_bucket")).alias("number")).write.parquet(path)
    return pairs.sparkSession.read.parquet(path)


def suggest_products(bought: DataFrame, k: int = 10, factors: int = 24, seed: int = 1) -> DataFrame:
    """The ``k`` products that suit each customer best among those they have not
    bought: ``CustomerKey``, ``rank`` from 1 and ``ProductKey``.

    ``bought`` has a row per purchase of ``CustomerKey`` and ``ProductKey``, whole
    numbers.  Customers and products are placed by matrix
    factorisation so that those that go together are close.  A customer gets fewer
    than ``k`` rows only if there are no more products.
    """
    spark, root = bought.sparkSession, workspace(bought.sparkSession, "purchases")
    # Stored once: every step below reads them again.
    counts = bought.groupBy("CustomerKey", "ProductKey").agg(F.log1p(F.count(F.lit(1))).alias("times"))
    counts.write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    # The factorisation takes numbers within 32 bits, which keys may exceed.
    keys = ["CustomerKey", "ProductKey"]
    ends = pairs.agg(*[end(key).alias(f"{end.__name__}_{key}") for key in keys for end in (F.min, F.max)]).first()
    wide = [key for key in keys if ends[f"max_{key}"] is not None and max(ends[f"max_{key}"], -ends[f"min_{key}"]) > LARGEST]
    numbers = {key: _numbered(pairs, key, f"{root}/{key}") for key in wide}
    for key, known in numbers.items():
        pairs = pairs.join(known, key).drop(key).withColumnRenamed("number", key)
    model = ALS(
        rank=factors, maxIter=10, regParam=0.05, alpha=20.0, implicitPrefs=True, seed=seed,
        userCol="CustomerKey", itemCol="ProductKey", ratingCol="times",
    ).fit(pairs)
    # Products they have are among the best: as many more are asked for as a customer
    # has, in groups of customers with up to 16, 32, 64, ... products.
    group = F.greatest(F.lit(4), F.ceil(F.log2(F.count(F.lit(1)))))
    sizes = pairs.groupBy("CustomerKey").agg(group.alias("group"))
    found = None
    for (number,) in sorted(sizes.select("group").distinct().collect()):
        best = model.recommendForUserSubset(sizes.where(F.col("group") == number), k + 2**number)
        best = best.select("CustomerKey", F.posexplode("recommendations").alias("place", "r")).select("CustomerKey", "place", "r.ProductKey")
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("CustomerKey").orderBy("place"))
    new = found.join(pairs, ["CustomerKey", "ProductKey"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= k)
    for key, known in numbers.items():
        new = new.withColumnRenamed(key, "number").join(known, "number").drop("number")
    return new.select(F.col("CustomerKey").cast("long"), "rank", F.col("ProductKey").cast("long"))


def recommend_products(spark: SparkSession, source_dir: str, period: int = 90) -> DataFrame:
    """Ten suggestions for every customer, learned from all lines ordered before the
    last ``period`` days."""
    lines = with_order_day(Tables(spark, source_dir).order_lines.where("CustomerKey IS NOT NULL"), valid_only=True)
    latest = lines.agg(F.max("order_day")).first()[0]
    known = lines.where(F.col("order_day") <= F.lit(latest) - datetime.timedelta(days=period)) if latest else lines
    if known.isEmpty():
        return spark.createDataFrame([], RESULT)
    return suggest_products(known)
