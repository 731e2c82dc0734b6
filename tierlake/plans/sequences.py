"""What customers typically buy one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans.common import Tables, with_order_day
from tierlake.session import workspace

RESULT = "sequence STRING, length INT, customers BIGINT, share DOUBLE"
# Sequences with the same start are finished by one task only if what follows it in
# all buyers together has at most so many items; larger ones are counted by all tasks.
LOCAL_ITEMS = 200_000


def frequent_sequences(purchases: DataFrame, min_share: float) -> DataFrame:
    """Sequences of two or more ``item`` values that at least ``min_share`` of all
    ``buyer`` values got in that order, each on a later ``day`` than the one before."""
    days = purchases.groupBy("buyer", "day").agg(F.sort_array(F.collect_set("item")).alias("items"))
    baskets = F.transform(F.sort_array(F.collect_list(F.struct("day", "items"))), lambda d: d["items"])
    # Stored once: the search reads them several times.
    path = workspace(purchases.sparkSession, "baskets")
    days.groupBy("buyer").agg(baskets.alias("sequence")).select("sequence").write.parquet(path)
    buyers = purchases.sparkSession.read.parquet(path)
    # A sequence cannot be longer than a buyer's days.
    total, longest = buyers.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    if total == 0:
        return purchases.sparkSession.createDataFrame([], RESULT)
    search = PrefixSpan(minSupport=min_share, maxPatternLength=longest, maxLocalProjDBSize=LOCAL_ITEMS)
    found = search.findFrequentSequentialPatterns(buyers)
    # Items of one day say nothing about order.
    found = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda items: F.size(items) == 1))
    return found.select(
        F.array_join(F.flatten("sequence"), ">").alias("sequence"), F.size("sequence").alias("length"),
        F.col("freq").alias("customers"), (F.col("freq") / total).alias("share"),
    )


def purchase_sequences(spark: SparkSession, source_dir: str, min_share: float = 0.2) -> DataFrame:
    """Product subcategories that at least ``min_share`` of the customers bought in
    that order, with how many customers did."""
    t = Tables(spark, source_dir)
    lines = with_order_day(t.order_lines.where("CustomerKey IS NOT NULL"), valid_only=True)
    known = t.product_catalog.where("ProductSubcategoryKey IS NOT NULL").select("ProductKey", "ProductSubcategoryKey")
    bought = lines.join(known, "ProductKey")
    columns = {"CustomerKey": "buyer", "order_day": "day", "ProductSubcategoryKey": "item"}
    return frequent_sequences(bought.select(*[F.col(c).alias(name) for c, name in columns.items()]), min_share)
