"""How likely customers are to order again soon."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans.common import Tables, with_order_day
from tierlake.session import workspace

FEATURES = ["recency", "tenure", "days", "days_90", "days_365", "pace"]


def buying_habits(days: DataFrame, start: datetime.date, period: int) -> DataFrame:
    """Per customer with a buying day before ``start``: habits up to then, and
    whether the ``period`` days from ``start`` hold a buying day (``bought``)."""
    ago = F.datediff(F.lit(start), "order_day")
    before = days.withColumn("_ago", ago).where(F.col("_ago") > -period)
    past = F.when(F.col("_ago") > 0, F.col("_ago"))
    habits = before.groupBy("CustomerKey").agg(
        F.min(past).alias("_last"), F.max(past).alias("_first"), F.count(past).alias("_days"),
        F.count_if(past <= 90).alias("_90"), F.count_if(past <= 365).alias("_365"),
        F.max(F.col("_ago") <= 0).alias("bought"),
    ).where(F.col("_last").isNotNull())
    return habits.select(
        "CustomerKey", "bought",
        F.log1p("_last").alias("recency"), F.log1p("_first").alias("tenure"), F.log1p("_days").alias("days"),
        F.log1p("_90").alias("days_90"), F.log1p("_365").alias("days_365"),
        # Time since the last buying day against the usual time between two.
        F.log1p(F.col("_last") * F.col("_days") / F.col("_first")).alias("pace"),
    )


def purchase_propensity(spark: SparkSession, source_dir: str, period: int = 90, past_periods: int = 3) -> DataFrame:
    """Probability that each earlier customer orders in the last ``period`` days,
    and whether they did.  A logistic regression learns from the periods before
    those days how habits lead to orders; nothing later reaches it.  Without an
    earlier period to learn from, every score is 0.5."""
    lines = with_order_day(Tables(spark, source_dir).order_lines.where("CustomerKey IS NOT NULL"), valid_only=True)
    # Stored once: every period before and after the start is taken from them.
    path = workspace(spark, "buying-days")
    lines.select("CustomerKey", "order_day").distinct().write.parquet(path)
    days = spark.read.schema("CustomerKey BIGINT, order_day DATE").parquet(path)
    latest = days.agg(F.max("order_day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "CustomerKey BIGINT, bought BOOLEAN, score DOUBLE")
    start = latest - datetime.timedelta(days=period - 1)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = days.where(F.col("order_day") < F.lit(start))
    past = [buying_habits(known, start - datetime.timedelta(days=period * n), period) for n in range(1, past_periods + 1)]
    examples = past[0]
    for more in past[1:]:
        examples = examples.unionByName(more)
    examples = vectors.transform(examples).select("features", F.col("bought").cast("double").alias("label"))
    customers = buying_habits(days, start, period)
    if examples.isEmpty():
        return customers.select("CustomerKey", "bought", F.lit(0.5).alias("score"))
    model = LogisticRegression(regParam=0.001).fit(examples)
    # The score is a plain expression: a plan that held the model would also hold
    # its training summary, and with it the session, which cannot be serialised.
    logit = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        logit = logit + F.col(name) * float(weight)
    # Sums of floating-point numbers depend on their order; rounding hides that.
    score = F.round(1 / (1 + F.exp(-logit)), 6)
    return customers.select("CustomerKey", "bought", score.alias("score"))
