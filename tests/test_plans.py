"""Physical plans: curation stays a single scan-project-write stage,
lookups broadcast their small dimensions, and filters on gold views reach
the Parquet scan."""

from tierlake.plans import sales
from tierlake.plans.curation import RETAIL_TABLES
from tierlake.sources.parquet import write_parquet
from tierlake.sources.views import create_schema, create_view
from tierlake.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_shuffle_and_no_python(spark, small_dir):
    for spec in RETAIL_TABLES:
        text = plan_text(spec.curate(read_table(spark, small_dir, spec.source)))
        assert "Exchange" not in text, spec.name
        assert "Python" not in text and "ArrowEval" not in text, spec.name


def test_dimension_lookups_are_broadcast(spark, small_dir):
    df = sales.monthly_sales_by_territory(spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_gold_view_pushes_filters_and_prunes_columns(spark, small_dir, scratch):
    path = scratch + "/silver/sales"
    spec = [s for s in RETAIL_TABLES if s.name == "sales"][0]
    write_parquet(spec.curate(read_table(spark, small_dir, "order_lines")), path)
    create_schema(spark, "gold_plan", scratch + "/gold_plan.db")
    view = create_view(spark, "sales", path, "gold_plan")
    q = spark.table(view).where("TerritoryKey = 5").select("OrderNumber")
    text = plan_text(q)
    assert "PushedFilters: [IsNotNull(TerritoryKey), EqualTo(TerritoryKey,5)]" in text
    assert "ReadSchema: struct<OrderNumber:string,TerritoryKey:bigint>" in text


def test_year_filter_reads_one_partition(spark, small_dir):
    from tierlake.plans import lake

    df = lake.sales_by_order_year_partitioned(spark, small_dir)
    text = plan_text(df.where("order_year = 2022"))
    assert "PartitionFilters: [isnotnull(order_year" in text and "(order_year#" in text
    years = {r.order_year for r in df.where("order_year = 2022").select("order_year").distinct().collect()}
    assert years == {2022}
