"""Gold jobs: dimensions, the sales fact, KPI marts, key checks and analyses of silver data.

``build_*`` jobs replace the whole table of their model in the shared folder's ``gold`` and return
the published table. The others return DataFrames over silver tables computed in the same
plan, so Catalyst prunes every column a job does not need down to the landed-table scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import audits, models, sketches
from tillflow.operators.joins import materialized
from tillflow.operators.quality import quality_report, raise_on_failure
from tillflow.plans.silver import silver_customers, silver_headers, silver_lines, silver_products
from tillflow.plans.storage import materialize
from tillflow.session import configure, new_run_dir, shared_dir


def sales_fact(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The line fact over silver tables derived from the landed batches under ``root``."""
    return models.sales_item(
        silver_lines(spark, root), silver_headers(spark, root), silver_products(spark, root), extra=extra
    )


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return materialize(df, f"{shared_dir(spark)}/gold", name)


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: SKU renamed to product_id, latest ingestion time per combination."""
    configure(spark)
    return _publish(spark, models.dim_product(silver_products(spark, root)), "dim_product")


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension grouped on id and both contact lists."""
    configure(spark)
    return _publish(spark, models.dim_customer(silver_customers(spark, root)), "dim_customer")


def build_sales_item(spark: SparkSession, root: str) -> DataFrame:
    """Line-grain sales fact with composite id, UTC sale time, description and discount ratio."""
    configure(spark)
    return _publish(spark, sales_fact(spark, root), "sales_item")


def publish_sales_item_strict(spark: SparkSession, root: str, fail_on_fault: bool = False) -> DataFrame:
    """Replace the stored fact unless a line's list price is zero, which has no discount ratio.

    Returns the lines at fault (with ``fail_on_fault`` they raise an error). While there is one, the stored
    fact stays as it was.
    """
    configure(spark)
    fact = materialized(sales_fact(spark, root, extra=("unit_amount",)))
    at_fault = fact.where("unit_amount = 0 and item_quantity > 0 and item_amount is not null")
    faults = at_fault.select("sales_item_id", "product_sku", "item_quantity", "item_amount")
    first = faults.first()
    if first is None:
        _publish(spark, fact.drop("unit_amount"), "sales_item")
    elif fail_on_fault:
        raise ValueError(f"zero list price of {first['product_sku']!r} on line {first['sales_item_id']}")
    return faults


def build_mart_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and mean discount by day of month of the sale time, ordered by day."""
    configure(spark)
    mart = models.mart_daily_kpis(sales_fact(spark, root))
    return _publish(spark, mart, "mart_daily_kpis").orderBy(F.asc_nulls_last("day"))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The day-of-month mart as a DataFrame, without publishing it."""
    configure(spark)
    return models.mart_daily_kpis(sales_fact(spark, root))


def mart_calendar_day_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and mean discount per UTC calendar day."""
    configure(spark)
    return models.mart_calendar_day_kpis(sales_fact(spark, root))


def mart_sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and mean discount per customer per UTC calendar day."""
    configure(spark)
    return models.mart_sales_by_customer(sales_fact(spark, root, extra=("customer_id",)))


def run_quality_checks(spark: SparkSession, root: str, fail_on_failure: bool = False) -> DataFrame:
    """The six key checks (not_null, unique) on dim_product, dim_customer and sales_item.

    The models are published first and checked as published. The report is written below a fresh
    run folder and returned; with ``fail_on_failure`` the run raises when any check fails (after
    the report is written).
    """
    configure(spark)
    report = quality_report(
        [
            (build_dim_product(spark, root), "dim_product", "product_id"),
            (build_dim_customer(spark, root), "dim_customer", "customer_id"),
            (build_sales_item(spark, root), "sales_item", "sales_item_id"),
        ]
    )
    written = materialize(report, new_run_dir(spark, "quality"), "quality_report").orderBy("check_name")
    if fail_on_failure:
        raise_on_failure(written)
    return written


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Top ten SKUs by revenue per calendar month."""
    configure(spark)
    return models.top_products_by_revenue(models.timed_lines(silver_lines(spark, root), silver_headers(spark, root)))


def revenue_by_supplier_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and line count per current supplier per calendar month."""
    configure(spark)
    return models.revenue_by_supplier_month(
        silver_lines(spark, root), silver_headers(spark, root), silver_products(spark, root)
    )


def orphan_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Silver lines whose sale has no silver header (the fact drops them)."""
    configure(spark)
    return audits.orphan_lines(silver_lines(spark, root), silver_headers(spark, root))


def sales_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Silver headers without any silver line (the fact and marts leave them out)."""
    configure(spark)
    return audits.sales_without_lines(silver_headers(spark, root), silver_lines(spark, root))


def unknown_sku_lines(spark: SparkSession, root: str) -> DataFrame:
    """Silver lines whose SKU matches no silver product, per SKU text."""
    configure(spark)
    return audits.unknown_sku_lines(silver_lines(spark, root), silver_products(spark, root))


def unknown_customer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales whose customer matches no silver customer, per customer id."""
    configure(spark)
    return audits.unknown_customer_sales(silver_headers(spark, root), silver_customers(spark, root))


def header_line_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose header total disagrees with the sum of their line amounts."""
    configure(spark)
    return audits.header_line_total_mismatch(silver_headers(spark, root), silver_lines(spark, root))


def late_sales(spark: SparkSession, root: str, lag_days: int = 7) -> DataFrame:
    """Silver sales landed more than ``lag_days`` after they happened."""
    configure(spark)
    return audits.late_sales(silver_headers(spark, root), lag_days)


def approx_distinct_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers and exact sale counts per UTC date."""
    configure(spark)
    return sketches.approx_distinct_customers_by_day(silver_headers(spark, root))


def approx_discount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of the discount ratio per day of month."""
    configure(spark)
    return sketches.approx_discount_quantiles(sales_fact(spark, root))


def approx_top_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKUs on at least one percent of silver line rows."""
    configure(spark)
    return sketches.heavy_hitter_skus(silver_lines(spark, root))


def hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Line count, units and revenue per UTC clock hour of sale time, over the whole fact.

    The batch counterpart of the hourly stream, for reconciling it or rebuilding it from scratch.
    """
    configure(spark)
    fact = models.timed_lines(silver_lines(spark, root), silver_headers(spark, root))
    return models.hourly_revenue(fact).orderBy(F.asc_nulls_last("hour"))


def silver_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per silver table: row count, newest ingestion time and (for sales) newest sale time.

    A feed that stalls shows up as an old newest ingestion time; a backlog of late sales as a
    sale time far behind it.
    """
    configure(spark)
    parts = []
    for name, table, sale_time in (
        ("products", silver_products(spark, root), None),
        ("customers", silver_customers(spark, root), None),
        ("sales_customer", silver_headers(spark, root), "datetime"),
        ("sales_product", silver_lines(spark, root), None),
    ):
        newest_sale = F.max(sale_time) if sale_time else F.lit(None).cast("timestamp")
        parts.append(
            table.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.max("_ingestion_ts").alias("newest_ingestion_ts"),
                newest_sale.alias("newest_sale_ts"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "newest_ingestion_ts", "newest_sale_ts")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
