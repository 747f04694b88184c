"""Gold models: dimensions, the line-grain sales fact and the KPI marts built on it.

The fact joins lines to headers (inner, on sale id: both large, a shuffle join on a key with at
most a few dozen lines per sale) and to products (left, on SKU). The product side is broadcast
when its measured size allows, which also keeps the hot SKU from landing in one shuffle partition;
beyond that bound adaptive execution splits the skewed partition.

Marts aggregate with map-side partial sums, so a day or a customer holding a large share of all
rows is combined per partition before any shuffle. Means are exact (see ``functions.exact``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.exact import MONEY, MONEY_SUM, mean_from_parts, mean_parts, with_discount_ratio
from tillflow.functions.rules import composite_key
from tillflow.functions.times import month_start, utc_wall_clock, wall_clock_day, wall_clock_hour
from tillflow.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded

FACT_COLUMNS = [
    "sales_item_id",
    "sales_datetime",
    "item_amount",
    "product_sku",
    "item_quantity",
    "product_description",
    "discount_perc",
]


def dim_product(products: DataFrame) -> DataFrame:
    """One row per distinct (SKU, description, supplier, price) with the latest ingestion time."""
    return products.groupBy(
        F.col("product_sku").alias("product_id"), "description", "supplier", "unit_amount"
    ).agg(F.max("_ingestion_ts").alias("_last_ingestion_ts"))


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per distinct (id, emails, phone numbers); list order and repeats matter."""
    return customers.groupBy("customer_id", "emails", "phone_numbers").agg(
        F.max("_ingestion_ts").alias("_last_ingestion_ts")
    )


def sales_lines_enriched(
    lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    product_columns: tuple[str, ...] = ("description", "unit_amount"),
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Lines with their header (inner join) and current product attributes (left join).

    Adds ``customer_id`` and the header time so marts by customer can group without a second join.
    """
    h = headers.select(
        F.col("id").alias("sale_id"), F.col("datetime").alias("_sale_ts"), F.col("customer_id").alias("customer_id")
    )
    joined = lines.select("sale_id", "line_no", "product_sku", "quantity", "amount").join(h, "sale_id", "inner")
    p = products.select("product_sku", *product_columns)
    return joined.join(bounded(p, max_broadcast_rows), "product_sku", "left")


def fact_columns(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The fact's columns from enriched lines, plus any ``extra`` columns carried through."""
    enriched = with_discount_ratio(enriched, "amount", "unit_amount", "quantity", "_discount")
    return enriched.select(
        composite_key(F.col("sale_id"), F.col("line_no")).alias("sales_item_id"),
        utc_wall_clock(F.col("_sale_ts")).alias("sales_datetime"),
        F.col("amount").cast(MONEY).alias("item_amount"),
        "product_sku",
        F.col("quantity").cast(MONEY).alias("item_quantity"),
        F.col("description").alias("product_description"),
        F.col("_discount").alias("discount_perc"),
        *extra,
    )


def sales_item(
    lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The line-grain sales fact."""
    enriched = sales_lines_enriched(lines, headers, products, max_broadcast_rows=max_broadcast_rows)
    return fact_columns(enriched, extra)


def timed_lines(lines: DataFrame, headers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The fact's time, amount, quantity and SKU, for reports that need no product attribute."""
    h = headers.select(F.col("id").alias("sale_id"), utc_wall_clock(F.col("datetime")).alias("sales_datetime"))
    return lines.join(h, "sale_id").select(
        "sales_datetime",
        F.col("amount").cast(MONEY).alias("item_amount"),
        F.col("quantity").cast(MONEY).alias("item_quantity"),
        "product_sku",
        *extra,
    )


KPI_SUMS = ["total_units", "total_revenue", "_disc_sum", "_disc_n"]


def kpi_sums(fact: DataFrame, *group: Column | str) -> DataFrame:
    """The sums behind :func:`kpis` per group; those of several parts of the fact can be added."""
    return fact.groupBy(*group).agg(
        F.sum("item_quantity").cast(MONEY_SUM).alias("total_units"),
        F.sum("item_amount").cast(MONEY_SUM).alias("total_revenue"),
        *mean_parts(F.col("discount_perc"), "_disc"),
    )


def kpis(fact: DataFrame, *group: Column | str) -> DataFrame:
    """Units, revenue and exact mean discount of fact rows per group."""
    return kpis_from_sums(kpi_sums(fact, *group))


def kpis_from_sums(agg: DataFrame) -> DataFrame:
    """The KPIs of groups whose sums are known."""
    names = [g for g in agg.columns if g not in KPI_SUMS]
    return agg.select(*names, "total_units", "total_revenue", mean_from_parts("_disc").alias("avg_discount"))


def added_kpis(parts: DataFrame, *group: str) -> DataFrame:
    """The KPIs per group from the :func:`kpi_sums` of parts of the fact."""
    sums = [F.sum("total_units").cast(MONEY_SUM).alias("total_units"), F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")]
    return kpis_from_sums(parts.groupBy(*group).agg(*sums, F.sum("_disc_sum").alias("_disc_sum"), F.sum("_disc_n").alias("_disc_n")))


def mart_daily_kpis(fact: DataFrame) -> DataFrame:
    """KPIs by day of month (5 January and 5 February share a row), ordered by day, NULL last."""
    return kpis(fact, F.dayofmonth("sales_datetime").alias("day")).orderBy(F.asc_nulls_last("day"))


def mart_calendar_day_kpis(fact: DataFrame) -> DataFrame:
    """KPIs per UTC calendar day; ``day`` is that day's midnight as a wall-clock time."""
    return kpis(fact, wall_clock_day(F.col("sales_datetime")).alias("day")).orderBy(F.asc_nulls_last("day"))


def mart_sales_by_customer(fact_with_customer: DataFrame) -> DataFrame:
    """KPIs per (customer, UTC calendar date); the fact must carry ``customer_id``."""
    return kpis(fact_with_customer, "customer_id", F.to_date("sales_datetime").alias("day"))


def hourly_revenue(fact: DataFrame, *group: Column) -> DataFrame:
    """Line count, units and revenue per ``group`` and UTC clock hour of the sale time."""
    return fact.groupBy(*group, wall_clock_hour(F.col("sales_datetime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("item_quantity").cast(MONEY_SUM).alias("units"),
        F.sum("item_amount").cast(MONEY_SUM).alias("revenue"),
    )


def added_hours(parts: DataFrame) -> DataFrame:
    """The :func:`hourly_revenue` of the whole fact from that of its parts."""
    return parts.groupBy("hour").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("units").cast(MONEY_SUM).alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def top_products_by_revenue(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` SKUs by revenue per calendar month (ties by SKU), with rank from 1.

    Per-(month, SKU) sums are aggregated first, so the ranking window sees one row per SKU and
    month, never the raw lines.
    """
    monthly = (
        fact.where(F.col("sales_datetime").isNotNull() & F.col("product_sku").isNotNull())
        .groupBy(month_start(F.col("sales_datetime")).alias("month"), "product_sku")
        .agg(
            F.sum("item_amount").cast(MONEY_SUM).alias("revenue"),
            F.sum("item_quantity").cast(MONEY_SUM).alias("units"),
        )
    )
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("revenue"), F.asc("product_sku"))
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("month", F.col("rank").cast("int"), "product_sku", "revenue", "units")


def top_customers_by_revenue(lines: DataFrame, headers: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by revenue per calendar month (ties by id), with their number of sales.

    Lines are summed per sale first, so a sale counts once and a hot customer's lines never meet.
    """
    sales = lines.groupBy("sale_id").agg(F.sum(F.col("amount").cast(MONEY)).cast(MONEY_SUM).alias("_revenue"))
    known = headers.where("datetime is not null and customer_id is not null").select(
        F.col("id").alias("sale_id"), month_start(utc_wall_clock(F.col("datetime"))).alias("month"), "customer_id"
    )
    monthly = sales.join(known, "sale_id").groupBy("month", "customer_id").agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("n_sales")
    )
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id"))
    ranked = monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month", F.col("rank").cast("int"), "customer_id", "revenue", "n_sales")


def revenue_by_supplier_month(
    lines: DataFrame, headers: DataFrame, products: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Revenue, units and line count per (current supplier, calendar month)."""
    enriched = sales_lines_enriched(
        lines, headers, products, ("description", "unit_amount", "supplier"), max_broadcast_rows
    )
    fact = fact_columns(enriched, ("supplier",))
    return fact.groupBy("supplier", month_start(F.col("sales_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("item_quantity").cast(MONEY_SUM).alias("units"),
        F.sum("item_amount").cast(MONEY_SUM).alias("revenue"),
    )
