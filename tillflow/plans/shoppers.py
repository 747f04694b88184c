"""Customer and basket analyses over the landed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import models, shoppers
from tillflow.plans.silver import silver_customers, silver_headers, silver_lines
from tillflow.session import configure


def link_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer records of one person, found through shared emails and phone numbers."""
    return shoppers.linked_customers(silver_customers(configure(spark), root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in every later month."""
    return shoppers.cohort_retention(silver_headers(configure(spark), root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every SKU, the ten others most often bought in the same sale."""
    sales = silver_headers(configure(spark), root).select("id")
    lines = silver_lines(spark, root)
    return shoppers.bought_together(lines.join(sales, lines["sale_id"] == sales["id"], "left_semi"))


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the greatest revenue in each calendar month."""
    return models.top_customers_by_revenue(silver_lines(configure(spark), root), silver_headers(spark, root))
