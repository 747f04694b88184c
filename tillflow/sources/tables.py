"""Reading landed tables by name from a root folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


def product_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.PRODUCT_BATCHES.name)


def customer_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.CUSTOMER_BATCHES.name)


def sale_header_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.SALE_HEADER_BATCHES.name)


def sale_line_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.SALE_LINE_BATCHES.name)


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.API_RESPONSES.name)


def ingestion_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.INGESTION_STATE.name)
