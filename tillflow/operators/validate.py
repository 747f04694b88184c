"""Record rules: every row gets the ordered list of rules it breaks and a ``valid`` flag.

Rows are never dropped here; :func:`split_valid` separates the valid rows (which move on) from the
rejected ones (quarantined with their reasons).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.rules import email_ok, rule_list


def _finish(df: DataFrame, errors) -> DataFrame:
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def validate_products(rows: DataFrame) -> DataFrame:
    """Product rows plus errors: missing fields, then a negative price (zero is allowed)."""
    errors = rule_list(
        ("product_sku_missing", F.col("product_sku").isNull()),
        ("description_missing", F.col("description").isNull()),
        ("unit_amount_missing", F.col("unit_amount").isNull()),
        ("supplier_missing", F.col("supplier").isNull()),
        ("unit_amount_negative", F.coalesce(F.col("unit_amount") < 0, F.lit(False))),
    )
    return _finish(rows, errors)


def validate_customers(rows: DataFrame) -> DataFrame:
    """Customer rows with NULL contact lists defaulted to [], plus errors: missing id, bad emails."""
    emails = F.coalesce(F.col("emails"), F.array().cast("array<string>"))
    phones = F.coalesce(F.col("phone_numbers"), F.array().cast("array<string>"))
    base = rows.select("customer_id", emails.alias("emails"), phones.alias("phone_numbers"), "_batch_id")
    errors = rule_list(
        ("customer_id_missing", F.col("customer_id").isNull()),
        ("email_invalid", F.exists(F.col("emails"), lambda e: ~email_ok(e))),
    )
    return _finish(base, errors)


def validate_sales(decoded: DataFrame) -> DataFrame:
    """Decoded sale records plus errors, header rules first, then each line rule once."""

    def any_line(pred) -> F.Column:
        return F.coalesce(F.exists(F.col("items"), pred), F.lit(False))

    errors = rule_list(
        ("id_missing", F.col("id").isNull()),
        ("id_below_1", F.coalesce(F.col("id") < 1, F.lit(False))),
        ("datetime_missing", F.col("datetime").isNull()),
        ("total_amount_missing", F.col("total_amount").isNull()),
        ("total_amount_negative", F.coalesce(F.col("total_amount") < 0, F.lit(False))),
        ("customer_id_missing", F.col("customer_id").isNull()),
        ("items_missing", F.col("items").isNull()),
        ("line_sku_missing", any_line(lambda x: x["product_sku"].isNull())),
        ("line_quantity_missing", any_line(lambda x: x["quantity"].isNull())),
        ("line_quantity_below_1", any_line(lambda x: F.coalesce(x["quantity"] < 1, F.lit(False)))),
        ("line_amount_missing", any_line(lambda x: x["amount"].isNull())),
        ("line_amount_negative", any_line(lambda x: F.coalesce(x["amount"] < 0, F.lit(False)))),
    )
    return _finish(decoded, errors)


def publish_split(checked: DataFrame, root: str, name: str, publish) -> DataFrame:
    """Write checked rows once, split by ``valid`` (``valid=true`` moves on, ``valid=false`` is the
    quarantine with reasons), and return the written rows."""
    spark = checked.sparkSession
    path = publish(checked, root, name, partition_by=["valid"])
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the rule columns, rejected rows with their errors)."""
    valid = checked.where(F.col("valid")).drop("errors", "valid")
    rejected = checked.where(~F.col("valid"))
    return valid, rejected
