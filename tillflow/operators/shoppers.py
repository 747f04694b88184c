"""Who customers are and what they buy: duplicate records, cohorts and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import utc_wall_clock
from tillflow.operators.components import connected_components
from tillflow.operators.joins import bounded, join_bounded, materialized

PHONE_DIGITS = 9


def _contacts(customers: DataFrame) -> DataFrame:
    """(customer_id, contact): emails in lower case without outer spaces, phone numbers by their last digits."""

    def phone(number: Column) -> Column:
        digits = F.regexp_replace(number, "[^0-9]", "")
        return F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS))))

    def email(address: Column) -> Column:
        plain = F.lower(F.trim(address))
        return F.when(plain != "", F.concat(F.lit("email "), plain))

    nothing = F.array().cast("array<string>")
    emails = F.transform(F.coalesce("emails", nothing), email)
    phones = F.transform(F.coalesce("phone_numbers", nothing), phone)
    found = customers.select("customer_id", F.explode(F.concat(emails, phones)).alias("contact"))
    return found.where("contact is not null").distinct()


def linked_customers(customers: DataFrame) -> DataFrame:
    """Customers that share an email or phone number with others, over any number of steps, and their person.

    Each contact links its customers to the first of them, so one that thousands share gives thousands of
    links, not their square.
    """
    contacts = materialized(_contacts(customers))
    shared = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = join_bounded(contacts, shared.drop("n"), "contact").select(F.col("customer_id").alias("a"), "b")
    groups = materialized(connected_components(links))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return join_bounded(groups, sizes, "component").select(
        F.col("record").alias("customer_id"), F.col("component").alias("person_id"), "group_size"
    )


def cohort_retention(headers: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: the cohort's size and how many of it bought."""
    month = F.trunc(F.to_date(utc_wall_clock(F.col("datetime"))), "month")
    sales = headers.where("datetime is not null and customer_id is not null")
    months = sales.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    # Everyone in a cohort bought in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "month", size.alias("cohort_size"), "active_customers", (F.col("active_customers") / size).alias("retention")
    )


def bought_together(lines: DataFrame, top: int = 10) -> DataFrame:
    """For every SKU the ``top`` others most often in the same sale, with lift; ``lines`` has sale_id and product_sku.

    A pair is counted once, in one direction, and summed where it is found before any shuffle. The work of a
    sale grows with the square of its different SKUs; adaptive execution splits a very large one.
    """
    baskets = materialized(lines.where("product_sku is not null").select("sale_id", "product_sku").distinct())
    other = baskets.select("sale_id", F.col("product_sku").alias("companion_sku"))
    pairs = baskets.join(other, "sale_id").where("product_sku < companion_sku")
    counted = materialized(pairs.groupBy("product_sku", "companion_sku").agg(F.count(F.lit(1)).alias("n_sales")))
    turned = counted.select(F.col("companion_sku").alias("product_sku"), F.col("product_sku").alias("companion_sku"), "n_sales")
    order = Window.partitionBy("product_sku").orderBy(F.desc("n_sales"), "companion_sku")
    best = counted.unionByName(turned).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sold = bounded(baskets.groupBy("product_sku").agg(F.count(F.lit(1)).alias("_a")))
    sales = baskets.agg(F.count_distinct("sale_id")).first()[0]
    best = best.join(sold, "product_sku").join(sold.select(F.col("product_sku").alias("companion_sku"), F.col("_a").alias("_b")), "companion_sku")
    lift = F.col("n_sales") * F.lit(float(sales)) / (F.col("_a").cast("double") * F.col("_b"))
    return best.select("product_sku", "rank", "companion_sku", "n_sales", lift.alias("lift"))
