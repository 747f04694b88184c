"""Decoding landed API responses: envelope health and typed records.

A response body is an envelope ``{"items": [...], "total_items": n}``. Bodies are parsed once into
Spark's VARIANT type (``try_parse_json``), which tells a cut-off body (NULL) from a JSON null, an
absent key and a value of the wrong type, all JVM-side without a UDF. Record fields then follow one
typing rule: a value of the declared type is taken, a string holding a number counts as that number,
and anything else becomes NULL. Money is rounded half away from zero to 4 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.exact import MONEY
from tillflow.functions.times import LABEL_FORMAT, utc_wall_clock

# Declared top-level record fields per entity.
DECLARED_FIELDS = {
    "sales": ["id", "datetime", "total_amount", "items", "customer_id"],
    "products": ["product_sku", "description", "unit_amount", "supplier"],
    "customers": ["customer_id", "emails", "phone_numbers"],
}

LINE_TYPE = "array<struct<product_sku:string,quantity:int,amount:decimal(18,4)>>"
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_WHOLE_TYPES = ("int", "bigint")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def text_field(v: Column, name: str) -> Column:
    """A JSON string field as text; any other JSON type gives NULL."""
    x = _field(v, name)
    return F.when(_kind(x) == "STRING", F.variant_get(x, "$", "string"))


def number_field(v: Column, name: str, type_: str) -> Column:
    """A numeric field (or a string holding a number) cast to ``type_``; booleans and others give NULL.

    A number with a fraction is no value of a whole-number type, so it gives NULL there too.
    """
    x = _field(v, name)
    value = F.try_variant_get(x, "$", type_)
    if type_ in _WHOLE_TYPES:
        whole = _kind(x).isin(*_INTEGER_KINDS, "STRING") | (F.try_variant_get(x, "$", "decimal(38,9)") % 1 == 0)
        return F.when((_kind(x) != "BOOLEAN") & whole, value)
    return F.when(_kind(x) != "BOOLEAN", value)


def text_list_field(v: Column, name: str) -> Column:
    """A list of strings, in sent order; NULL when absent, null or not a list, as are elements of other types."""
    elements = F.try_variant_get(v, f"$.{name}", "array<variant>")
    return F.transform(elements, lambda e: F.when(_kind(e) == "STRING", F.try_variant_get(e, "$", "string")))


def envelope(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body ``_v``, its ``items`` value ``_items`` and an ``outcome``.

    outcome is the first that applies: http_error, bad_json (NULL, cut off or not an object),
    no_items, items_null, items_not_list, empty, ok.
    """
    v = F.try_parse_json(F.col("body"))
    parsed = responses.withColumn("_v", F.when(F.col("http_status") == 200, v))
    items = F.variant_get(F.col("_v"), "$.items", "variant")
    parsed = parsed.withColumn("_items", items)
    n = F.size(F.try_variant_get(F.col("_items"), "$", "array<variant>"))
    outcome = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(F.col("_v").isNull() | ~_kind(F.col("_v")).startswith("OBJECT"), "bad_json")
        .when(F.col("_items").isNull(), "no_items")
        .when(F.is_variant_null(F.col("_items")), "items_null")
        .when(~_kind(F.col("_items")).startswith("ARRAY"), "items_not_list")
        .when(n == 0, "empty")
        .otherwise("ok")
    )
    return parsed.withColumn("outcome", outcome).withColumn(
        "n_records", F.when(F.col("outcome").isin("ok", "empty"), n.cast("int"))
    )


def page_health(responses: DataFrame) -> DataFrame:
    """One row per response: outcome, record count (ok and empty pages) and the envelope's total."""
    env = envelope(responses)
    total = F.variant_get(F.col("_v"), "$.total_items", "variant")
    total_items = F.when(_kind(total).isin(*_INTEGER_KINDS), F.try_variant_get(total, "$", "bigint"))
    return env.select(
        "response_id",
        "entity",
        "http_status",
        "received_at",
        "outcome",
        "n_records",
        F.when(F.col("outcome") != "http_error", total_items).alias("total_items"),
    )


def failed_pages(responses: DataFrame, entity: str) -> DataFrame:
    """Pages of ``entity`` that contribute no rows because of an error (absent items is not one)."""
    env = envelope(responses.where(F.col("entity") == entity))
    return env.where(~F.col("outcome").isin("ok", "empty", "no_items")).select(
        "response_id", "entity", "http_status", "received_at", "outcome"
    )


def records(responses: DataFrame, entity: str | None = None) -> DataFrame:
    """One row per element of ``items`` of every usable page: page columns, ``record_pos`` and ``_rec``.

    ``record_pos`` is the 1-based position in ``items``; ``_rec`` is the element as VARIANT.
    """
    src = responses if entity is None else responses.where(F.col("entity") == entity)
    env = envelope(src).where(F.col("outcome") == "ok")
    elems = F.try_variant_get(F.col("_items"), "$", "array<variant>")
    return env.select("response_id", "entity", "received_at", F.posexplode(elems).alias("_pos", "_rec")).select(
        "response_id", "entity", "received_at", (F.col("_pos") + 1).cast("int").alias("record_pos"), "_rec"
    )


def _line(x: Column) -> Column:
    return F.struct(
        text_field(x, "product_sku").alias("product_sku"),
        number_field(x, "quantity", "int").alias("quantity"),
        number_field(x, "amount", MONEY).alias("amount"),
    )


def sale_record_columns(rec: Column) -> list[Column]:
    """Typed sale fields of a VARIANT record; ``items`` is NULL when absent or null, [] when empty."""
    lines = F.try_variant_get(rec, "$.items", "array<variant>")
    return [
        number_field(rec, "id", "bigint").alias("id"),
        text_field(rec, "datetime").alias("datetime"),
        number_field(rec, "total_amount", MONEY).alias("total_amount"),
        text_field(rec, "customer_id").alias("customer_id"),
        F.transform(lines, _line).cast(LINE_TYPE).alias("items"),
    ]


def decode_sales(responses: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Typed nested sale records with page lineage (response_id, record_pos)."""
    recs = records(responses, "sales")
    extra = ["received_at"] if keep_received_at else []
    return recs.select("response_id", "record_pos", *sale_record_columns(F.col("_rec")), *extra)


def decode_products(responses: DataFrame, keep_received_at: bool = False) -> DataFrame:
    recs = records(responses, "products")
    extra = ["received_at"] if keep_received_at else []
    r = F.col("_rec")
    return recs.select(
        "response_id",
        "record_pos",
        text_field(r, "product_sku").alias("product_sku"),
        text_field(r, "description").alias("description"),
        number_field(r, "unit_amount", MONEY).alias("unit_amount"),
        text_field(r, "supplier").alias("supplier"),
        *extra,
    )


def decode_customers(responses: DataFrame, keep_received_at: bool = False) -> DataFrame:
    recs = records(responses, "customers")
    extra = ["received_at"] if keep_received_at else []
    r = F.col("_rec")
    return recs.select(
        "response_id",
        "record_pos",
        text_field(r, "customer_id").alias("customer_id"),
        text_list_field(r, "emails").alias("emails"),
        text_list_field(r, "phone_numbers").alias("phone_numbers"),
        *extra,
    )


def with_page_batch(rows: DataFrame) -> DataFrame:
    """Rows of pages with the stamps of the page's own batch: id, time and a label in order of receipt.

    All three come from the page, so a page that is landed again gives the same batch.
    """
    digest = F.md5(F.concat(F.lit("page-"), F.col("response_id").cast("string")))
    batch_id = F.concat_ws(
        "-", digest.substr(1, 8), digest.substr(9, 4), digest.substr(13, 4), digest.substr(17, 4), digest.substr(21, 12)
    )
    micros = F.lpad((F.unix_micros("received_at") % 1_000_000).cast("string"), 6, "0")
    number = F.lpad(F.col("response_id").cast("string"), 19, "0")
    return rows.withColumns(
        {
            "_batch_id": batch_id,
            "_ingestion_ts": F.timestamp_seconds(F.floor(F.unix_micros("received_at") / F.lit(1_000_000))),
            "batch_label": F.concat_ws("_", F.date_format(utc_wall_clock(F.col("received_at")), LABEL_FORMAT), micros, number),
        }
    )


def unknown_keys(responses: DataFrame) -> DataFrame:
    """Records (JSON objects) of usable pages carrying keys outside their entity's declared fields."""
    recs = records(responses)
    keys = F.map_keys(F.try_variant_get(F.col("_rec"), "$", "map<string,variant>"))
    declared = (
        F.when(F.col("entity") == "sales", F.array(*map(F.lit, DECLARED_FIELDS["sales"])))
        .when(F.col("entity") == "products", F.array(*map(F.lit, DECLARED_FIELDS["products"])))
        .when(F.col("entity") == "customers", F.array(*map(F.lit, DECLARED_FIELDS["customers"])))
    )
    extra = F.array_sort(F.array_except(keys, declared))
    return (
        recs.select("response_id", "record_pos", "entity", extra.alias("unknown_keys"))
        .where(F.col("unknown_keys").isNotNull() & (F.size("unknown_keys") > 0))
    )
