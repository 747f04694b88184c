"""Table specs: name, Spark schema and key columns of every landed, silver, state and gold table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

AUDIT = "_ingestion_ts timestamp, _batch_id string"
STAMPS = f"{AUDIT}, batch_label string"


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    keys: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]


# Landed bronze batches, as the collector wrote them (one folder or table per entity).
PRODUCT_BATCHES = TableSpec(
    "product_batches",
    f"product_sku string, description string, unit_amount decimal(18,4), supplier string, {STAMPS}",
    ("product_sku",),
)
CUSTOMER_BATCHES = TableSpec(
    "customer_batches",
    f"customer_id string, emails array<string>, phone_numbers array<string>, {STAMPS}",
    ("customer_id",),
)
SALE_HEADER_BATCHES = TableSpec(
    "sale_header_batches",
    f"id bigint, datetime string, total_amount decimal(18,4), customer_id string, {STAMPS}",
    ("id",),
)
SALE_LINE_BATCHES = TableSpec(
    "sale_line_batches",
    f"sale_id bigint, line_no int, product_sku string, quantity int, amount decimal(18,4), {STAMPS}",
    ("sale_id", "line_no"),
)
API_RESPONSES = TableSpec(
    "api_responses",
    "response_id bigint, entity string, start_id bigint, page_limit int, http_status int, "
    "received_at timestamp, body string",
    ("response_id",),
)
INGESTION_STATE = TableSpec(
    "ingestion_state",
    "source_name string, last_sales_id bigint, last_run_ts timestamp, note string",
    ("source_name",),
)

# Silver: current state, one row per key.
PRODUCTS = TableSpec(
    "products",
    f"product_sku string, description string, unit_amount decimal(18,4), supplier string, {AUDIT}",
    ("product_sku",),
)
CUSTOMERS = TableSpec(
    "customers",
    f"customer_id string, emails array<string>, phone_numbers array<string>, {AUDIT}",
    ("customer_id",),
)
SALE_HEADERS = TableSpec(
    "sales_customer",
    f"id bigint, datetime timestamp, total_amount decimal(18,4), customer_id string, {AUDIT}",
    ("id",),
)
SALE_LINES = TableSpec(
    "sales_product",
    f"sale_id bigint, line_no int, product_sku string, quantity int, amount decimal(18,4), {AUDIT}",
    ("sale_id", "line_no"),
)

# Gold models.
DIM_PRODUCT = TableSpec(
    "dim_product",
    "product_id string, description string, supplier string, unit_amount decimal(18,4), _last_ingestion_ts timestamp",
    ("product_id",),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    "customer_id string, emails array<string>, phone_numbers array<string>, _last_ingestion_ts timestamp",
    ("customer_id",),
)
SALES_ITEM = TableSpec(
    "sales_item",
    "sales_item_id string, sales_datetime timestamp_ntz, item_amount decimal(18,4), product_sku string, "
    "item_quantity decimal(18,4), product_description string, discount_perc decimal(18,4)",
    ("sales_item_id",),
)
MART_DAILY_KPIS = TableSpec(
    "mart_daily_kpis",
    "day int, total_units decimal(28,4), total_revenue decimal(28,4), avg_discount decimal(22,8)",
    ("day",),
)

SILVER = {"products": PRODUCTS, "customers": CUSTOMERS, "sales_customer": SALE_HEADERS, "sales_product": SALE_LINES}
BATCHES = {
    "product_batches": PRODUCT_BATCHES,
    "customer_batches": CUSTOMER_BATCHES,
    "sale_header_batches": SALE_HEADER_BATCHES,
    "sale_line_batches": SALE_LINE_BATCHES,
}
