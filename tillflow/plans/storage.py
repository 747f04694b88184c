"""Table storage: versioned whole-table replacement, namespaces, JSON lines and JDBC.

Plain Parquet has no atomic overwrite, and overwriting a path that is being read destroys it. A
model is therefore written to a fresh version folder; only after that write has committed is the
version appended to the table's publication log (one small file per entry, committed whole).
Readers resolve the newest logged version, so they see the old table or the new one, never a mix.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import schemas

LOG = "_published"
LOG_DDL = "table_name string, path string, published_at timestamp, note string"


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def publish(
    df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, note: str | None = None
) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root`` and make it current.

    ``note`` is stored with the log entry and commits together with the version (jobs keep their
    progress there). Returns the version folder. The previous version stays current until the
    log entry lands.
    """
    version = f"{root}/{name}/v_{_stamp()}_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    _log(df.sparkSession, root, name, version, note)
    return version


def _log(spark: SparkSession, root: str, name: str, path: str, note: str | None) -> None:
    entry = spark.createDataFrame(
        [(name, path, dt.datetime.now(dt.timezone.utc), note)], LOG_DDL
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")


def _logged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The log entries of ``name`` under ``root``; none when nothing was published there.

    The log is read often and has a file for each entry, so its schema is given, not looked up in the files.
    """
    try:
        return spark.read.schema(LOG_DDL).parquet(f"{root}/{LOG}").where(F.col("table_name") == name)
    except Exception as exc:  # Spark raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_DDL)
        raise


def land(spark: SparkSession, root: str, name: str, parts: dict[str, DataFrame]) -> None:
    """Add one delivery of several tables to those under ``root``: readers see all of it or nothing."""
    delivery = f"{root}/{name}/d_{_stamp()}_{uuid.uuid4().hex[:8]}"
    for table, rows in parts.items():
        rows.write.parquet(f"{delivery}/{table}")
    _log(spark, root, name, delivery, None)


def read_landed(spark: SparkSession, root: str, name: str, table: str, schema: str) -> DataFrame:
    """The rows of ``table`` in all deliveries of ``name``."""
    paths = [f"{r['path']}/{table}" for r in _logged(spark, root, name).select("path").distinct().collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_entry(spark: SparkSession, root: str, name: str):
    """The newest log entry (path, note) of ``name``, or None when it was never published."""
    return _logged(spark, root, name).orderBy(F.desc("path")).select("path", "note").first()


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest published version folder of ``name``, or None when it was never published."""
    entry = current_entry(spark, root, name)
    return None if entry is None else entry["path"]


def read_current(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """The current version of table ``name``; an empty frame of ``schema`` when never published."""
    path = current_path(spark, root, name)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"table {name} has no published version under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def materialize(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace table ``name`` with the full result of ``df`` and return the published table."""
    path = publish(df, root, name)
    return df.sparkSession.read.parquet(path)


# --- namespaces and declared tables -------------------------------------------------------------

DECLARED = [
    ("silver", schemas.PRODUCTS),
    ("silver", schemas.CUSTOMERS),
    ("silver", schemas.SALE_HEADERS),
    ("silver", schemas.SALE_LINES),
    ("meta", schemas.INGESTION_STATE),
]


def create_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Idempotently declare the silver, gold and meta namespaces and the five keyed tables.

    Tables are Parquet tables at fixed locations under ``warehouse``; keys are kept in the table
    properties (Parquet tables enforce none, the loaders do). Returns one row per declared table.
    """
    for ns in ("silver", "gold", "meta"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{warehouse}/{ns}'")
    for ns, spec in DECLARED:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        keys = ",".join(spec.keys)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ns}.{spec.name} ({cols}) USING parquet "
            f"LOCATION '{warehouse}/{ns}/{spec.name}' TBLPROPERTIES ('primary_key' = '{keys}')"
        )
    rows = [(ns, spec.name, ",".join(spec.keys), spec.ddl) for ns, spec in DECLARED]
    declared = spark.createDataFrame(rows, "namespace string, table_name string, key_columns string, ddl string")
    present = spark.sql("SHOW TABLES IN silver").unionByName(spark.sql("SHOW TABLES IN meta")).select(
        F.col("namespace"), F.col("tableName").alias("table_name")
    )
    return declared.join(present, ["namespace", "table_name"], "inner").orderBy("namespace", "table_name")


# --- JSON lines ---------------------------------------------------------------------------------

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """UTF-8 newline-delimited JSON, NULL fields written as null, times as ISO-8601 with offset."""
    writer = df.write.mode("errorifexists").option("ignoreNullFields", False).option(
        "timestampFormat", JSON_TIME_FORMAT
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | StructType, with_source: bool = False) -> DataFrame:
    """Read JSON lines with a declared schema (no inference), failing on a malformed line."""
    df = (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .json(path)
    )
    if with_source:
        df = df.withColumn("_source_file", F.col("_metadata.file_path"))
    return df


# --- relational databases -----------------------------------------------------------------------


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table by column name (the table is created when absent)."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
