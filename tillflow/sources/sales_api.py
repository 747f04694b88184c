"""The sales API as a Spark data source: an id range read as pages fetched in parallel.

``GET <base_url>/sales?start_sales_id=<id>&limit=<n>`` returns an envelope of at most 250 sales
from that id on. Reading ``[start_id, end_id)`` deals the range's pages over input partitions, so
executors fetch pages concurrently instead of one process polling. Ids may have gaps, and a page
then runs past its own part of the range: sales beyond it belong to later pages and are left out. Rows have the shape of the landed
``api_responses`` table (``entity`` 'sales', the request, the status, the time and the raw body),
so :mod:`tillflow.sources.api_pages` decodes them like landed pages.

A failed request fails the read unless ``allow_errors`` is 'true', in which case the failure is
kept as a row (its status and body) for the page-health report.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "tillflow_sales_api"
SCHEMA = (
    "response_id bigint, entity string, start_id bigint, page_limit int, http_status int, "
    "received_at timestamp, body string"
)
MAX_PAGE = 250
MAX_PARTITIONS = 1000

# A fetcher takes (options, start id, page size) and returns (HTTP status, body text or None).
Fetcher = Callable[[dict, int, int], tuple[int, str | None]]


def http_fetch(options: dict, start_id: int, limit: int) -> tuple[int, str | None]:
    """One GET of the sales endpoint; the API key goes in the Authorization header."""
    query = urllib.parse.urlencode({"start_sales_id": start_id, "limit": limit})
    url = f"{options['base_url'].rstrip('/')}/sales?{query}"
    request = urllib.request.Request(
        url, headers={"Authorization": options.get("api_key", ""), "Accept": "application/json"}
    )
    timeout = float(options.get("timeout", "30"))
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


class PageRange(InputPartition):
    """Pages of ``limit`` ids from ``start_id`` up to ``end_id``; ``index`` numbers the first in the whole range."""

    def __init__(self, index: int, start_id: int, end_id: int, limit: int):
        self.index = index
        self.start_id = start_id
        self.end_id = end_id
        self.limit = limit


def own_sales(body: str | None, start_id: int, end_id: int) -> str | None:
    """A page's body without the sales whose id lies outside ``[start_id, end_id)``."""
    try:
        page = json.loads(body or "")
        items = page["items"]
        kept = [i for i in items if not isinstance(i.get("id"), int) or start_id <= i["id"] < end_id]
    except (ValueError, TypeError, KeyError, AttributeError):
        return body  # not a list of records: left as it is for the page-health report
    return body if len(kept) == len(items) else json.dumps({**page, "items": kept}, ensure_ascii=False)


class SalesPageReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetcher):
        self.options = options
        self.fetch = fetch
        self.start_id = int(options.get("start_id", "1"))
        self.end_id = int(options["end_id"])
        self.limit = int(options.get("page_limit", str(MAX_PAGE)))
        if self.start_id < 1:
            raise ValueError("start_id must be at least 1")
        if not 1 <= self.limit <= MAX_PAGE:
            raise ValueError(f"page_limit must be between 1 and {MAX_PAGE}")

    def partitions(self) -> list[PageRange]:
        pages = -(-(self.end_id - self.start_id) // self.limit)
        per_partition = max(1, -(-pages // MAX_PARTITIONS))
        found = []
        for index in range(0, pages, per_partition):
            start = self.start_id + index * self.limit
            end = min(start + per_partition * self.limit, self.end_id)
            found.append(PageRange(index, start, end, self.limit))
        return found

    def read(self, partition: PageRange) -> Iterator[tuple]:
        base = int(self.options.get("response_id_base", "0")) + partition.index
        for page, start in enumerate(range(partition.start_id, partition.end_id, partition.limit)):
            size = min(partition.limit, partition.end_id - start)
            status, body = self.fetch(self.options, start, size)
            if status != 200 and self.options.get("allow_errors", "false").lower() != "true":
                raise RuntimeError(f"sales page from id {start} failed with HTTP {status}")
            if status == 200:
                body = own_sales(body, start, start + size)
            received = dt.datetime.now(dt.timezone.utc)
            yield (base + page, "sales", start, size, status, received, body)


def sales_source(fetch: Fetcher = http_fetch) -> type[DataSource]:
    """A data source class that fetches pages with ``fetch`` (HTTP by default)."""

    class SalesApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> SalesPageReader:
            return SalesPageReader(dict(self.options), fetch)

    return SalesApiSource


def read_sales_range(
    spark: SparkSession,
    start_id: int,
    end_id: int,
    page_limit: int = MAX_PAGE,
    fetch: Fetcher = http_fetch,
    **options: str,
) -> DataFrame:
    """Raw response rows for the sales ids in ``[start_id, end_id)``, one row per page."""
    spark.dataSource.register(sales_source(fetch))
    reader = spark.read.format(FORMAT).option("start_id", str(start_id)).option("end_id", str(end_id))
    reader = reader.option("page_limit", str(page_limit))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def envelope_text(items: list[dict], total_items: int) -> str:
    """The envelope a page body holds (used by fetchers that serve stored records)."""
    return json.dumps({"items": items, "total_items": total_items})
