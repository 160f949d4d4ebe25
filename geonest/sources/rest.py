"""Fetching registry API pages on the executors.

A DataFrame of request URLs is fetched with ``mapInArrow``: each task opens
its own connections, applies the timeout to every request and, by default,
fails on an error status (so Spark retries the task).  With
``fail_on_error=False`` the status is recorded instead.  URLs are spread over
tasks by repartitioning, so fetching scales with the number of pages; bodies
never pass through the driver.  ``file://`` URLs work the same way, which is
how stored pages are replayed.

``RegistryApiDataSource`` exposes the same fetch as a Python data source
(``spark.read.format("registry_api").option("urls", ...)``) with one input
partition per group of URLs.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


class FetchError(RuntimeError):
    """A page answered with an error status."""


def fetch_one(url: str, timeout: float, fail_on_error: bool) -> tuple:
    """(url, fetched_at, status, content_type, body) of one GET."""
    fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            content_type = response.headers.get("Content-Type")
            raw = response.read()
    except urllib.error.HTTPError as err:
        if fail_on_error:
            raise FetchError(f"GET {url} failed with status {err.code}") from err
        return url, fetched_at, err.code, err.headers.get("Content-Type"), err.read().decode("utf-8", "replace")
    if status >= 400 and fail_on_error:
        raise FetchError(f"GET {url} failed with status {status}")
    return url, fetched_at, status, content_type, raw.decode("utf-8", "replace")


_ARROW_PAGE_TYPES = (pa.string(), pa.timestamp("us"), pa.int32(), pa.string(), pa.string())


def _fetcher(column: str, timeout: float, fail_on_error: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [fetch_one(u, timeout, fail_on_error) for u in batch.column(column).to_pylist() if u is not None]
            columns = list(zip(*pages)) if pages else [[] for _ in PAGE_SCHEMA.names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(values), type=t) for values, t in zip(columns, _ARROW_PAGE_TYPES)],
                names=PAGE_SCHEMA.names,
            )

    return run


def fetch_pages(
    urls: DataFrame,
    column: str = "request_url",
    timeout: float = 60.0,
    fail_on_error: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """One row per URL with the response of a GET made on an executor."""
    spread = urls.select(column).repartition(partitions) if partitions else urls.select(column)
    return spread.mapInArrow(_fetcher(column, timeout, fail_on_error), PAGE_SCHEMA)


class _UrlPartition(InputPartition):
    def __init__(self, urls: list[str]):
        super().__init__(urls)
        self.urls = urls


class _RegistryApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = [u for u in options.get("urls", "").split() if u]
        self.per_partition = int(options.get("urlsPerPartition", "1"))
        self.timeout = float(options.get("timeout", "60"))
        self.fail_on_error = options.get("failOnError", "true").lower() == "true"

    def partitions(self):
        step = max(1, self.per_partition)
        return [_UrlPartition(self.urls[i:i + step]) for i in range(0, len(self.urls), step)]

    def read(self, partition):
        for url in partition.urls:
            yield fetch_one(url, self.timeout, self.fail_on_error)


class RegistryApiDataSource(DataSource):
    """``format("registry_api")``: options ``urls`` (white-space separated), ``timeout``,
    ``failOnError`` and ``urlsPerPartition``."""

    @classmethod
    def name(cls) -> str:
        return "registry_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return _RegistryApiReader(dict(self.options))
