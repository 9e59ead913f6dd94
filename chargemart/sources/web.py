"""Client for a paginated HTTP API that sends requests from the executors and logs every attempt."""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from time import sleep
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargemart.datasets import API_RESPONSES, SCAN_KEY, SCHEMAS

# Rate limiting and transient server errors. Timeouts, which have no status code, are also retried.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 5


def succeeded() -> Column:
    """Return a predicate matching logged responses with status 200, regardless of body."""
    return col("http_status") == 200


def is_retryable() -> Column:
    """Return a predicate matching logged responses with a retryable or missing status."""
    return isnull("http_status") | col("http_status").isin(*RETRYABLE_STATUSES)


class HttpResponse(NamedTuple):
    """The result of one request attempt. Status and body are ``None`` after a timeout or connection error."""

    status: int | None = None
    body: str | None = None
    retry_after: float = 0.0


@dataclass(frozen=True)
class HttpTransport:
    """Fetches a page over HTTP using the ``offset`` and ``size`` query parameters."""

    timeout_seconds: float = 60.0
    client_name: str = "chargemart/1.0"

    def __call__(self, page: Mapping[str, Any]) -> HttpResponse:
        url_parts = urlsplit(page["source_url"])
        if url_parts.scheme not in ("http", "https"):
            raise ValueError(f"not a web address: {page['source_url']!r}")
        page_query = urlencode(
            {"offset": page["page_offset"], "size": page["page_size"]}
        )
        url = url_parts._replace(
            query="&".join(filter(None, [url_parts.query, page_query]))
        ).geturl()
        request = urllib.request.Request(
            url, headers={"User-Agent": self.client_name, "Accept": "application/json"}
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return HttpResponse(
                    response.status,
                    response.read().decode(
                        response.headers.get_content_charset("utf-8")
                    ),
                )
        except HTTPError as error:
            with error:
                retry_after = error.headers.get("Retry-After", "")
                return HttpResponse(
                    error.code,
                    error.reason,
                    float(retry_after) if retry_after.isdecimal() else 0.0,
                )
        except (OSError, HTTPException, UnicodeDecodeError):
            return HttpResponse()


@dataclass(frozen=True)
class PageClient:
    """Fetches pages through ``transport``, retrying with exponential backoff starting at ``backoff_seconds``.

    ``connections`` limits the number of concurrent requests and defaults to one per cluster core.
    """

    transport: Callable[[Mapping[str, Any]], HttpResponse] = HttpTransport()
    backoff_seconds: float = 1.0
    longest_wait_seconds: float = 120.0
    connections: int | None = None

    def attempts(self, page: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
        """Fetch a page, yielding a log entry per attempt until a response is not retryable or retries are exhausted."""
        for retries in range(MAX_RETRIES + 1):
            response = self.transport(page)
            result = {
                "attempt": retries + 1,
                "http_status": response.status,
                "body": response.body,
            }
            yield {**page, **result, "received_at": datetime.now(UTC)}
            if (
                response.status not in (None, *RETRYABLE_STATUSES)
                or retries == MAX_RETRIES
            ):
                return
            sleep(
                min(
                    max(self.backoff_seconds * 2**retries, response.retry_after),
                    self.longest_wait_seconds,
                )
            )

    def send(self, pages: DataFrame) -> DataFrame:
        """Fetch ``pages`` and return the response log.

        ``pages`` must have the scan key columns, ``source_url``, ``page_offset`` and ``page_size``. It is
        repartitioned by page so that a large source is spread across tasks. Requests are sent every time the result
        is evaluated, so materialize it before use.
        """
        schema = StructType(
            [
                f
                for f in StructType.fromDDL(SCHEMAS[API_RESPONSES])
                if f.name != "response_id"
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for page in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(self.attempts(page)), arrow_schema
                    )

        response_id = xxhash64(*SCAN_KEY, "page_offset", "attempt", "received_at")
        connections = (
            self.connections or pages.sparkSession.sparkContext.defaultParallelism
        )
        partitioned_df = pages.repartition(connections, *SCAN_KEY, "page_offset")
        return partitioned_df.mapInArrow(fetch_partition, schema).select(
            response_id.alias("response_id"), "*"
        )
