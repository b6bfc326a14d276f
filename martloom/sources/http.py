"""Distributed HTTP source that fetches one URL per DataFrame row on the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from email.message import Message
from email.utils import mktime_tz, parsedate_tz
from functools import partial
from http.client import HTTPException
from string import Formatter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martloom.scratch import materialize
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_RETRYABLE_STATUS_CODES = frozenset({408, 429, 500, 502, 503, 504})
_RESPONSE_SCHEMA = (
    "ok boolean, http_status int, body string, error string, fetched_at timestamp"
)
_RESPONSE_ARROW_TYPES = (
    pa.bool_(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.timestamp("us", "UTC"),
)
# Maximum number of responses per batch returned to Spark, to bound task memory usage.
_REQUESTS_PER_BATCH = 500


@dataclass(frozen=True)
class HttpServiceConfig:
    """Connection and retry settings for an HTTP service.

    ``address`` is a URL template with ``{column}`` placeholders for request columns and ``{key}``
    for the access key, e.g. ``https://service.example/{endpoint}?key={key}&inn={inn}``.
    ``handlers`` are extra ``urllib`` handlers, e.g. for a proxy or TLS context. ``connections``
    limits concurrent requests per task. ``Retry-After`` headers are honored up to
    ``patience_seconds``; a longer delay fails the request.
    """

    address: str
    access_key: str = field(default="", repr=False)
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    patience_seconds: float = 120.0
    connections: int = 4
    handlers: Sequence[urllib.request.BaseHandler] = ()

    def url(self, request: Mapping[str, object]) -> str:
        encoded_params = {name: quote(str(value)) for name, value in request.items()}
        return self.address.format_map(
            encoded_params | {"key": quote(self.access_key, safe="")}
        )

    def redact(self, text: str) -> str:
        """Mask the access key, which some services echo in their responses."""
        if not self.access_key:
            return text
        return text.replace(quote(self.access_key, safe=""), "***").replace(
            self.access_key, "***"
        )


class _HttpResult(NamedTuple):
    http_status: int | None
    body: str | None = None
    error: str | None = None
    retry_after: float = 0.0


def _parse_retry_after(headers: Message | None) -> float:
    """Parse the ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds."""
    value = (headers or {}).get("Retry-After", "").strip()
    if value.isdecimal():
        return float(value)
    retry_date = parsedate_tz(value)
    return mktime_tz(retry_date) - time.time() if retry_date else 0.0


def _send_request(
    service: HttpServiceConfig, opener: urllib.request.OpenerDirector, url: str
) -> _HttpResult:
    """Send one request. Errors record only the exception class, as messages may leak the URL."""
    status = None
    try:
        with opener.open(url, timeout=service.timeout_seconds) as response:
            status = response.status or 200
            text = response.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        exc.close()
        return _HttpResult(
            exc.code, None, type(exc).__name__, _parse_retry_after(exc.headers)
        )
    except (OSError, HTTPException, ValueError) as exc:
        is_decode_error = isinstance(exc, UnicodeDecodeError)
        return _HttpResult(
            status if is_decode_error else None, error=type(exc).__name__
        )
    if text.endswith("\n"):
        text = text[:-1].removesuffix("\r")
    return _HttpResult(status, body=service.redact(text))


def _fetch_with_retries(
    service: HttpServiceConfig, opener: urllib.request.OpenerDirector, request: dict
) -> tuple:
    url = service.url(request)
    result = _send_request(service, opener, url)
    for retry in range(service.attempts - 1):
        is_retryable = (
            result.http_status is None or result.http_status in _RETRYABLE_STATUS_CODES
        )
        if not is_retryable or result.retry_after > service.patience_seconds:
            break
        time.sleep(max(service.backoff_seconds * 2**retry, result.retry_after))
        result = _send_request(service, opener, url)
    response_fields = result.http_status, result.body, result.error
    return result.error is None, *response_fields, time.time_ns() // 1000


def _fetch_batches(
    service: HttpServiceConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fetch_one = partial(
        _fetch_with_retries, service, urllib.request.build_opener(*service.handlers)
    )
    column_names = [field_ddl.split()[0] for field_ddl in _RESPONSE_SCHEMA.split(",")]
    with ThreadPoolExecutor(service.connections) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                chunk = batch.slice(offset, _REQUESTS_PER_BATCH)
                columns = zip(*pool.map(fetch_one, chunk.to_pylist()), strict=True)
                for name, dtype, values in zip(
                    column_names, _RESPONSE_ARROW_TYPES, columns, strict=True
                ):
                    chunk = chunk.append_column(name, pa.array(values, dtype))
                yield chunk


def fetch(
    requests_df: DataFrame, service: HttpServiceConfig, *, tasks: int | None = None
) -> DataFrame:
    """Send every request and add ``ok``, ``http_status``, ``body``, ``error`` and ``fetched_at``.

    Bodies are decoded as UTF-8 with one trailing newline stripped. Timeouts and other transient
    errors are retried, and a request that still fails is recorded without affecting the others.
    Concurrency is limited to ``tasks * service.connections`` requests.

    Responses are materialized before returning, so downstream actions never resend a request.
    """
    placeholders = {
        name for _, name, _, _ in Formatter().parse(service.address) if name
    }
    if missing := placeholders - {"key", *requests_df.columns}:
        raise ValueError(
            f"The address needs request columns that are missing: {sorted(missing)}"
        )
    tasks = tasks or requests_df.sparkSession.sparkContext.defaultParallelism
    schema = StructType([*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
    responses_df = requests_df.repartition(tasks).mapInArrow(
        partial(_fetch_batches, service), schema
    )
    return materialize(responses_df, "answers")
