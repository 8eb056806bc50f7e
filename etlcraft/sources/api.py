"""Fetching JSON API pages on executors.

A table of request URLs is spread over tasks; each task fetches its URLs
with a timeout, reads the page count from the first page's metadata and
fetches the remaining pages.  An HTTP error raises, so the task - and, once
Spark's retries are used up, the job - fails rather than silently dropping
data.  The output is one row per page with the raw body; persist it (for
example with :class:`etlcraft.sinks.versions.VersionedDataset`) before parsing, because
Spark may recompute a partition and fetch again.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlcraft.operators.windows import dense_rank_within

#: The most requests that are partitions of their own; beyond it they share them.
MAX_TASKS = 10_000

PAGE_SCHEMA = T.StructType([
    T.StructField("request_no", T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

Transport = Callable[[str, float], str]


class FetchError(RuntimeError):
    """A request that returned an HTTP error or could not be completed."""


def http_get(url: str, timeout: float) -> str:
    """GET ``url`` and return the body as text; any HTTP or network error raises."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        raise FetchError(f"HTTP {exc.code} for {url}") from exc
    except (urllib.error.URLError, TimeoutError) as exc:
        raise FetchError(f"request failed for {url}: {exc}") from exc


def with_page(url: str, page: int) -> str:
    """The address of a request's ``page``; the first page is the request itself."""
    if page == 1:
        return url
    other, replaced = re.subn(r"([?&]page=)\d+", rf"\g<1>{page}", url)
    return other if replaced else f"{url}{'&' if '?' in url else '?'}page={page}"


def page_count(body: str) -> int:
    """Pages announced by a ``[metadata, records]`` body; 1 for any other shape."""
    try:
        doc = json.loads(body)
    except ValueError:
        return 1
    if isinstance(doc, list) and doc and isinstance(doc[0], dict):
        pages = doc[0].get("pages")
        if isinstance(pages, int) and pages > 0:
            return pages
    return 1


def fetch_pages(requests: DataFrame, url_column: str = "request_url", transport: Transport | None = None,
                timeout: float = 30.0, tasks: int = MAX_TASKS) -> DataFrame:
    """Fetch every page of every distinct request, on executors.

    Each request is a partition of its own, up to ``tasks`` partitions, so a
    failed one is retried alone.  ``transport`` is a function ``(url, timeout)
    -> body`` (default: HTTP GET through the standard library), so tests and
    replays can supply recorded bodies.  ``request_no`` numbers the requests in
    order of their addresses; ``page_url`` is each page's own address.
    """
    get = transport or http_get

    def page(number: int, request: str, at: int) -> pd.DataFrame:
        url = with_page(request, at)
        fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return pd.DataFrame([(number, request, url, at, fetched, get(url, timeout))], columns=PAGE_SCHEMA.fieldNames())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, request in zip(batch["request_no"], batch["request_url"], strict=True):
                first = page(number, request, 1)
                yield first
                for at in range(2, page_count(first["body"][0]) + 1):
                    yield page(number, request, at)

    distinct = requests.select(F.col(url_column).alias("request_url")).dropna().distinct()
    numbered = dense_rank_within(distinct, [], [("request_url", True)], "request_no")
    partitions = max(1, min(tasks, numbered.count()))
    own = (F.col("request_no") % partitions).cast("int")
    return numbered.repartitionById(partitions, own).mapInPandas(run, PAGE_SCHEMA)
