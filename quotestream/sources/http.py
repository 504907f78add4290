"""Fetch market listing pages from the REST API on executors.

Requests are a DataFrame (one row per planned page); ``mapInPandas`` runs the
fetches inside tasks, so the work spreads over the cluster and the number of
partitions caps how many requests run at once (the API's rate limit). Each
request is tried up to ``attempts`` times, ``delay_s`` apart, while its task
goes on with others; only status 200 succeeds. Every request gives exactly one row: the successful response,
or the last failure with its status and error. The API key travels only in a
request header, read from an environment variable on the executors, never
in the URL.

Fetching is not repeatable (a retried task calls the API again), so land
this output before transforming it.
"""

import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BASE_URL = "https://api.marketfeed.example/v1/listings/markets"
DEFAULT_ATTEMPTS = 3
DEFAULT_DELAY_S = 5.0
API_KEY_ENV = "MARKET_API_KEY"
API_KEY_HEADER = "x-api-key"
REQUEST_ID_HEADER = "x-request-id"
USER_AGENT = "quotestream/0.1"
#: Fetched pages that a task holds before it passes them on.
PAGES_AT_ONCE = 100

FETCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_ts_ms", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def request_url(base_url: str, row) -> str:
    """The listing URL of one planned request (no credentials)."""
    params = [("vs_currency", str(row["vs_currency"]).lower()), ("order", row["order_by"]),
              ("per_page", int(row["per_page"])), ("page", int(row["page"])), ("sparkline", "false"),
              ("price_change_percentage", row["price_change_window"])]
    if row.get("locale") is not None and not pd.isna(row.get("locale")):
        params.append(("locale", row["locale"]))
    return f"{base_url}?{urllib.parse.urlencode(params)}"


def http_transport(url: str, headers: dict, timeout: float):
    """GET a URL; returns (status, body). Raises on I/O errors."""
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def _try(url: str, transport, timeout: float, usable, request_id: str | None) -> dict:
    """Status, body and error of a single try; the error is None if it succeeds."""
    headers = {"User-Agent": USER_AGENT, "Accept": "application/json"}
    if request_id:
        headers[REQUEST_ID_HEADER] = request_id
    key = os.environ.get(API_KEY_ENV)
    if key:
        headers[API_KEY_HEADER] = key
    try:
        status, body = transport(url, headers, timeout)
        error = f"HTTP {status}" if status != 200 else None if usable(body) else "unusable body"
    except Exception as e:  # I/O failure: no status, no body
        status, body, error = None, None, f"{type(e).__name__}: {e}"
    return {"status": status, "body": body, "error": error}


def fetch_each(requests: Iterable[dict], transport, attempts: int, delay_s: float, timeout: float, clock=time.time,
               sleep=time.sleep, usable=lambda body: True) -> Iterator[dict]:
    """Try each request (``url``, perhaps ``request_id_header``) up to ``attempts``
    times, ``delay_s`` apart, until it gets status 200 and a ``usable`` body; yields
    each with its outcome. One request runs at a time, but while some wait for their
    next try, others are fetched. The id travels in a header, so that a request can
    be found in the logs of the API's provider."""
    fresh, waiting = iter(requests), deque()  # all wait equally long, so the first one is due first
    more = True
    while more or waiting:
        if waiting and (not more or waiting[0][0] <= time.monotonic()):
            due, request, n = waiting.popleft()
            sleep(max(0.0, due - time.monotonic()))
        else:
            request, n = next(fresh, None), 1
            if request is None:
                more = False
                continue
        result = _try(request["url"], transport, timeout, usable, request.get("request_id_header"))
        if result["error"] and n < attempts:
            waiting.append((time.monotonic() + delay_s, request, n + 1))
        else:
            yield request | {"fetched_ts_ms": round(clock() * 1000), "attempts": n} | result


def fetch_one(url: str, transport, attempts: int, delay_s: float, timeout: float, clock=time.time,
              sleep=time.sleep, usable=lambda body: True, request_id: str | None = None) -> dict:
    """The outcome of a single request, tried as ``fetch_each`` does."""
    request = {"url": url, "request_id_header": request_id}
    outcome = next(fetch_each([request], transport, attempts, delay_s, timeout, clock, sleep, usable))
    return {k: v for k, v in outcome.items() if k not in request}


def fetch_pages(requests: DataFrame, base_url: str = DEFAULT_BASE_URL, transport=http_transport,
                attempts: int = DEFAULT_ATTEMPTS, delay_s: float = DEFAULT_DELAY_S, timeout: float = 10.0,
                max_concurrent: int | None = None) -> DataFrame:
    """One outcome row per planned page request, fetched on executors."""
    reqs = requests.select("request_id", "poll_id", "page", "per_page", "vs_currency", "order_by",
                           "price_change_window", "locale")
    if max_concurrent:
        reqs = reqs.repartition(int(max_concurrent), F.col("request_id"))

    def run(batches):
        planned = (row | {"url": request_url(base_url, row)} for pdf in batches for row in pdf.to_dict("records"))
        fetched = fetch_each(planned, transport, attempts, delay_s, timeout)
        while some := [*islice(fetched, PAGES_AT_ONCE)]:
            yield pd.DataFrame(some, columns=[f.name for f in FETCH_SCHEMA.fields]).astype(
                {"status": "Int32", "attempts": "Int32", "page": "Int32"})

    return reqs.mapInPandas(run, FETCH_SCHEMA)
