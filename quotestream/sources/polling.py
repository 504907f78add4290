"""The market API as an endless stream of planned polls.

A poll is a set of page requests that the plan gives one ``poll_id``. The source
is a Spark streaming source: an offset is the last poll that is done, and its pages
are dealt to a bounded number of tasks, each of which fetches one at a time. Spark writes down which polls a
micro-batch takes before it fetches any page, and commits them once all pages
are done, so a restart continues with the first poll that isn't, and no poll is
skipped. A page that fails gives a row that says so; its poll goes on without it.

The plan is a Parquet table of requests that may grow while the stream runs. Only
polls whose time has come are taken.
"""

import datetime as dt
import json
import time
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from quotestream.schemas import REQUEST_SCHEMA
from quotestream.sources.http import (DEFAULT_ATTEMPTS, DEFAULT_BASE_URL, DEFAULT_DELAY_S, FETCH_SCHEMA, fetch_each,
                                      http_transport, request_url)
from quotestream.streaming.landing import start_copy

SOURCE_NAME = "market_polls"
#: Tasks of a micro-batch, and so requests that run at once.
DEFAULT_MAX_CONCURRENT = 64


def is_array(body: str | None) -> bool:
    """True for the text of a JSON array, which a listing page must be."""
    try:
        return isinstance(json.loads(body or ""), list)
    except ValueError:
        return False


def planned_requests(plan: str, after: int | None, until: int | None = None, columns: list[str] | None = None) -> list[dict]:
    """Requests of the polls after one and up to another that are due by now."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.dataset as ds
    from pyarrow.fs import FileSystem

    filesystem, path = FileSystem.from_uri(plan) if "://" in plan else (None, plan.removeprefix("file:"))
    table = ds.dataset(path, format="parquet", filesystem=filesystem)
    now = pa.scalar(dt.datetime.now(dt.timezone.utc)).cast(table.schema.field("scheduled_ts").type)
    wanted = pc.field("scheduled_ts") <= now
    if after is not None:
        wanted &= pc.field("poll_id") > after
    if until is not None:
        wanted &= pc.field("poll_id") <= until
    return table.to_table(columns=columns or REQUEST_SCHEMA.fieldNames(), filter=wanted).to_pylist()


class _Polls(DataSourceStreamReader):
    def __init__(self, options: dict, fetch, max_concurrent: int):
        self._plan, self._fetch, self._max_concurrent = options["plan"], fetch, max_concurrent
        self._last = None

    def initialOffset(self) -> dict:
        polls = [r["poll_id"] for r in planned_requests(self._plan, None, columns=["poll_id"])]
        return {"poll": min(polls, default=0) - 1}

    def latestOffset(self) -> dict:
        polls = [r["poll_id"] for r in planned_requests(self._plan, self._last, columns=["poll_id"])]
        if polls or self._last is None:
            self._last = max(polls, default=self.initialOffset()["poll"])
        return {"poll": self._last}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        requests = planned_requests(self._plan, start["poll"], end["poll"])
        n = min(len(requests), self._max_concurrent)
        return [InputPartition(requests[i::n]) for i in range(n)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for row in self._fetch(partition.value):
            yield tuple(row[name] for name in FETCH_SCHEMA.fieldNames())


def poll_source(base_url: str = DEFAULT_BASE_URL, transport=http_transport, attempts: int = DEFAULT_ATTEMPTS,
                delay_s: float = DEFAULT_DELAY_S, timeout: float = 10.0, clock=time.time,
                max_concurrent: int = DEFAULT_MAX_CONCURRENT) -> type[DataSource]:
    """The source to register with a session. Its option ``plan`` names the
    table of requests."""
    def fetch(requests: list[dict]) -> Iterator[dict]:
        planned = (r | {"url": request_url(base_url, r), "request_id_header": f"{r['poll_id']}-{r['page']}"} for r in requests)
        return fetch_each(planned, transport, attempts, delay_s, timeout, clock, usable=is_array)

    class MarketPolls(DataSource):
        @classmethod
        def name(cls) -> str:
            return SOURCE_NAME

        def schema(self):
            return FETCH_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _Polls(self.options, fetch, max_concurrent)

    return MarketPolls


def start_polling(spark: SparkSession, plan: str, landing: str, checkpoint: str, source: type[DataSource] | None = None,
                  available_now: bool = False, processing_time: str = "60 seconds") -> StreamingQuery:
    """Fetch planned polls as they fall due and land one row for each request.
    Fetching can't be repeated, so whatever follows reads the landed rows."""
    spark.dataSource.register(source or poll_source())
    polls = spark.readStream.format(SOURCE_NAME).option("plan", plan).load()
    return start_copy(polls, landing, checkpoint, available_now, processing_time)
