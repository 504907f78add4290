"""The polling stream against stored responses that stand in for the API."""

import json

from pyspark.sql import DataFrame, SparkSession

from quotestream.operators.responses import request_outcomes
from quotestream.schemas import RESPONSE_SCHEMA
from quotestream.sources.files import stream_files
from quotestream.sources.http import FETCH_SCHEMA, REQUEST_ID_HEADER
from quotestream.sources.polling import is_array, poll_source, start_polling
from quotestream.sources.tables import read_table, table_path
from quotestream.sources.workspace import new_work_dir
from quotestream.streaming.publish import start_publish
from quotestream.streaming.runner import run_to_end


class StoredApi:
    """Answers a request with the first good response that is stored for its
    poll and page, else with a stored failure, else not at all."""

    def __init__(self, path: str):
        self._path, self._now = path, 0.0

    def __call__(self, url: str, headers: dict, timeout: float) -> tuple[int, str]:
        import pyarrow.dataset as ds
        from pyarrow.fs import FileSelector, FileSystem

        poll, page = map(int, headers[REQUEST_ID_HEADER].rsplit("-", 1))
        filesystem, path = FileSystem.from_uri(self._path if "://" in self._path else f"file://{self._path.removeprefix('file:')}")
        files = [f.path for f in filesystem.get_file_info(FileSelector(f"{path}/poll={poll}", allow_not_found=True)) if f.path.endswith(".parquet")]
        stored = [r for r in ds.dataset(files, filesystem=filesystem).to_table().to_pylist() if r["page"] == page] if files else []
        good = [r for r in stored if r["status"] == 200 and is_array(r["body"])]
        if not stored:
            raise TimeoutError("no response is stored")
        answer = min(good or stored, key=lambda r: (r["fetched_ts_ms"], -sum(isinstance(e, dict) for e in json.loads(r["body"])) if good else 0))
        self._now = answer["fetched_ts_ms"] / 1000
        if answer["status"] is None:
            raise ConnectionError(answer["error"])
        return answer["status"], answer["body"]

    def clock(self) -> float:
        return self._now


def poll_market_continuously_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll all planned pages as a stream, publish a message for each coin, and
    return what became of each request."""
    work = new_work_dir(spark, "polls")
    responses = read_table(spark, tables_dir, "market_responses")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))  # explicit, or a few tasks would write all folders
    responses.withColumn("poll", responses["poll_id"]).repartition(n, "poll").write.partitionBy("poll").parquet(f"{work}/api")
    api = StoredApi(f"{work}/api")
    source = poll_source(transport=api, clock=api.clock, delay_s=0)  # nothing to wait for
    run_to_end(start_polling(spark, table_path(tables_dir, "fetch_requests"), f"{work}/landed", f"{work}/polls", source, available_now=True))
    run_to_end(start_publish(stream_files(spark, f"{work}/landed", RESPONSE_SCHEMA), f"{work}/publish", files_path=f"{work}/messages", available_now=True))
    return request_outcomes(spark.read.schema(FETCH_SCHEMA).parquet(f"{work}/landed"))


POLL_MARKET_CONTINUOUSLY_SQL = """WITH r AS (SELECT *, try_cast(body AS JSON) AS j FROM market_responses),
good AS (SELECT poll_id, page, fetched_ts_ms, len(list_filter(from_json(j, '["json"]'), lambda e: json_type(e) = 'OBJECT')) AS n
         FROM r WHERE status = 200 AND json_type(j) = 'ARRAY'),
best AS (SELECT poll_id, page, min((fetched_ts_ms, -n)) AS b FROM good GROUP BY ALL)
SELECT request_id, q.poll_id, q.page,
       CASE WHEN b IS NOT NULL THEN 'ok' WHEN EXISTS (SELECT 1 FROM r WHERE r.poll_id = q.poll_id AND r.page = q.page) THEN 'failed'
            ELSE 'unanswered' END AS outcome,
       b[1] AS fetched_ts_ms, CAST(coalesce(-b[2], 0) AS INTEGER) AS n_ticks
FROM fetch_requests q LEFT JOIN best USING (poll_id, page)"""
