"""Command line: run a job over stored tables, or run the pipelines.

    python -m quotestream list
    python -m quotestream run NAME TABLES_DIR [--show N] [--out PATH]
    python -m quotestream fetch REQUESTS_PATH LANDING_DIR [--max-concurrent N]
    python -m quotestream poll PLAN_PATH LANDING_DIR CHECKPOINT [--trigger "60 seconds"]
    python -m quotestream publish LANDING_DIR CHECKPOINT --servers HOST:PORT [--topic T]
    python -m quotestream ingest BRONZE_PATH CHECKPOINT --servers HOST:PORT --group G [--topic T]
                                 [--starting-offsets earliest|latest] [--trigger "15 seconds"]
                                 [--quarantine PATH]

``poll``, ``publish`` and ``ingest`` run until stopped, resuming from their checkpoint
on restart; ``--available-now`` processes what is available and stops.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from quotestream.catalog import JOBS
from quotestream.schemas import REQUEST_SCHEMA, RESPONSE_SCHEMA
from quotestream.session import configure
from quotestream.sources.files import stream_files
from quotestream.sources.http import fetch_pages
from quotestream.sources.kafka import DEFAULT_TOPIC, ConsumerSettings, read_topic_stream
from quotestream.sources.polling import start_polling
from quotestream.streaming.bronze import start_bronze_ingest
from quotestream.streaming.publish import start_publish


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quotestream")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of stored tables")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    fetch = sub.add_parser("fetch", help="fetch planned listing pages and land the responses")
    fetch.add_argument("requests_path")
    fetch.add_argument("landing_dir")
    fetch.add_argument("--max-concurrent", type=int, default=4)
    poll = sub.add_parser("poll", help="fetch planned polls as they fall due and land the responses")
    poll.add_argument("plan_path")
    poll.add_argument("landing_dir")
    poll.add_argument("checkpoint")
    poll.add_argument("--trigger", default="60 seconds")
    poll.add_argument("--available-now", action="store_true")
    pub = sub.add_parser("publish", help="publish landed responses to the topic")
    pub.add_argument("landing_dir")
    pub.add_argument("checkpoint")
    pub.add_argument("--servers", required=True)
    pub.add_argument("--topic", default=DEFAULT_TOPIC)
    pub.add_argument("--available-now", action="store_true")
    ing = sub.add_parser("ingest", help="load the topic into Bronze")
    ing.add_argument("bronze_path")
    ing.add_argument("checkpoint")
    ing.add_argument("--servers", required=True)
    ing.add_argument("--group", required=True)
    ing.add_argument("--topic", default=DEFAULT_TOPIC)
    ing.add_argument("--starting-offsets", default="latest")
    ing.add_argument("--max-offsets-per-trigger", type=int)
    ing.add_argument("--trigger", default="10 seconds")
    ing.add_argument("--available-now", action="store_true")
    ing.add_argument("--quarantine", help="keep rejected records, with the reason, in this folder")
    return p


def main(argv=None) -> int:
    args = parser().parse_args(argv)
    if args.cmd == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.cmd == "ingest":
        # settings are checked before any session or stream starts
        settings = ConsumerSettings(args.servers, args.topic, args.group, args.starting_offsets,
                                    max_offsets_per_trigger=args.max_offsets_per_trigger)
    spark = configure(SparkSession.builder.appName(f"quotestream-{args.cmd}").getOrCreate())
    if args.cmd == "run":
        df = JOBS[args.name](spark, args.tables_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.cmd == "fetch":
        requests = spark.read.schema(REQUEST_SCHEMA).parquet(args.requests_path)
        fetched = fetch_pages(requests, max_concurrent=args.max_concurrent)
        fetched.select(*RESPONSE_SCHEMA.fieldNames()).write.mode("append").parquet(args.landing_dir)
    elif args.cmd == "poll":
        start_polling(spark, args.plan_path, args.landing_dir, args.checkpoint, available_now=args.available_now,
                      processing_time=args.trigger).awaitTermination()
    elif args.cmd == "publish":
        responses = stream_files(spark, args.landing_dir, RESPONSE_SCHEMA)
        start_publish(responses, args.checkpoint, args.topic, bootstrap_servers=args.servers,
                      available_now=args.available_now).awaitTermination()
    elif args.cmd == "ingest":
        records = read_topic_stream(spark, settings)
        start_bronze_ingest(records, args.bronze_path, args.checkpoint, available_now=args.available_now,
                            processing_time=args.trigger, quarantine_path=args.quarantine).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
