"""Clustered Bronze, the schema drift report and record lookups, against plain Python."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from quotestream.operators.clustering import cluster_table, read_clustered
from quotestream.operators.drift import schema_drift_daily
from quotestream.operators.lineage import find_records, store_records, stored_candidates
from quotestream.schemas import BRONZE_SCHEMA, RESPONSE_SCHEMA
from quotestream.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_clustered_files_let_filters_skip_most(spark, data_root, tmp_path, dataset):
    bronze = read_table(spark, f"{data_root}/{dataset}", "bronze_ticks")
    n = bronze.count()
    max_rows = n // 90
    cluster_table(bronze, str(tmp_path / "clustered"), max_rows)
    found = read_clustered(spark, str(tmp_path / "clustered"))
    assert Counter(map(str, found.drop("data_file").collect())) == Counter(map(str, bronze.collect()))
    files = defaultdict(list)
    for r in found.select("data_file", "coin_id", "processing_ts_ms").collect():
        files[r.data_file].append((r.coin_id, r.processing_ts_ms // 3_600_000))
    assert 64 <= len(files) <= 2 * n / max_rows + 1 and max(map(len, files.values())) <= max_rows
    for column in (0, 1):
        spans = [(min(r[column] for r in f), max(r[column] for r in f)) for f in files.values()]
        values = {r[column] for f in files.values() for r in f}
        assert sum(a <= v <= b for v in values for a, b in spans) / len(values) / len(files) <= 1 / 3


def test_small_and_empty_tables_cluster_too(spark, tmp_path):
    row = ("007", "s", "n", float("nan"), None, None, None, None, 0, 1, 5, None, 7, 1970, 1, 1, 0)
    for name, rows in (("few", [row, row]), ("none", [])):
        cluster_table(spark.createDataFrame(rows, BRONZE_SCHEMA), str(tmp_path / name))
        assert [r.coin_id for r in read_clustered(spark, str(tmp_path / name)).collect()] == ["007"] * len(rows)


def plain_drift(rows):
    """Expected report of (fetch time, status, body) rows."""
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    seen = defaultdict(lambda: defaultdict(lambda: (Counter(), set())))
    for at, status, body in rows:
        try:
            elements = json.loads(body or "")
        except ValueError:
            continue
        for number, element in enumerate(elements if status == 200 and isinstance(elements, list) else []):
            todo, own = [("", element)] if isinstance(element, dict) else [], defaultdict(set)
            while todo:
                path, v = todo.pop()
                for p, x in ([(f"{path}.{k}".lstrip("."), x) for k, x in v.items()] if isinstance(v, dict) else [(f"{path}[]", x) for x in v]):
                    own[p].add(names[type(x)])
                    todo += [(p, x)] if isinstance(x, (dict, list)) else []
            day = seen[at // 86_400_000]
            for p, types in own.items():
                day[p][0]["n"] += 1
                day[p][1].update(types)
    report, previous = [], None
    for day in sorted(seen):
        for path in seen[day].keys() | (seen[previous].keys() if previous is not None else set()):
            count, types = seen[day].get(path, (Counter(), set()))
            old = seen[previous].get(path, (0, set()))[1] if previous is not None else None
            plain, before = types - {"null"}, (old or set()) - {"null"}
            change = ("dropped" if not types else "same" if old is None else "added" if not old
                      else "retyped" if plain and before and plain != before else "same")
            first = min(d for d in seen if path in seen[d])
            report.append((dt.date(1970, 1, 1) + dt.timedelta(day), path, sorted(types), count["n"], dt.date(1970, 1, 1) + dt.timedelta(first), change))
        previous = day
    return sorted(report)


def test_drift_matches_a_walk_through_every_element(spark, data_root):
    day, made = 86_400_000, []
    for at, body in [(1, [{"id": "a", "n": 1, "roi": None, "gone": True}, 5]), (1, [{"id": "a", "n": 1.5}]), (day, []), (2 * day, [{"id": 7, "n": None, "roi": {"times": 2, "tags": ["x", None, {"y": [[1], "z"]}]}}]),
                     (4 * day, [{"id": "b", "n": "1", "roi": {"times": "2"}, "é.x": {}}]), (4 * day, [{"id": "b"}])]:
        made.append((1, 1, "u", at, 200, 1, json.dumps(body), None))
    made += [made[0], (1, 1, "u", 3 * day, 500, 1, made[0][6], "HTTP 500"), (1, 1, "u", 3 * day, 200, 1, "[{", None), (1, 1, "u", 3 * day, None, 1, None, "timeout")]
    stored = read_table(spark, f"{data_root}/odd", "market_responses")
    for table in (spark.createDataFrame(made, RESPONSE_SCHEMA), stored):
        rows = [(r.fetched_ts_ms, r.status, r.body) for r in table.collect()]
        assert sorted(map(tuple, schema_drift_daily(table).collect())) == plain_drift(rows)
    assert schema_drift_daily(stored.limit(0)).count() == 0


def test_lookups_skip_most_row_groups_and_equal_a_full_scan(spark, tmp_path):
    path, ids = str(tmp_path / "records"), "topic string, partition int, offset long"
    text = "".join(random.Random(1).choices("abcdefgh", k=2000))  # long enough for many row groups
    records = spark.range(20_000).selectExpr("cast(cast(id AS string) AS binary) AS key", f"cast(concat(id, '{text}', sha2(cast(id AS string), 512)) AS binary) AS value", "'t' AS topic",
                                             "cast(id % 3 AS int) AS partition", "id AS offset", "timestamp_millis(id) AS timestamp")
    store_records(records.union(records.limit(10)), path, 64 << 10)
    wanted = spark.createDataFrame([("t", i % 3, i) for i in (5, 6, 11_111)] + [("t", 0, 7), ("other", 2, 5)], ids)
    assert sorted(r.offset for r in find_records(spark, path, wanted).collect()) == [5, 6, 11_111]

    candidates = stored_candidates(spark, path, wanted).select("identity")
    candidates.collect()
    leaves = candidates._jdf.queryExecution().executedPlan().collectLeaves()
    read = leaves.apply(0).metrics().apply("numOutputRows").value()
    assert 3 <= read < 20_000 / 4
    many = records.select("topic", "partition", "offset").where("offset < 1000")
    assert find_records(spark, path, many).count() == 1000
    assert find_records(spark, path, wanted.limit(0)).count() == 0
