"""Jobs that run again: loads into filled tables, and a history that another process continues."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import subprocess
import sys
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from compare import spark_bag
from geonest.plans.load_runs import LoadRuns, UnknownRowsError, monthly_extract_load_runs
from geonest.streaming.member_history import merge_history, read_history, stream_membership_history


def expected_loads(data_dir, folder):
    by_month = defaultdict(list)
    table = pq.read_table(f"{data_dir}/api_responses.parquet")
    for i, fetched in enumerate(table["fetched_at"].to_pylist()):
        by_month[bf.utc_naive(fetched).date().replace(day=1)].append(i)
    out, totals = [], defaultdict(int)
    for month in sorted(by_month):
        own = folder / month.isoformat()
        own.mkdir()
        pq.write_table(table.take(pa.array(by_month[month])), f"{own}/api_responses.parquet")
        rows = [dict(zip(bf.FLAT, row[-10:])) for row in bf.fetch_flatten(str(own))]
        wide = sum(any(r[c] is not None and len(r[c]) > w for c, w in bf.WIDTHS.items()) for r in rows)
        for sink, rejected in (("segment", 0), ("keyed", wide)):
            totals[sink] += len(rows) - rejected
            out.append((month, sink, len(rows) - rejected, rejected, totals[sink]))
    return sorted(out)


def test_months_load_into_the_same_tables(spark, mid_dir, tmp_path):
    place = {"target_root": str(tmp_path / "store"), "database": "monthly_loads_test"}
    wanted = expected_loads(mid_dir, tmp_path)
    assert len(wanted) > 2
    for _ in range(2):
        # The second call finds all months loaded and adds nothing.
        assert sorted(tuple(r) for r in monthly_extract_load_runs(spark, mid_dir, **place).collect()) == wanted
    for sink in ("segment", "keyed"):
        assert spark.table(f"monthly_loads_test.{sink}_rows").count() == max(w[4] for w in wanted if w[1] == sink)


def test_load_that_stopped_before_its_ledger_row(spark, tmp_path):
    runs = LoadRuns(spark, str(tmp_path), "stopped_load_test")
    rows = spark.createDataFrame([("00000001", "A", i, "b", 1, "SP", "c", 1, "S", "d") for i in range(5)], spark.table(runs.targets.segment).schema)
    rows.write.insertInto(runs.targets.segment)
    runs.load(rows, "first")
    runs.load(rows.limit(0), "empty")
    assert sorted(tuple(r) for r in runs.ledger().collect()) == [
        ("empty", "keyed", 0, 0, 5), ("empty", "segment", 0, 0, 5), ("first", "keyed", 5, 0, 5), ("first", "segment", 5, 0, 5)
    ]
    rows.limit(2).write.insertInto(runs.targets.segment)
    with pytest.raises(UnknownRowsError):
        runs.load(rows, "second")


def expected_history(records):
    pairs = defaultdict(dict)
    for r in records:
        at = pairs[r["aglomeracao_id"], r["municipio_id"]].setdefault(r["event_time"], [])
        at.append((r["broker_ts"], r["kafka_partition"], r["kafka_offset"], r["op"]))
    out = []
    for pair, events in pairs.items():
        opened = None
        for time in sorted(events):
            op = max(events[time])[3]
            if op == "upsert" and opened is None:
                opened = time
            elif op == "delete" and opened is not None:
                out.append((*pair, opened, time))
                opened = None
        if opened is not None:
            out.append((*pair, opened, None))
    return sorted(out, key=lambda r: tuple(map(str, r)))


def history_rows(df):
    return sorted((tuple(bf.utc_naive(v) for v in r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def deal_out(spark, data_dir, folder, parts=4):
    """The topic's records in files that mix early and late ones; each also repeats records of the one before."""
    rows = spark.read.parquet(f"{data_dir}/topic_records.parquet").withColumn("p", F.abs(F.xxhash64("kafka_offset")) % parts)
    for i in range(parts):
        own = rows.where((F.col("p") == i) | ((F.col("p") == i - 1) & (F.col("kafka_offset") % 9 == 0)))
        own.drop("p").coalesce(1).write.parquet(f"{folder}/{i}")
    return [next(f"{folder}/{i}/{n}" for n in os.listdir(f"{folder}/{i}") if n.endswith(".parquet")) for i in range(parts)]


CONTINUE = """
import sys
from pyspark.sql import SparkSession
from geonest.session import builder_defaults
from geonest.streaming.member_history import stream_membership_history
data, target, checkpoint = sys.argv[1:]
builder = builder_defaults(SparkSession.builder.master("local[2]")).config("spark.sql.shuffle.partitions", "4")
spark = builder.config("spark.checkpoint.dir", data + "-work").config("spark.sql.warehouse.dir", data + "-warehouse").getOrCreate()
stream_membership_history(spark, data, target, checkpoint)
spark.stop()
"""


def test_another_process_continues_the_history(spark, small_dir, tmp_path):
    files = deal_out(spark, small_dir, tmp_path / "parts")
    topic = tmp_path / "data" / "topic_records.parquet"
    topic.mkdir(parents=True)
    place = str(tmp_path / "history"), str(tmp_path / "checkpoint")
    for i, file in enumerate(files[:2]):
        shutil.copy(file, topic / f"{i}.parquet")
    stream_membership_history(spark, str(tmp_path / "data"), *place, max_files=1)
    shutil.copy(files[2], topic / "2.parquet")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", CONTINUE, str(tmp_path / "data"), *place], env=os.environ | {"PYTHONPATH": root}, check=True, timeout=240)
    shutil.copy(files[3], topic / "3.parquet")
    found = history_rows(stream_membership_history(spark, str(tmp_path / "data"), *place))
    assert found == expected_history(bf.decoded_records(small_dir))
    assert found == history_rows(stream_membership_history(spark, small_dir))


def test_late_and_replayed_events(spark, tmp_path):
    """Made-up changes of one membership that arrive out of order."""
    def record(offset, op, hour):
        time = dt.datetime(2026, 1, 5, hour, tzinfo=dt.timezone.utc)
        value = f'{{"op": "{op}", "event_time": "{time:%Y-%m-%dT%H:%M:%SZ}", "aglomeracao_id": "1", "municipio_id": 2}}'
        return "t", 0, offset, "1", value, 1, time

    schema = "topic string, kafka_partition int, kafka_offset long, record_key string, record_value string, schema_id int, broker_ts timestamp"
    target = str(tmp_path / "history")
    for folder in ("events", "intervals"):
        os.makedirs(f"{target}/{folder}")
    merge = merge_history(target)
    spans = []
    for batch_id, events in enumerate([[(1, "upsert", 4), (2, "upsert", 8)], [(3, "delete", 6)], [(4, "delete", 4)], [(5, "delete", 8)]]):
        batch = spark.createDataFrame([record(*e) for e in events], schema)
        for _ in range(2):
            merge(batch, batch_id)
            rows = history_rows(read_history(spark, target))
        spans.append([(a.hour, b and b.hour) for _, _, a, b in rows])
    assert spans == [[(4, None)], [(4, 6), (8, None)], [(8, None)], []]
