"""Tables that streams fill run after run: the log index, the change cube, and the lake by day."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from compare import norm, spark_bag
from geonest.plans.log_index import log_search_lasting_index
from geonest.plans.logs import job_log_daily_report
from geonest.sources.topic import DECODED_COLUMNS, decoded_records
from geonest.streaming import day_files
from geonest.streaming.change_cube import change_cells, stream_change_cube
from geonest.streaming.day_files import ChangedRowsError, DayTable, append_decoded, compact_days


def deal_out(spark, data_dir, name, folder, order, parts=3):
    """The table in several files; each also repeats rows of the one before."""
    rows = spark.read.parquet(f"{data_dir}/{name}.parquet").withColumn("p", F.abs(F.xxhash64(order)) % parts)
    for i in range(parts):
        own = rows.where((F.col("p") == i) | ((F.col("p") == i - 1) & (F.col(order) % 7 == 0)))
        yield own.drop("p").coalesce(1)


# ----------------------------------------------------------------------------- log index


# ----------------------------------------------------------------------------- daily report

def expected_report(data_dir):
    days = defaultdict(lambda: defaultdict(list))
    kinds = {
        "documents": r"Extraídas ([0-9]+) aglomerações do registro", "rows": r"Transformados ([0-9]+) registros \(municípios achatados\)",
        "status": r"Segment ingest: ([0-9]{3}) OK", "seconds": r"Batch [0-9]+ appended to sql store in ([0-9]+\.[0-9]+)s",
    }
    for r in bf.log_records(data_dir):
        for kind, pattern in kinds.items():
            if m := re.fullmatch(pattern, r["event"] or ""):
                days[r["ts"].date()][kind].append(float(m[1]))
    out = Counter()
    for day, d in days.items():
        s = sorted(d["seconds"])
        p95 = s[math.ceil(95 * len(s) / 100) - 1] if s else None
        ok = sum(x < 400 for x in d["status"])
        mean = round(sum(s) / len(s), 6) if s else None
        out[day, sum(d["documents"]), sum(d["rows"]), ok, len(d["status"]) - ok, len(s), mean, p95] += 1
    return out


def test_daily_report_of_load_jobs(spark, mid_dir):
    assert spark_bag(job_log_daily_report(spark, mid_dir)) == expected_report(mid_dir)


def test_daily_report_of_odd_events(spark, tmp_path):
    """Made-up log lines: a line break after an event, a text around it, a day without appends."""
    events = ["Segment ingest: 503 OK", "Segment ingest: 200 OK\\n", "x Segment ingest: 200 OK", "Segment ingest: 20 OK", "Batch 1 appended to sql store in 2s"]
    rows = [("a", i, f'{{"timestamp": "2026-01-05T23:59:59.5Z", "event": "{e}"}}') for i, e in enumerate(events)]
    spark.createDataFrame(rows, "log_file string, line_no long, line string").write.parquet(str(tmp_path / "app_log_lines.parquet"))
    found = [tuple(r) for r in job_log_daily_report(spark, str(tmp_path)).collect()]
    assert found == [(dt.date(2026, 1, 5), 0, 0, 0, 1, 0, None, None)]


# ----------------------------------------------------------------------------- change cube

def expected_cube(data_dir):
    cells = defaultdict(list)
    names = ("aglomeracao_id", "uf_id", "day")
    for r in bf.decoded_records(data_dir):
        delay = (bf.utc_naive(r["broker_ts"]) - bf.utc_naive(r["event_time"])).total_seconds()
        values = {"aglomeracao_id": r["aglomeracao_id"], "uf_id": r["uf_id"], "day": bf.utc_naive(r["event_time"]).date()}
        for n in range(4):
            for s in combinations(names, n):
                cells[",".join(s), *[values[c] if c in s else None for c in names]].append((r["op"], delay))
    return {
        k: (sum(op == "upsert" for op, _ in v), sum(op == "delete" for op, _ in v), sum(d for _, d in v) / len(v), max(d for _, d in v))
        for k, v in cells.items()
    }


def test_change_cube_over_several_runs(spark, small_dir, tmp_path):
    expected = expected_cube(small_dir)
    place = {"target": str(tmp_path / "cube"), "checkpoint": str(tmp_path / "checkpoint")}
    for part in deal_out(spark, small_dir, "topic_records", tmp_path, "kafka_offset"):
        part.write.mode("append").parquet(str(tmp_path / "data" / "topic_records.parquet"))
        found = stream_change_cube(spark, str(tmp_path / "data"), **place).collect()
    assert spark.read.parquet(f"{place['target']}/cells").select("_batch").distinct().count() == 3
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r)[4:] == pytest.approx(expected[tuple(r)[:4]], abs=1e-5)


def test_change_cells_of_an_empty_topic(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/topic_records.parquet").limit(0).write.parquet(str(tmp_path / "topic_records.parquet"))
    assert stream_change_cube(spark, str(tmp_path)).collect() == []


# ----------------------------------------------------------------------------- lake by day

@pytest.fixture
def lake(spark, small_dir, tmp_path):
    parts = list(deal_out(spark, small_dir, "topic_records", tmp_path, "kafka_offset"))
    table = DayTable(spark, str(tmp_path / "lake"), decoded_records(parts[0].limit(0)).schema)
    for i, part in enumerate(parts[:2]):
        append_decoded(table)(part, i)
    return table, parts


def content(table):
    return spark_bag(table.rows().select(*DECODED_COLUMNS))


def test_small_files_merge_and_the_stream_goes_on(spark, small_dir, lake):
    table, parts = lake
    before, earlier_reader = content(table), table.rows()
    report = compact_days(table).collect()
    assert any(r.files_before > 1 for r in report) and all(r.files_after == 1 for r in report)
    assert content(table) == before == spark_bag(earlier_reader.select(*DECODED_COLUMNS))
    merges = table.merges().count()
    table.merge_small_files()
    assert table.merges().count() == merges
    # The last batch is replayed, then a new one comes.
    append_decoded(table)(parts[1], 1)
    assert content(table) == before
    append_decoded(table)(parts[2], 2)
    expected = Counter(tuple(norm(r[c]) for c in DECODED_COLUMNS) for r in bf.decoded_records(small_dir))
    assert content(table) == expected
    assert all(r.files_after == 1 for r in compact_days(table).collect())
    assert content(table) == expected


def test_an_append_reads_each_payload_once(spark, lake):
    table, parts = lake
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    append_decoded(table)(parts[2].withColumn("record_value", counted("record_value")), 2)
    assert 0 < read.value <= parts[2].count()


def test_small_target_allows_more_files(lake):
    table, _ = lake
    table.merge_small_files(4000)
    for r in day_files.day_files(table.rows()).collect():
        assert r.files <= r.bytes // 4000 + 1


def test_merge_that_breaks_off_or_changes_rows(lake, monkeypatch):
    table, _ = lake
    before, write = content(table), DayTable.write

    def lossy(self, rows):
        write(self, rows.where("kafka_offset % 2 = 0"))

    def broken(self, rows):
        lossy(self, rows)
        raise OSError("stopped")

    for fault, error in ((broken, OSError), (lossy, ChangedRowsError)):
        monkeypatch.setattr(DayTable, "write", fault)
        with pytest.raises(error):
            table.merge_small_files()
        assert content(table) == before
    monkeypatch.undo()
    table.merge_small_files()
    assert content(table) == before
    assert all(r.files == 1 for r in day_files.day_files(table.rows()).collect())
