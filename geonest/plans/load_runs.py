"""Loading run after run into the same two tables, each run exactly once.

A ledger beside the tables has a row for each finished load: the run, the sink,
and how many rows it appended and rejected.  A run that the ledger knows adds
nothing when it is repeated.  If a run stopped between its append and its ledger
row, the table has more rows than the ledger accounts for; the repeated run
sees that and only writes the missing row.

Runs into one database follow each other; two at a time would take each other's
rows for their own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.operators.flatten import select_flat
from geonest.plans.pipeline import Targets, prepare_targets
from geonest.plans.responses import extract_flat, responses
from geonest.session import fresh_database, run_dir
from geonest.sinks.tables import append, split_by_width

log = logging.getLogger(__name__)

LEDGER = "run_id string, sink string, rows_loaded long, rows_rejected long, rows_total long"


class UnknownRowsError(RuntimeError):
    """A table holds rows that no run accounts for."""


class LoadRuns:
    """The two tables of one database, the ledger of their loads, and what each run set aside."""

    def __init__(self, spark: SparkSession, target_root: str, database: str, buckets: int = 8):
        self.spark = spark
        self.targets: Targets = prepare_targets(spark, target_root, database, buckets)
        self.home = f"{target_root.rstrip('/')}/{database}.db"
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(f"{self.home}/load_ledger")

    def ledger(self) -> DataFrame:
        """One row per finished load of a run into a sink."""
        return self.spark.read.schema(LEDGER).parquet(f"{self.home}/load_ledger")

    def _load(self, run_id: str, sink: str, table: str, accepted: DataFrame, rejected: DataFrame) -> None:
        done = self.ledger().where(F.col("sink") == sink)
        if not done.where(F.col("run_id") == run_id).isEmpty():
            log.info("run %s is in %s already", run_id, sink)
            return
        n_accepted = accepted.count()
        before = done.agg(F.coalesce(F.sum("rows_loaded"), F.lit(0))).first()[0]
        unknown = self.spark.table(table).count() - before
        if unknown not in (0, n_accepted):
            raise UnknownRowsError(f"{table} has {unknown} rows that no run in the ledger appended")
        rejected.write.mode("overwrite").parquet(f"{self.home}/rejected/{sink}/run_id={run_id}")
        if not unknown:
            append(accepted, table)
        row = [(run_id, sink, n_accepted, rejected.count(), before + n_accepted)]
        self.spark.createDataFrame(row, LEDGER).coalesce(1).write.mode("append").parquet(f"{self.home}/load_ledger")

    def load(self, staged: DataFrame, run_id: str) -> None:
        """Append the staged rows of a run to both tables; rows wider than the keyed table's columns are set aside."""
        flat = select_flat(staged)
        accepted, rejected = split_by_width(flat)
        self._load(run_id, "segment", self.targets.segment, flat, rejected.limit(0))
        self._load(run_id, "keyed", self.targets.keyed, accepted, rejected)

    def extract_and_load(self, fetched: DataFrame, run_id: str) -> None:
        """Flatten a run's responses once and load them; unfinished runs start again from the responses."""
        if self.ledger().where(F.col("run_id") == run_id).count() == 2:
            return
        extraction = extract_flat(fetched, on_invalid="quarantine")
        extraction.quarantine.write.mode("overwrite").parquet(f"{self.home}/quarantine/run_id={run_id}")
        self.load(extraction.flat, run_id)


def utc_month(time: F.Column) -> F.Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(time, F.current_timezone()).cast("date"), "month")


def monthly_extract_load_runs(
    spark: SparkSession, data_dir: str, target_root: str | None = None, database: str | None = None
) -> DataFrame:
    """One extract-and-load run for each month of fetched responses, earliest first, into the same tables.

    Without a location and a database name the tables are new ones.  With those
    of earlier runs, only months not loaded yet add rows.
    """
    runs = LoadRuns(spark, target_root or run_dir(spark, "monthly_loads"), database or fresh_database(spark, "registry"))
    fetched = responses(spark, data_dir).withColumn("run_month", utc_month(F.col("fetched_at")))
    months = [r.run_month for r in fetched.select("run_month").where("run_month is not null").distinct().orderBy("run_month").collect()]
    for month in months:
        runs.extract_and_load(fetched.where(F.col("run_month") == F.lit(month)).drop("run_month"), month.isoformat())
    found = runs.ledger().where(F.col("run_id").isin([m.isoformat() for m in months]))
    return found.select(F.col("run_id").cast("date").alias("run_month"), "sink", "rows_loaded", "rows_rejected", "rows_total")
