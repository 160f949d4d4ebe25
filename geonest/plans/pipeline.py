"""The extract-and-load pipeline and its sink jobs.

One run: fetched responses are decoded and flattened once and staged as
Parquet; then two independent loads read the staged files -- the segment table
(every row) and the keyed, bucketed table (rows within the declared widths;
wider rows are set aside with the reason).  Each load runs after its own table
creation, a failing load does not stop the other, and the run reports every
sink's status.  Tables are created even when the stage is empty.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geonest.operators.flatten import select_flat
from geonest.operators.staging import stage
from geonest.plans.responses import extract_flat, responses
from geonest.plans.snapshots import flat_rows
from geonest.schema import FLAT_NAMES, FLAT_STRUCT
from geonest.session import fresh_database, run_dir
from geonest.sinks.files import read_lake, read_ndjson_lines, write_lake, write_ndjson
from geonest.sinks.tables import (
    append,
    create_database,
    create_keyed_table,
    create_segment_table,
    split_by_width,
)

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("sink", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


class SinkFailure(RuntimeError):
    """At least one sink of a run failed; ``report`` holds every sink's status."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass
class Targets:
    database: str
    segment: str
    keyed: str
    rejected_path: str


def prepare_targets(spark: SparkSession, root: str, database: str | None = None, buckets: int = 8) -> Targets:
    """Create the database and both tables if absent (repeatable)."""
    db = database or fresh_database(spark, "registry")
    create_database(spark, db, f"{root}/{db}.db")
    segment = create_segment_table(spark, f"`{db}`.segment_rows", f"{root}/{db}.db/segment_rows")
    keyed = create_keyed_table(spark, f"`{db}`.keyed_rows", f"{root}/{db}.db/keyed_rows", buckets)
    return Targets(db, segment, keyed, f"{root}/{db}.db/keyed_rejected")


def load_segment(staged: DataFrame, targets: Targets) -> tuple[int, int]:
    append(select_flat(staged), targets.segment)
    return staged.sparkSession.table(targets.segment).count(), 0


def load_keyed(staged: DataFrame, targets: Targets) -> tuple[int, int]:
    accepted, rejected = split_by_width(select_flat(staged))
    rejected.write.mode("append").parquet(targets.rejected_path)
    append(accepted, targets.keyed)
    spark = staged.sparkSession
    stored_rejects = spark.read.parquet(targets.rejected_path).count()
    return spark.table(targets.keyed).count(), stored_rejects


def load_all(staged: DataFrame, targets: Targets, raise_on_failure: bool = True) -> DataFrame:
    """Run both loads independently and report each sink's outcome."""
    spark = staged.sparkSession
    if staged.isEmpty():
        log.warning("the staged table is empty: nothing is loaded")
    rows = []
    for sink, loader in (("segment", load_segment), ("keyed", load_keyed)):
        try:
            loaded, rejected = loader(staged, targets)
            rows.append((sink, loaded, rejected, "ok"))
        except Exception as err:  # one failed sink must not stop the other
            log.error("sink %s failed: %s", sink, err)
            rows.append((sink, None, None, f"failed: {type(err).__name__}"))
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    failed = [r[0] for r in rows if r[3] != "ok"]
    if failed and raise_on_failure:
        raise SinkFailure(f"sinks failed: {', '.join(failed)}", report)
    return report


def run_extract_and_load(
    spark: SparkSession, responses_df: DataFrame, target_root: str, on_invalid: str = "quarantine"
) -> DataFrame:
    """The whole run: create targets, extract and stage once, load both sinks, report."""
    targets = prepare_targets(spark, target_root)
    extraction = extract_flat(responses_df, on_invalid=on_invalid)
    extraction.quarantine.write.mode("append").parquet(f"{target_root}/{targets.database}.db/quarantine")
    return load_all(extraction.flat, targets)


def fan_out_load_two_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stored responses once and load the segment and keyed tables."""
    return run_extract_and_load(spark, responses(spark, data_dir), run_dir(spark, "fan_out"))


def staged_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(flat_rows(spark, data_dir), "staged_flat")


def bucketed_key_lookup(spark: SparkSession, data_dir: str, key: str = "90000301") -> DataFrame:
    """Load the keyed table and look up one agglomeration's rows by its id."""
    targets = prepare_targets(spark, run_dir(spark, "keyed_lookup"))
    accepted, _ = split_by_width(staged_flat(spark, data_dir))
    append(accepted, targets.keyed)
    return spark.table(targets.keyed).where(F.col("aglomeracao_id") == F.lit(key)).select(*FLAT_NAMES)


def append_batch_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the same batch twice to the segment table: it then holds every row twice."""
    targets = prepare_targets(spark, run_dir(spark, "append_rerun"))
    batch = staged_flat(spark, data_dir)
    append(batch, targets.segment)
    append(batch, targets.segment)
    return spark.table(targets.segment).select(*FLAT_NAMES)


def reconcile_counts(staged: DataFrame, expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Row counts and multiset differences of one sink, in a single shuffle.

    The three bags are tagged and unioned, counted per distinct flat row
    (``groupBy`` treats nulls as equal), then summed: missing rows are
    expected copies the sink lacks, extra rows are stored copies beyond them.
    """
    def tagged(df: DataFrame, g: int, e: int, s: int) -> DataFrame:
        return select_flat(df).select(
            *FLAT_NAMES, F.lit(g).alias("_g"), F.lit(e).alias("_e"), F.lit(s).alias("_s")
        )

    bags = tagged(staged, 1, 0, 0).unionByName(tagged(expected, 0, 1, 0)).unionByName(tagged(stored, 0, 0, 1))
    per_row = bags.groupBy(*FLAT_NAMES).agg(
        F.sum("_g").alias("g"), F.sum("_e").alias("e"), F.sum("_s").alias("s")
    )
    zero = F.lit(0).cast("bigint")

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), zero).cast("bigint")

    return per_row.agg(
        total(F.col("g")).alias("staged_rows"),
        total(F.col("e")).alias("expected_rows"),
        total(F.col("s")).alias("stored_rows"),
        total(F.greatest(F.col("e") - F.col("s"), F.lit(0))).alias("missing_rows"),
        total(F.greatest(F.col("s") - F.col("e"), F.lit(0))).alias("extra_rows"),
    )


def reconcile(staged: DataFrame, targets: Targets) -> DataFrame:
    """Read both sinks back and compare them with what each should hold."""
    spark = staged.sparkSession
    keyed_expected, _ = split_by_width(select_flat(staged))
    parts = [
        reconcile_counts(staged, expected, spark.table(table)).select(F.lit(sink).alias("sink"), "*")
        for sink, expected, table in (
            ("segment", staged, targets.segment),
            ("keyed", keyed_expected, targets.keyed),
        )
    ]
    return parts[0].unionByName(parts[1])


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows into both sinks once, then reconcile row for row."""
    targets = prepare_targets(spark, run_dir(spark, "reconcile"))
    staged = staged_flat(spark, data_dir)
    load_all(staged, targets)
    return reconcile(staged, targets)


def lake_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat table to the lake partitioned by region and state code; read it back."""
    path = run_dir(spark, "lake_flat")
    by = ("regiao_sigla", "uf_sigla")
    write_lake(flat_rows(spark, data_dir), path, by)
    return select_flat(read_lake(spark, path, FLAT_STRUCT, by))


def json_encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the flat table as UTF-8 NDJSON lines, written as files and read back."""
    path = run_dir(spark, "ndjson_rows")
    write_ndjson(flat_rows(spark, data_dir), path)
    return read_ndjson_lines(spark, path)

