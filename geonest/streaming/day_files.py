"""A lake table by day whose many small files are merged into few large ones.

A stream appends its micro-batches under ``rows/merge=0``.  Merge number ``n``
writes the rows of crowded days anew under ``rows/merge=n`` and then adds one
line for each of those days to ``merges``: from then on readers take the day
from that merge, and from batches after the last one merged.  So readers see
either the old or the new files of a day, and a merge that breaks off changes
nothing for them.

Replaced files stay, for readers that started before; the store's own retention
rules may remove them.  Appends and merges take turns.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geonest.functions.dates import utc_date
from geonest.sources.topic import POSITION, decoded_records
from geonest.streaming.jobs import BATCH_COL, new_positions

log = logging.getLogger(__name__)

MERGES = "merge int, day date, last_batch long"
DEFAULT_TARGET_BYTES = 134_217_728


class ChangedRowsError(RuntimeError):
    """Merged files don't hold the rows of the files that they should replace."""


class DayTable:
    """The table under ``root`` with the data columns of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.columns = spark, root, schema.names
        self.stored = T.StructType(list(schema.fields)).add("merge", T.IntegerType()).add(BATCH_COL, T.LongType()).add("day", T.DateType())
        # Without rows, these only make the folders if they aren't there.
        spark.createDataFrame([], self.stored).write.mode("append").partitionBy("merge", BATCH_COL, "day").parquet(f"{root}/rows")
        spark.createDataFrame([], MERGES).write.mode("append").parquet(f"{root}/merges")

    def merges(self) -> DataFrame:
        return self.spark.read.schema(MERGES).parquet(f"{self.root}/merges")

    def rows(self) -> DataFrame:
        """The table as of now; later appends and merges don't change what this reads."""
        last = self.merges().groupBy("day").agg(F.max(F.struct("merge", "last_batch")).alias("last"))
        by_day = {r.day: r["last"] for r in last.collect()}
        appended = F.col("merge") == 0
        if by_day:
            merge = _per_day({d: m.merge for d, m in by_day.items()})
            last_batch = _per_day({d: m.last_batch for d, m in by_day.items()})
            appended = F.when(merge.isNull(), appended).otherwise((F.col("merge") == merge) | (appended & (F.col(BATCH_COL) > last_batch)))
        return self.spark.read.schema(self.stored).parquet(f"{self.root}/rows").where(appended)

    def write(self, rows: DataFrame) -> None:
        """Write rows that have the partition columns; a repeated write replaces its own files."""
        out = rows.select(*self.stored.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        out.partitionBy("merge", BATCH_COL, "day").parquet(f"{self.root}/rows")

    def merge_small_files(self, target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
        """Rewrite days that have over one file more than their bytes divided by ``target_bytes``.

        Merged files may be smaller than expected, which allows fewer of them, so
        this repeats until no day is crowded; each time their number falls.
        """
        if target_bytes < 1:
            raise ValueError("target_bytes must be at least 1")
        allowed = F.floor(F.col("bytes") / target_bytes) + 1
        while True:
            before = self.rows()
            crowded = day_files(before).withColumn("allowed", allowed).where("files > allowed").collect()
            if not crowded:
                return
            self._merge(before.where(F.col("day").isin([c.day for c in crowded])), crowded)

    def _merge(self, before: DataFrame, crowded: list[T.Row]) -> None:
        number = (self.merges().agg(F.max("merge")).first()[0] or 0) + 1
        slot = F.pmod(F.xxhash64(*self.columns), _per_day({c.day: c.allowed for c in crowded}))
        last_batch = {c.day: c.last_batch for c in crowded}
        spread = before.repartition(sum(c.allowed for c in crowded), "day", slot)
        self.write(spread.withColumn("merge", F.lit(number)).withColumn(BATCH_COL, _per_day(last_batch)))
        written = self.spark.read.schema(self.stored).parquet(f"{self.root}/rows").where(F.col("merge") == number)
        old, new = self.fingerprints(before), self.fingerprints(written)
        same = [d for d in old if old[d] == new.get(d)]
        if same:
            done = self.spark.createDataFrame([(number, d, last_batch[d]) for d in same], MERGES)
            done.coalesce(1).write.mode("append").parquet(f"{self.root}/merges")
        log.info("merge %d of %s: %d days", number, self.root, len(same))
        if len(same) < len(old):
            raise ChangedRowsError(f"merge {number} changed rows of {sorted(set(old) - set(same))}; their old files stay in use")

    def fingerprints(self, rows: DataFrame) -> dict:
        """For each day, the number of rows and two sums of hashes over all columns, whatever the order."""
        # Hashes skip nulls, so where they are is hashed too.
        values = [*self.columns, *[F.col(c).isNull() for c in self.columns]]
        sums = [F.sum(h.cast("decimal(20,0)")).alias(n) for n, h in (("a", F.xxhash64(*values)), ("b", F.hash(*values)))]
        return {r.day: (r.n, r.a, r.b) for r in rows.groupBy("day").agg(F.count("*").alias("n"), *sums).collect()}


def _per_day(values: dict) -> Column:
    """The value of the row's day; null for other days."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("day")]


def day_files(rows: DataFrame) -> DataFrame:
    """Rows, data files, their bytes and the last batch of each day of a ``DayTable``; reads no data column."""
    files = rows.groupBy("day", BATCH_COL, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    return files.agg(F.count("*").alias("n")).groupBy("day").agg(
        F.sum("n").alias("records"), F.count("*").alias("files"), F.sum("size").alias("bytes"), F.max(BATCH_COL).alias("last_batch")
    )


def append_decoded(table: DayTable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends topic records to ``table`` by UTC day of the event, each once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        # Stored positions go first, by the raw records: finding the smallest offset would else decode all of them once more.
        fresh = decoded_records(new_positions(batch, f"{table.root}/rows", table.stored, POSITION, batch_id, "kafka_offset"))
        parts = {"merge": F.lit(0), BATCH_COL: F.lit(batch_id).cast("long"), "day": utc_date(F.col("event_time"))}
        table.write(fresh.withColumns(parts))

    return run


def compact_days(table: DayTable, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Merge the small files of ``table``; per day its rows, and the files that hold them before and after."""
    before = day_files(table.rows()).select("day", F.col("files").alias("files_before"))
    table.merge_small_files(target_bytes)
    after = day_files(table.rows()).select("day", "records", F.col("files").alias("files_after"))
    return after.join(before, "day").select("day", "records", "files_before", "files_after")
