"""Log analytics jobs over the structured job-log lines (``app_log_lines``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geonest.functions.dates import utc_date
from geonest.operators.ranking import top_k
from geonest.session import run_dir
from geonest.sources.logs import log_records, unparsed_lines
from geonest.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log_lines")


def log_ingest_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log table; lines that are not records are written aside."""
    raw = lines(spark, data_dir)
    base = run_dir(spark, "log_ingest")
    unparsed_lines(raw).write.parquet(f"{base}/unparsed")
    log_records(raw).write.parquet(f"{base}/records")
    return spark.read.parquet(f"{base}/records")


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def counts_by_level_hour(records: DataFrame) -> DataFrame:
    return records.groupBy("level", "logger", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def log_counts_by_level_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records per (level, logger, UTC hour)."""
    return counts_by_level_hour(log_records(lines(spark, data_dir)))


def log_top_messages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent event templates (digit runs masked as ``#``)."""
    records = log_records(lines(spark, data_dir))
    templates = records.groupBy(F.regexp_replace("event", "[0-9]+", "#").alias("template")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("level") == "error", 1)).alias("errors"),
    )
    order = [F.col("lines").desc(), F.col("template").asc_nulls_last()]
    return top_k(templates, order, k).select("position", "template", "lines", "errors")


def log_error_spikes(spark: SparkSession, data_dir: str, min_errors: int = 5, factor: float = 3.0) -> DataFrame:
    """Hours whose errors exceed ``factor`` times the mean of the 24 hours before.

    The hourly series covers every hour from the first to the last record,
    empty ones included; its length is bounded by the time span, not by the
    number of records, so the trailing window over it is small.
    """
    records = log_records(lines(spark, data_dir)).select(
        utc_hour(F.col("ts")).alias("hour"), (F.col("level") == "error").alias("_err")
    )
    hourly = records.groupBy("hour").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("_err"), 1)).alias("errors")
    )
    span = records.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    series = calendar.join(hourly, "hour", "left").select(
        "hour",
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce("errors", F.lit(0).cast("bigint")).alias("errors"),
    )
    trailing = Window.orderBy("hour").rowsBetween(-24, -1)
    with_base = series.withColumn("baseline", F.avg("errors").over(trailing))
    spike = F.coalesce(
        (F.col("errors") >= min_errors) & (F.col("errors") > F.lit(factor) * F.col("baseline")),
        F.lit(False),
    )
    return with_base.select("hour", "lines", "errors", "baseline", spike.alias("spike"))


# Events of the load jobs, each with the number that it reports.
EXTRACTED = r"\AExtraídas ([0-9]+) aglomerações do registro\z"
TRANSFORMED = r"\ATransformados ([0-9]+) registros \(municípios achatados\)\z"
UPLOADED = r"\ASegment ingest: ([0-9]{3}) OK\z"
APPENDED = r"\ABatch [0-9]+ appended to sql store in ([0-9]+\.[0-9]+)s\z"


def job_log_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the load jobs did on each UTC day: documents, flat rows, uploads by outcome, SQL appends and their seconds.

    Days without any of these events have no row.
    """

    def reported(pattern: str, type_: str) -> Column:
        return F.nullif(F.regexp_extract("event", pattern, 1), F.lit("")).try_cast(type_)

    found = log_records(lines(spark, data_dir)).select(
        utc_date(F.col("ts")).alias("day"),
        reported(EXTRACTED, "long").alias("documents"),
        reported(TRANSFORMED, "long").alias("flat_rows"),
        reported(UPLOADED, "int").alias("status"),
        reported(APPENDED, "double").alias("seconds"),
    ).where("coalesce(documents, flat_rows, status, seconds) is not null")
    # Equal durations are combined first: the window then orders a day's different durations, not its events.
    per_duration = found.groupBy("day", "seconds").agg(
        F.sum("documents").alias("documents"),
        F.sum("flat_rows").alias("flat_rows"),
        F.count_if(F.col("status") < 400).alias("uploads_ok"),
        F.count_if(F.col("status") >= 400).alias("uploads_failed"),
        F.count("seconds").alias("appends"),
    )
    day = Window.partitionBy("day")
    up_to = F.sum("appends").over(day.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0))
    ranked = per_duration.withColumns({"up_to": up_to, "all": F.sum("appends").over(day)})
    return ranked.groupBy("day").agg(
        F.coalesce(F.sum("documents"), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.sum("flat_rows"), F.lit(0)).cast("long").alias("flat_rows"),
        F.sum("uploads_ok").alias("uploads_ok"),
        F.sum("uploads_failed").alias("uploads_failed"),
        F.sum("appends").alias("sql_appends"),
        (F.sum(F.col("seconds") * F.col("appends")) / F.nullif(F.sum("appends"), F.lit(0))).alias("sql_seconds_avg"),
        F.min(F.when(100 * F.col("up_to") >= 95 * F.col("all"), F.col("seconds"))).alias("sql_seconds_p95"),
    )
