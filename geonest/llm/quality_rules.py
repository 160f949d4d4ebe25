"""Quality rules whose cutoffs limit how many good documents they reject.

A rule rejects a document when one of its measures reaches a cutoff.  Cutoffs
come from a fixed grid.  In each stratum (language) the rules are tightened
step by step, in an order that documents labelled bad decide.  After each step,
documents labelled good show how many all rules so far reject wrongly, and an
exact binomial bound says whether that rate is safely below the allowed one.
The first step that fails ends the sequence.  As no later step is tried, the
bound's error is divided among the strata only, and with probability
``1 - error`` the rules keep their promise in all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geonest.llm.words import with_window_hashes, words
from geonest.operators.staging import stage
from geonest.sources.tables import read_table

FALSE_REJECTION = 0.02
ERROR = 0.05
# Measures (higher is worse) and their cutoffs, from strict to lenient.
CUTOFFS = {
    "symbol_share": [0.02, 0.05, 0.1, 0.2, 0.3],
    "repeat_share": [0.05, 0.1, 0.2, 0.3],
    "shout_share": [0.1, 0.2, 0.4, 0.6],
    "word_length": [8.0, 10.0, 12.0, 16.0, 24.0],
}
REPEAT_WINDOW = 8


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` reduced to ``doc_id``, ``stratum`` (the language) and counts over the whole text.

    A null text has no words, lines or symbols.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    counted = docs.select(
        "doc_id",
        F.col("lang").alias("stratum"),
        words(F.col("text")).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[A-Z]{2,}")).cast("long").alias("n_shouts"),
        lines.alias("lines"),
    )
    counted = counted.select(
        "doc_id",
        "stratum",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_shouts",
        F.transform("w", lambda w: F.xxhash64(w)).alias("h"),
    )
    return _with_repeated_words(counted)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Replace the word hashes ``h`` by ``n_repeat_words``, words in windows found twice or more.

    Texts without a repeated half window, which are most, are done after that test.
    """
    half = REPEAT_WINDOW // 2
    df = with_window_hashes(df, "h", half, "halves")
    repeats = F.size("halves") > F.size(F.array_distinct("halves"))
    df = df.withColumn("h", F.when(repeats, F.col("halves")).otherwise(F.array().cast("array<long>"))).drop("halves")
    last = F.size("h") - half - 1
    placed = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(F.xxhash64(F.get("h", i), F.get("h", i + half)).alias("v"), i.alias("i")))
    df = df.withColumn("s", F.when(last >= 0, F.sort_array(placed)))
    value = lambda i: F.get("s", i)["v"]
    again = F.filter("s", lambda x, i: x["v"].eqNullSafe(value(i + 1)) | ((i > 0) & x["v"].eqNullSafe(value(F.greatest(i - 1, F.lit(0))))))
    df = df.withColumn("s", F.sort_array(F.transform(again, lambda x: x["i"])))
    # Windows overlap: each adds the words beyond the end of the one before.
    step = lambda a, i: F.struct((a["n"] + REPEAT_WINDOW - F.greatest(a["end"] - i, F.lit(0))).alias("n"), (i + REPEAT_WINDOW).alias("end"))
    covered = F.aggregate("s", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step)
    return df.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long")).drop("h", "s")


def base_failed() -> Column:
    """Too short, or more than 30 % of the words repeat."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0))
    return {
        "symbol_share": F.coalesce(F.try_divide(F.col("n_symbols"), F.col("word_chars")), F.lit(0.0)),
        "repeat_share": per_word("n_repeat_words"),
        "shout_share": per_word("n_shouts"),
        "word_length": per_word("word_chars"),
    }


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """Exact probability of at most ``k`` among ``n`` cases that each happen with probability ``rate``.

    Terms are added relative to the newest, so that none underflows.
    """
    odds = F.lit(rate / (1 - rate))
    start = F.struct((n * F.log1p(F.lit(-rate))).alias("log"), F.lit(1.0).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        growth = F.log((n - i + 1) / i * odds)
        return F.struct((a["log"] + growth).alias("log"), (a["sum"] * F.exp(-growth) + 1).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, add, lambda a: F.exp(a["log"] + F.log(a["sum"])))


def _steps(labelled: DataFrame) -> DataFrame:
    """``stratum, steps``: cutoffs (``rule, cutoff``) in the order in which they are tried.

    Those that reject most bad documents come first, but a rule's lenient
    cutoffs before its strict ones.  A cutoff that rejects no more bad
    documents than a more lenient one is left out.  Good documents have no say
    in this, or the bound would not hold for them.
    """
    grid = [
        F.struct(F.lit(r).alias("rule"), F.lit(float(c)).alias("cutoff"), (_measures()[r] >= c).cast("int").alias("hit"))
        for r, cs in CUTOFFS.items()
        for c in cs
    ]
    bad = labelled.where((F.col("quality") == 0) & ~base_failed()).select("stratum", F.inline(F.array(*grid)))
    rejected = bad.groupBy("stratum", "rule", "cutoff").agg(F.sum("hit").alias("right"))
    stricter = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    more = rejected.withColumn("more", F.col("right") - F.lag("right", 1, 0).over(stricter)).where("more > 0")
    ahead = F.max("more").over(stricter.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    order = F.struct((-ahead).alias("ahead"), "rule", (-F.col("cutoff")).alias("lenient"), "cutoff")
    return more.select("stratum", order.alias("step")).groupBy("stratum").agg(F.sort_array(F.collect_list("step")).alias("steps"))


def safe_cutoffs(
    measured: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR
) -> DataFrame:
    """``stratum, rule, cutoff``: the strictest cutoffs that are proven safe together.

    ``labels(doc_id, quality)`` marks good (1) and bad (0) documents; other
    labels are left out.  A stratum with too few labels has no safe cutoff.
    """
    labelled = measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
    labelled = stage(labelled, "quality-labelled")
    steps = _steps(labelled).withColumnRenamed("stratum", "of").withColumn("strata", F.count("*").over(Window.partitionBy()))
    good = labelled.where("quality = 1").join(steps, F.col("stratum").eqNullSafe(F.col("of")))
    value = F.create_map(*[x for r, m in _measures().items() for x in (F.lit(r), m)])
    good = good.select("stratum", "steps", "strata", value.alias("value"))
    first = F.array_min(F.transform("steps", lambda s, i: F.when(F.col("value")[s["rule"]] >= s["cutoff"], i)))
    good = good.select("stratum", "steps", "strata", first.alias("first"))
    wrong = F.array(*[F.count_if(F.col("first") <= i) for i in range(sum(map(len, CUTOFFS.values())))])
    tests = good.groupBy("stratum", "steps", "strata").agg(F.count("*").alias("n"), wrong.alias("wrong"))
    tests = tests.select("stratum", "strata", "n", "wrong", F.posexplode("steps").alias("at", "step"))
    tests = tests.select("stratum", "strata", "n", F.get("wrong", F.col("at")).alias("wrong"), "step.rule", "step.cutoff")
    # Above the allowed rate no bound can hold, so the sum is needed only below it.
    possible = F.col("wrong") <= F.col("n") * false_rejection
    tail = binomial_tail(F.col("n"), F.when(possible, F.col("wrong")).otherwise(0), false_rejection)
    # Each step rejects what the one before does, so that after a failure all fail.
    safe = tests.where(F.when(possible, tail <= error / F.col("strata")))
    return safe.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Measures of each row of ``docs(doc_id, text, lang)``, ``base_failed``, ``kept`` and the ``broken`` rules.

    A stratum without safe cutoffs keeps all that passes the base rules.
    """
    measured = stage(measure(docs), "quality-measures")
    cutoffs = safe_cutoffs(measured, labels, false_rejection, error)
    wide = stage(cutoffs.groupBy(F.col("stratum").alias("of")).pivot("rule", list(CUTOFFS)).agg(F.first("cutoff")), "quality-cutoffs")
    judged = measured.join(wide, F.col("stratum").eqNullSafe(F.col("of")), "left")
    broken = F.array_compact(F.array(*[F.when(m >= F.col(r), F.lit(r)) for r, m in _measures().items()]))
    judged = judged.select(*measured.columns, base_failed().alias("base_failed"), broken.alias("broken"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's words, lines and symbols, and whether the quality rules keep it."""
    judged = judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "broken")
