"""Thematic-universe documents: parse, classify and pick the one in force.

A document is one multi-line JSON object per file.  Only ``all_tickers``
and ``generated_at`` drive decisions, so only they are parsed (with a
declared schema); themes, avoid lists, model and usage stay in the file.
Malformed files never fail a job: they become rows with status 'corrupt'.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from barsmith.config import DEFAULT_AS_OF, UNIVERSE, UniverseParams

DECISION_FIELDS = StructType([StructField("all_tickers", ArrayType(StringType())),
                              StructField("generated_at", StringType())])

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_universe_files(files: DataFrame) -> DataFrame:
    """One row per file: parsed date and tickers, and status ok / empty / corrupt.

    corrupt: content missing, empty, not one JSON object (text after it counts
    too), or generated_at missing or not a calendar date written YYYY-MM-DD.  empty: all_tickers
    missing, NULL or without elements.  Tickers keep their order and repeats.
    """
    doc = F.from_json(F.col("content"), DECISION_FIELDS)
    # A JSON reader stops after the first object; set in an array and in an object, the whole text counts.
    whole = ((F.json_array_length(F.concat(F.lit("["), "content", F.lit("]"))) == 1)
             & F.get_json_object(F.concat(F.lit('{"whole":'), "content", F.lit("}")), "$.whole").isNotNull())
    is_object = F.json_object_keys(F.col("content")).isNotNull() & whole
    raw_date = doc["generated_at"]
    date = F.when(raw_date.rlike(ISO_DATE), F.try_to_date(raw_date, "yyyy-MM-dd"))
    corrupt = ~F.coalesce(is_object & date.isNotNull(), F.lit(False))
    tickers = doc["all_tickers"]
    empty = tickers.isNull() | (F.size(tickers) == 0)
    status = F.when(corrupt, "corrupt").when(empty, "empty").otherwise("ok")
    parsed = files.select("path", "source_rank", "modified_at",
                          date.alias("_date"), tickers.alias("_tickers"), status.alias("status"))
    ok_or_empty = F.col("status") != "corrupt"
    return parsed.select(
        "path", "source_rank", "modified_at",
        F.when(ok_or_empty, F.col("_date")).alias("generated_at"),
        F.when(ok_or_empty, F.col("_tickers")).alias("tickers"),
        F.when(ok_or_empty, F.size("_tickers")).cast("int").alias("ticker_count"),
        "status")


def decision_days(spark: SparkSession, days: Sequence[dt.date] | DataFrame) -> DataFrame:
    if isinstance(days, DataFrame):
        return days.select(F.col("as_of").cast("date").alias("as_of")).distinct()
    return spark.createDataFrame([(d,) for d in dict.fromkeys(days)], "as_of date")


def select_thematic_universe(parsed: DataFrame, days: DataFrame,
                             params: UniverseParams = UNIVERSE) -> DataFrame:
    """Per decision day: the thematic universe in force, or why there is none.

    For each source rank the visible file is the one modified last before
    the end of the day (ties to the greater path).  Visible files are tried
    by rank, skipping corrupt and empty ones; the first is chosen and judged
    as a whole: 'fresh' when at most ``max_age_days`` old (future dates count
    as fresh), else 'stale'.

    The as-of lookup never orders a source's files in one task: files are
    first collapsed to the last one per (source, modification day) with
    map-side partial aggregation, so a source holding most of the files is
    still spread over many tasks.  Each remaining row (at most one per
    source and calendar day) covers the days up to the source's next
    modification day, and the decision days are equi-joined to those
    covered days.
    """
    file = F.struct("modified_at", "path", "source_rank", "generated_at", "tickers", "status")
    daily = (parsed.groupBy("source_rank", F.to_date("modified_at").alias("fd"))
             .agg(F.max_by(file, F.struct("modified_at", "path")).alias("seen")))
    # One scalar: the span of decision days bounds the covered days.
    first_day, last_day = days.agg(F.min("as_of"), F.max("as_of")).first()
    if last_day is None:
        first_day = last_day = DEFAULT_AS_OF
    w = Window.partitionBy("source_rank").orderBy("fd")
    spans = (daily.withColumn("next_fd", F.lead("fd").over(w))
             .where((F.col("fd") <= F.lit(last_day))
                    & (F.col("next_fd").isNull() | (F.col("next_fd") > F.lit(first_day)))))
    covered = spans.select(
        "source_rank", "seen",
        F.explode(F.sequence(F.greatest("fd", F.lit(first_day)),
                             F.least(F.coalesce(F.date_sub("next_fd", 1), F.lit(last_day)),
                                     F.lit(last_day)))).alias("as_of"))
    visible = days.join(covered, "as_of")
    usable = visible.where(F.col("seen.status") == "ok")
    chosen = (usable.groupBy("as_of")
              .agg(F.min_by("seen", "source_rank").alias("c")))
    age = F.datediff(F.col("as_of"), F.col("c.generated_at"))
    result = days.join(chosen, "as_of", "left")
    outcome = (F.when(F.col("c").isNull(), "none")
               .when(age <= params.max_age_days, "fresh").otherwise("stale"))
    return result.select(
        "as_of", outcome.alias("outcome"), F.col("c.path").alias("path"),
        F.col("c.source_rank").alias("source_rank"), F.col("c.generated_at").alias("generated_at"),
        age.cast("int").alias("age_days"),
        F.when(outcome == "fresh", F.array_distinct("c.tickers")).alias("symbols"))
