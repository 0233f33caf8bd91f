"""The history of a startup's tracked values over all captures of its detail page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import json as J

#: Fields that the tracked values are read from.
TRACKED_FIELDS = ("fundingStage", "status", "trl", "employeesNumber", "revenue")
VALUES = ("stage", "status", "trl", "employees", "revenue")


def _number(v: Column) -> Column:
    """The variant as a double when it is a JSON number, else null."""
    kind = F.schema_of_variant(v)
    numeric = kind.isin(*J.INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def observations(captures: DataFrame) -> DataFrame:
    """``id, fetched_at, seen``: the tracked values of each startup at each time.

    ``captures`` has ``id, crawl_id, fetched_at, body, record``. Of captures at the same
    time the one with the smallest crawl id, then body, counts; both stay in ``seen``,
    so that later captures can be compared with it.
    """
    v = F.col("_v")
    seen = F.struct(
        "crawl_id",
        "body",
        J.string_at(v, "fundingStage", "name").alias("stage"),
        J.string_at(v, "status", "name").alias("status"),
        J.bigint_at(v, "trl", "level").alias("trl"),
        J.string_at(v, "employeesNumber").alias("employees"),
        _number(J.get(v, "revenue")).alias("revenue"),
    )
    return first_seen(J.with_value(captures, "_v", J.parse("record")).select("id", "fetched_at", seen.alias("seen")))


def first_seen(observed: DataFrame) -> DataFrame:
    """One row per startup and time; merging observations in any grouping gives the same rows."""
    return observed.groupBy("id", "fetched_at").agg(F.min("seen").alias("seen"))


def history(observed: DataFrame) -> DataFrame:
    """``id, valid_from, valid_to``, the tracked values and ``captures``: a row for each run of equal values.

    A value that returns after a change starts a new row. Each startup's few
    captures, without their bodies, are ordered by themselves.
    """
    by_time = Window.partitionBy("id").orderBy("fetched_at")
    now = observed.select("id", "fetched_at", F.struct(*(F.col(f"seen.{c}") for c in VALUES)).alias("now"))
    starts = F.when(F.row_number().over(by_time) == 1, True).otherwise(~F.lag("now").over(by_time).eqNullSafe(F.col("now")))
    runs = now.withColumn("starts", starts).withColumn("run", F.count_if("starts").over(by_time))
    rows = runs.groupBy("id", "run").agg(
        F.min("fetched_at").alias("valid_from"), F.min("now").alias("now"), F.count(F.lit(1)).alias("captures")
    )
    ended = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return rows.select("id", "valid_from", ended.alias("valid_to"), "now.*", "captures")
