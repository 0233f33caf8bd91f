"""Profiles of cleaned records: counts, field coverage and the sample record.

Records are rows with a ``record`` column of JSON text and an order given by
the caller (the first record is the sample). All aggregates are partial
(map-side) aggregations; the only rows brought together are one row per
distinct top-level field name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.operators.facets import share


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in order]


def record_count(records: DataFrame) -> DataFrame:
    """``n``: the number of records (0 when none)."""
    return records.agg(F.count(F.lit(1)).alias("n"))


def _fields(records: DataFrame, record: str) -> DataFrame:
    return records.select(F.explode(F.json_object_keys(F.col(record))).alias("field"))


def field_usage(records: DataFrame, record: str = "record") -> DataFrame:
    """``field, n``: how many records hold each top-level key ("" counts as held)."""
    return _fields(records, record).groupBy("field").agg(F.count(F.lit(1)).alias("n"))


def field_names(records: DataFrame, record: str = "record") -> DataFrame:
    """``fields``: the sorted union of top-level keys of all records (one row)."""
    return field_usage(records, record).agg(F.sort_array(F.collect_list("field")).alias("fields"))


def first_record(records: DataFrame, order: Sequence[str], record: str = "record") -> DataFrame:
    """The first record in ``order`` (no row when there are no records)."""
    return records.orderBy(*_order(order)).limit(1)


def sample_types(records: DataFrame, order: Sequence[str], record: str = "record") -> DataFrame:
    """``field, type``: type name of each top-level field of the first record.

    Types are ``int``, ``float``, ``bool``, ``str``, ``list`` and ``dict``; a
    number is ``int`` only when written without fraction or exponent.
    """
    first = first_record(records, order, record).select(record)
    rec = F.col(record)
    entries = first.select(
        rec, F.explode(J.as_object(J.parse(rec))).alias("field", "value")
    )
    raw = F.from_json(rec, "map<string,string>")[F.col("field")]
    return entries.select("field", J.python_type_name(F.col("value"), raw).alias("type"))


def field_types(records: DataFrame, record: str = "record") -> DataFrame:
    """``field, type, n``: how many records hold each top-level field with each type name.

    The sample of :func:`sample_types` looks at the first record only; this
    counts every record, so a field that is sometimes a list and sometimes a
    string shows both.
    """
    rec = F.col(record)
    entries = records.select(
        F.explode(J.as_object(J.parse(rec))).alias("field", "value"),
        F.from_json(rec, "map<string,string>").alias("_raw"),
    )
    typed = entries.select(
        "field", J.python_type_name(F.col("value"), F.col("_raw")[F.col("field")]).alias("type")
    )
    return typed.groupBy("field", "type").agg(F.count(F.lit(1)).alias("n"))


PROFILE_COLUMNS = ("total_startups", "fields_per_startup", "common_fields", "field_usage", "sample_startup")


def sample_map(record: Column) -> Column:
    """``map<field, type name>`` of the top-level fields of one record's JSON text."""
    raw = F.from_json(record, "map<string,string>")
    return F.transform_values(
        J.as_object(J.parse(record)), lambda k, v: J.python_type_name(v, raw[k])
    )


def profile(records: DataFrame, order: Sequence[str], record: str = "record") -> DataFrame:
    """One row: ``total_startups``, ``fields_per_startup``, ``common_fields``,
    ``field_usage`` and ``sample_startup``.

    ``common_fields`` is the union of keys (sorted), ``field_usage`` maps each
    key to the records holding it, ``sample_startup`` maps each key of the
    first record to its type name. No records give zeros and empty
    collections.

    One pass: every record adds a row per key plus a marker row (null key)
    that alone carries the record's order and text; the grouped rows (one per distinct key)
    then fold into the single profile row.
    """
    whole = F.struct(*[F.col(c) for c in order], F.col(record).alias("_rec"))
    marker = F.struct(F.lit(None).cast("string").alias("field"), F.when(F.lit(True), whole).alias("_r"))
    keys = F.transform(
        J.or_empty(F.json_object_keys(F.col(record))),
        lambda key: F.struct(key.alias("field"), F.when(F.lit(False), whole).alias("_r")),
    )
    # The text lies in the marker row only, not in the row of every key.
    rows = records.select(F.explode(F.concat(F.array(marker), keys)).alias("e")).select("e.field", "e._r")
    grouped = rows.groupBy("field").agg(F.count(F.lit(1)).alias("n"), F.min("_r").alias("_first"))
    usage = F.when(F.col("field").isNotNull(), F.struct("field", "n"))
    folded = grouped.agg(
        F.max(F.when(F.col("field").isNull(), F.col("n"))).alias("total_startups"),
        F.sort_array(F.collect_list("field")).alias("common_fields"),
        F.map_from_entries(F.collect_list(usage)).alias("field_usage"),
        F.max("_first").alias("_first"),
    )
    sample = sample_map(F.col("_first._rec"))
    return folded.select(
        F.coalesce("total_startups", F.lit(0)).cast("bigint").alias("total_startups"),
        F.coalesce(F.size(sample), F.lit(0)).cast("int").alias("fields_per_startup"),
        F.coalesce("common_fields", F.array().cast("array<string>")).alias("common_fields"),
        F.coalesce("field_usage", F.create_map().cast("map<string,bigint>")).alias("field_usage"),
        F.coalesce(sample, F.create_map().cast("map<string,string>")).alias("sample_startup"),
    )


# Fields expected in nearly every record; the rest are optional.
CORE_FIELDS: tuple[str, ...] = (
    "id",
    "abstract",
    "businessTraction",
    "competitiveAdvantages",
    "competitiveScenario",
    "description",
    "enablingTechnologies",
    "fundingStageDescription",
    "mainApplications",
    "payoff",
    "revenueModel",
    "targetCustomers",
    "fundingStage",
    "status",
    "trl",
    "lookingFor",
    "owners",
)
CORE_THRESHOLD = 95.0
OPTIONAL_THRESHOLD = 70.0


def completeness(
    records: DataFrame,
    fields: DataFrame,
    core: Iterable[str] = CORE_FIELDS,
    record: str = "record",
) -> DataFrame:
    """``field, pct, core, passes``: fill rate of each field of ``fields``.

    ``fields`` has a ``name`` column (the allowed fields). ``pct`` is the share
    of records holding the field (0 when none does, null when there are no
    records); a core field passes at 95%, an optional one at 70%.
    """
    core = sorted(set(core))
    keys = F.concat(F.array(F.lit(None).cast("string")), J.or_empty(F.json_object_keys(F.col(record))))
    usage = records.select(F.explode(keys).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    names = fields.select("name").distinct().withColumn("_wanted", F.lit(True))
    joined = usage.join(names, "name", "full").withColumn(
        "_records", F.max(F.when(F.col("name").isNull(), F.col("n"))).over(Window.partitionBy())
    )
    pct = F.when(F.col("_records") > 0, share(F.coalesce("n", F.lit(0)), "_records"))
    is_core = F.col("name").isin(*core) if core else F.lit(False)
    out = joined.where(F.col("_wanted")).select(F.col("name").alias("field"), pct.alias("pct"), is_core.alias("core"))
    passes = F.when(F.col("core"), F.col("pct") >= CORE_THRESHOLD).otherwise(F.col("pct") >= OPTIONAL_THRESHOLD)
    return out.withColumn("passes", passes)


def clean_counts(labelled: DataFrame, reason: str = "reason") -> DataFrame:
    """``before, after, not_object, media_root, empty`` from rows labelled by pass 2."""
    r = F.col(reason)
    return labelled.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(r.isNull()).alias("after"),
        F.count_if(r == "not_object").alias("not_object"),
        F.count_if(r == "media_root").alias("media_root"),
        F.count_if(r == "empty").alias("empty"),
    )
