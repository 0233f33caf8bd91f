"""Cleaned records as typed columns, for analysis without parsing JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import json as J

TEXT_FIELDS = (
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
)
NAME_FIELDS = ("fundingStage", "status")
LIST_FIELDS = ("categories", "tags", "lookingFor")


def _owners(v: Column) -> Column:
    owners = F.transform(
        J.list_at(v, "owners"),
        lambda e: F.struct(J.string_at(e, "name").alias("name"), J.string_at(e, "kind").alias("kind")),
    )
    return F.filter(owners, lambda o: o["name"].isNotNull())


def typed_columns(v: Column) -> dict[str, Column]:
    """The columns of the published fields of a record parsed as ``v``; null when absent or of another type."""
    return {
        "id": J.bigint_at(v, "id"),
        **{f: J.string_at(v, f) for f in TEXT_FIELDS},
        **{f: J.string_at(v, f, "name") for f in NAME_FIELDS},
        "trl": J.bigint_at(v, "trl", "level"),
        **{f: J.names_of(v, f) for f in LIST_FIELDS},
        "owners": _owners(v),
    }


def typed_records(records: DataFrame, keys: tuple[str, ...], record: str = "record") -> DataFrame:
    """``keys``, a column for each published field, and ``mistyped``.

    ``mistyped`` names, sorted, the fields that a record holds in another form than
    their column's. Elements without a string name are left out of the lists.
    """
    columns = typed_columns(F.col("_v"))
    parsed = records.select(*keys, J.parse(record).alias("_v"))
    typed = parsed.select(*keys, "_v", *(c.alias(name) for name, c in columns.items()))
    odd = F.array(*(F.when(J.has(F.col("_v"), f) & F.col(f).isNull(), f) for f in sorted(columns)))
    return typed.withColumn("mistyped", F.array_compact(odd)).drop("_v")
