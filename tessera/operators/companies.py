"""Companies that are published under several ids: records that share an identifying value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.functions import text as T
from tessera.operators.components import connected_components
from tessera.sources.tables import written

#: Fields whose value belongs to one company only.
IDENTIFYING = ("fiscalId", "linkedinPage", "website")


def company_groups(records: DataFrame, fields: tuple[str, ...] = IDENTIFYING) -> DataFrame:
    """``id, company, ids, matched_on``: the company of every record of ``records`` (``id, record``).

    Two records with the same text in one of ``fields``, without regard to case and outer white space, are
    one company, as are all that such links connect. ``company`` is its smallest id, ``ids`` their number.
    ``matched_on`` names the fields that this record shares with another. Each record of a value
    links to the smallest only, so a value that very many share gives no more links than records.
    """
    edges = f"^{T.whitespace_class('java')}+|{T.whitespace_class('java')}+$"
    v = J.parse("record")
    texts = F.array(*(F.struct(F.lit(f).alias("field"), J.string_at(v, f).alias("value")) for f in sorted(fields)))
    values = records.select("id", F.inline(texts))
    values = values.select("id", "field", F.lower(F.regexp_replace("value", edges, "")).alias("value")).where("value != ''")
    values = written(values, "identifying_values")
    shared = values.groupBy("field", "value").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1")
    links = written(values.join(shared, ["field", "value"]).select("id", "low", "field"), "links")

    matched = links.groupBy("id").agg(F.sort_array(F.collect_set("field")).alias("matched_on"))
    groups = written(connected_components(links.select("id", "low")), "companies").withColumnRenamed("node", "id")
    sizes = groups.groupBy("component").agg(F.count("*").alias("ids"))
    found = groups.join(sizes, "component").join(matched, "id")
    return records.select("id").join(found, "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("company"),
        F.coalesce("ids", F.lit(1).cast("bigint")).alias("ids"),
        F.coalesce("matched_on", F.array().cast("array<string>")).alias("matched_on"),
    )
