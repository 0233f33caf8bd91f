"""Facet distributions, top lists and roll-ups over cleaned records.

Records are rows with a ``record`` column of JSON text (the output of
:func:`tessera.operators.records.clean_records`). A *facet* is a labelled field:

* single-valued: ``fundingStage.name``, ``status.name``, ``trl.level``;
* multi-valued: the ``name`` of each element of ``categories``, ``tags``,
  ``lookingFor`` and ``owners``, and the ``kind`` of each owner.

Shares use one of two denominators: all records (records without the facet
included) or all mentions of the facet. Every function computes labels, counts
and the denominator in a single pass: rows are exploded to ``(facet, label)``
pairs plus one marker row per record, aggregated with a partial (map-side)
count, and the few aggregated rows are ranked. Percentages are exact decimal
arithmetic rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import json as J

RECORDS = "records"
MENTIONS = "mentions"

# Marker facet: one row per record, to count all records in the same pass.
_ALL = "\u0000records"


def parsed(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``_v``, the record parsed as a variant."""
    return records.withColumn("_v", J.parse(record))


def share(n: Column | str, total: Column | str, digits: int = 1) -> Column:
    """``100 * n / total`` rounded half away from zero, as a double; null if total is 0."""
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    exact = F.try_divide(n.cast("decimal(38,0)") * F.lit(100), total.cast("decimal(38,0)"))
    return F.round(exact, digits).cast("double")


# --- label extractors (variant column ``v``, record text ``record``) -------------


def stage_label(v: Column) -> Column:
    """The funding stage name of a record, when it is a string."""
    return J.string_at(v, "fundingStage", "name")


def status_label(v: Column) -> Column:
    """The legal status name of a record, when it is a string."""
    return J.string_at(v, "status", "name")


def trl_label(v: Column, record: Column) -> Column:
    """The readiness level as decimal text, for JSON integers only."""
    return J.integer_text(J.get(v, "trl", "level"), F.get_json_object(record, "$.trl.level"))


def trl_level(v: Column, record: Column) -> Column:
    """The readiness level of a record as an integer."""
    return trl_label(v, record).cast("bigint")


def element_names(v: Column, facet: str, key: str = "name") -> Column:
    """The string ``key`` of each element of the list ``facet``, in order."""
    return J.names_of(v, facet, key)


@dataclass(frozen=True)
class Facet:
    """A facet to count.

    ``labels(v, record)`` gives an array of labels per record. ``per_record``
    counts a label once per record; ``denominator`` is ``records`` or
    ``mentions``; ``k`` keeps the top k labels (None keeps all).
    """

    name: str
    labels: object
    per_record: bool = True
    denominator: str = RECORDS
    k: int | None = None


def _single(fn):
    return lambda v, record: F.array(fn(v))


STAGE = Facet("stage_distribution", _single(stage_label))
STATUS = Facet("status_distribution", _single(status_label))
TRL = Facet("trl_distribution", lambda v, r: F.array(trl_label(v, r)))
OWNER_KINDS = Facet(
    "owner_kinds", lambda v, r: element_names(v, "owners", "kind"), per_record=False, denominator=MENTIONS
)
NEEDS = Facet(
    "needs_distribution", lambda v, r: element_names(v, "lookingFor"), per_record=False, denominator=MENTIONS
)


def top_facet(name: str, field: str, k: int) -> Facet:
    """A facet counting each label once per record, share of all records, top ``k``."""
    return Facet(name, lambda v, r, f=field: element_names(v, f), per_record=True, denominator=RECORDS, k=k)


REPORT_FACETS: tuple[Facet, ...] = (
    STAGE,
    STATUS,
    TRL,
    OWNER_KINDS,
    NEEDS,
    top_facet("top_owners", "owners", 10),
    top_facet("top_categories", "categories", 15),
    top_facet("top_tags", "tags", 15),
)


def tagged(facet: str, field: str = "label"):
    """A one-argument lambda for ``transform``: label -> struct(facet, label)."""
    return lambda x: F.struct(F.lit(facet).alias("facet"), x.alias(field))


# Buckets that spread one facet's labels before they are ranked.
RANK_BUCKETS = 64


def facet_table(records: DataFrame, facets: Sequence[Facet], record: str = "record") -> DataFrame:
    """Counts, shares and ranks of several facets in one pass: ``facet, label, n, pct, rank``.

    One row per label (top ``k`` per facet where set); rank by ``n``
    descending, then label ascending.

    Each record adds one marker row (null label) per facet, so the number of
    records is counted by the same partial aggregation as the labels. The
    labels of a facet are then spread over :data:`RANK_BUCKETS` hash buckets:
    each bucket ranks its own labels and totals its counts, and keeps only its
    top ``k`` rows plus one row carrying its totals. The last step, one window
    per facet, sees at most ``RANK_BUCKETS * k`` rows of a top-k facet; only a
    facet without ``k`` (a small vocabulary such as funding stages) brings
    all its labels together. Everything stays in one plan, so the records are
    read and rewritten once.
    """
    rec = F.col(record)
    v = J.parse(rec)
    pairs = []
    for facet in facets:
        labels = F.filter(J.or_empty(facet.labels(v, rec)), lambda x: x.isNotNull())
        if facet.per_record:
            labels = F.array_distinct(labels)
        pairs.append(F.array(tagged(facet.name)(F.lit(None).cast("string"))))
        pairs.append(F.transform(labels, tagged(facet.name)))
    rows = records.select(F.explode(F.concat(*pairs)).alias("p")).select("p.facet", "p.label")
    counts = rows.groupBy("facet", "label").agg(F.count(F.lit(1)).alias("n"))

    by_rank = [F.desc("n"), F.asc("label")]
    limits = F.create_map(
        *[x for f in facets for x in (F.lit(f.name), F.lit(f.k if f.k is not None else -1))]
    )
    k = F.when(limits[F.col("facet")] >= 0, limits[F.col("facet")])
    bucket = Window.partitionBy("facet", "_b")
    staged = (
        counts.withColumn("_b", F.pmod(F.xxhash64("label"), F.lit(RANK_BUCKETS)))
        .withColumn("_brank", F.row_number().over(bucket.orderBy(*by_rank)))
        .withColumn("_bmentions", F.sum(F.when(F.col("label").isNotNull(), F.col("n"))).over(bucket))
        .withColumn("_brecords", F.max(F.when(F.col("label").isNull(), F.col("n"))).over(bucket))
    )
    candidate = F.col("label").isNotNull() & (k.isNull() | (F.col("_brank") <= k))
    kept = staged.where(candidate | (F.col("_brank") == 1))

    per_facet = Window.partitionBy("facet")
    carrier = F.col("_brank") == 1
    denominators = F.create_map(*[x for f in facets for x in (F.lit(f.name), F.lit(f.denominator))])
    totals = (
        kept.withColumn("_mentions", F.sum(F.when(carrier, F.col("_bmentions"))).over(per_facet))
        .withColumn("_records", F.max(F.when(carrier, F.col("_brecords"))).over(per_facet))
        .where(candidate)
    )
    total = F.when(denominators[F.col("facet")] == MENTIONS, F.col("_mentions")).otherwise(F.col("_records"))
    ranked = totals.withColumn("rank", F.row_number().over(per_facet.orderBy(*by_rank)))
    return ranked.where(k.isNull() | (F.col("rank") <= k)).select(
        "facet", "label", "n", share("n", total).alias("pct"), F.col("rank").cast("int").alias("rank")
    )


def distribution(records: DataFrame, facet: Facet, record: str = "record") -> DataFrame:
    """``label, n, pct`` of one facet, every label."""
    return facet_table(records, [facet], record).select("label", "n", "pct")


def top_labels(records: DataFrame, field: str, k: int, record: str = "record") -> DataFrame:
    """``rank, label, n, pct``: the k labels of ``field`` held by most records."""
    facet = top_facet("top", field, k)
    return facet_table(records, [facet], record).select("rank", "label", "n", "pct")


TREND_FACETS: tuple[tuple[str, object], ...] = (
    ("fundingStage", lambda v, r: F.array(stage_label(v))),
    ("status", lambda v, r: F.array(status_label(v))),
    ("trl", lambda v, r: F.array(trl_label(v, r))),
    ("categories", lambda v, r: element_names(v, "categories")),
    ("tags", lambda v, r: element_names(v, "tags")),
)


def label_trend(records: DataFrame, group: str = "crawl_id", record: str = "record") -> DataFrame:
    """``<group>, facet, label, n, pct``: records per label within each group (such as a crawl).

    ``n`` counts the records of the group holding the label (once per
    record); ``pct`` is its share of the group's records. ``records`` should
    come from a written table: the record count per group is a second,
    separate aggregation over it.
    """
    rec = F.col(record)
    v = J.parse(rec)
    pairs = [
        F.transform(F.array_distinct(F.filter(J.or_empty(fn(v, rec)), lambda x: x.isNotNull())), tagged(name))
        for name, fn in TREND_FACETS
    ]
    rows = records.select(group, F.explode(F.concat(*pairs)).alias("p")).select(group, "p.facet", "p.label")
    counts = rows.groupBy(group, "facet", "label").agg(F.count(F.lit(1)).alias("n"))
    sizes = records.groupBy(group).agg(F.count(F.lit(1)).alias("_records"))
    return counts.join(sizes, group).select(group, "facet", "label", "n", share("n", "_records").alias("pct"))


# --- other report shapes ----------------------------------------------------------

SHARE_FACETS: tuple[tuple[str, str, str | None], ...] = (
    ("fundingStage.name", "fundingStage", None),
    ("status.name", "status", None),
    ("categories[].name", "categories", "name"),
    ("tags[].name", "tags", "name"),
    ("lookingFor[].name", "lookingFor", "name"),
)


def share_of_total(records: DataFrame, record: str = "record") -> DataFrame:
    """``facet, label, n, pct``: every mention of a label as a share of its facet's mentions."""
    v = J.parse(F.col(record))
    labels = [
        F.transform(F.array(J.string_at(v, f, "name")) if key is None else J.or_empty(element_names(v, f, key)), tagged(path))
        for path, f, key in SHARE_FACETS
    ]
    mentions = records.select(F.explode(F.concat(*labels)).alias("p")).select("p.facet", "p.label")
    counts = mentions.where("label is not null").groupBy("facet", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("facet").agg(F.sum("n").alias("_mentions"))
    return counts.join(totals, "facet").select("facet", "label", "n", share("n", "_mentions").alias("pct"))


MULTI_FACETS = ("categories", "tags", "lookingFor", "owners")


def top_k(records: DataFrame, k: int = 5, fields: Iterable[str] = MULTI_FACETS, record: str = "record") -> DataFrame:
    """``facet, rank, label, n``: the k most held labels of each multi-valued facet."""
    facets = [top_facet(f, f, k) for f in fields]
    return facet_table(records, facets, record).select("facet", "rank", "label", "n")


def _record_key_cols(records: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def _groups(label_groups: DataFrame, scheme: str) -> DataFrame:
    return (
        label_groups.where(F.col("scheme") == scheme)
        .select("facet", "label", "group_name")
        .distinct()
    )


def _marker_total(flag: Column) -> Column:
    """The ``n`` of the marker row (where ``flag`` holds), on every row.

    Used only on aggregated rows (one per distinct label or group, never one
    per record), which fit in one task.
    """
    return F.max(F.when(flag, F.col("n"))).over(Window.partitionBy())


def band_shares(records: DataFrame, label_groups: DataFrame, record: str = "record") -> DataFrame:
    """``scheme, band, n, pct``: records per readiness band and funding-stage band.

    Every band of the two schemes appears, with 0 when no record falls in it;
    records without a mapped label count in no band but in the denominator.
    """
    rec = F.col(record)
    v = J.parse(rec)
    per_record = F.array(
        F.struct(F.lit("trl_band").alias("scheme"), trl_label(v, rec).alias("label")),
        F.struct(F.lit("stage_band").alias("scheme"), stage_label(v).alias("label")),
    )
    counts = (
        records.select(F.explode(per_record).alias("p"))
        .groupBy("p.scheme", "p.label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bands = label_groups.where(F.col("scheme").isin("trl_band", "stage_band")).select(
        "scheme", "label", F.col("group_name").alias("band")
    ).distinct()
    joined = counts.join(bands, ["scheme", "label"], "full").withColumn(
        "_records", F.sum("n").over(Window.partitionBy("scheme"))
    )
    mapped = joined.where(F.col("band").isNotNull()).groupBy("scheme", "band").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"), F.max("_records").alias("_records")
    )
    return mapped.select("scheme", "band", "n", share("n", "_records").alias("pct"))


def cluster_rollup(records: DataFrame, label_groups: DataFrame, record: str = "record") -> DataFrame:
    """``cluster, label, n, pct``: mapped categories per sector, plus one subtotal row per sector.

    A member row counts the records mentioning the category; the subtotal
    (``label`` null) adds its members' counts.
    """
    v = J.parse(F.col(record))
    labels = F.concat(
        F.array(F.lit(None).cast("string")), F.array_distinct(J.or_empty(element_names(v, "categories")))
    )
    counts = records.select(F.explode(labels).alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    sectors = _groups(label_groups, "sector").where(F.col("facet") == "categories").select(
        "label", F.col("group_name").alias("cluster")
    )
    # Only mapped labels and the marker row (null label) go on, so the
    # window that spreads the record count sees the mapping's size at most.
    mapped = counts.join(sectors, "label", "left").where(F.col("label").isNull() | F.col("cluster").isNotNull())
    mapped = mapped.withColumn("_records", _marker_total(F.col("label").isNull()))
    members = mapped.where(F.col("label").isNotNull())
    rolled = (
        members.rollup("cluster", "label")
        .agg(F.sum("n").cast("bigint").alias("n"), F.max("_records").alias("_records"), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
    )
    return rolled.select("cluster", "label", "n", share("n", "_records").alias("pct"))


def theme_reach(
    records: DataFrame,
    label_groups: DataFrame,
    keys: Sequence[str] = ("export_id", "seq"),
    record: str = "record",
) -> DataFrame:
    """``theme, n, pct, rank``: records matching any tag or category of each theme.

    A record counts once per theme; every theme of the mapping appears; rank is
    1 + the number of themes with more records.
    """
    v = J.parse(F.col(record))
    pairs = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("facet"), F.lit(None).cast("string").alias("label"))),
        F.transform(F.array_distinct(J.or_empty(element_names(v, "tags"))), tagged("tags")),
        F.transform(F.array_distinct(J.or_empty(element_names(v, "categories"))), tagged("categories")),
    )
    rid = F.struct(*_record_key_cols(records, keys)).alias("_rid")
    mentions = records.select(rid, F.explode(pairs).alias("p")).select("_rid", "p.facet", "p.label")
    themes = _groups(label_groups, "theme").select("facet", "label", F.col("group_name").alias("theme"))
    joined = mentions.join(themes, ["facet", "label"], "left").where("label is null or theme is not null")
    # The marker rows (null label) only count records: without the record's key they add up before the shuffle.
    matched = joined.groupBy(F.when(F.col("label").isNotNull(), F.col("_rid")).alias("_rid"), "theme")
    matched = matched.agg(F.count(F.lit(1)).alias("rows"))
    n = F.when(F.col("theme").isNull(), F.col("rows")).otherwise(1)  # a record counts once per theme
    counts = matched.groupBy("theme").agg(F.sum(n).alias("n"))
    every = themes.select("theme").distinct()
    joined = counts.join(every.withColumn("_known", F.lit(True)), "theme", "full")
    joined = joined.withColumn("_records", _marker_total(F.col("theme").isNull()))
    out = joined.where(F.col("_known")).select(
        "theme", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "_records"
    )
    rank = Window.orderBy(F.desc("n"))
    return out.select(
        "theme", "n", share("n", "_records").alias("pct"), F.rank().over(rank).cast("int").alias("rank")
    )


def hub_counts(records: DataFrame, label_groups: DataFrame, record: str = "record") -> DataFrame:
    """``hub, owner, n``: records mentioning each mapped owner, with the owner's hub."""
    v = J.parse(F.col(record))
    per_owner = (
        records.select(F.explode(F.array_distinct(element_names(v, "owners"))).alias("owner"))
        .groupBy("owner")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hubs = _groups(label_groups, "hub").where(F.col("facet") == "owners").select(
        F.col("label").alias("owner"), F.col("group_name").alias("hub")
    )
    return per_owner.join(hubs, "owner").select("hub", "owner", "n")


# --- segments ------------------------------------------------------------------

EARLY_STAGES = ("Pre-seed", "Seed", "Early stage")


def segment_condition(
    v: Column,
    record: Column,
    stages: Sequence[str] | None = EARLY_STAGES,
    trl_min: int | None = 1,
    trl_max: int | None = 9,
    need: str | None = None,
    technology: str | None = None,
) -> Column:
    """True when a record falls in the segment; a missing field fails its test."""
    cond = F.lit(True)
    if stages is not None:
        cond = cond & F.coalesce(stage_label(v).isin(*stages), F.lit(False))
    if trl_min is not None or trl_max is not None:
        level = trl_label(v, record).try_cast("decimal(38,0)")
        test = level.isNotNull()
        if trl_min is not None:
            test = test & (level >= F.lit(trl_min))
        if trl_max is not None:
            test = test & (level <= F.lit(trl_max))
        cond = cond & F.coalesce(test, F.lit(False))
    if need is not None:
        cond = cond & F.coalesce(F.array_contains(element_names(v, "lookingFor"), F.lit(need)), F.lit(False))
    if technology is not None:
        tech = J.string_at(v, "enablingTechnologies")
        cond = cond & F.coalesce(F.lower(tech).contains(technology.lower()), F.lit(False))
    return cond


def segment(
    records: DataFrame,
    stages: Sequence[str] | None = EARLY_STAGES,
    trl_min: int | None = 1,
    trl_max: int | None = 9,
    need: str | None = None,
    technology: str | None = None,
    record: str = "record",
) -> DataFrame:
    """Records in the segment, with their top-level integer ``id``."""
    v = F.col("_v")
    cond = segment_condition(v, F.col(record), stages, trl_min, trl_max, need, technology)
    parsed_once = J.with_value(records, "_v", J.parse(record))
    return parsed_once.where(cond).withColumn("id", J.bigint_at(v, "id")).drop("_v")


STANDARD_SEGMENTS = {
    "seeking_investment": dict(stages=None, trl_min=None, trl_max=None, need="Investors"),
    "seed_or_early": dict(stages=EARLY_STAGES, trl_min=None, trl_max=None),
    "seeking_industrial_partners": dict(stages=None, trl_min=None, trl_max=None, need="Industrial partners"),
    "market_ready": dict(stages=None, trl_min=9, trl_max=9),
}


def segment_counts(records: DataFrame, segments: dict | None = None, record: str = "record") -> DataFrame:
    """``segment, n``: records in each segment, in one pass; every segment appears."""
    segments = segments or STANDARD_SEGMENTS
    rec = F.col(record)
    v = J.parse(rec)
    aggs = [
        F.count_if(segment_condition(v, rec, **spec)).alias(name) for name, spec in segments.items()
    ]
    wide = records.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name in segments)
    return wide.selectExpr(f"stack({len(segments)}, {stack}) as (segment, n)").select(
        "segment", F.col("n").cast("bigint").alias("n")
    )


def stage_by_trl(records: DataFrame, record: str = "record") -> DataFrame:
    """``stage, trl, n, pct, stage_pct``: records per funding stage and readiness level together.

    ``pct`` is the share of all records and ``stage_pct`` that of the stage's;
    records lacking either value count in the totals they belong to.
    """
    rec = F.col(record)
    v = J.parse(rec)
    labels = records.select(stage_label(v).alias("stage"), trl_label(v, rec).try_cast("bigint").alias("trl"))
    counts = labels.groupBy("stage", "trl").agg(F.count(F.lit(1)).alias("n"))  # few rows: one for each pair of labels
    totals = counts.withColumns(
        {"_all": F.sum("n").over(Window.partitionBy()), "_stage": F.sum("n").over(Window.partitionBy("stage"))}
    )
    return totals.where(F.col("stage").isNotNull() & F.col("trl").isNotNull()).select(
        "stage", "trl", "n", share("n", "_all").alias("pct"), share("n", "_stage").alias("stage_pct")
    )


def institution_report(records: DataFrame, record: str = "record") -> DataFrame:
    """One row per parent institution: how far its startups have come, and with whom it shares them.

    ``startups`` counts its records, of which ``incorporated``, ``late_stage`` (readiness
    7 to 9), ``market_ready`` (9) and ``shared`` (with another institution); ``partners``
    counts the other institutions. ``records`` is read twice: pass a written table.
    """
    v = J.parse(F.col(record))
    level = J.bigint_at(v, "trl", "level")
    owned = records.select(
        F.array_distinct(J.or_empty(element_names(v, "owners"))).alias("owners"),
        F.coalesce(status_label(v) == "Incorporated", F.lit(False)).alias("incorporated"),
        F.coalesce(level.between(7, 9), F.lit(False)).alias("late_stage"),
        F.coalesce(level == 9, F.lit(False)).alias("market_ready"),
    )
    each = owned.withColumn("owner", F.explode("owners"))
    flags = ("incorporated", "late_stage", "market_ready")
    counts = each.groupBy("owner").agg(
        F.count(F.lit(1)).alias("startups"),
        *(F.count_if(f).alias(f) for f in flags),
        F.count_if(F.size("owners") > 1).alias("shared"),
    )
    pairs = each.where(F.size("owners") > 1).select("owner", F.explode("owners").alias("partner"))
    partners = pairs.where("owner != partner").distinct().groupBy("owner").agg(F.count(F.lit(1)).alias("partners"))
    return counts.join(partners, "owner", "left").withColumn("partners", F.coalesce("partners", F.lit(0).cast("bigint")))
