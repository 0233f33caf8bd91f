"""Jobs over exported records: cleaning (pass 2), profiling and the facet report.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables of
:mod:`tessera.sources.tables`, and returns a DataFrame. Jobs that produce
files (the export cleaning run, the report, the sinks) write them under a
fresh folder of the shared folder (:func:`tessera.session.output_dir`) and
return what they wrote, read back. Their stages refuse a folder that already
exists rather than replace it; the written tables also cut the lineage
between the expensive cleaning and the aggregates that follow it.

Records keep the order of the export: ``exported_at``, then ``export_id``,
then ``seq``; the first record in that order is the profile's sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.functions import text as T
from tessera.operators import facets as FA
from tessera.operators import profile as PR
from tessera.operators import records as R
from tessera.operators import typed as TY
from tessera.rules import Rules
from tessera.session import output_dir
from tessera.sources.records import (
    read_profile,
    require_path,
    read_written_records,
    write_profile,
    write_records,
)
from tessera.sources.tables import read_rules, read_spread, read_table, table_path
from tessera.sources.versions import write_version

ORDER = ("exported_at", "export_id", "seq")
KEYS = ("export_id", "seq")


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported records of a data folder, spread over all cores when the table is small."""
    return read_spread(spark, data_dir, "exports")


#: Fields that the facets read. The other fields' long texts need no cleaning for them.
FACET_FIELDS = ("fundingStage", "status", "trl", "categories", "tags", "lookingFor", "owners", "enablingTechnologies")


def labelled_exports(
    spark: SparkSession, data_dir: str, rules: Rules | None = None, read: Sequence[str] | None = None
) -> DataFrame:
    """Every exports row cleaned by pass 2: ``export_id, seq, exported_at, record, reason``.

    Only the text of the fields in ``read`` is cleaned; None cleans all.
    """
    rules = rules or read_rules(spark, data_dir)
    ex = exports(spark, data_dir).select("export_id", "seq", "exported_at", "doc")
    return R.label_rejects(ex, rules, "doc", read).drop("doc")


def cleaned_exports(
    spark: SparkSession, data_dir: str, rules: Rules | None = None, read: Sequence[str] | None = None
) -> DataFrame:
    """Kept records of pass 2: ``export_id, seq, exported_at, record``."""
    return labelled_exports(spark, data_dir, rules, read).where(F.col("reason").isNull()).drop("reason")


# --- pass 2 and its steps --------------------------------------------------------


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records (pass 2), kept rows only: ``export_id, seq, record``."""
    return cleaned_exports(spark, data_dir).select("export_id", "seq", "record")


SPLIT_SCHEMA = "export_id string, seq bigint, reason string, kept boolean"


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``export_id, seq, kept, reason`` for every exports row.

    The labels are written once, partitioned by ``kept``, so the rejected
    rows form their own table (``kept=false``) beside the kept ones.
    """
    out = output_dir(spark, "split_rejects")
    labels = labelled_exports(spark, data_dir, read=()).select(
        "export_id", "seq", "reason", F.col("reason").isNull().alias("kept")
    )
    labels.write.mode("errorifexists").partitionBy("kept").parquet(out)
    return spark.read.schema(SPLIT_SCHEMA).parquet(out).select("export_id", "seq", "kept", "reason")


def _step(spark: SparkSession, data_dir: str, op) -> DataFrame:
    rules = read_rules(spark, data_dir)
    ex = exports(spark, data_dir).select("export_id", "seq", "doc")
    return op(ex, rules).select("export_id", "seq", "record")


def drop_keys(spark: SparkSession, data_dir: str, rule_set: str = "clean_deny") -> DataFrame:
    """Records with the keys of ``rule_set`` removed at every depth."""
    return _step(spark, data_dir, lambda df, r: R.drop_keys(df, r.names(rule_set)))


def drop_media_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without fields holding any first-pass media key."""
    return _step(spark, data_dir, lambda df, r: R.drop_media_any(df, r.prune_media))


def drop_media_quorum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without objects holding two or more second-pass media keys."""
    return _step(spark, data_dir, lambda df, r: R.drop_media_quorum(df, r.clean_media))


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without fields whose value is null, at every depth."""
    return _step(spark, data_dir, lambda df, r: R.drop_nulls(df))


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without fields whose object or list is empty, cascading upward."""
    return _step(spark, data_dir, lambda df, r: R.drop_empty(df))


def compact_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose lists hold no nulls and no media objects."""
    return _step(spark, data_dir, lambda df, r: R.compact_arrays(df, r.clean_media))


def keep_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records reduced to their allowed top-level fields."""
    return _step(spark, data_dir, lambda df, r: R.keep_fields(df, r.allow))


def clean_all_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with every string value cleaned as rich text."""
    return _step(spark, data_dir, lambda df, r: R.clean_all_strings(df))


# --- text fields -------------------------------------------------------------------


def text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``export_id, seq, field, value``: top-level string fields of exports docs that are objects."""
    ex = exports(spark, data_dir)
    entries = ex.select(
        "export_id", "seq", F.explode(J.as_object(J.parse_captured("doc"))).alias("field", "v")
    )
    return entries.where(F.schema_of_variant("v") == "STRING").select(
        "export_id", "seq", "field", F.col("v").cast("string").alias("value")
    )


def _text_job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return text_fields(spark, data_dir).select("export_id", "seq", "field", fn("value").alias("text"))

    job.__doc__ = f"``export_id, seq, field, text``: {fn.__name__} over top-level string fields."
    return job


clean_text = _text_job(T.clean_text)
strip_tags = _text_job(T.strip_tags)
strip_block_keys = _text_job(T.strip_block_keys)
squash_whitespace = _text_job(T.squash_whitespace)
semicolon_bullets = _text_job(T.semicolon_bullets)
normalize_bullets = _text_job(T.normalize_bullets)


def _text_sql(steps: tuple[str, ...]) -> str:
    return f"""
with docs as (
  select export_id, seq, doc::JSON as j from exports
  where json_valid(doc) and json_type(doc::JSON) = 'OBJECT'
), fields as (
  select export_id, seq, unnest(json_keys(j)) as field, j from docs
)
select export_id, seq, field, {T.text_sql("(j->>field)", steps)} as text
from fields where json_type(j, '$."' || field || '"') = 'VARCHAR'
"""


# DuckDB SQL of the text jobs over the ``exports`` view.
CLEAN_TEXT_SQL = _text_sql(T.TEXT_STEPS)
STRIP_TAGS_SQL = _text_sql(("strip_tags",))
STRIP_BLOCK_KEYS_SQL = _text_sql(("strip_block_keys",))
SQUASH_WHITESPACE_SQL = _text_sql(("squash_whitespace",))
SEMICOLON_BULLETS_SQL = _text_sql(("semicolon_bullets",))
NORMALIZE_BULLETS_SQL = _text_sql(("normalize_bullets",))


LABEL_FACETS = (
    ("fundingStage", False),
    ("status", False),
    ("categories", True),
    ("tags", True),
    ("lookingFor", True),
    ("owners", True),
)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """``facet, raw, label, n``: raw label spellings and the label each cleans to."""
    ex = J.with_value(exports(spark, data_dir), "v", J.parse_captured("doc"))
    parts = []
    for field, multi in LABEL_FACETS:
        if multi:
            labels = J.names_of(F.col("v"), field)
        else:
            labels = F.array(J.string_at(F.col("v"), field, "name"))
        parts.append(F.transform(J.or_empty(labels), FA.tagged(field, "raw")))
    rows = ex.where(J.as_object(F.col("v")).isNotNull()).select(F.explode(F.concat(*parts)).alias("p"))
    counts = rows.where(F.col("p.raw").isNotNull()).groupBy("p.facet", "p.raw").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("facet", "raw", T.clean_text("raw").alias("label"), "n")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch, seq, id, n_keys, keys``: every export batch in one table, by its keys."""
    ex = J.with_value(exports(spark, data_dir), "_v", J.parse_captured("doc")).where(J.as_object(F.col("_v")).isNotNull())
    keys = F.sort_array(F.array_distinct(F.json_object_keys("doc")))
    return ex.select(
        F.col("export_id").alias("batch"),
        "seq",
        J.bigint_at(F.col("_v"), "id").alias("id"),
        F.size(keys).alias("n_keys"),
        keys.alias("keys"),
    )


# DuckDB SQL of union_batches over the ``exports`` view.
UNION_BATCHES_SQL = """
with docs as (
  select export_id, seq, doc::JSON as j from exports
  where json_valid(doc) and json_type(doc::JSON) = 'OBJECT'
)
select export_id as batch, seq,
  case when json_type(j, '$.id') in ('BIGINT', 'UBIGINT') then (j->>'$.id')::BIGINT end as id,
  len(list_distinct(json_keys(j)))::INT as n_keys,
  list_sort(list_distinct(json_keys(j))) as keys
from docs
"""


def union_records(batches: Sequence[DataFrame]) -> DataFrame:
    """Concatenate record batches whose columns differ, keeping duplicates."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


# --- profile ---------------------------------------------------------------------


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n``: the number of cleaned records."""
    return PR.record_count(cleaned_exports(spark, data_dir, read=()))


def field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """``field, n``: cleaned records holding each top-level field."""
    return PR.field_usage(cleaned_exports(spark, data_dir, read=()))


def field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fields``: the sorted union of top-level fields of the cleaned records."""
    return PR.field_names(cleaned_exports(spark, data_dir, read=()))


def field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``field, type, n``: the type names each top-level field takes across all cleaned records."""
    return PR.field_types(cleaned_exports(spark, data_dir, read=()))


def first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """``export_id, seq, record``: the first cleaned record in export order."""
    return PR.first_record(cleaned_exports(spark, data_dir), ORDER).select("export_id", "seq", "record")


def sample_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``field, type``: type names of the first cleaned record's fields."""
    return PR.sample_types(cleaned_exports(spark, data_dir, read=()), ORDER)


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row profile of the cleaned records."""
    return PR.profile(cleaned_exports(spark, data_dir, read=()), ORDER)


def completeness(spark: SparkSession, data_dir: str, core: Sequence[str] = PR.CORE_FIELDS) -> DataFrame:
    """``field, pct, core, passes``: fill rate of each allowed field against its threshold."""
    allow = read_table(spark, data_dir, "rule_keys").where(F.col("rule_set") == "allow")
    return PR.completeness(cleaned_exports(spark, data_dir, read=()), allow, core)


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``before, after, not_object, media_root, empty``: exports in and records out of pass 2."""
    return PR.clean_counts(labelled_exports(spark, data_dir, read=()))


# --- facets ----------------------------------------------------------------------


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n, pct``: cleaned records per funding stage, share of all records."""
    return FA.distribution(cleaned_exports(spark, data_dir, read=FACET_FIELDS), FA.STAGE)


def stage_by_trl(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stage, trl, n, pct, stage_pct``: cleaned records per funding stage and readiness level together."""
    return FA.stage_by_trl(cleaned_exports(spark, data_dir, read=FACET_FIELDS))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n, pct``: cleaned records per legal status, share of all records."""
    return FA.distribution(cleaned_exports(spark, data_dir, read=FACET_FIELDS), FA.STATUS)


def trl_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n, pct``: cleaned records per readiness level, share of all records."""
    return FA.distribution(cleaned_exports(spark, data_dir, read=FACET_FIELDS), FA.TRL)


def owner_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n, pct``: owner entries per organisation kind, share of all owner entries."""
    return FA.distribution(cleaned_exports(spark, data_dir, read=FACET_FIELDS), FA.OWNER_KINDS)


def needs_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n, pct``: what startups look for, share of all mentions."""
    return FA.distribution(cleaned_exports(spark, data_dir, read=FACET_FIELDS), FA.NEEDS)


def top_owners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``rank, label, n, pct``: the k parent institutions held by most records."""
    return FA.top_labels(cleaned_exports(spark, data_dir, read=FACET_FIELDS), "owners", k)


def top_categories(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """``rank, label, n, pct``: the k categories held by most records."""
    return FA.top_labels(cleaned_exports(spark, data_dir, read=FACET_FIELDS), "categories", k)


def top_tags(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """``rank, label, n, pct``: the k tags held by most records."""
    return FA.top_labels(cleaned_exports(spark, data_dir, read=FACET_FIELDS), "tags", k)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """``facet, label, n, pct``: every label's mentions as a share of its facet's mentions."""
    return FA.share_of_total(cleaned_exports(spark, data_dir, read=FACET_FIELDS))


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``facet, rank, label, n``: the k labels held by most records, for each list facet."""
    return FA.top_k(cleaned_exports(spark, data_dir, read=FACET_FIELDS), k)


def band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """``scheme, band, n, pct``: records per readiness band and funding-stage band."""
    return FA.band_shares(cleaned_exports(spark, data_dir, read=FACET_FIELDS), read_table(spark, data_dir, "label_groups"))


def cluster_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cluster, label, n, pct``: mapped categories per sector with a subtotal per sector."""
    return FA.cluster_rollup(cleaned_exports(spark, data_dir, read=FACET_FIELDS), read_table(spark, data_dir, "label_groups"))


def theme_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """``theme, n, pct, rank``: records matching any tag or category of each theme."""
    return FA.theme_reach(cleaned_exports(spark, data_dir, read=FACET_FIELDS), read_table(spark, data_dir, "label_groups"))


def hub_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hub, owner, n``: records per mapped parent institution, with its hub."""
    return FA.hub_counts(cleaned_exports(spark, data_dir, read=FACET_FIELDS), read_table(spark, data_dir, "label_groups"))


def segment(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] | None = FA.EARLY_STAGES,
    trl_min: int | None = 1,
    trl_max: int | None = 9,
    need: str | None = None,
    technology: str | None = None,
) -> DataFrame:
    """``export_id, seq, id`` of the records in a segment."""
    return FA.segment(cleaned_exports(spark, data_dir, read=FACET_FIELDS), stages, trl_min, trl_max, need, technology).select(
        "export_id", "seq", "id"
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``segment, n``: the sizes of the four standard segments."""
    return FA.segment_counts(cleaned_exports(spark, data_dir, read=FACET_FIELDS))


# --- runs that write -------------------------------------------------------------


def run_clean_export(spark: SparkSession, exports_df: DataFrame, rules: Rules, out: str) -> dict[str, str]:
    """Clean an export with pass 2 and write its outputs under ``out``.

    Writes ``records`` (kept, JSON Lines), ``rejects`` (with their reason),
    ``profile`` (one JSON object) and ``counts`` (before, after and rejects by
    reason). The cleaned rows are written once; the profile and counts are
    computed from the written tables.
    """
    labelled = R.label_rejects(exports_df.select("export_id", "seq", "exported_at", "doc"), rules).drop("doc")
    paths = {name: f"{out}/{name}" for name in ("labelled", "records", "rejects", "profile", "counts")}
    labelled.write.mode("errorifexists").parquet(paths["labelled"])
    written = spark.read.schema(labelled.schema).parquet(paths["labelled"])
    kept = written.where(F.col("reason").isNull())
    write_records(kept, paths["records"])
    rejects = written.where(F.col("reason").isNotNull()).select("export_id", "seq", "reason")
    rejects.write.mode("errorifexists").parquet(paths["rejects"])
    write_profile(PR.profile(kept, ORDER), paths["profile"])
    PR.clean_counts(written).write.mode("errorifexists").parquet(paths["counts"])
    return paths


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """``export_id, seq, record, reject_reason``: the export cleaning run, read back."""
    require_path(spark, table_path(data_dir, "exports"))
    paths = run_clean_export(spark, exports(spark, data_dir), read_rules(spark, data_dir), output_dir(spark, "clean_export"))
    return spark.read.parquet(paths["labelled"]).select(
        "export_id", "seq", "record", F.col("reason").alias("reject_reason")
    )


def run_catalogue_report(
    spark: SparkSession, records: DataFrame, out: str, order: Sequence[str], written: bool = False
) -> dict[str, str]:
    """Write the facet report of ``records`` and their profile beside it.

    ``records`` are written first (both outputs read them) unless ``written``
    says they already come from a written table.
    """
    paths = {"report": f"{out}/report", "profile": f"{out}/profile"}
    if not written:
        paths["records"] = f"{out}/records"
        records.write.mode("errorifexists").parquet(paths["records"])
        records = spark.read.schema(records.schema).parquet(paths["records"])
    FA.facet_table(records, FA.REPORT_FACETS).write.mode("errorifexists").parquet(paths["report"])
    write_profile(PR.profile(records, order), paths["profile"])
    return paths


def catalogue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``facet, label, n, pct, rank``: every distribution and top list of the report."""
    records = cleaned_exports(spark, data_dir)
    paths = run_catalogue_report(spark, records, output_dir(spark, "catalogue_report"), ORDER)
    return spark.read.parquet(paths["report"])


def typed_catalogue(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The cleaned records with a typed column for each published field, as the new version of ``table``."""
    records = cleaned_exports(spark, data_dir)
    return write_version(TY.typed_records(records, KEYS), table or output_dir(spark, "typed_catalogue"))


def write_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned records to a fresh folder and read them back."""
    out = output_dir(spark, "write_records")
    write_records(cleaned_exports(spark, data_dir), out)
    return read_written_records(spark, out)


def write_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile of the cleaned records as one JSON object and read it back."""
    out = output_dir(spark, "write_profile")
    write_profile(profile(spark, data_dir), out)
    return read_profile(spark, out)
