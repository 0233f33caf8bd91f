"""Jobs over captured crawls: listings, details, pass 1 and the end-to-end runs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. The end-to-end
runs (``crawl_ingest``, ``crawl_to_clean``, ``crawl_to_report``) write each
stage under a fresh folder of the shared folder and read the stage back, so
a long chain never recomputes the stages before it. Outputs that belong to
a crawl are appended under ``crawl_id=<c>/run=<id>`` and a run records the
crawls it processed once its stages are written: readers take each crawl's
latest committed run, so a run replaces the crawls it processed, leaves the
others, and never removes a file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.functions import json as J
from tessera.operators import changes as CH
from tessera.operators import companies as CO
from tessera.operators import drift as D
from tessera.operators import facets as FA
from tessera.operators import history as H
from tessera.operators import listing as L
from tessera.operators import pacing as PA
from tessera.operators import reconcile as CR
from tessera.operators import records as R
from tessera.plans.exports import FACET_FIELDS, run_catalogue_report
from tessera.rules import Rules
from tessera.session import output_dir
from tessera.sources.tables import read_rules, read_spread, read_table
from tessera.sources.versions import new_run, path_exists, read_version, write_version


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured responses of a data folder, spread over all cores when the table is small."""
    return read_spread(spark, data_dir, "responses")


def crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawls of a data folder."""
    return read_table(spark, data_dir, "crawls")


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing items kept by the pager, with ``item_no`` and ``fetched_at``."""
    return L.kept_items(responses(spark, data_dir), crawls(spark, data_dir))


def details(spark: SparkSession, data_dir: str) -> DataFrame:
    """One successful detail capture per crawl and URL (see :func:`tessera.operators.listing.detail_captures`)."""
    return L.detail_captures(responses(spark, data_dir))


PARSED_SCHEMA = (
    "crawl_id string, url string, page_offset bigint, status int, fetched_at timestamp, kind string, doc string,"
    " reason string, usable boolean"
)


def run_parse_responses(responses_df: DataFrame, out: str) -> str:
    """Parse every response once and write the usable ones apart from those set aside
    (failed status, no body, not JSON), with status and reason, to ``out/responses``, which is returned.
    """
    path = f"{out}/responses"
    labelled = L.label_responses(responses_df).withColumn("usable", F.col("reason").isNull())
    labelled.write.mode("errorifexists").partitionBy("usable").parquet(path)
    return path


def read_parsed(spark: SparkSession, path: str) -> DataFrame:
    """The usable responses that :func:`run_parse_responses` wrote, decoded."""
    return spark.read.schema(PARSED_SCHEMA).parquet(path).where("usable").select(*L.PARSED_COLUMNS)


def read_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """The responses set aside by :func:`run_parse_responses`, with status and reason."""
    return spark.read.schema(PARSED_SCHEMA).parquet(path).where("not usable").select(*L.SET_ASIDE_COLUMNS)


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, url, page_offset, fetched_at, kind, doc``: usable responses, decoded.

    The responses set aside (failed status, no body, not JSON) are written beside them, with their status.
    """
    return read_parsed(spark, run_parse_responses(responses(spark, data_dir), output_dir(spark, "parse_responses")))


def listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, page_offset, pos, seq, id, title, detail_url``: every item of every successful listing page."""
    return L.listing_items(responses(spark, data_dir))


def listing_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, seq, id, title, detail_url``: per crawl, the items a sequential pager would have kept."""
    return L.listing_cutoff(responses(spark, data_dir), crawls(spark, data_dir))


def crawl_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, stop_reason, next_offset, kept``: where each crawl's pager stopped and where a restart goes on."""
    return L.restart_points(responses(spark, data_dir), crawls(spark, data_dir))


def attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, seq, id, body``: each kept listing item replaced by its captured detail, in listing order."""
    return L.attach_details(kept(spark, data_dir), details(spark, data_dir))


def missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, seq, id, detail_url, last_status``: kept items whose detail was never captured successfully."""
    resp = responses(spark, data_dir)
    return L.missing_details(kept(spark, data_dir), L.detail_keys(resp), resp)


def fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, batch, ok, failed, running_ok``: detail outcomes per batch of 50 kept items."""
    return L.fetch_counts(kept(spark, data_dir), L.detail_keys(responses(spark, data_dir)))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, outcome`` and six counts that show how complete each crawl's capture is."""
    return L.crawl_health(responses(spark, data_dir), crawls(spark, data_dir))


def startup_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, crawls, listings, first_seen, last_seen`` for every startup a pager kept."""
    return L.startup_presence(kept(spark, data_dir))


# DuckDB SQL of dedupe_responses over the ``responses`` view.
DEDUPE_RESPONSES_SQL = """
select crawl_id, url, page_offset, status, body, fetched_at, count(*)::BIGINT as copies
from responses
group by all
"""


def dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct responses with their copy count, written to a table and read back."""
    out = output_dir(spark, "dedupe_responses")
    L.dedupe_responses(responses(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def listing_page(spark: SparkSession, data_dir: str, offset: int = 0, limit: int = 20) -> DataFrame:
    """``position, id, title, first_published_at``: one page of the listing, newest first."""
    return L.listing_page(responses(spark, data_dir), offset, limit)


def listing_select(
    spark: SparkSession,
    data_dir: str,
    site: str = "www.innoshare.test",
    locale: str = "en",
    page_type: str = "startups.StartUpPage",
) -> DataFrame:
    """``crawl_id, url`` and the nine listing fields of the details of one site, locale and page type."""
    return L.listing_select(L.detail_documents(responses(spark, data_dir)), site, locale, page_type)


def prune_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, url, record``: pass 1 over one successful detail per requested URL."""
    rules = read_rules(spark, data_dir)
    return R.prune_records(details(spark, data_dir), rules, doc="body").select("crawl_id", "url", "record")


# --- end-to-end runs ---------------------------------------------------------------


def _write_by_crawl(df: DataFrame, path: str, run: str, fmt: str = "parquet") -> None:
    """Append ``df`` under ``path/crawl_id=<c>/run=<run>``; earlier runs stay as they are.

    The rows of a crawl are brought together first, so the number of files follows
    the data and not tasks times crawls. Adaptive execution splits a large crawl again.
    """
    (
        df.withColumn("run", F.lit(run))
        .hint("rebalance", "crawl_id")
        .write.mode("append")
        .partitionBy("crawl_id", "run")
        .format(fmt)
        .save(path)
    )


def _read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """``path`` read with ``schema`` plus ``run``; no rows when nothing was ever written there."""
    full = StructType(schema.fields + [StructField("run", StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _read_run(spark: SparkSession, path: str, schema: StructType, run: str) -> DataFrame:
    """The rows that run ``run`` wrote under ``path``."""
    return _read_rows(spark, path, schema).where(F.col("run") == run).drop("run")


def _stage(df: DataFrame, path: str, run: str) -> DataFrame:
    """Write ``df`` by crawl for run ``run`` and read that run's rows back."""
    _write_by_crawl(df, path, run)
    return _read_run(df.sparkSession, path, df.schema, run)


def _commit_run(spark: SparkSession, out: str, run: str, crawls_df: DataFrame) -> None:
    """Record that run ``run`` processed these crawls; written last, so a run that
    stopped half-way is never read as current."""
    crawls_df.select("crawl_id").distinct().withColumn("run", F.lit(run)).write.mode("append").parquet(
        f"{out}/runs"
    )


def read_current(spark: SparkSession, out: str, name: str, schema: str | StructType) -> DataFrame:
    """The current rows of stage ``name`` under ``out``: per crawl, those of the
    latest committed run that processed it.

    A rerun of a crawl thus replaces its earlier output, even when the rerun
    wrote no row for it, and no earlier file is ever removed.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    runs = _read_rows(spark, f"{out}/runs", StructType([StructField("crawl_id", StringType())]))
    latest = runs.groupBy("crawl_id").agg(F.max("run").alias("run"))
    return _read_rows(spark, f"{out}/{name}", schema).join(latest, ["crawl_id", "run"]).drop("run")


# Schemas of the stages that later steps read back.
def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind) for name, kind in spec])


STAGE_SCHEMAS = {
    "records": _fields(("crawl_id", StringType()), ("seq", LongType()), ("id", LongType()), ("record", StringType())),
    "cleaned": _fields(
        ("crawl_id", StringType()),
        ("seq", LongType()),
        ("id", LongType()),
        ("reject_reason", StringType()),
        ("record", StringType()),
    ),
}


def _read_stage(spark: SparkSession, paths: dict[str, str], name: str) -> DataFrame:
    """Stage ``name`` as the run behind ``paths`` wrote it."""
    return _read_run(spark, paths[name], STAGE_SCHEMAS[name], paths["run"])


def run_crawl_ingest(
    spark: SparkSession,
    responses_df: DataFrame,
    crawls_df: DataFrame,
    rules: Rules,
    out: str,
    run: str | None = None,
) -> dict[str, str]:
    """Replay crawls from their captured responses and write what they produce.

    Writes under ``out``: ``items`` (kept listing items), ``records`` (pass-1
    records, one per kept item with a detail), ``missing`` (items without a
    detail) and ``fetch_counts`` (outcomes per batch of 50 items), each by
    crawl and run, then records the processed crawls in ``runs``. Readers of
    ``out`` (:func:`read_current`) see each crawl's latest run only, so a rerun
    replaces a crawl's earlier output and leaves the other crawls' alone.
    Failed and unparsable responses never reach a record: listing pages need a
    successful JSON body, details a JSON object.
    """
    run = run or new_run()
    paths = {name: f"{out}/{name}" for name in ("items", "records", "missing", "fetch_counts")}
    paths["run"] = run
    items = _stage(L.kept_items(responses_df, crawls_df), paths["items"], run)
    captured = L.detail_captures(responses_df)
    attached = L.attach_details(items, captured)
    pruned = R.prune_records(attached, rules, doc="body").select("crawl_id", "seq", "id", "record")
    _write_by_crawl(pruned, paths["records"], run)
    # Which items got a record is read from the written records, so the
    # bodies are scanned and parsed once for the whole run.
    written = _read_stage(spark, paths, "records").select("crawl_id", "seq", F.lit(True).alias("found"))
    outcomes = items.join(written, ["crawl_id", "seq"], "left").withColumn(
        "found", F.coalesce(F.col("found"), F.lit(False))
    )
    _write_by_crawl(L.missing_from_outcomes(outcomes, responses_df), paths["missing"], run)
    _write_by_crawl(L.counts_from_outcomes(outcomes), paths["fetch_counts"], run)
    _commit_run(spark, out, run, crawls_df)
    return paths


def crawl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, seq, id, record``: one pass-1 record per kept listing item with a detail."""
    paths = run_crawl_ingest(
        spark,
        responses(spark, data_dir),
        crawls(spark, data_dir),
        read_rules(spark, data_dir),
        output_dir(spark, "crawl_ingest"),
    )
    return _read_stage(spark, paths, "records").select("crawl_id", "seq", "id", "record")


def run_crawl_to_clean(
    spark: SparkSession,
    responses_df: DataFrame,
    crawls_df: DataFrame,
    rules: Rules,
    out: str,
) -> dict[str, str]:
    """Both passes end to end; writes pass-1 and cleaned records, rejects and per-crawl profiles.

    Everything is written by crawl and run (see :func:`run_crawl_ingest`).
    """
    run = new_run()
    paths = run_crawl_ingest(spark, responses_df, crawls_df, rules, f"{out}/ingest", run)
    pruned = _read_stage(spark, paths, "records")
    labelled = R.label_rejects(pruned, rules, doc="record").select(
        "crawl_id", "seq", "id", F.col("reason").alias("reject_reason"), "record"
    )
    paths["cleaned"] = f"{out}/cleaned"
    cleaned = _stage(labelled, paths["cleaned"], run)
    paths["rejects"] = f"{out}/rejects"
    _write_by_crawl(cleaned.where(F.col("reject_reason").isNotNull()).drop("record"), paths["rejects"], run)
    paths["profiles"] = f"{out}/profiles"
    profiles = per_crawl_profiles(cleaned.where(F.col("reject_reason").isNull()))
    _write_by_crawl(profiles, paths["profiles"], run, "json")
    _commit_run(spark, out, run, crawls_df)
    return paths


def per_crawl_profiles(records: DataFrame) -> DataFrame:
    """One profile per crawl (records ordered by ``seq``), with ``crawl_id``.

    Computed by grouping, not by a loop over crawls: field usage per
    ``(crawl_id, field)``, then the first record of each crawl.
    """
    keys = records.select("crawl_id", F.explode(F.json_object_keys("record")).alias("field"))
    usage = keys.groupBy("crawl_id", "field").agg(F.count(F.lit(1)).alias("n")).groupBy("crawl_id").agg(
        F.sort_array(F.collect_list("field")).alias("common_fields"),
        F.map_from_entries(F.collect_list(F.struct("field", "n"))).alias("field_usage"),
    )
    totals = records.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("total_startups"),
        F.min(F.struct("seq", "record")).alias("first"),
    )
    first = totals.select("crawl_id", "total_startups", F.col("first.record").alias("record"))
    entries = first.select(
        "crawl_id", "record", F.explode_outer(J.as_object(J.parse("record"))).alias("field", "value")
    )
    raw = F.from_json("record", "map<string,string>")[F.col("field")]
    types = entries.where(F.col("field").isNotNull()).groupBy("crawl_id").agg(
        F.count(F.lit(1)).cast("int").alias("fields_per_startup"),
        F.map_from_entries(
            F.collect_list(F.struct("field", J.python_type_name(F.col("value"), raw).alias("type")))
        ).alias("sample_startup"),
    )
    return (
        first.select("crawl_id", "total_startups")
        .join(usage, "crawl_id", "left")
        .join(types, "crawl_id", "left")
        .select(
            "crawl_id",
            "total_startups",
            F.coalesce("fields_per_startup", F.lit(0)).alias("fields_per_startup"),
            "common_fields",
            "field_usage",
            "sample_startup",
        )
    )


def crawl_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, seq, id, reject_reason, record``: pass 1 then pass 2 for every kept item."""
    paths = run_crawl_to_clean(
        spark,
        responses(spark, data_dir),
        crawls(spark, data_dir),
        read_rules(spark, data_dir),
        output_dir(spark, "crawl_to_clean"),
    )
    return _read_stage(spark, paths, "cleaned").select("crawl_id", "seq", "id", "reject_reason", "record")


def pruned_records(responses_df: DataFrame, crawls_df: DataFrame, rules: Rules) -> DataFrame:
    """``crawl_id, seq, id, record``: pass 1 over the detail of every kept listing item."""
    items = L.kept_items(responses_df, crawls_df)
    attached = L.attach_details(items, L.detail_captures(responses_df))
    return R.prune_records(attached, rules, doc="body").select("crawl_id", "seq", "id", "record")


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``site, crawl_id, previous_crawl_id, id, change``: startups added, dropped or
    changed between consecutive finished crawls of the same listing.

    Added and dropped follow the kept listing items, changed the records. Records are the pass-1 records of each finished crawl, written once by crawl
    and then compared.
    """
    all_crawls = crawls(spark, data_dir)
    chosen = finished_crawls(all_crawls)
    resp = responses(spark, data_dir).join(chosen, "crawl_id", "left_semi")
    selected = all_crawls.join(chosen, "crawl_id", "left_semi")
    out, run = output_dir(spark, "crawl_changes"), new_run()
    items = _stage(L.kept_items(resp, selected), f"{out}/items", run)
    attached = L.attach_details(items, L.detail_captures(resp))
    pruned = R.prune_records(attached, read_rules(spark, data_dir), doc="body").select("crawl_id", "seq", "id", "record")
    return CH.record_changes(items, _stage(pruned, f"{out}/records", run), all_crawls)


def label_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, facet, label, n, pct``: share of each crawl's cleaned records per label.

    Covers the finished crawls, so the facet distributions of successive
    refreshes can be compared; pct is a share of that crawl's kept records.
    """
    all_crawls = crawls(spark, data_dir)
    chosen = finished_crawls(all_crawls)
    resp = responses(spark, data_dir).join(chosen, "crawl_id", "left_semi")
    selected = all_crawls.join(chosen, "crawl_id", "left_semi")
    rules = read_rules(spark, data_dir)
    labelled = R.label_rejects(pruned_records(resp, selected, rules), rules, doc="record", read=FACET_FIELDS).select(
        "crawl_id", "seq", "id", F.col("reason").alias("reject_reason"), "record"
    )
    paths = {"cleaned": f"{output_dir(spark, 'label_trend')}/cleaned", "run": new_run()}
    _write_by_crawl(labelled, paths["cleaned"], paths["run"])
    kept_records = _read_stage(spark, paths, "cleaned").where(F.col("reject_reason").isNull())
    return FA.label_trend(kept_records, "crawl_id")


def finished_crawls(crawls_df: DataFrame) -> DataFrame:
    """``crawl_id`` of the crawls that finished."""
    return crawls_df.where(F.col("outcome") == "finished").select("crawl_id")


def crawl_to_report(
    spark: SparkSession, data_dir: str, crawl_ids: Iterable[str] | None = None
) -> DataFrame:
    """``facet, label, n, pct, rank``: the facet report over the cleaned records of chosen crawls.

    By default the chosen crawls are those that finished. Only their responses
    are read, so the rest of the capture costs nothing.
    """
    all_crawls = crawls(spark, data_dir)
    if crawl_ids is None:
        chosen = finished_crawls(all_crawls)
    else:
        ids = sorted(set(crawl_ids))
        chosen = all_crawls.where(F.col("crawl_id").isin(*ids) if ids else F.lit(False)).select("crawl_id")
    selected = all_crawls.join(chosen, "crawl_id", "left_semi")
    resp = responses(spark, data_dir).join(chosen, "crawl_id", "left_semi")
    out = output_dir(spark, "crawl_to_report")
    paths = run_crawl_to_clean(spark, resp, selected, read_rules(spark, data_dir), f"{out}/clean")
    kept_records = _read_stage(spark, paths, "cleaned").where(F.col("reject_reason").isNull())
    report = run_catalogue_report(spark, kept_records, f"{out}/report", ("crawl_id", "seq"), written=True)
    return spark.read.parquet(report["report"])


# --- the current catalogue ------------------------------------------------------------

CATALOGUE_COLUMNS = ("id", "crawl_id", "fetched_at", "body", "record", "reason")


def catalogue_candidates(responses_df: DataFrame) -> DataFrame:
    """Detail captures with a status below 400: ``id, crawl_id, fetched_at, body``.

    ``id`` is the top-level integer id of a body that is a JSON object, else
    null. Rows with a null id are kept here and dropped only after the
    rewrite (see :func:`update_catalogue`): a filter on the parsed body would
    be pushed down to the scan, while a projection parses after the input is
    spread over all tasks. All of them meet in one null group that partial
    aggregation collapses map-side.
    """
    body_id = J.bigint_at(J.parse_captured("body"), "id")
    return L.answered_details(responses_df).select(body_id.alias("id"), "crawl_id", "fetched_at", "body")


def _newest(df: DataFrame) -> DataFrame:
    order = F.struct(
        (-F.unix_micros("fetched_at")).alias("t"), F.col("crawl_id").alias("c"), F.col("body").alias("b")
    )
    cols = [c for c in df.columns if c != "id"]
    return df.groupBy("id").agg(F.min_by(F.struct(*cols), order).alias("r")).select("id", "r.*")


def update_catalogue(state: DataFrame | None, responses_df: DataFrame, rules: Rules) -> DataFrame:
    """Merge new captures into the catalogue state, one row per id.

    The state keeps, per id, the newest capture (latest ``fetched_at``, then
    the smaller crawl id, then the smaller body) with its cleaned record or
    reject reason. Only ids whose newest capture changed are cleaned again;
    a late capture older than the held one changes nothing. Merging in any
    grouping of the responses gives the same state as one run over all.
    """
    fresh = _newest(catalogue_candidates(responses_df))
    if state is None:
        winners = fresh
    else:
        held = state.select("id", "crawl_id", "fetched_at", "body")
        winners = _newest(held.unionByName(fresh))
        # Both sides carry bodies: a sort-merge join, never a broadcast.
        winners = winners.join(held.hint("merge"), ["id", "crawl_id", "fetched_at", "body"], "left_anti")
    cleaned = R.label_rejects(winners, rules, doc="body").select(*CATALOGUE_COLUMNS)
    cleaned = cleaned.where(F.col("id").isNotNull())
    if state is None:
        return cleaned
    unchanged = state.join(cleaned.select("id"), "id", "left_anti").select(*CATALOGUE_COLUMNS)
    return unchanged.unionByName(cleaned)


def catalogue_view(state: DataFrame) -> DataFrame:
    """``id, crawl_id, fetched_at, record``: the current cleaned record per startup."""
    return state.where(F.col("reason").isNull()).select("id", "crawl_id", "fetched_at", "record")


def refresh_catalogue(responses_df: DataFrame, rules: Rules, table: str) -> DataFrame:
    """Merge new captures into the lasting catalogue at ``table`` and return its new state.

    Each run writes a new version (:mod:`tessera.sources.versions`). Runs over
    parts of the responses, in any order, end with the same state as one over all.
    """
    state = read_version(responses_df.sparkSession, table)
    return write_version(update_catalogue(state, responses_df, rules), table)


def latest_catalogue(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One current cleaned record per startup over all captured crawls.

    With ``table``, the path of a lasting catalogue, the responses are merged into it.
    """
    table = table or output_dir(spark, "latest_catalogue")
    return catalogue_view(refresh_catalogue(responses(spark, data_dir), read_rules(spark, data_dir), table))


def institution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``owner, startups, incorporated, late_stage, market_ready, shared, partners`` over the current catalogue."""
    return FA.institution_report(latest_catalogue(spark, data_dir))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, company, ids, matched_on``: startups of the current catalogue that are one company."""
    return CO.company_groups(latest_catalogue(spark, data_dir))


def crawl_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """``load, requests, throttled, pct, recovered``: how often requests were throttled at each rate."""
    return PA.crawl_pacing(responses(spark, data_dir))


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, type, captures, first_seen, last_seen, handling``: every field of the captured details."""
    return D.field_drift(L.answered_details(responses(spark, data_dir)), read_rules(spark, data_dir))


def captured_details(responses_df: DataFrame, rules: Rules) -> DataFrame:
    """``id, crawl_id, fetched_at, body, record``: every usable detail capture, cleaned for its tracked values."""
    cleaned = R.label_rejects(catalogue_candidates(responses_df), rules, doc="body", read=H.TRACKED_FIELDS)
    return cleaned.where(F.col("reason").isNull() & F.col("id").isNotNull()).drop("reason")


def extend_history(responses_df: DataFrame, rules: Rules, table: str) -> DataFrame:
    """Add new captures to the history kept at ``table`` and return the whole history.

    The table keeps what was seen at each time, so late captures fall into place:
    runs over parts of the responses end with the same rows as one over all.
    """
    seen, held = H.observations(captured_details(responses_df, rules)), read_version(responses_df.sparkSession, table)
    return H.history(write_version(seen if held is None else H.first_seen(held.unionByName(seen)), table))


def startup_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """``id, valid_from, valid_to, stage, status, trl, employees, revenue, captures`` over all captures."""
    table = table or output_dir(spark, "startup_history")
    return extend_history(responses(spark, data_dir), read_rules(spark, data_dir), table)


def run_export_reconcile(
    saved: DataFrame, responses_df: DataFrame, crawls_df: DataFrame, rules: Rules, out: str
) -> dict[str, str]:
    """Reconcile ``saved`` records with the captures of their crawls.

    Writes under ``out``: ``saved`` (cleaned), ``rejects`` (saved rows that take no part,
    with the reason) and ``result``.
    """
    spark, paths = saved.sparkSession, {name: f"{out}/{name}" for name in ("saved", "rejects", "result")}
    labelled = R.label_rejects(saved, rules).drop("doc").withColumn("id", J.bigint_at(J.parse("record"), "id"))
    reason = F.coalesce("reason", F.when(F.col("id").isNull(), "no_id"))
    labelled.withColumn("reason", reason).write.mode("errorifexists").parquet(paths["saved"])
    written = spark.read.parquet(paths["saved"])
    rejects = written.where(F.col("reason").isNotNull()).select("export_id", "seq", "crawl_id", "reason")
    rejects.write.mode("errorifexists").parquet(paths["rejects"])

    covered = written.select("crawl_id").distinct()
    chosen = crawls_df.join(covered, "crawl_id", "left_semi")
    pruned = pruned_records(responses_df.join(covered, "crawl_id", "left_semi"), chosen, rules)
    captured = R.label_rejects(pruned, rules, doc="record").where(F.col("reason").isNull() & F.col("id").isNotNull())
    CR.reconcile(captured, written.where(F.col("reason").isNull())).write.mode("errorifexists").parquet(paths["result"])
    return paths


def export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, id, status, changed_fields``: saved records held against what their crawls captured."""
    paths = run_export_reconcile(
        read_spread(spark, data_dir, "crawl_exports"),
        responses(spark, data_dir),
        crawls(spark, data_dir),
        read_rules(spark, data_dir),
        output_dir(spark, "export_reconcile"),
    )
    return spark.read.parquet(paths["result"])
