"""Captured crawl responses to listing items and detail records.

A crawl pages through a catalogue listing (``page_offset`` set, ``page_size``
items per page) and then fetches one detail per listed item (``page_offset``
null). Every HTTP response is captured as a row of ``responses``; these
operators replay what a sequential pager would have kept from them:

* :func:`listing_walk` decides, per crawl, which pages the pager read and
  where it stopped. Each page is first reduced to a small summary, so the
  only per-crawl step (a running window ordered by offset) sorts summaries,
  not bodies or items; :func:`kept_items` then joins the decisions back to
  the pages' items.
* :func:`detail_captures` picks one successful capture per requested URL with
  a partial aggregation, so repeated captures of a hot URL collapse before
  the shuffle.
* Items and details meet in an equi-join on ``(crawl_id, url)``; both sides
  are hash-partitioned on those keys, which spreads even a crawl that holds
  a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import json as J

FAILED_STATUS = 400
BATCH_SIZE = 50


def _ok(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s < FAILED_STATUS, F.lit(False))


def _text(v: Column) -> Column:
    """A JSON value as text: strings as they are, other values as JSON, null for null."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string")).when(
        ~F.is_variant_null(v), F.to_json(v)
    )


# --- parsing -------------------------------------------------------------------


def label_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``reason`` (null when usable) and, when usable, its parsed ``doc``.

    ``reason`` is ``failed_status`` (status 400 or above), ``no_body`` or
    ``not_json``. ``kind`` is ``listing`` or ``detail``; ``doc`` is the body
    re-serialised from its parsed form. The body is parsed once per row.
    """
    parsed = J.with_value(responses, "_v", J.parse_captured("body"))
    reason = (
        F.when(~_ok(), "failed_status")
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("_v").isNull(), "not_json")
    )
    return parsed.select(
        "crawl_id",
        "url",
        "page_offset",
        "status",
        "fetched_at",
        F.when(F.col("page_offset").isNotNull(), "listing").otherwise("detail").alias("kind"),
        F.to_json("_v").alias("doc"),
        reason.alias("reason"),
    )


PARSED_COLUMNS = ("crawl_id", "url", "page_offset", "fetched_at", "kind", "doc")
SET_ASIDE_COLUMNS = ("crawl_id", "url", "page_offset", "status", "fetched_at", "reason")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Successful responses with a JSON body: ``crawl_id, url, page_offset, fetched_at, kind, doc``.

    Repeated captures stay repeated.
    """
    return label_responses(responses).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def failed_responses(responses: DataFrame) -> DataFrame:
    """The responses that :func:`parse_responses` sets aside, with their status and reason."""
    return label_responses(responses).where(F.col("reason").isNotNull()).select(*SET_ASIDE_COLUMNS)


def _pages(responses: DataFrame) -> DataFrame:
    """Successful listing pages whose body is an object holding an ``items`` list."""
    items = J.list_at(J.parse_captured("body"), "items")
    pages = J.with_value(responses.where(F.col("page_offset").isNotNull() & _ok()), "items", items)
    return pages.where(F.col("items").isNotNull()).select("crawl_id", "page_offset", "fetched_at", "items")


def _item_fields(e: Column) -> list[Column]:
    return [
        J.as_bigint(J.get(e, "id")).alias("id"),
        _text(J.get(e, "title")).alias("title"),
        _text(J.get(e, "meta", "detailUrl")).alias("detail_url"),
    ]


def listing_items(responses: DataFrame) -> DataFrame:
    """Every item of every successful listing page: ``crawl_id, page_offset, pos, seq, id, title, detail_url``.

    Nothing is merged: repeated captures and items listed twice all stay.
    """
    exploded = _pages(responses).select(
        "crawl_id", "page_offset", F.posexplode("items").alias("pos", "e")
    )
    return exploded.select(
        "crawl_id",
        "page_offset",
        F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos")).alias("seq"),
        *_item_fields(F.col("e")),
    )


# --- the pager walk ----------------------------------------------------------------


def _well_formed(e: Column) -> Column:
    """The pager can read an item: it holds ``id``, ``title`` and ``meta.detailUrl``."""
    return J.has(e, "id") & J.has(e, "title") & J.has(e, "meta", "detailUrl")


def _number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    numeric = t.isin(*J.INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def chosen_listing_responses(responses: DataFrame) -> DataFrame:
    """One response per ``(crawl_id, page_offset)``: the latest captured.

    Ties on ``fetched_at`` go to the lower status, then the smaller body. A
    partial aggregation collapses repeated captures before the shuffle.
    """
    listing = responses.where(F.col("page_offset").isNotNull())
    order = F.struct(
        (-F.unix_micros("fetched_at")).alias("t"), F.col("status").alias("s"), F.col("body").alias("b")
    )
    row = F.struct("status", "body", "fetched_at")
    return (
        listing.groupBy("crawl_id", "page_offset")
        .agg(F.min_by(row, order).alias("r"))
        .select("crawl_id", "page_offset", "r.status", "r.body", "r.fetched_at")
    )


def page_items(responses: DataFrame, crawls: DataFrame) -> DataFrame:
    """Per crawl, the chosen listing page at each walkable offset, with its items.

    Columns: ``crawl_id, page_size, page_offset, fetched_at, items`` (null
    items when the page failed or its body holds no ``items`` list) and
    ``total``, the page's ``meta.totalCount`` (0 when missing or null).
    Walkable offsets are 0, s, 2s, ... for the crawl's page size s.
    """
    chosen = chosen_listing_responses(responses)
    v = J.parse_captured("body")
    sizes = crawls.select("crawl_id", "page_size")
    pages = chosen.join(sizes, "crawl_id").where(
        (F.col("page_size") > 0)
        & (F.col("page_offset") >= 0)
        & (F.col("page_offset") % F.col("page_size") == 0)
    )
    return pages.select(
        "crawl_id",
        "page_size",
        "page_offset",
        "fetched_at",
        F.when(_ok(), J.list_at(v, "items")).alias("items"),
        F.coalesce(_number(J.get(v, "meta", "totalCount")), F.lit(0.0)).alias("total"),
    )


def page_summaries(pages: DataFrame) -> DataFrame:
    """What the pager sees of each page, without the items themselves.

    Columns: ``crawl_id, page_size, page_offset, failed, n_items, n_good,
    total``. ``n_good`` counts the items before the first malformed one.
    """
    first_bad = F.array_position(F.transform("items", lambda e: ~_well_formed(e)), True)
    n_items = F.coalesce(F.size("items"), F.lit(0))
    return pages.select(
        "crawl_id",
        "page_size",
        "page_offset",
        F.col("items").isNull().alias("failed"),
        n_items.alias("n_items"),
        F.when(first_bad > 0, first_bad - 1).otherwise(n_items).alias("n_good"),
        "total",
    )


def walk_pages(summaries: DataFrame) -> DataFrame:
    """Page summaries with the pager's decisions.

    Adds ``read`` (the pager reached this page: it sits at the next expected
    offset and every earlier page let it go on), ``kept`` (items kept from the
    page), ``kept_before`` (items kept on earlier pages) and ``goes_on``
    (the pager continued after this page).

    The walk is sequential within a crawl, so this is a window per crawl
    ordered by offset. It sorts only the small summaries: a crawl that holds
    a large share of all pages costs one sort of a few numbers per page.
    """
    by_offset = Window.partitionBy("crawl_id").orderBy("page_offset")
    upto = by_offset.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_offset.rowsBetween(Window.unboundedPreceding, -1)
    index = F.row_number().over(by_offset) - 1
    in_place = F.col("page_offset") == index * F.col("page_size")
    readable = ~F.col("failed") & (F.col("n_items") > 0)
    kept = F.when(in_place & readable, F.col("n_good")).otherwise(F.lit(0))
    walked = summaries.withColumn("in_place", in_place).withColumn("kept", kept.cast("bigint"))
    walked = walked.withColumn("kept_through", F.sum("kept").over(upto))
    goes_on = (
        F.col("in_place")
        & readable
        & (F.col("n_good") == F.col("n_items"))
        & (F.col("kept_through") < F.col("total"))
    )
    walked = walked.withColumn("goes_on", goes_on)
    all_before = F.coalesce(F.min(F.col("goes_on").cast("int")).over(before), F.lit(1)) == 1
    return walked.withColumn("read", F.col("in_place") & all_before).select(
        "crawl_id",
        "page_size",
        "page_offset",
        "failed",
        "n_items",
        "n_good",
        "total",
        "read",
        "goes_on",
        F.when(F.col("in_place") & all_before, F.col("kept")).otherwise(F.lit(0)).alias("kept"),
        (F.col("kept_through") - F.col("kept")).alias("kept_before"),
    )


def listing_walk(responses: DataFrame, crawls: DataFrame) -> DataFrame:
    """The pager's decisions for every walkable page of every crawl (see :func:`walk_pages`)."""
    return walk_pages(page_summaries(page_items(responses, crawls)))


def kept_items(responses: DataFrame, crawls: DataFrame) -> DataFrame:
    """Listing items the pager kept: ``crawl_id, seq, item_no, id, title, detail_url, fetched_at``.

    ``item_no`` numbers a crawl's kept items from 0 in listing order. The
    decisions of the walk meet the pages' items in a join on
    ``(crawl_id, page_offset)``, which spreads the pages of every crawl.
    """
    pages = page_items(responses, crawls)
    decided = walk_pages(page_summaries(pages)).where(F.col("read") & (F.col("kept") > 0)).select(
        "crawl_id", "page_offset", "kept", "kept_before"
    )
    # Pages carry their items: never broadcast them, whatever the size estimate.
    read = pages.select("crawl_id", "page_offset", "fetched_at", "items").hint("merge").join(
        decided, ["crawl_id", "page_offset"]
    )
    exploded = read.select(
        "crawl_id",
        "page_offset",
        "fetched_at",
        "kept",
        "kept_before",
        F.posexplode("items").alias("pos", "e"),
    ).where(F.col("pos") < F.col("kept"))
    return exploded.select(
        "crawl_id",
        (F.col("page_offset") + F.col("pos")).alias("seq"),
        (F.col("kept_before") + F.col("pos")).alias("item_no"),
        *_item_fields(F.col("e")),
        "fetched_at",
    )


def listing_cutoff(responses: DataFrame, crawls: DataFrame) -> DataFrame:
    """``crawl_id, seq, id, title, detail_url``: the items a sequential pager kept."""
    return kept_items(responses, crawls).select("crawl_id", "seq", "id", "title", "detail_url")


STOP_REASONS = ("total_reached", "empty_page", "failed_page", "missing_page", "malformed_item")


def restart_points(responses: DataFrame, crawls: DataFrame) -> DataFrame:
    """``crawl_id, stop_reason, next_offset, kept``: where each crawl's listing stopped.

    ``next_offset`` is where a restart continues (null once the total was
    reached). A crawl with no usable listing page stops at offset 0.
    """
    walk = listing_walk(responses, crawls)
    stopped = F.col("read") & ~F.col("goes_on")
    reason = (
        F.when(F.col("failed"), "failed_page")
        .when(F.col("n_items") == 0, "empty_page")
        .when(F.col("n_good") < F.col("n_items"), "malformed_item")
        .otherwise("total_reached")
    )
    per_crawl = walk.groupBy("crawl_id").agg(
        F.min(F.when(stopped, F.struct(F.col("page_offset").alias("o"), reason.alias("r")))).alias("stop"),
        F.count_if(F.col("read")).alias("pages_read"),
        F.sum("kept").alias("kept"),
    )
    out = crawls.select("crawl_id", "page_size").join(per_crawl, "crawl_id", "left")
    next_missing = F.coalesce(F.col("pages_read"), F.lit(0)) * F.col("page_size")
    return out.select(
        "crawl_id",
        F.coalesce(F.col("stop.r"), F.lit("missing_page")).alias("stop_reason"),
        F.when(F.col("stop").isNull(), next_missing.cast("bigint"))
        .when(F.col("stop.r") == "total_reached", F.lit(None).cast("bigint"))
        .otherwise(F.col("stop.o"))
        .alias("next_offset"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
    )


# --- details ----------------------------------------------------------------------


def answered_details(responses: DataFrame) -> DataFrame:
    """Detail responses with a status below 400; their bodies are not checked yet."""
    return responses.where(F.col("page_offset").isNull() & _ok())


def detail_captures(responses: DataFrame) -> DataFrame:
    """One successful detail per ``(crawl_id, url)``: ``crawl_id, url, body, fetched_at``.

    The latest capture whose body is a JSON object wins, ties by the smaller
    body. Validity is the first sort key of a single ``min`` over the
    captures, so the body is checked inside the aggregation rather than in a
    filter pushed down to the scan, and repeated captures collapse map-side
    before the shuffle. A URL without any valid capture drops out.
    """
    ranked = F.struct(
        (~J.is_object_text("body")).alias("bad"),
        (-F.unix_micros("fetched_at")).alias("t"),
        F.col("body").alias("body"),
        F.col("fetched_at").alias("fetched_at"),
    )
    return (
        answered_details(responses)
        .groupBy("crawl_id", "url")
        .agg(F.min(ranked).alias("r"))
        .where(~F.col("r.bad"))
        .select("crawl_id", "url", "r.body", "r.fetched_at")
    )


def detail_keys(responses: DataFrame) -> DataFrame:
    """``crawl_id, url`` of every URL with at least one successful detail capture.

    Reads the bodies only to check them; nothing but the keys leaves the scan.
    """
    return (
        answered_details(responses)
        .groupBy("crawl_id", "url")
        .agg(F.bool_or(J.is_object_text("body")).alias("_ok"))
        .where(F.col("_ok"))
        .select("crawl_id", "url")
    )


def with_details(items: DataFrame, details: DataFrame) -> DataFrame:
    """Items with the body of their detail (null when none was captured).

    The details carry whole bodies, so the join is a sort-merge join on
    ``(crawl_id, url)``: a size estimate read from compressed files is no
    bound that would make broadcasting them safe.
    """
    d = details.select(
        F.col("crawl_id").alias("_dc"), F.col("url").alias("_du"), F.col("body")
    ).hint("merge")
    joined = items.join(
        d, (items["crawl_id"] == d["_dc"]) & (items["detail_url"] == d["_du"]), "left"
    )
    return joined.drop("_dc", "_du")


def attach_details(items: DataFrame, details: DataFrame) -> DataFrame:
    """``crawl_id, seq, id, body``: each kept item replaced by its detail; items without one drop out."""
    return with_details(items, details).where(F.col("body").isNotNull()).select(
        "crawl_id", "seq", "id", "body"
    )


def item_outcomes(items: DataFrame, details: DataFrame) -> DataFrame:
    """Items with ``found``: whether their crawl captured a successful detail for their URL.

    Only the keys of ``details`` are used (:func:`detail_keys` gives just
    those), so bodies never travel with the items.
    """
    keys = details.select(
        F.col("crawl_id").alias("_dc"), F.col("url").alias("_du"), F.lit(True).alias("found")
    )
    joined = items.join(
        keys, (items["crawl_id"] == keys["_dc"]) & (items["detail_url"] == keys["_du"]), "left"
    )
    return joined.drop("_dc", "_du").withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def last_statuses(responses: DataFrame) -> DataFrame:
    """``crawl_id, url, last_status``: the status of the latest response per URL (ties: higher status).

    Reads no body column.
    """
    return (
        responses.groupBy("crawl_id", "url")
        .agg(F.max(F.struct("fetched_at", "status")).alias("r"))
        .select("crawl_id", "url", F.col("r.status").alias("last_status"))
    )


def missing_from_outcomes(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """``crawl_id, seq, id, detail_url, last_status`` of the items not ``found``."""
    missing = outcomes.where(~F.col("found"))
    last = last_statuses(responses).select(
        F.col("crawl_id").alias("_lc"), F.col("url").alias("_lu"), "last_status"
    )
    joined = missing.join(
        last, (missing["crawl_id"] == last["_lc"]) & (missing["detail_url"] == last["_lu"]), "left"
    )
    return joined.select("crawl_id", "seq", "id", "detail_url", "last_status")


def missing_details(items: DataFrame, details: DataFrame, responses: DataFrame) -> DataFrame:
    """``crawl_id, seq, id, detail_url, last_status``: kept items whose detail is missing.

    ``last_status`` is the status of the latest response for that URL (ties
    by the higher status), null when it was never requested.
    """
    return missing_from_outcomes(item_outcomes(items, details), responses)


def counts_from_outcomes(outcomes: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """``crawl_id, batch, ok, failed, running_ok`` from items numbered by ``item_no``."""
    batches = outcomes.groupBy(
        "crawl_id", F.floor(F.col("item_no") / batch_size).cast("bigint").alias("batch")
    ).agg(F.count_if("found").alias("ok"), F.count_if(~F.col("found")).alias("failed"))
    running = Window.partitionBy("crawl_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return batches.withColumn("running_ok", F.sum("ok").over(running))


def fetch_counts(items: DataFrame, details: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """``crawl_id, batch, ok, failed, running_ok``: detail outcomes per batch of kept items."""
    return counts_from_outcomes(item_outcomes(items, details), batch_size)


def crawl_health(responses: DataFrame, crawls: DataFrame) -> DataFrame:
    """One row per crawl with counts that show how complete its capture is.

    ``listing_pages, failed_responses, kept_items, details_ok,
    details_missing, distinct_ids``; identical repeated responses count once.
    """
    failure = F.when(~_ok(), F.struct("url", "page_offset", "status", "body", "fetched_at"))
    requests = responses.groupBy("crawl_id").agg(
        F.count_distinct("page_offset").alias("listing_pages"), F.count_distinct(failure).alias("failed_responses")
    )
    items = kept_items(responses, crawls)
    found = item_outcomes(items, detail_keys(responses))
    item_counts = found.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("kept_items"),
        F.count_if("found").alias("details_ok"),
        F.count_if(~F.col("found")).alias("details_missing"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    out = (
        crawls.select("crawl_id", "outcome")
        .join(requests, "crawl_id", "left")
        .join(item_counts, "crawl_id", "left")
    )
    counts = ["listing_pages", "failed_responses", "kept_items", "details_ok", "details_missing", "distinct_ids"]
    return out.select(
        "crawl_id", "outcome", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def startup_presence(items: DataFrame) -> DataFrame:
    """``id, crawls, listings, first_seen, last_seen`` for every listed startup."""
    return (
        items.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count_distinct("crawl_id").alias("crawls"),
            F.count(F.lit(1)).alias("listings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


RESPONSE_COLUMNS = ("crawl_id", "url", "page_offset", "status", "body", "fetched_at")


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses with ``copies``, the number of identical captures."""
    return responses.groupBy(*RESPONSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# --- listing queries ------------------------------------------------------------


def _utc_instant(s: Column) -> Column:
    """An ISO-8601 instant with an explicit UTC designator, as a timestamp."""
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]00:?00)$"
    return F.when(s.rlike(iso), F.try_to_timestamp(s))


def listing_page(responses: DataFrame, offset: int = 0, limit: int = 20) -> DataFrame:
    """``position, id, title, first_published_at``: one page of the listing, newest first.

    Candidates are items of successful listing pages with an integer id and a
    UTC publication instant; per id the latest captured item wins. Only the
    first ``offset + limit`` rows of the order are ever brought together.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    exploded = _pages(responses).select(
        "crawl_id", "page_offset", "fetched_at", F.posexplode("items").alias("pos", "e")
    )
    e = F.col("e")
    items = exploded.select(
        "crawl_id",
        "page_offset",
        "pos",
        "fetched_at",
        J.as_bigint(J.get(e, "id")).alias("id"),
        _text(J.get(e, "title")).alias("title"),
        _utc_instant(J.string_at(e, "meta", "firstPublishedAt")).alias("first_published_at"),
    ).where(F.col("id").isNotNull() & F.col("first_published_at").isNotNull())
    order = F.struct(
        (-F.unix_micros("fetched_at")).alias("t"),
        F.col("crawl_id").alias("c"),
        F.col("page_offset").alias("o"),
        F.col("pos").alias("p"),
    )
    per_id = items.groupBy("id").agg(F.min_by(F.struct("title", "first_published_at"), order).alias("r")).select(
        "id", "r.title", "r.first_published_at"
    )
    head = per_id.orderBy(F.desc("first_published_at"), F.asc("id")).limit(offset + limit)
    numbered = head.withColumn(
        "position",
        (F.row_number().over(Window.orderBy(F.desc("first_published_at"), F.asc("id"))) - 1).cast("bigint"),
    )
    return numbered.where(F.col("position") >= offset).select("position", "id", "title", "first_published_at")


def detail_documents(responses: DataFrame) -> DataFrame:
    """One successful detail per ``(crawl_id, url)`` as a parsed variant: ``crawl_id, url, v``.

    The same capture as :func:`detail_captures` (latest valid, ties by the
    smaller body). The variant leaves the aggregation as a column, so filters
    and projections over it read it instead of parsing the body again.
    """
    order = F.struct(
        (~J.is_object_text("body")).alias("bad"),
        (-F.unix_micros("fetched_at")).alias("t"),
        F.col("body").alias("b"),
    )
    return (
        answered_details(responses)
        .groupBy("crawl_id", "url")
        .agg(F.min_by(F.struct(J.parse_captured("body").alias("v"), order["bad"].alias("bad")), order).alias("r"))
        .where(~F.col("r.bad"))
        .select("crawl_id", "url", F.col("r.v").alias("v"))
    )


def listing_select(
    documents: DataFrame,
    site: str,
    locale: str = "en",
    page_type: str = "startups.StartUpPage",
) -> DataFrame:
    """Detail records of one site, locale and page type, with the nine listing fields.

    ``documents`` are :func:`detail_documents` rows. The host of
    ``meta.htmlUrl`` matches ``site`` ignoring case; locale and type match
    exactly.
    """
    w = F.col("v")
    host = F.lower(F.try_parse_url(J.string_at(w, "meta", "htmlUrl"), F.lit("HOST")))
    chosen = documents.where(
        F.coalesce(J.string_at(w, "meta", "type") == page_type, F.lit(False))
        & F.coalesce(J.string_at(w, "meta", "locale") == locale, F.lit(False))
        & F.coalesce(host == site.lower(), F.lit(False))
    )
    level = J.integer_text(J.get(w, "trl", "level"), F.to_json(J.get(w, "trl", "level")))
    return chosen.select(
        "crawl_id",
        "url",
        J.bigint_at(w, "id").alias("id"),
        J.string_at(w, "title").alias("title"),
        J.string_at(w, "abstract").alias("abstract"),
        J.string_at(w, "fundingStage", "name").alias("funding_stage"),
        level.try_cast("int").alias("trl_level"),
        J.names_of(w, "categories").alias("categories"),
        J.names_of(w, "lookingFor").alias("looking_for"),
    )
