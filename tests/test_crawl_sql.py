"""The crawl jobs against SQL that states what they return (DuckDB), on the
sf0.01 tables and on the small tables with nulls, repeats and odd rows."""

from __future__ import annotations

import pytest

from rowcheck import diff
from tessera.plans import crawls as C
from tessera.plans import crawls_sql as Q
from tessera.plans import streams as S

CASES = {
    "parse_responses": (C.parse_responses, Q.PARSE_RESPONSES_SQL, ("doc",)),
    "listing_items": (C.listing_items, Q.LISTING_ITEMS_SQL, ()),
    "listing_cutoff": (C.listing_cutoff, Q.LISTING_CUTOFF_SQL, ()),
    "crawl_restart_points": (C.crawl_restart_points, Q.CRAWL_RESTART_POINTS_SQL, ()),
    "attach_details": (C.attach_details, Q.ATTACH_DETAILS_SQL, ("body",)),
    "missing_details": (C.missing_details, Q.MISSING_DETAILS_SQL, ()),
    "fetch_counts": (C.fetch_counts, Q.FETCH_COUNTS_SQL, ()),
    "crawl_health": (C.crawl_health, Q.CRAWL_HEALTH_SQL, ()),
    "startup_presence": (C.startup_presence, Q.STARTUP_PRESENCE_SQL, ()),
    "listing_page": (C.listing_page, Q.LISTING_PAGE_SQL, ()),
    "listing_select": (C.listing_select, Q.LISTING_SELECT_SQL, ()),
    "stream_fetch_counts": (S.stream_fetch_counts, Q.STREAM_FETCH_COUNTS_SQL, ()),
    "dedupe_responses": (C.dedupe_responses, C.DEDUPE_RESPONSES_SQL, ()),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_crawl_job_matches_sql(spark, data_root, folder, name):
    job, sql, json_columns = CASES[name]
    data_dir = f"{data_root}/{folder}"
    only_spark, only_sql = diff(job(spark, data_dir), sql, data_dir, json_columns)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
