"""Listing replay and detail attachment, checked against a sequential pager
written in plain Python over the same captured responses."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tessera.operators import listing as L
from tessera.plans import crawls as C

RESP_SCHEMA = "crawl_id string, url string, page_offset bigint, status int, body string, fetched_at timestamp"
CRAWL_SCHEMA = "crawl_id string, page_size int, outcome string"


def _loads(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def _number(v):
    return v if isinstance(v, (int, float)) and not isinstance(v, bool) else 0


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _well_formed(item):
    return (
        isinstance(item, dict)
        and "id" in item
        and "title" in item
        and isinstance(item.get("meta"), dict)
        and "detailUrl" in item["meta"]
    )


def brute_pager(responses, crawls):
    """Per crawl: kept items, stop reason, next offset."""
    chosen = {}
    for r in responses:
        if r["page_offset"] is None:
            continue
        key = (r["crawl_id"], r["page_offset"])
        rank = (-r["fetched_at"].timestamp(), r["status"], r["body"] or "")
        if key not in chosen or rank < chosen[key][0]:
            chosen[key] = (rank, r)
    out = {}
    for c in crawls:
        size, offset, kept = c["page_size"], 0, []
        while True:
            hit = chosen.get((c["crawl_id"], offset))
            if hit is None:
                reason, nxt = "missing_page", offset
                break
            r = hit[1]
            body = _loads(r["body"])
            items = body.get("items") if isinstance(body, dict) else None
            if r["status"] >= 400 or not isinstance(items, list):
                reason, nxt = "failed_page", offset
                break
            if not items:
                reason, nxt = "empty_page", offset
                break
            bad = False
            for pos, item in enumerate(items):
                if not _well_formed(item):
                    bad = True
                    break
                kept.append((offset + pos, item, r["fetched_at"]))
            if bad:
                reason, nxt = "malformed_item", offset
                break
            meta = body.get("meta")
            total = _number(meta.get("totalCount")) if isinstance(meta, dict) else 0
            if len(kept) >= total:
                reason, nxt = "total_reached", None
                break
            offset += size
        out[c["crawl_id"]] = (kept, reason, nxt)
    return out


def brute_details(responses):
    best = {}
    for r in responses:
        if r["page_offset"] is not None or r["status"] >= 400 or not isinstance(_loads(r["body"]), dict):
            continue
        key = (r["crawl_id"], r["url"])
        rank = (-r["fetched_at"].timestamp(), r["body"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r["body"])
    return {k: v[1] for k, v in best.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    responses = C.responses(spark, d).collect()
    crawls = C.crawls(spark, d).collect()
    return d, responses, crawls, brute_pager(responses, crawls), brute_details(responses)


def test_listing_cutoff(spark, tables):
    d, _, _, pager, _ = tables
    got = sorted(tuple(r) for r in C.listing_cutoff(spark, d).collect())
    expected = sorted(
        (crawl, seq, _int(item.get("id")), _text(item.get("title")), _text(item["meta"].get("detailUrl")))
        for crawl, (kept, _, _) in pager.items()
        for seq, item, _ in kept
    )
    assert got == expected


def test_restart_points(spark, tables):
    d, _, _, pager, _ = tables
    got = {r["crawl_id"]: (r["stop_reason"], r["next_offset"], r["kept"]) for r in C.crawl_restart_points(spark, d).collect()}
    assert got == {c: (reason, nxt, len(kept)) for c, (kept, reason, nxt) in pager.items()}


def test_attach_and_missing(spark, tables):
    d, responses, _, pager, details = tables
    attached = sorted(tuple(r) for r in C.attach_details(spark, d).collect())
    missing = sorted(tuple(r) for r in C.missing_details(spark, d).collect())
    last = {}
    for r in responses:
        if r["page_offset"] is None:
            key = (r["crawl_id"], r["url"])
            rank = (r["fetched_at"], r["status"])
            if key not in last or rank > last[key]:
                last[key] = rank
    exp_attached, exp_missing = [], []
    for crawl, (kept, _, _) in pager.items():
        for seq, item, _ in kept:
            url = _text(item["meta"].get("detailUrl"))
            body = details.get((crawl, url))
            if body is not None:
                exp_attached.append((crawl, seq, _int(item.get("id")), body))
            else:
                status = last.get((crawl, url))
                exp_missing.append((crawl, seq, _int(item.get("id")), url, status[1] if status else None))
    assert attached == sorted(exp_attached)
    assert missing == sorted(exp_missing)


def test_fetch_counts(spark, tables):
    d, _, _, pager, details = tables
    got = sorted(tuple(r) for r in C.fetch_counts(spark, d).collect())
    expected = []
    for crawl, (kept, _, _) in pager.items():
        batches = defaultdict(lambda: [0, 0])
        for number, (_, item, _) in enumerate(sorted(kept, key=lambda x: x[0])):
            ok = (crawl, _text(item["meta"].get("detailUrl"))) in details
            batches[number // 50][0 if ok else 1] += 1
        running = 0
        for b in sorted(batches):
            running += batches[b][0]
            expected.append((crawl, b, batches[b][0], batches[b][1], running))
    assert got == sorted(expected)


def test_startup_presence(spark, tables):
    d, _, _, pager, _ = tables
    seen = defaultdict(list)
    for crawl, (kept, _, _) in pager.items():
        for _, item, fetched in kept:
            if _int(item.get("id")) is not None:
                seen[_int(item.get("id"))].append((crawl, fetched))
    expected = sorted(
        (i, len({c for c, _ in v}), len(v), min(t for _, t in v), max(t for _, t in v)) for i, v in seen.items()
    )
    assert sorted(tuple(r) for r in C.startup_presence(spark, d).collect()) == expected


def test_crawl_health(spark, tables):
    d, responses, crawls, pager, details = tables
    got = {r["crawl_id"]: tuple(r)[1:] for r in C.crawl_health(spark, d).collect()}
    for c in crawls:
        rows = [r for r in responses if r["crawl_id"] == c["crawl_id"]]
        kept = pager[c["crawl_id"]][0]
        ok = sum(1 for _, item, _ in kept if (c["crawl_id"], _text(item["meta"].get("detailUrl"))) in details)
        ids = {_int(item.get("id")) for _, item, _ in kept} - {None}
        expected = (
            c["outcome"],
            len({r["page_offset"] for r in rows if r["page_offset"] is not None}),
            len({tuple(r) for r in rows if r["status"] >= 400}),
            len(kept),
            ok,
            len(kept) - ok,
            len(ids),
        )
        assert got[c["crawl_id"]] == expected, c["crawl_id"]


# --- hand-made pagination cases ------------------------------------------------

# Listing captures made up for the test.
# (name, pages as [item count, totalCount, first malformed index] or None for a
# failed request, number of items kept)
PAGINATION = [
    ("complete", [[20, 45, None], [20, 45, None], [5, 45, None]], 45),
    ("no totalCount", [[20, None, None], [20, 45, None]], 20),
    ("empty page", [[20, 45, None], [0, 45, None], [5, 45, None]], 20),
    ("failed page", [[20, 45, None], None, [5, 45, None]], 20),
    ("overshoot", [[20, 30, None], [20, 30, None], [20, 30, None]], 40),
    ("malformed item", [[20, 45, None], [20, 45, 3], [5, 45, None]], 23),
]


def _page_rows(name, pages):
    start = datetime(2025, 1, 1)
    rows = []
    for n, page in enumerate(pages):
        offset = 20 * n
        if page is None:
            rows.append((name, f"list?offset={offset}", offset, 503, "<html>busy</html>", start + timedelta(seconds=n)))
            continue
        count, total, bad = page
        items = []
        for i in range(count):
            item = {"id": offset + i, "title": f"t{offset + i}", "meta": {"detailUrl": f"d/{offset + i}"}}
            if bad is not None and i == bad:
                del item["meta"]["detailUrl"]
            items.append(item)
        meta = {} if total is None else {"totalCount": total}
        rows.append((name, f"list?offset={offset}", offset, 200, json.dumps({"meta": meta, "items": items}),
                     start + timedelta(seconds=n)))
    return rows


def test_pagination_cases(spark):
    rows = [r for name, pages, _ in PAGINATION for r in _page_rows(name, pages)]
    responses = spark.createDataFrame(rows, RESP_SCHEMA)
    crawls = spark.createDataFrame([(name, 20, "finished") for name, _, _ in PAGINATION], CRAWL_SCHEMA)
    kept = {r["crawl_id"]: r["n"] for r in L.listing_cutoff(responses, crawls).groupBy("crawl_id").count()
            .withColumnRenamed("count", "n").collect()}
    for name, _, expected in PAGINATION:
        assert kept.get(name, 0) == expected, name


def test_gap_counts_as_missing_page(spark):
    rows = _page_rows("gap", [[20, 100, None], [20, 100, None]])
    rows[1] = rows[1][:2] + (40,) + rows[1][3:]
    responses = spark.createDataFrame(rows, RESP_SCHEMA)
    crawls = spark.createDataFrame([("gap", 20, "running"), ("none", 20, "running")], CRAWL_SCHEMA)
    got = {r["crawl_id"]: tuple(r)[1:] for r in L.restart_points(responses, crawls).collect()}
    assert got == {"gap": ("missing_page", 20, 20), "none": ("missing_page", 0, 0)}


def test_listing_page_order(spark, sf001):
    page = C.listing_page(spark, sf001, offset=5, limit=7).collect()
    full = C.listing_page(spark, sf001, offset=0, limit=12).collect()
    assert [tuple(r) for r in page] == [tuple(r) for r in full[5:12]]
    assert [r["position"] for r in page] == list(range(5, 12))
    keys = [(-r["first_published_at"].timestamp(), r["id"]) for r in full]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detail_keys_name_the_urls_with_a_capture(spark, data_root, folder):
    resp = C.responses(spark, f"{data_root}/{folder}")
    keys = {tuple(r) for r in L.detail_keys(resp).collect()}
    captured = {(r["crawl_id"], r["url"]) for r in L.detail_captures(resp).collect()}
    assert keys == captured and keys
