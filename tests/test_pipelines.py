"""End-to-end crawl runs against a composition of independent parts: the
DuckDB statement of attach_details, and the plain-Python pass 1 and pass 2."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from rowcheck import diff, duck_rows
from test_facets import distribution, names, pct, single, top, trl
from test_records import brute_clean, brute_prune
from tessera.plans import crawls as C
from tessera.plans import crawls_sql as Q
from tessera.plans import streams as S
from tessera.sources.tables import read_rules

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def world(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    rules = read_rules(spark, data_dir)
    attached = duck_rows(Q.ATTACH_DETAILS_SQL, data_dir)
    ingest = {
        (r.crawl_id, int(r.seq)): (None if r.id is None or r.id != r.id else int(r.id), brute_prune(json.loads(r.body), rules))
        for r in attached.itertuples()
    }
    return data_dir, rules, ingest


def test_crawl_ingest(spark, world):
    data_dir, _, ingest = world
    got = {(r["crawl_id"], r["seq"]): (r["id"], json.loads(r["record"])) for r in C.crawl_ingest(spark, data_dir).collect()}
    assert got == ingest


def cleaned(ingest, rules):
    out = {}
    for key, (item_id, pruned) in ingest.items():
        rec, reason = brute_clean(pruned, rules)
        out[key] = (item_id, reason, rec)
    return out


def test_crawl_to_clean(spark, world):
    data_dir, rules, ingest = world
    want = cleaned(ingest, rules)
    got = {
        (r["crawl_id"], r["seq"]): (r["id"], r["reject_reason"], json.loads(r["record"]) if r["record"] else None)
        for r in C.crawl_to_clean(spark, data_dir).collect()
    }
    assert got == want


def report(recs):
    out = {}
    total = len(recs)
    for name, labels in [
        ("stage_distribution", [[single(r, "fundingStage")] if single(r, "fundingStage") is not None else [] for r in recs]),
        ("status_distribution", [[single(r, "status")] if single(r, "status") is not None else [] for r in recs]),
        ("trl_distribution", [[trl(r)] if trl(r) is not None else [] for r in recs]),
    ]:
        d = distribution(labels, total)
        for i, (label, (n, p)) in enumerate(sorted(d.items(), key=lambda kv: (-kv[1][0], kv[0]))):
            out[(name, label)] = (n, p, i + 1)
    for name, fn in [("owner_kinds", lambda r: names(r, "owners", "kind")), ("needs_distribution", lambda r: names(r, "lookingFor"))]:
        labels = [fn(r) for r in recs]
        d = distribution(labels, sum(len(x) for x in labels))
        for i, (label, (n, p)) in enumerate(sorted(d.items(), key=lambda kv: (-kv[1][0], kv[0]))):
            out[(name, label)] = (n, p, i + 1)
    for name, field, k in [("top_owners", "owners", 10), ("top_categories", "categories", 15), ("top_tags", "tags", 15)]:
        for rank, label, n in top(recs, field, k):
            out[(name, label)] = (n, pct(n, total), rank)
    return out


def test_crawl_to_report(spark, world):
    data_dir, rules, ingest = world
    finished = {r["crawl_id"] for r in C.crawls(spark, data_dir).where("outcome = 'finished'").collect()}
    recs = [rec for (crawl, _), (_, reason, rec) in cleaned(ingest, rules).items() if crawl in finished and reason is None]
    got = {(r["facet"], r["label"]): (r["n"], r["pct"], r["rank"]) for r in C.crawl_to_report(spark, data_dir).collect()}
    assert got == report(recs)


def test_crawl_to_report_empty_selection(spark, world):
    data_dir, _, _ = world
    assert C.crawl_to_report(spark, data_dir, crawl_ids=[]).count() == 0


def test_latest_catalogue(spark, world):
    data_dir, rules, _ = world
    details = duck_rows(
        """
        select crawl_id, fetched_at, body from responses
        where page_offset is null and status < 400 and json_valid(body)
          and json_type(case when json_valid(body) then body::JSON end) = 'OBJECT'
        """,
        data_dir,
    )
    best = {}
    for r in details.itertuples():
        doc = json.loads(r.body)
        i = doc.get("id")
        if not isinstance(i, int) or isinstance(i, bool):
            continue
        rank = (-r.fetched_at.value, r.crawl_id, r.body)
        if i not in best or rank < best[i][0]:
            best[i] = (rank, r.crawl_id, doc)
    want = {}
    for i, (_, crawl, doc) in best.items():
        rec, reason = brute_clean(doc, rules)
        if reason is None:
            want[i] = (crawl, rec)
    got = {r["id"]: (r["crawl_id"], json.loads(r["record"])) for r in C.latest_catalogue(spark, data_dir).collect()}
    assert got == want


def test_latest_catalogue_merges_in_any_grouping(spark, world):
    data_dir, rules, _ = world
    resp = C.responses(spark, data_dir)
    cut = resp.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    early = resp.where(resp.fetched_at <= cut)
    late = resp.where(resp.fetched_at > cut)
    once = C.catalogue_view(C.update_catalogue(None, resp, rules))
    # Late captures first, then the earlier ones arriving afterwards.
    state = C.update_catalogue(None, late, rules)
    twice = C.catalogue_view(C.update_catalogue(state, early, rules))
    key = lambda r: (r["id"], r["crawl_id"], r["fetched_at"], r["record"])
    assert sorted(map(key, once.collect())) == sorted(map(key, twice.collect()))


def test_stream_detail_ingest(spark, world):
    data_dir, rules, _ = world
    details = duck_rows(
        """
        select crawl_id, url, fetched_at, body from responses
        where page_offset is null and status < 400 and json_valid(body)
          and json_type(case when json_valid(body) then body::JSON end) = 'OBJECT'
        """,
        data_dir,
    )
    first = {}
    for r in details.itertuples():
        rank = (r.fetched_at.value, r.body)
        key = (r.crawl_id, r.url)
        if key not in first or rank < first[key][0]:
            first[key] = (rank, r.body)
    want = {}
    for key, (_, body) in first.items():
        rec = brute_prune(json.loads(body), rules)
        i = rec.get("id")
        want[key] = (i if isinstance(i, int) and not isinstance(i, bool) else None, rec)
    got = {(r["crawl_id"], r["url"]): (r["id"], json.loads(r["record"])) for r in S.stream_detail_ingest(spark, data_dir).collect()}
    assert got == want


def test_parse_responses_sets_aside_the_rest(spark, world):
    data_dir, _, _ = world
    from tessera.session import output_dir

    path = C.run_parse_responses(C.responses(spark, data_dir), output_dir(spark, "parse_test"))
    parsed = C.read_parsed(spark, path).count()
    aside = C.read_set_aside(spark, path)
    raw = duck_rows(
        "select count(*) filter (where status >= 400) as failed, count(*) as total from responses", data_dir
    ).iloc[0]
    assert parsed + aside.count() == raw["total"]
    reasons = {r["reason"]: r["n"] for r in aside.groupBy("reason").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert reasons.get("failed_status", 0) == raw["failed"]
    assert set(reasons) <= {"failed_status", "no_body", "not_json"}


def test_crawl_changes(spark, world):
    data_dir, _, ingest = world
    crawls = duck_rows("select * exclude (requested_fields) from crawls", data_dir)
    finished = crawls[crawls.outcome == "finished"].sort_values(["started_at", "crawl_id"])
    listed = {}
    for r in duck_rows(Q.LISTING_CUTOFF_SQL, data_dir).itertuples():
        if r.id == r.id and r.id is not None:
            listed.setdefault(r.crawl_id, set()).add(int(r.id))
    firsts = {}
    for (crawl, _), (item_id, record) in sorted(ingest.items()):
        firsts.setdefault((crawl, item_id), record)
    want = set()
    for (site, *_), group in finished.groupby(["site", "locale", "content_type"]):
        ids = list(group.crawl_id)
        for prev, cur in zip(ids, ids[1:]):
            a, b = listed.get(prev, set()), listed.get(cur, set())
            want |= {(site, cur, prev, i, "added") for i in b - a} | {(site, cur, prev, i, "dropped") for i in a - b}
            both = {i for i in a & b if (prev, i) in firsts and (cur, i) in firsts}
            want |= {(site, cur, prev, i, "changed") for i in both if firsts[prev, i] != firsts[cur, i]}
    got = [tuple(r) for r in C.crawl_changes(spark, data_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_label_trend(spark, world):
    data_dir, rules, ingest = world
    finished = {r["crawl_id"] for r in C.crawls(spark, data_dir).where("outcome = 'finished'").collect()}
    per_crawl = {}
    for (crawl, _), (_, reason, rec) in cleaned(ingest, rules).items():
        if crawl in finished and reason is None:
            per_crawl.setdefault(crawl, []).append(rec)
    want = {}
    for crawl, recs in per_crawl.items():
        facets = {
            "fundingStage": lambda r: {single(r, "fundingStage")} - {None},
            "status": lambda r: {single(r, "status")} - {None},
            "trl": lambda r: {trl(r)} - {None},
            "categories": lambda r: set(names(r, "categories")),
            "tags": lambda r: set(names(r, "tags")),
        }
        for facet, fn in facets.items():
            counts = Counter(x for r in recs for x in fn(r))
            for label, n in counts.items():
                want[(crawl, facet, label)] = (n, pct(n, len(recs)))
    got = {(r["crawl_id"], r["facet"], r["label"]): (r["n"], r["pct"]) for r in C.label_trend(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("job", [S.stream_detail_ingest, S.stream_fetch_counts])
def test_streams_read_a_table_of_several_files(spark, world, job):
    from tessera.session import output_dir

    data_dir, _, _ = world
    several = output_dir(spark, "several_files")
    for name, files in (("responses", 3), ("rule_keys", 1)):
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(files).write.parquet(f"{several}/{name}.parquet")
    once, again = (sorted(map(str, job(spark, folder).collect())) for folder in (data_dir, several))
    assert once and again == once


def test_stream_detail_ingest_restarts_and_takes_late_earlier_captures(spark, world):
    """Later captures arrive first; the earlier ones arrive after a stop and must win."""
    from tessera.session import output_dir
    from tessera.streaming import responses as SR

    data_dir, rules, _ = world
    base = output_dir(spark, "stream_restart")
    inbox, table, checkpoint = f"{base}/inbox", f"{base}/table", f"{base}/checkpoint"
    resp = spark.read.parquet(f"{data_dir}/responses.parquet")
    cut = resp.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    resp.where(resp.fetched_at > cut).write.parquet(inbox)
    SR.start_detail_ingest(SR.response_stream(spark, inbox), rules, table, checkpoint).awaitTermination()
    resp.where(resp.fetched_at <= cut).write.mode("append").parquet(inbox)
    SR.start_detail_ingest(SR.response_stream(spark, inbox), rules, table, checkpoint).awaitTermination()
    key = lambda r: (r["crawl_id"], r["url"], r["id"], r["fetched_at"], json.loads(r["record"]))
    resumed = sorted(map(key, SR.detail_table(spark, table).collect()), key=repr)
    once = sorted(map(key, S.stream_detail_ingest(spark, data_dir).collect()), key=repr)
    assert resumed == once


def test_stream_fetch_counts_restart_from_the_last_commit(spark, world):
    """Half the rows arrive, the query stops, the rest arrive and it resumes."""
    from tessera.session import output_dir
    from tessera.streaming import responses as SR

    data_dir, _, _ = world
    base = output_dir(spark, "counts_restart")
    inbox, table, checkpoint = f"{base}/inbox", f"{base}/table", f"{base}/checkpoint"
    resp = spark.read.parquet(f"{data_dir}/responses.parquet")
    cut = resp.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    resp.where(resp.fetched_at > cut).write.parquet(inbox)
    SR.start_fetch_counts(SR.response_stream(spark, inbox), table, checkpoint).awaitTermination()
    resp.where(resp.fetched_at <= cut).write.mode("append").parquet(inbox)
    SR.start_fetch_counts(SR.response_stream(spark, inbox), table, checkpoint).awaitTermination()
    only_spark, only_sql = diff(SR.fetch_count_table(spark, table), Q.STREAM_FETCH_COUNTS_SQL, data_dir)
    assert not only_spark and not only_sql


def test_rerun_replaces_only_the_crawls_it_processed(spark, world):
    from pyspark.sql import functions as F

    from tessera.session import output_dir

    data_dir, rules, ingest = world
    out = output_dir(spark, "ingest_rerun")
    resp, crawls = C.responses(spark, data_dir), C.crawls(spark, data_dir)
    C.run_crawl_ingest(spark, resp, crawls, rules, out)
    first = sorted(r["crawl_id"] for r in crawls.collect())[0]
    # Rerun one crawl with its detail captures withheld: only its records may change.
    only = resp.where((F.col("crawl_id") == first) & F.col("page_offset").isNotNull())
    C.run_crawl_ingest(spark, only, crawls.where(F.col("crawl_id") == first), rules, out)
    current = C.read_current(spark, out, "records", C.STAGE_SCHEMAS["records"])
    got = {(r["crawl_id"], r["seq"]) for r in current.collect()}
    assert got == {key for key in ingest if key[0] != first}
    assert spark.read.parquet(f"{out}/records").where(F.col("crawl_id") == first).count() >= sum(
        1 for key in ingest if key[0] == first
    )
