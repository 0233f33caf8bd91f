"""The lasting catalogue, the reports over it, and captures that are hard to parse."""

from __future__ import annotations

import glob
import json
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from test_facets import names, pct, single, trl
from test_records import brute_clean
from tessera.operators import changes, typed
from tessera.operators import facets as FA
from tessera.operators import listing as L
from tessera.operators import reconcile
from tessera.operators import records as R
from tessera.plans import crawls as C
from tessera.plans import exports as E
from tessera.session import output_dir
from tessera.sources.tables import read_rules
from tessera.sources.versions import read_version

CAPTURE = "crawl_id string, url string, page_offset bigint, status int, body string, fetched_at timestamp"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def exported(request, spark, data_root):
    """The data folder and its cleaned records by key, from the plain-Python pass 2."""
    data_dir = f"{data_root}/{request.param}"
    rules, kept = read_rules(spark, data_dir), []
    for r in E.exports(spark, data_dir).collect():
        doc = json.loads(r["doc"])
        record, reason = brute_clean(doc, rules) if isinstance(doc, dict) else (None, "not_object")
        if reason is None:
            kept.append((r["export_id"], r["seq"], record))
    return data_dir, kept


def test_stage_by_trl(spark, exported):
    data_dir, kept = exported
    stages, pairs = defaultdict(int), defaultdict(int)
    for *_, record in kept:
        stages[single(record, "fundingStage")] += 1
        pairs[single(record, "fundingStage"), trl(record)] += 1
    want = {
        (stage, int(level), n, pct(n, len(kept)), pct(n, stages[stage]))
        for (stage, level), n in pairs.items()
        if stage is not None and level is not None
    }
    assert set(map(tuple, E.stage_by_trl(spark, data_dir).collect())) == want


def test_typed_catalogue(spark, exported):
    data_dir, kept = exported

    def of(kind, value):
        return value if type(value) is kind else None

    want = []
    for export_id, seq, record in kept:
        row = {"id": of(int, record.get("id")), "trl": of(int, (of(dict, record.get("trl")) or {}).get("level"))}
        row |= {f: of(str, record.get(f)) for f in typed.TEXT_FIELDS}
        row |= {f: of(str, (of(dict, record.get(f)) or {}).get("name")) for f in typed.NAME_FIELDS}
        for f in (*typed.LIST_FIELDS, "owners"):
            items = record.get(f)
            named = [e for e in items if isinstance(e, dict) and isinstance(e.get("name"), str)] if isinstance(items, list) else None
            row[f] = named if named is None else [(e["name"], of(str, e.get("kind"))) if f == "owners" else e["name"] for e in named]
        row["mistyped"] = sorted(f for f, value in row.items() if value is None and f in record)
        want.append((export_id, seq, row))
    got = []
    for r in E.typed_catalogue(spark, data_dir).collect():
        row = r.asDict()
        row["owners"] = None if row["owners"] is None else [tuple(o) for o in row["owners"]]
        got.append((row.pop("export_id"), row.pop("seq"), row))
    key = lambda x: (x[0], x[1], json.dumps(x[2], sort_keys=True))
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_institution_report(spark, exported):
    _, kept = exported
    want = defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    for *_, record in kept:
        owners, level = set(names(record, "owners")), trl(record)
        for owner in owners:
            row = want[owner]
            row[0] += 1
            row[1] += single(record, "status") == "Incorporated"
            row[2] += level is not None and 7 <= int(level) <= 9
            row[3] += level is not None and int(level) == 9
            row[4] += len(owners) > 1
            row[5] |= owners - {owner}
    df = spark.createDataFrame([(json.dumps(record),) for *_, record in kept], "record string")
    got = {r[0]: list(r[1:]) for r in FA.institution_report(df).collect()}
    assert got == {owner: [*row[:5], len(row[5])] for owner, row in want.items()}


def test_a_catalogue_merged_in_parts_equals_one_over_all(spark, exported):
    data_dir, _ = exported
    rules, everything = read_rules(spark, data_dir), C.responses(spark, data_dir)
    cut = everything.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    table = output_dir(spark, "catalogue_parts")
    assert read_version(spark, table) is None
    C.refresh_catalogue(everything.where(F.col("fetched_at") > cut), rules, table)
    C.refresh_catalogue(everything.where(F.col("fetched_at") <= cut), rules, table)
    once = sorted(map(tuple, C.latest_catalogue(spark, data_dir).collect()))
    assert sorted(map(tuple, C.catalogue_view(read_version(spark, table)).collect())) == once
    C.refresh_catalogue(everything.where(F.col("fetched_at") <= cut), rules, table)
    assert sorted(map(tuple, C.catalogue_view(read_version(spark, table)).collect())) == once


def test_a_broken_later_capture_does_not_replace_a_good_one(spark, data_root):
    # Made-up captures: the later bodies are a JSON object with text after it, and two in a row.
    rows = [
        ("c", "u", None, 200, '{"id": 1, "title": "a", "title": "b"}', datetime(2025, 1, 1)),
        ("c", "u", None, 200, '{"id": 1, "title": "c"}<html>', datetime(2025, 1, 2)),
        ("c", "u", None, 200, '{"id": 1}{"id": 2}', datetime(2025, 1, 3)),
        ("c", "v", None, 200, "1 2", datetime(2025, 1, 3)),
    ]
    rules = read_rules(spark, f"{data_root}/sf0.001")
    df = spark.createDataFrame(rows, CAPTURE)
    pruned = R.prune_records(L.detail_captures(df), rules, doc="body").collect()
    assert [(r["url"], json.loads(r["record"])) for r in pruned] == [("u", {"id": 1, "title": "b"})]
    assert L.parse_responses(df).count() == 1
    assert [r["reason"] for r in L.failed_responses(df).collect()] == ["not_json"] * 3
    assert [r["id"] for r in C.update_catalogue(None, df, rules).collect()] == [1]


def test_records_with_odd_but_valid_values_are_cleaned(spark, data_root):
    # Made-up records: an emoji cut in half, a number beyond a float, deep nesting.
    deep = '{"description": ' + '{"a": ' * 1500 + '"x"' + "}" * 1501
    docs = ['{"description": "cut \\ud83d <p>x</p>"}', '{"id": 1e400, "payoff": 1.5}', deep]
    df = spark.createDataFrame(list(enumerate(docs)), "seq int, doc string")
    got = {r["seq"]: r["record"] for r in R.clean_records(df, read_rules(spark, f"{data_root}/sf0.001")).collect()}
    assert got[0] == '{"description":"cut \\ud83d x"}'
    assert got[1] == '{"id":1e400,"payoff":1.5}'
    assert got[2] == deep.replace(": ", ":")


def test_a_startup_whose_detail_failed_is_still_listed(spark):
    # Made-up crawls of two listings of one site.
    crawls = [(f"{locale}{n}", "s", locale, "p", datetime(2025, 1, n), "finished") for n in (1, 2) for locale in ("en", "it")]
    crawls_df = spark.createDataFrame(
        crawls, "crawl_id string, site string, locale string, content_type string, started_at timestamp, outcome string"
    )
    listed = [("en1", 1), ("en1", 2), ("en1", 3), ("en2", 1), ("en2", 2), ("en2", 4), ("it1", 1), ("it2", 1)]
    records = [("en1", 0, 1, "{}"), ("en1", 1, 2, '{"a":1}'), ("en1", 2, 3, "{}"), ("en2", 1, 2, '{"a":2}'), ("it1", 0, 1, '{"b":1}')]
    got = changes.record_changes(
        spark.createDataFrame(listed, "crawl_id string, id bigint"),
        spark.createDataFrame(records, "crawl_id string, seq bigint, id bigint, record string"),
        crawls_df,
    )
    want = {("s", "en2", "en1", 2, "changed"), ("s", "en2", "en1", 3, "dropped"), ("s", "en2", "en1", 4, "added")}
    assert set(map(tuple, got.collect())) == want


def test_files_written_by_crawl_follow_the_data(spark, tmp_path):
    rows = spark.range(6400, numPartitions=64).selectExpr("concat('c', id % 8) as crawl_id", "id as seq")
    C._write_by_crawl(rows, str(tmp_path / "stage"), "r1")
    assert len(glob.glob(f"{tmp_path}/stage/*/*/part-*")) == 8


def test_clean_export_writes_all_its_outputs(spark, exported):
    data_dir, kept = exported
    out = output_dir(spark, "clean_export_test")
    paths = E.run_clean_export(spark, E.exports(spark, data_dir), read_rules(spark, data_dir), out)
    total = E.exports(spark, data_dir).count()
    assert E.read_written_records(spark, paths["records"]).count() == len(kept)
    assert spark.read.parquet(paths["rejects"]).count() == total - len(kept)
    counts = spark.read.parquet(paths["counts"]).first()
    assert (counts["before"], counts["after"]) == (total, len(kept))
    profile = E.read_profile(spark, paths["profile"]).first()
    assert profile["total_startups"] == len(kept)
    assert set(profile["common_fields"]) == {f for *_, record in kept for f in record}
    assert E.clean_export(spark, data_dir).count() == total
    written = sorted((r["export_id"], r["seq"]) for r in E.write_records_job(spark, data_dir).collect())
    assert written == sorted((e, s) for e, s, _ in kept)
    assert E.write_profile_job(spark, data_dir).collect() == [profile]


def brute_history(rows, rules) -> set:
    """Runs of equal values in a plain loop over the captures in order of time."""
    seen = {}
    for r in rows:
        try:
            doc = json.loads(r["body"] or "")
        except ValueError:
            continue
        if r["page_offset"] is not None or r["status"] >= 400 or not isinstance(doc, dict) or type(doc.get("id")) is not int:
            continue
        record, reason = brute_clean(doc, rules)
        if reason is None:
            number = record.get("revenue")
            values = (
                single(record, "fundingStage"),
                single(record, "status"),
                None if trl(record) is None else int(trl(record)),
                record["employeesNumber"] if isinstance(record.get("employeesNumber"), str) else None,
                float(number) if type(number) in (int, float) else None,
            )
            key = (doc["id"], r["fetched_at"])
            seen[key] = min(seen.get(key, ("~",)), (r["crawl_id"], r["body"], values))
    out, last = [], None
    for (startup, time), (*_, values) in sorted(seen.items()):
        if last and last[0] == startup and last[3] == values:
            last[4] += 1
            continue
        if last and last[0] == startup:
            last[2] = time
        last = [startup, time, None, values, 1]
        out.append(last)
    return {(a, b, c, *values, n) for a, b, c, values, n in out}


def test_startup_history_in_parts_and_at_once(spark, exported):
    data_dir, _ = exported
    rules, everything = read_rules(spark, data_dir), C.responses(spark, data_dir)
    want = brute_history(everything.collect(), rules)
    assert set(map(tuple, C.startup_history(spark, data_dir).collect())) == want
    cut = everything.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    table = output_dir(spark, "history_parts")
    C.extend_history(everything.where(F.col("fetched_at") > cut), rules, table)
    got = C.extend_history(everything.where(F.col("fetched_at") <= cut), rules, table)
    assert set(map(tuple, got.collect())) == want


def test_export_reconcile(spark, exported):
    data_dir, _ = exported
    rules = read_rules(spark, data_dir)
    saved, crawls, aside = {}, set(), 0
    rows = spark.read.parquet(f"{data_dir}/crawl_exports.parquet").collect()
    for r in sorted(rows, key=lambda r: (r["exported_at"], r["export_id"], r["seq"])):
        crawls.add(r["crawl_id"])
        doc = json.loads(r["doc"])
        record, reason = brute_clean(doc, rules) if isinstance(doc, dict) else (None, "not_object")
        if reason is None and type(record.get("id")) is int:
            saved[r["crawl_id"], record["id"]] = record
        else:
            aside += 1
    captured = {}
    for r in sorted(C.crawl_to_clean(spark, data_dir).collect(), key=lambda r: r["seq"]):
        if r["crawl_id"] in crawls and r["record"] is not None and r["id"] is not None:
            captured[r["crawl_id"], r["id"]] = json.loads(r["record"])
    want = {}
    for key in captured.keys() | saved.keys():
        a, b = captured.get(key), saved.get(key)
        if a is None or b is None:
            want[key] = ("not_captured" if a is None else "not_exported", None)
        else:
            fields = sorted(f for f in a.keys() | b.keys() if f not in a or f not in b or a[f] != b[f])
            want[key] = ("changed" if fields else "same", fields)
    result = C.export_reconcile(spark, data_dir).collect()
    assert {(r["crawl_id"], r["id"]): (r["status"], r["changed_fields"]) for r in result} == want
    assert len({status for status, _ in want.values()}) == 4 and aside


def test_values_compare_as_json():
    # Made-up records.
    assert reconcile.changed_fields('{"a":1.0,"b":{"x":1,"y":[2]}}', '{"b":{"y":[2e0],"x":1},"a":1}') == []
    assert reconcile.changed_fields('{"a":1,"b":[0],"c":1}', '{"a":true,"b":[false],"d":1}') == ["a", "b", "c", "d"]
