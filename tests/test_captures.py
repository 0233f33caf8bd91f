"""Companies, request rates and field histories against plain-Python versions."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from test_facets import pct
from tessera.operators.companies import company_groups
from tessera.operators.pacing import crawl_pacing
from tessera.plans import crawls as C
from tessera.sources.tables import read_rules


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def captured(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, set(C.responses(spark, data_dir).collect())


def plain_companies(records: dict[int, dict]) -> set:
    def shared(record: dict) -> dict:
        return {f: v.strip().lower() for f in ("fiscalId", "website", "linkedinPage") if isinstance(v := record.get(f), str) and v.strip()}

    values, group = {i: shared(r) for i, r in records.items()}, {i: {i} for i in records}
    holders = defaultdict(set)
    for i, own in values.items():
        for pair in own.items():
            holders[pair].add(i)
    for same in holders.values():
        whole = set().union(*(group[i] for i in same))
        for i in whole:
            group[i] = whole
    matched = {i: tuple(sorted(f for f, v in own.items() if len(holders[f, v]) > 1)) for i, own in values.items()}
    return {(i, min(group[i]), len(group[i]), matched[i]) for i in records}


def test_companies_of_the_catalogue(spark, captured):
    data_dir, _ = captured
    records = {r.id: json.loads(r.record) for r in C.latest_catalogue(spark, data_dir).collect()}
    got = {(r.id, r.company, r.ids, tuple(r.matched_on)) for r in C.company_groups(spark, data_dir).collect()}
    assert got == plain_companies(records)


def test_companies_chain_and_odd_values_link_nothing(spark):
    records = {i: {"website": f"w{i // 2}", "fiscalId": f" F{(i + 1) // 2} "} for i in range(1, 40)}  # a chain
    records |= {100: {"website": ""}, 101: {"website": " "}, 102: {"website": 5}, 103: {"website": 5}, 104: {}}
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in records.items()], "id long, record string")
    got = {(r.id, r.company, r.ids, tuple(r.matched_on)) for r in company_groups(df).collect()}
    assert got == plain_companies(records)
    assert company_groups(df.where("false")).collect() == []


@pytest.mark.parametrize("seconds", [10, 1])
def test_throttling_by_load(spark, captured, seconds):
    data_dir, requests = captured
    by_crawl, counts = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for r in requests:
        by_crawl[r.crawl_id].append(r)
    for own in by_crawl.values():
        for r in own:
            load = sum(0 <= (r.fetched_at - o.fetched_at).total_seconds() <= seconds for o in own)
            again = any(o.url == r.url and o.status < 400 and o.fetched_at > r.fetched_at for o in own)
            for i, one in enumerate((True, r.status == 429, r.status == 429 and again)):
                counts[load][i] += one
    got = set(map(tuple, crawl_pacing(C.responses(spark, data_dir), seconds).collect()))
    assert got == {(load, n, t, pct(t, n), again) for load, (n, t, again) in counts.items()}


def test_fields_at_any_depth(spark, captured):
    data_dir, responses = captured
    rules, seen = read_rules(spark, data_dir), defaultdict(list)
    names = {type(None): "NoneType"}

    def walk(value, path, found):
        for child in value if isinstance(value, list) else []:
            walk(child, path, found)
        for key, child in value.items() if isinstance(value, dict) else []:
            found.add(((*path, key), names.get(type(child), type(child).__name__)))
            walk(child, (*path, key), found)

    for r in responses:
        if r.page_offset is None and r.status < 400:
            found = set()
            try:
                walk(body if isinstance(body := json.loads(r.body or ""), dict) else {}, (), found)
            except ValueError:
                continue
            for field in found:
                seen[field].append(r.fetched_at)
    want = set()
    for (path, kind), times in seen.items():
        denied = set(path) & (rules.prune_deny | rules.clean_deny)
        handling = "denied" if denied else "allowed" if path[0] in rules.allow else "unlisted"
        want.add((path, kind, len(times), min(times), max(times), handling))
    got = C.field_drift(spark, data_dir).collect()
    assert {(tuple(r.path), *r[1:]) for r in got} == want and len(got) == len(want)
