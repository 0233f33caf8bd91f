"""Record passes and rewrite steps: hand-derived cases for both passes, and
every step checked against a separate brute-force rewrite on real exports."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from tessera.functions.text import clean_string
from tessera.functions.tree import RECORDS, TreeRule, rewrite_batches, rewrite_record
from tessera.operators import records as R
from tessera.operators.drift import listed
from tessera.plans import crawls as C
from tessera.plans import exports as E
from tessera.rules import Rules

SAME = "SAME"
REJECT = "REJECT"
EMPTY = "EMPTY"

# Shortened rule sets that still cover every case below.
RULES = Rules(
    prune_deny=frozenset({"coverImage", "detailUrl", "htmlUrl", "logo", "meta", "options", "pagePath", "previewImage"}),
    prune_media=frozenset({"url", "renditions", "alt"}),
    clean_deny=frozenset({"meta", "slug", "title", "url", "alt", "logo"}),
    clean_media=frozenset({"alt", "height", "originalFilename", "renditions", "url", "width"}),
    allow=frozenset({"id", "title", "status", "website", "team", "owners", "abstract", "payoff", "revenue",
                     "isInnovative", "tags"}),
)

# Records made up for the test: (name, input, pass-1 result, pass-2 result)
CASES = [
    ("denylist beats allowlist", {"id": 1, "title": "Acme", "slug": "acme", "extra": 5}, SAME, {"id": 1}),
    ("denylist at depth", {"id": 2, "meta": {"a": 1}, "status": {"name": "x", "logo": "l"}},
     {"id": 2, "status": {"name": "x"}}, {"id": 2, "status": {"name": "x"}}),
    ("one media key", {"id": 3, "website": {"url": "u", "name": "n"}}, {"id": 3}, {"id": 3, "website": {"name": "n"}}),
    ("width and height", {"id": 4, "team": {"width": 1, "height": 2, "name": "n"}}, SAME, {"id": 4}),
    ("media in an array", {"id": 5, "owners": [{"url": "u", "alt": "a"}, {"name": "n"}]}, SAME,
     {"id": 5, "owners": [{"name": "n"}]}),
    ("null media keys count", {"id": 6, "team": {"url": None, "alt": None, "name": "n"}}, {"id": 6}, {"id": 6}),
    ("falsy scalars stay", {"id": 7, "payoff": None, "abstract": "<p></p>", "revenue": 0, "isInnovative": False},
     SAME, {"id": 7, "abstract": "", "revenue": 0, "isInnovative": False}),
    ("empty collections", {"id": 8, "tags": [], "status": {}}, {"id": 8}, {"id": 8}),
    ("null element", {"id": 9, "tags": [{"slug": "s"}, None]}, SAME, {"id": 9, "tags": [{}]}),
    ("emptied element", {"id": 10, "tags": [{"meta": 1}]}, {"id": 10}, {"id": 10, "tags": [{}]}),
    ("array in an array", {"id": 11, "tags": [[{"meta": 1, "name": " a "}], []]}, SAME,
     {"id": 11, "tags": [[{"name": "a"}], []]}),
    ("emptiness cascades", {"id": 12, "status": {"inner": {"meta": 1}}}, {"id": 12}, {"id": 12}),
    ("root looks like media", {"id": 13, "width": 1, "height": 2}, SAME, REJECT),
    ("nothing left", {"meta": {"a": 1}}, {}, EMPTY),
    ("not an object", 7, REJECT, REJECT),
    ("keys are case-sensitive", {"id": 16, "status": {"Title": "a", "title": "b"}}, SAME,
     {"id": 16, "status": {"Title": "a"}}),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    return spark.createDataFrame([(c[0], json.dumps(c[1])) for c in CASES], "name string, doc string")


def _expected(case_input, result):
    return case_input if result == SAME else result


def test_pass_one_cases(cases_df):
    out = {r["name"]: r for r in R.apply_rule(cases_df, RULES.prune_rule(), "doc", keep_rejected=True).collect()}
    for name, given, pruned, _ in CASES:
        row = out[name]
        if pruned == REJECT:
            assert row["reason"] == "not_object", name
        else:
            assert json.loads(row["record"]) == _expected(given, pruned), name


def test_pass_two_cases(cases_df):
    out = {r["name"]: r for r in R.label_rejects(cases_df, RULES).collect()}
    for name, given, _, cleaned in CASES:
        row = out[name]
        if cleaned == REJECT:
            assert row["reason"] in ("not_object", "media_root"), name
            assert row["record"] is None
        elif cleaned == EMPTY:
            assert row["reason"] == "empty", name
        else:
            assert row["reason"] is None, name
            assert json.loads(row["record"]) == cleaned, name


def test_reject_reasons(cases_df):
    out = {r["name"]: r["reason"] for r in R.label_rejects(cases_df, RULES).collect()}
    assert out["root looks like media"] == "media_root"
    assert out["not an object"] == "not_object"
    assert out["nothing left"] == "empty"


def test_unparsable_and_odd_roots():
    rule = RULES.clean_rule()
    # Made-up broken documents for the test.
    for text in ['{"a": 1', "null", "[]", "", "NaN", '{"a": NaN}']:
        assert rewrite_record(text, rule) == (None, "not_object"), text


# --- brute-force rewrites, written from the rule descriptions -------------------


def _is_media(obj, keys, quorum):
    return isinstance(obj, dict) and len(set(obj) & set(keys)) >= quorum


def brute_drop_keys(v, names):
    if isinstance(v, dict):
        return {k: brute_drop_keys(x, names) for k, x in v.items() if k not in names}
    if isinstance(v, list):
        return [brute_drop_keys(x, names) for x in v]
    return v


def brute_drop_media_any(v, keys):
    if isinstance(v, dict):
        return {k: brute_drop_media_any(x, keys) for k, x in v.items() if not _is_media(x, keys, 1)}
    if isinstance(v, list):
        return [brute_drop_media_any(x, keys) for x in v]
    return v


def brute_drop_media_quorum(v, keys):
    if isinstance(v, dict):
        return {k: brute_drop_media_quorum(x, keys) for k, x in v.items() if not _is_media(x, keys, 2)}
    if isinstance(v, list):
        return [brute_drop_media_quorum(x, keys) for x in v if not _is_media(x, keys, 2)]
    return v


def brute_drop_nulls(v):
    if isinstance(v, dict):
        return {k: brute_drop_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [brute_drop_nulls(x) for x in v]
    return v


def brute_drop_empty(v):
    if isinstance(v, dict):
        out = {}
        for k, x in v.items():
            y = brute_drop_empty(x)
            if y == {} or y == []:
                continue
            out[k] = y
        return out
    if isinstance(v, list):
        return [brute_drop_empty(x) for x in v]
    return v


def brute_compact(v, keys):
    if isinstance(v, dict):
        return {k: brute_compact(x, keys) for k, x in v.items()}
    if isinstance(v, list):
        return [brute_compact(x, keys) for x in v if x is not None and not _is_media(x, keys, 2)]
    return v


def brute_strings(v):
    if isinstance(v, dict):
        return {k: brute_strings(x) for k, x in v.items()}
    if isinstance(v, list):
        return [brute_strings(x) for x in v]
    return clean_string(v) if isinstance(v, str) else v


def brute_prune(v, rules):
    out = {}
    for k, x in v.items():
        if k in rules.prune_deny:
            continue
        if isinstance(x, dict):
            if any(m in x for m in rules.prune_media):
                continue
            y = brute_prune(x, rules)
            if y:
                out[k] = y
        elif isinstance(x, list):
            items = []
            for e in x:
                if isinstance(e, dict):
                    y = brute_prune(e, rules)
                    if y:
                        items.append(y)
                else:
                    items.append(e)
            if items:
                out[k] = items
        else:
            out[k] = x
    return out


def brute_clean(v, rules):
    """Pass 2 in steps: media removal, deny keys, nulls, strings, empties, allow."""
    if _is_media(v, rules.clean_media, 2):
        return None, "media_root"

    def walk(x):
        if isinstance(x, dict):
            out = {}
            for k, y in x.items():
                if k in rules.clean_deny or y is None or _is_media(y, rules.clean_media, 2):
                    continue
                z = walk(y)
                if isinstance(z, (dict, list)) and len(z) == 0:
                    continue
                out[k] = z
            return out
        if isinstance(x, list):
            return [walk(y) for y in x if y is not None and not _is_media(y, rules.clean_media, 2)]
        return clean_string(x) if isinstance(x, str) else x

    out = {k: y for k, y in walk(v).items() if k in rules.allow}
    return (out, None) if out else (None, "empty")


@pytest.fixture(scope="module")
def docs(spark, sf001):
    rows = E.exports(spark, sf001).select("export_id", "seq", "doc").collect()
    parsed = {}
    for r in rows:
        try:
            v = json.loads(r["doc"])
        except ValueError:
            continue
        if isinstance(v, dict):
            parsed[(r["export_id"], r["seq"])] = v
    return parsed


@pytest.fixture(scope="module")
def rules(spark, sf001):
    from tessera.sources.tables import read_rules

    return read_rules(spark, sf001)


STEPS = {
    "drop_keys": lambda v, r: brute_drop_keys(v, r.clean_deny),
    "drop_media_any": lambda v, r: brute_drop_media_any(v, r.prune_media),
    "drop_media_quorum": lambda v, r: None if _is_media(v, r.clean_media, 2) else brute_drop_media_quorum(v, r.clean_media),
    "drop_nulls": lambda v, r: brute_drop_nulls(v),
    "drop_empty": lambda v, r: brute_drop_empty(v),
    "compact_arrays": lambda v, r: brute_compact(v, r.clean_media),
    "keep_fields": lambda v, r: {k: x for k, x in v.items() if k in r.allow},
    "clean_all_strings": lambda v, r: brute_strings(v),
}


@pytest.mark.parametrize("step", sorted(STEPS))
def test_steps_match_brute_force(spark, sf001, docs, rules, step):
    got = {(r["export_id"], r["seq"]): r["record"] for r in getattr(E, step)(spark, sf001).collect()}
    assert set(got) == set(docs)
    for key, doc in docs.items():
        expected = STEPS[step](doc, rules)
        record = got[key]
        assert (json.loads(record) if record is not None else None) == expected, (step, key)


def test_clean_records_match_brute_force(spark, sf001, docs, rules):
    got = {(r["export_id"], r["seq"]): r for r in E.split_rejects(spark, sf001).collect()}
    cleaned = {(r["export_id"], r["seq"]): r["record"] for r in E.clean_records(spark, sf001).collect()}
    for key, doc in docs.items():
        expected, reason = brute_clean(doc, rules)
        assert got[key]["reason"] == reason, key
        if expected is not None:
            assert json.loads(cleaned[key]) == expected, key
            assert not (set(json.loads(cleaned[key])) & rules.clean_deny)
    total = E.exports(spark, sf001).count()
    assert len(got) == total
    assert sum(1 for r in got.values() if r["kept"]) + sum(1 for r in got.values() if not r["kept"]) == total


def test_prune_matches_brute_force(spark, sf001, rules):
    got = {(r["crawl_id"], r["url"]): r["record"] for r in C.prune_records(spark, sf001).collect()}
    bodies = {(r["crawl_id"], r["url"]): r["body"] for r in C.details(spark, sf001).collect()}
    assert set(got) == set(bodies)
    for key, body in bodies.items():
        assert json.loads(got[key]) == brute_prune(json.loads(body), rules), key


def test_no_denied_key_survives(spark, sf001, rules):
    def keys(v):
        if isinstance(v, dict):
            for k, x in v.items():
                yield k
                yield from keys(x)
        elif isinstance(v, list):
            for x in v:
                yield from keys(x)

    for r in E.clean_records(spark, sf001).collect():
        assert not (set(keys(json.loads(r["record"]))) & rules.clean_deny)


def test_rewrite_is_partition_independent(spark, cases_df):
    one = sorted(tuple(r) for r in R.label_rejects(cases_df.coalesce(1), RULES).collect())
    many = sorted(tuple(r) for r in R.label_rejects(cases_df.repartition(7), RULES).collect())
    assert one == many


def test_tree_rule_is_declarative():
    rule = TreeRule(deny_keys=frozenset({"a"}))
    assert rewrite_record('{"a": 1, "b": {"a": 2}}', rule) == ('{"b":{}}', None)


def test_drop_keys_takes_any_rule_set(spark, sf001, docs, rules):
    got = {(r["export_id"], r["seq"]): json.loads(r["record"]) for r in E.drop_keys(spark, sf001, "prune_deny").collect()}
    assert got == {key: brute_drop_keys(doc, rules.prune_deny) for key, doc in docs.items()}


def test_large_batches_are_rewritten_a_few_records_at_a_time():
    docs = [f'{{"id":{i}}}' for i in range(3 * RECORDS + 1)]
    batch = pa.RecordBatch.from_pydict({"doc": docs})
    out = list(rewrite_batches(iter([batch]), "doc", TreeRule()))
    assert [len(b) for b in out] == [RECORDS] * 3 + [1]
    assert [r for b in out for r in b.column("record").to_pylist()] == docs


def test_fields_of_large_batches_are_listed_a_few_records_at_a_time():
    n = 2 * RECORDS
    batch = pa.RecordBatch.from_pydict({"body": ['{"id":1}'] * n, "at": list(range(n))})
    out = list(listed(iter([batch])))
    assert [b.column("at").to_pylist() for b in out] == [list(range(RECORDS)), list(range(RECORDS, n))]
