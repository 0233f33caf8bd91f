"""Facet report, profile and segments against a plain-Python computation over
the same cleaned records, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import json
import math
from collections import Counter
from fractions import Fraction

import pytest

from test_records import brute_clean
from tessera.functions.text import clean_string
from tessera.plans import exports as E
from tessera.sources.tables import read_rules, read_table

FOLDERS = ["sf0.01", "odd"]


def pct(n, total):
    """100 * n / total rounded half away from zero to one decimal."""
    if not total:
        return None
    x = Fraction(100 * n, total)
    return math.floor(x * 10 + Fraction(1, 2)) / 10


def names(rec, field, key="name"):
    v = rec.get(field)
    if not isinstance(v, list):
        return []
    return [e[key] for e in v if isinstance(e, dict) and isinstance(e.get(key), str)]


def single(rec, field):
    v = rec.get(field)
    return v["name"] if isinstance(v, dict) and isinstance(v.get("name"), str) else None


def trl(rec):
    v = rec.get("trl")
    level = v.get("level") if isinstance(v, dict) else None
    return str(level) if isinstance(level, int) and not isinstance(level, bool) else None


@pytest.fixture(scope="module", params=FOLDERS)
def world(request, spark, data_root):
    """(data_dir, rules, exports rows in order, kept records in order)."""
    data_dir = f"{data_root}/{request.param}"
    rules = read_rules(spark, data_dir)
    rows = (
        read_table(spark, data_dir, "exports")
        .select("export_id", "seq", "exported_at", "doc")
        .orderBy("exported_at", "export_id", "seq")
        .collect()
    )
    labelled = []
    for r in rows:
        try:
            doc = json.loads(r["doc"])
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            labelled.append((r, None, "not_object"))
            continue
        rec, reason = brute_clean(doc, rules)
        labelled.append((r, rec, reason))
    kept = [(r, rec) for r, rec, reason in labelled if reason is None]
    return data_dir, rules, labelled, kept


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def distribution(labels_per_record, total):
    counts = Counter(x for labels in labels_per_record for x in labels)
    return {label: (n, pct(n, total)) for label, n in counts.items()}


def test_single_valued_distributions(spark, world):
    data_dir, _, _, kept = world
    recs = [rec for _, rec in kept]
    for job, fn in [
        (E.stage_distribution, lambda r: single(r, "fundingStage")),
        (E.status_distribution, lambda r: single(r, "status")),
        (E.trl_distribution, trl),
    ]:
        want = distribution([[fn(r)] if fn(r) is not None else [] for r in recs], len(recs))
        got = {r["label"]: (r["n"], r["pct"]) for r in rows_of(job(spark, data_dir))}
        assert got == want, job.__name__


def test_mention_distributions(spark, world):
    data_dir, _, _, kept = world
    recs = [rec for _, rec in kept]
    for job, fn in [
        (E.owner_kinds, lambda r: names(r, "owners", "kind")),
        (E.needs_distribution, lambda r: names(r, "lookingFor")),
    ]:
        labels = [fn(r) for r in recs]
        want = distribution(labels, sum(len(x) for x in labels))
        got = {r["label"]: (r["n"], r["pct"]) for r in rows_of(job(spark, data_dir))}
        assert got == want, job.__name__


def top(recs, field, k):
    counts = Counter(x for r in recs for x in set(names(r, field)))
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, label, n) for i, (label, n) in enumerate(ordered)]


def test_top_lists(spark, world):
    data_dir, _, _, kept = world
    recs = [rec for _, rec in kept]
    for job, field, k in [
        (E.top_owners, "owners", 10),
        (E.top_categories, "categories", 15),
        (E.top_tags, "tags", 15),
    ]:
        want = [(rank, label, n, pct(n, len(recs))) for rank, label, n in top(recs, field, k)]
        got = sorted((r["rank"], r["label"], r["n"], r["pct"]) for r in rows_of(job(spark, data_dir)))
        assert got == want, job.__name__


def test_top_k(spark, world):
    data_dir, _, _, kept = world
    recs = [rec for _, rec in kept]
    want = sorted(
        (field, rank, label, n)
        for field in ("categories", "tags", "lookingFor", "owners")
        for rank, label, n in top(recs, field, 5)
    )
    got = sorted((r["facet"], r["rank"], r["label"], r["n"]) for r in rows_of(E.top_k(spark, data_dir)))
    assert got == want


def test_share_of_total(spark, world):
    data_dir, _, _, kept = world
    recs = [rec for _, rec in kept]
    want = {}
    for facet, fn in [
        ("fundingStage.name", lambda r: [single(r, "fundingStage")] if single(r, "fundingStage") else []),
        ("status.name", lambda r: [single(r, "status")] if single(r, "status") is not None else []),
        ("categories[].name", lambda r: names(r, "categories")),
        ("tags[].name", lambda r: names(r, "tags")),
        ("lookingFor[].name", lambda r: names(r, "lookingFor")),
    ]:
        labels = [fn(r) for r in recs]
        for label, value in distribution(labels, sum(len(x) for x in labels)).items():
            want[(facet, label)] = value
    got = {(r["facet"], r["label"]): (r["n"], r["pct"]) for r in rows_of(E.share_of_total(spark, data_dir))}
    assert got == want


def groups(spark, data_dir, scheme):
    rows = read_table(spark, data_dir, "label_groups").where(f"scheme = '{scheme}'").collect()
    return {(r["facet"], r["label"]): r["group_name"] for r in rows}


def test_band_shares(spark, world):
    data_dir, _, _, kept = world
    recs = [rec for _, rec in kept]
    want = {}
    for scheme, facet, fn in [("trl_band", "trl", trl), ("stage_band", "fundingStage", lambda r: single(r, "fundingStage"))]:
        mapping = groups(spark, data_dir, scheme)
        counts = Counter({band: 0 for band in mapping.values()})
        for r in recs:
            band = mapping.get((facet, fn(r)))
            if band is not None:
                counts[band] += 1
        for band, n in counts.items():
            want[(scheme, band)] = (n, pct(n, len(recs)))
    got = {(r["scheme"], r["band"]): (r["n"], r["pct"]) for r in rows_of(E.band_shares(spark, data_dir))}
    assert got == want


def test_cluster_rollup(spark, world):
    data_dir, _, _, kept = world
    recs = [rec for _, rec in kept]
    mapping = groups(spark, data_dir, "sector")
    members = Counter()
    for r in recs:
        for label in set(names(r, "categories")):
            if ("categories", label) in mapping:
                members[label] += 1
    want = {}
    subtotal = Counter()
    for label, n in members.items():
        cluster = mapping[("categories", label)]
        want[(cluster, label)] = (n, pct(n, len(recs)))
        subtotal[cluster] += n
    for cluster, n in subtotal.items():
        want[(cluster, None)] = (n, pct(n, len(recs)))
    got = {(r["cluster"], r["label"]): (r["n"], r["pct"]) for r in rows_of(E.cluster_rollup(spark, data_dir))}
    assert got == want


def test_theme_reach(spark, world):
    data_dir, _, _, kept = world
    recs = [rec for _, rec in kept]
    mapping = groups(spark, data_dir, "theme")
    counts = Counter({theme: 0 for theme in mapping.values()})
    for r in recs:
        themes = {mapping.get(("tags", x)) for x in names(r, "tags")}
        themes |= {mapping.get(("categories", x)) for x in names(r, "categories")}
        for theme in themes - {None}:
            counts[theme] += 1
    want = {
        theme: (n, pct(n, len(recs)), 1 + sum(1 for m in counts.values() if m > n))
        for theme, n in counts.items()
    }
    got = {r["theme"]: (r["n"], r["pct"], r["rank"]) for r in rows_of(E.theme_reach(spark, data_dir))}
    assert got == want


def test_hub_counts(spark, world):
    data_dir, _, _, kept = world
    mapping = groups(spark, data_dir, "hub")
    counts = Counter(x for _, r in kept for x in set(names(r, "owners")) if ("owners", x) in mapping)
    want = {(mapping[("owners", owner)], owner): n for owner, n in counts.items()}
    got = {(r["hub"], r["owner"]): r["n"] for r in rows_of(E.hub_counts(spark, data_dir))}
    assert got == want


def in_segment(r, stages=("Pre-seed", "Seed", "Early stage"), lo=1, hi=9, need=None, tech=None):
    if stages is not None and single(r, "fundingStage") not in stages:
        return False
    if lo is not None or hi is not None:
        level = trl(r)
        if level is None:
            return False
        if (lo is not None and int(level) < lo) or (hi is not None and int(level) > hi):
            return False
    if need is not None and need not in names(r, "lookingFor"):
        return False
    if tech is not None:
        t = r.get("enablingTechnologies")
        if not isinstance(t, str) or tech.lower() not in t.lower():
            return False
    return True


def test_segment_and_counts(spark, world):
    data_dir, _, _, kept = world
    want = Counter(
        (row["export_id"], row["seq"], rec.get("id") if isinstance(rec.get("id"), int) else None)
        for row, rec in kept
        if in_segment(rec)
    )
    got = Counter((r["export_id"], r["seq"], r["id"]) for r in rows_of(E.segment(spark, data_dir)))
    assert got == want
    specs = {
        "seeking_investment": dict(stages=None, lo=None, hi=None, need="Investors"),
        "seed_or_early": dict(lo=None, hi=None),
        "seeking_industrial_partners": dict(stages=None, lo=None, hi=None, need="Industrial partners"),
        "market_ready": dict(stages=None, lo=9, hi=9),
    }
    want_counts = {name: sum(1 for _, rec in kept if in_segment(rec, **spec)) for name, spec in specs.items()}
    got_counts = {r["segment"]: r["n"] for r in rows_of(E.segment_counts(spark, data_dir))}
    assert got_counts == want_counts


def type_name(raw_json_value, value):
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, int):
        return "int"
    if isinstance(value, float):
        return "float"
    return {str: "str", list: "list", dict: "dict"}[type(value)]


def test_profile_parts(spark, world):
    data_dir, _, labelled, kept = world
    recs = [rec for _, rec in kept]
    usage = Counter(k for r in recs for k in r)
    first_row, first = kept[0] if kept else (None, None)
    sample = {k: type_name(None, v) for k, v in first.items()} if first else {}
    prof = rows_of(E.profile(spark, data_dir))
    assert len(prof) == 1
    p = prof[0]
    assert p["total_startups"] == len(recs)
    assert p["common_fields"] == sorted(usage)
    assert p["field_usage"] == dict(usage)
    assert p["sample_startup"] == sample
    assert p["fields_per_startup"] == len(sample)
    assert rows_of(E.record_count(spark, data_dir)) == [{"n": len(recs)}]
    assert {r["field"]: r["n"] for r in rows_of(E.field_usage(spark, data_dir))} == dict(usage)
    assert rows_of(E.field_names(spark, data_dir)) == [{"fields": sorted(usage)}]
    assert {r["field"]: r["type"] for r in rows_of(E.sample_types(spark, data_dir))} == sample
    fr = rows_of(E.first_record(spark, data_dir))
    if first is None:
        assert fr == []
    else:
        assert [(r["export_id"], r["seq"], json.loads(r["record"])) for r in fr] == [
            (first_row["export_id"], first_row["seq"], first)
        ]
    reasons = Counter(reason for _, _, reason in labelled)
    counts = rows_of(E.clean_counts(spark, data_dir))[0]
    assert counts == {
        "before": len(labelled),
        "after": reasons[None],
        "not_object": reasons["not_object"],
        "media_root": reasons["media_root"],
        "empty": reasons["empty"],
    }


def test_completeness(spark, world):
    data_dir, rules, _, kept = world
    recs = [rec for _, rec in kept]
    core = set(E.PR.CORE_FIELDS)
    want = {}
    for name in rules.allow:
        n = sum(1 for r in recs if name in r)
        p = pct(n, len(recs))
        is_core = name in core
        want[name] = (p, is_core, None if p is None else p >= (95 if is_core else 70))
    got = {r["field"]: (r["pct"], r["core"], r["passes"]) for r in rows_of(E.completeness(spark, data_dir))}
    assert got == want


def test_catalogue_report_is_the_union(spark, world):
    data_dir, _, _, kept = world
    got = {(r["facet"], r["label"]): (r["n"], r["pct"], r["rank"]) for r in rows_of(E.catalogue_report(spark, data_dir))}
    want = {}
    for name, job in [
        ("stage_distribution", E.stage_distribution),
        ("status_distribution", E.status_distribution),
        ("trl_distribution", E.trl_distribution),
        ("owner_kinds", E.owner_kinds),
        ("needs_distribution", E.needs_distribution),
    ]:
        part = sorted(rows_of(job(spark, data_dir)), key=lambda r: (-r["n"], r["label"]))
        for i, r in enumerate(part):
            want[(name, r["label"])] = (r["n"], r["pct"], i + 1)
    for name, job in [("top_owners", E.top_owners), ("top_categories", E.top_categories), ("top_tags", E.top_tags)]:
        for r in rows_of(job(spark, data_dir)):
            want[(name, r["label"])] = (r["n"], r["pct"], r["rank"])
    assert got == want


def test_label_variants(spark, world):
    data_dir, _, labelled, _ = world
    counts = Counter()
    for row, _, reason in labelled:
        if reason == "not_object":
            continue
        doc = json.loads(row["doc"])
        for field in ("fundingStage", "status"):
            v = single(doc, field)
            if v is not None:
                counts[(field, v)] += 1
        for field in ("categories", "tags", "lookingFor", "owners"):
            for v in names(doc, field):
                counts[(field, v)] += 1
    want = {(f, raw): (clean_string(raw), n) for (f, raw), n in counts.items()}
    got = {(r["facet"], r["raw"]): (r["label"], r["n"]) for r in rows_of(E.label_variants(spark, data_dir))}
    assert got == want


def test_top_lists_with_many_labels_and_ties(spark):
    """Made-up records with 600 category labels, many tied counts, and repeats
    within a record; the top 7 and the shares must match a direct count."""
    from random import Random

    from tessera.operators import facets as FA

    rng = Random(7)
    labels = [f"label {i:03d}" for i in range(600)]
    docs = []
    for i in range(900):
        picked = rng.sample(labels, rng.randint(0, 6))
        if picked and rng.random() < 0.3:
            picked.append(picked[0])
        cats = [{"name": x} for x in picked] + ([None, {"name": 5}] if i % 50 == 0 else [])
        docs.append(json.dumps({"id": i, "categories": cats}))
    df = spark.createDataFrame([(d,) for d in docs], "record string").repartition(5)
    recs = [json.loads(d) for d in docs]
    for k in (1, 7, 1000):
        want = [(rank, label, n, pct(n, len(recs))) for rank, label, n in top(recs, "categories", k)]
        got = sorted((r["rank"], r["label"], r["n"], r["pct"]) for r in FA.top_labels(df, "categories", k).collect())
        assert got == want, k
    mentions = Counter(x for r in recs for x in names(r, "categories"))
    total = sum(mentions.values())
    facet = FA.Facet("c", lambda v, r: FA.element_names(v, "categories"), per_record=False, denominator=FA.MENTIONS)
    got = {r["label"]: (r["n"], r["pct"]) for r in FA.distribution(df, facet).collect()}
    assert got == {label: (n, pct(n, total)) for label, n in mentions.items()}


def test_field_types(spark, world):
    data_dir, _, _, kept = world
    want = Counter((k, type_name(None, v)) for _, rec in kept for k, v in rec.items())
    got = {(r["field"], r["type"]): r["n"] for r in rows_of(E.field_types(spark, data_dir))}
    assert got == dict(want)


@pytest.mark.parametrize(
    "params",
    [
        dict(stages=None, trl_min=7, trl_max=9, need="Investors"),
        dict(stages=("Seed",), trl_min=None, trl_max=None, technology="ai"),
        dict(stages=None, trl_min=None, trl_max=None, need="Industrial partners", technology="sensor"),
    ],
)
def test_segment_parameters(spark, world, params):
    data_dir, _, _, kept = world
    spec = dict(stages=params["stages"], lo=params["trl_min"], hi=params["trl_max"],
                need=params.get("need"), tech=params.get("technology"))
    want = Counter(
        (row["export_id"], row["seq"], rec.get("id") if isinstance(rec.get("id"), int) else None)
        for row, rec in kept
        if in_segment(rec, **spec)
    )
    got = Counter((r["export_id"], r["seq"], r["id"]) for r in rows_of(E.segment(spark, data_dir, **params)))
    assert got == want
