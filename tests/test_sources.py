"""Reading and writing records and profiles, on small files the tests write."""

from __future__ import annotations

import glob
import json

import pytest

from tessera.plans import exports as E
from tessera.sources import records as S


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_array_files_give_object_elements_in_order(spark, tmp_path):
    # Made-up records for the test, with non-objects mixed in.
    _write(tmp_path / "a.json", '[{"id": 1, "name": "Zoë"}, 7, null, {"id": 2, "tags": []}]')
    _write(tmp_path / "b.json", "[]")
    rows = {(r["file"], r["pos"]): json.loads(r["record"]) for r in S.read_records(spark, str(tmp_path)).collect()}
    assert rows == {("a", 0): {"id": 1, "name": "Zoë"}, ("a", 3): {"id": 2, "tags": []}}
    skipped = {r["file"]: r["skipped"] for r in S.skipped_elements(spark, str(tmp_path)).collect()}
    assert skipped == {"a": 2}


def test_json_lines_are_read_line_by_line(spark, tmp_path):
    # Made-up records for the test.
    _write(tmp_path / "c.jsonl", '{"id": 1}\n[1]\n{"id": 2, "t": "ü"}\n')
    rows = {(r["file"], r["pos"]): json.loads(r["record"]) for r in S.read_records(spark, str(tmp_path), lines=True).collect()}
    assert rows == {("c", 0): {"id": 1}, ("c", 2): {"id": 2, "t": "ü"}}


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        S.read_records(spark, str(tmp_path / "nowhere"))


def test_records_round_trip_keeps_text_and_absent_fields(spark, tmp_path):
    # Made-up records for the test.
    records = [("e1", 0, '{"id":1,"abstract":"Qualità • ok"}'), ("e1", 1, '{"id":2}')]
    df = spark.createDataFrame(records, "export_id string, seq bigint, record string")
    out = str(tmp_path / "records")
    S.write_records(df, out)
    S.write_records(df.limit(1), out)
    back = S.read_written_records(spark, out).collect()
    assert [(r["export_id"], r["seq"], r["record"]) for r in back] == records[:1]
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{out}/part-*"))
    assert "Qualità • ok" in text


def test_profile_round_trip(spark, sf001, tmp_path):
    profile = E.profile(spark, sf001)
    out = str(tmp_path / "profile")
    S.write_profile(profile, out)
    assert len(glob.glob(f"{out}/part-*")) == 1
    assert S.read_profile(spark, out).collect() == profile.collect()


def test_union_records_keeps_duplicates_and_missing_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, title string")
    b = spark.createDataFrame([(2, 3)], "id bigint, trl int")
    rows = sorted(tuple(r) for r in E.union_records([a, b]).select("id", "title", "trl").collect())
    assert rows == [(1, "x", None), (1, "x", None), (2, None, 3)]


def test_a_long_array_is_read_whole_and_a_broken_one_named(spark, tmp_path):
    # Made-up records for the test; 20 MB is more than Spark's JSON functions read as one value on a small setting.
    n = 20_000
    _write(tmp_path / "long.json", "[" + ",\n ".join(f'{{"id": {i}, "t": "{"x" * 1000}"}}' for i in range(n)) + "]\n")
    got = S.read_records(spark, str(tmp_path / "long.json")).selectExpr("count(*)", "count(distinct pos)", "max(pos)").first()
    assert tuple(got) == (n, n, n - 1)
    for i, text in enumerate(('[{"id": 1}, {"id"', '[{"id": 1}', '[{"id": 1}] x', '{"id": 1}', "", "[1,]", "[NaN]")):
        with pytest.raises(ValueError, match="cut"):
            list(S.split_array(text, f"cut{i}"))
    _write(tmp_path / "cut.json", '[{"id": 1}, {"id": 2')
    with pytest.raises(Exception, match="cut: the JSON array"):
        S.read_records(spark, str(tmp_path / "cut.json")).collect()


def test_json_lines_are_numbered_across_splits(spark, tmp_path):
    # Made-up records for the test.
    _write(tmp_path / "many.jsonl", "".join(f'{{"id": {i}}}\n' for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = S.read_records(spark, str(tmp_path / "many.jsonl"), lines=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["pos"], json.loads(r["record"])["id"]) for r in rows) == [(i, i) for i in range(5000)]
