"""The rich-text recipe: hand-derived cases, agreement of the Spark and
task-side versions, and agreement with DuckDB on real exported text."""

from __future__ import annotations

import duckdb
import pytest

from tessera.functions import text as T
from tessera.plans import exports as E

# (input, expected) pairs for clean_text.
CASES = [
    ('<p data-block-key="k1">Solar  film</p>', "Solar film"),
    ("<ul><li>one</li><li>two</li></ul>", "onetwo"),
    ("a<BR />b", "ab"),
    ("a ; b;c", "a\n• b\n• c"),
    ("R&amp;D", "R&amp\n• D"),
    ("a;", "a\n• "),
    (";a", "• a"),
    ("a;;b", "a\n• • b"),
    ("•x", "• x"),
    ("a; • b", "a\n• • b"),
    ("a\n• b", "a • b"),
    ("<b>x</b><ol><li>y</li></ol>", "<b>x</b><ol>y</ol>"),
    ("<article>x</article>", "x</article>"),
    ('<br class="c">x', '<br class="c">x'),
    ('<b data-block-key="k">x</b>', "<b >x</b>"),
    (" a \u001fb\n", "a b"),
    ("<p></p>", ""),
    ("<<p>a>x", "x"),
    ("<<a>p>x", "<p>x"),
    ("<H2 class='t'>Title</h2>", "Title"),
    ("x 　y", "x y"),
    ("a​b", "a​b"),
]

STEP_CASES = {
    "strip_tags": [("<P>a</P><div x>b</div>", "ab"), ("<pre>x</pre>", "x</pre>"), ("<br/ >x", "<br/ >x")],
    "strip_block_keys": [('<p data-block-key="a1">x', "<p >x"), ('DATA-BLOCK-KEY="q"y', "y")],
    "squash_whitespace": [(" a \t\n b ", "a b"), (" x ", "x"), ("", "")],
    "semicolon_bullets": [("a ; b", "a\n• b"), ("a;;b", "a\n• \n• b"), ("x ; y", "x\n• y")],
    "normalize_bullets": [("  • a", "• a"), ("x\n •  y", "x\n• y"), ("a • b", "a • b"), ("•\n•x", "• • x")],
}


@pytest.fixture(scope="module")
def cases_df(spark):
    rows = [(i, a) for i, (a, _) in enumerate(CASES)] + [(len(CASES), None)]
    return spark.createDataFrame(rows, "i int, text string")


def test_clean_text_cases(cases_df):
    got = {r["i"]: r["out"] for r in cases_df.select("i", T.clean_text("text").alias("out")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]
    assert got[len(CASES)] is None


def test_clean_string_cases():
    for text, expected in CASES:
        assert T.clean_string(text) == expected, text


@pytest.mark.parametrize("step", sorted(STEP_CASES))
def test_single_steps(spark, step):
    fn = getattr(T, step)
    df = spark.createDataFrame([(a,) for a, _ in STEP_CASES[step]], "text string")
    got = [r[0] for r in df.select(fn("text")).collect()]
    assert got == [b for _, b in STEP_CASES[step]]


def test_not_idempotent():
    once = T.clean_string("a ; b")
    assert T.clean_string(once) != once


def test_spark_and_task_versions_agree(spark, sf001):
    fields = E.text_fields(spark, sf001).select("value", T.clean_text("value").alias("jvm"))
    rows = fields.collect()
    assert rows
    for r in rows:
        assert T.clean_string(r["value"]) == r["jvm"]


@pytest.mark.parametrize(
    "name",
    ["clean_text", "strip_tags", "strip_block_keys", "squash_whitespace", "semicolon_bullets", "normalize_bullets"],
)
def test_text_jobs_match_sql(spark, sf001, name):
    con = duckdb.connect()
    con.execute(f"create view exports as select * from '{sf001}/exports.parquet'")
    sql = getattr(E, f"{name.upper()}_SQL")
    expected = sorted(con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in getattr(E, name)(spark, sf001).collect())
    assert got == expected


def test_whitespace_class_is_python_space():
    import re

    ws = re.compile(T.whitespace_class("python"))
    for cp in range(0x3001):
        assert bool(ws.fullmatch(chr(cp))) == chr(cp).isspace(), hex(cp)
