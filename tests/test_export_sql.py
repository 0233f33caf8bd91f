"""Export jobs against the DuckDB SQL that states their results, on the
sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from rowcheck import diff
from tessera.plans import exports as E

CASES = {
    "union_batches": (E.union_batches, E.UNION_BATCHES_SQL),
    "clean_text": (E.clean_text, E.CLEAN_TEXT_SQL),
    "strip_tags": (E.strip_tags, E.STRIP_TAGS_SQL),
    "strip_block_keys": (E.strip_block_keys, E.STRIP_BLOCK_KEYS_SQL),
    "squash_whitespace": (E.squash_whitespace, E.SQUASH_WHITESPACE_SQL),
    "semicolon_bullets": (E.semicolon_bullets, E.SEMICOLON_BULLETS_SQL),
    "normalize_bullets": (E.normalize_bullets, E.NORMALIZE_BULLETS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_export_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    only_spark, only_sql = diff(job(spark, data_dir), sql, data_dir)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
