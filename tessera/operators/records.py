"""Operators on JSON records: pruning, cleaning and the single rewrite steps.

Each operator takes a DataFrame with a JSON text column and returns it with a
``record`` column (the rewritten record as JSON text) and, where records can
be refused, a ``reason`` column. All of them are narrow projections: no
shuffle, one pass over the rows, partition-local.

Two passes exist and differ on purpose (see :mod:`tessera.rules`):

* ``prune_records``: pass 1, run on captured details at crawl time.
* ``clean_records``: pass 2, run on exported or pruned records.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.functions.tree import (
    EMPTY,
    MEDIA_ROOT,
    NOT_OBJECT,
    TreeRule,
    frozen,
    rewrite_rows,
)
from tessera.rules import Rules

REJECT_REASONS = (NOT_OBJECT, MEDIA_ROOT, EMPTY)


def apply_rule(df: DataFrame, rule: TreeRule, doc: str = "doc", keep_rejected: bool = False) -> DataFrame:
    """Add ``record`` and ``reason`` by rewriting column ``doc`` with ``rule``.

    Rows whose ``doc`` is not a JSON object are dropped unless
    ``keep_rejected`` is set; other rejected rows keep a null ``record``.
    """
    out = rewrite_rows(df, doc, rule)
    if not keep_rejected:
        out = out.where(F.col("reason").isNull() | (F.col("reason") != NOT_OBJECT))
    return out


def _rewritten(df: DataFrame, rule: TreeRule, doc: str) -> DataFrame:
    return apply_rule(df, rule, doc).drop("reason")


def drop_keys(df: DataFrame, names: Iterable[str], doc: str = "doc") -> DataFrame:
    """Remove the keys ``names`` (exact, case-sensitive) from every object at any depth."""
    return _rewritten(df, TreeRule(deny_keys=frozenset(names)), doc)


def drop_media_any(df: DataFrame, media_keys: Iterable[str], doc: str = "doc") -> DataFrame:
    """Remove fields whose value is an object holding any one of ``media_keys``.

    List elements and the root are never removed; their own fields are tested.
    """
    rule = TreeRule(media_keys=frozenset(media_keys), media_quorum=1, drop_media_fields=True)
    return _rewritten(df, rule, doc)


def drop_media_quorum(
    df: DataFrame, media_keys: Iterable[str], quorum: int = 2, doc: str = "doc"
) -> DataFrame:
    """Remove objects holding at least ``quorum`` of ``media_keys``, wherever they sit.

    Such fields and list elements go; a root that is such an object gives a
    null ``record``.
    """
    rule = TreeRule(
        media_keys=frozenset(media_keys),
        media_quorum=quorum,
        drop_media_fields=True,
        drop_media_elements=True,
        reject_media_root=True,
    )
    return _rewritten(df, rule, doc)


def drop_nulls(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Remove fields whose value is JSON null; list elements stay."""
    return _rewritten(df, TreeRule(drop_null_fields=True), doc)


def drop_empty(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Remove fields whose value is ``{}`` or ``[]``, cascading upward.

    List elements are never removed; a root that ends empty stays ``{}``.
    """
    return _rewritten(df, TreeRule(drop_empty_fields=True), doc)


def compact_arrays(df: DataFrame, media_keys: Iterable[str], quorum: int = 2, doc: str = "doc") -> DataFrame:
    """Remove null elements and media objects from every list, keeping order."""
    rule = TreeRule(
        media_keys=frozenset(media_keys),
        media_quorum=quorum,
        drop_null_elements=True,
        drop_media_elements=True,
    )
    return _rewritten(df, rule, doc)


def clean_all_strings(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Apply the rich-text recipe to every string value at any depth."""
    return _rewritten(df, TreeRule(clean_strings=True), doc)


def keep_fields(df: DataFrame, allowed: Iterable[str], doc: str = "doc") -> DataFrame:
    """Keep only the ``allowed`` top-level keys of each record; rows that hold no JSON object drop out."""
    fields = J.with_value(df, "_fields", J.as_object(J.parse_captured(doc))).where("_fields is not null")
    names = F.array(*(F.lit(name) for name in sorted(allowed))).cast("array<string>")
    kept = F.map_filter("_fields", lambda key, value: F.array_contains(names, key))
    return fields.withColumn("record", F.to_json(kept)).drop("_fields")


def prune_records(df: DataFrame, rules: Rules, doc: str = "body") -> DataFrame:
    """Pass 1 over captured detail records (see :meth:`Rules.prune_rule`)."""
    return _rewritten(df, rules.prune_rule(), doc)


def label_rejects(df: DataFrame, rules: Rules, doc: str = "doc", read: Iterable[str] | None = None) -> DataFrame:
    """Pass 2 over every row: ``record`` when kept, else null with a ``reason``.

    ``read`` names the top-level fields whose text the caller reads; the others'
    text stays uncleaned, which saves most of the work. None cleans all.

    ``reason`` is ``not_object`` (not a JSON object), ``media_root`` (the root
    holds two or more media keys) or ``empty`` (nothing left after cleaning).
    """
    return apply_rule(df, replace(rules.clean_rule(), clean_root_keys=frozen(read)), doc, keep_rejected=True)


def clean_records(df: DataFrame, rules: Rules, doc: str = "doc") -> DataFrame:
    """Pass 2, kept records only (see :meth:`Rules.clean_rule`)."""
    return label_rejects(df, rules, doc).where(F.col("reason").isNull()).drop("reason")
