"""Rule-driven rewrites of JSON records, run by Spark tasks over Arrow batches.

A record is a JSON object of any depth. Every cleaning pass of this library is
one :class:`TreeRule`: which keys to drop, what counts as a media object,
whether nulls and empty collections go, whether strings are cleaned, and what
to do with the root. :func:`rewrite_rows` applies a rule to a DataFrame
with ``mapInArrow``, so Spark splits the rows into partitions and tasks
rewrite them in Arrow batches with no shuffle.

Why not built-in expressions: a JSON tree of unbounded depth needs recursion.
Unrolling it into ``VARIANT`` higher-order functions costs seconds of
planning per query at depth 8, fails analysis beyond about 10 levels and runs
an order of magnitude slower than this walker. The walker stays a small,
general helper; everything around it (parsing checks, de-duplication,
joins, windows, aggregation) is Spark.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions import text as _text
from tessera.functions.text import clean_string

# Tasks receive the walker and the text recipe by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(_text)

# Nested levels that a record may have. A deeper one fails the task instead of being dropped.
MAX_DEPTH = 9000

# Records that a task holds as Python objects at a time.
RECORDS = 64

# Reasons why a record has no rewritten value.
NOT_OBJECT = "not_object"
MEDIA_ROOT = "media_root"
EMPTY = "empty"


@dataclass(frozen=True)
class TreeRule:
    """One rewrite of a JSON tree, applied to every object and list in it.

    Objects:
      * ``deny_keys``: keys dropped with their whole value, at every depth.
      * ``drop_null_fields``: drop a key whose value is ``null``.
      * ``drop_media_fields``: drop a key whose value is a media object.
      * ``drop_empty_fields``: after rewriting a value, drop the key when the
        value is ``{}`` or ``[]``; this cascades upward.

    Lists:
      * ``drop_null_elements`` / ``drop_media_elements``: drop such elements.
      * ``drop_empty_object_elements``: drop an object element that is ``{}``
        after rewriting.
      * ``descend_nested_lists``: rewrite lists inside lists (else copy them).

    Media: an object is a media object when it holds at least ``media_quorum``
    of ``media_keys`` (present even with a null value); quorum 0 disables it.

    Leaves: ``clean_strings`` applies the rich-text recipe to every string.

    Root: ``reject_media_root`` rejects a root that is a media object;
    ``keep_root_keys`` keeps only those top-level keys (None keeps all);
    ``reject_empty_root`` rejects a root that ends with no key;
    ``clean_root_keys`` limits ``clean_strings`` to those top-level fields (None
    cleans all). Cleaning never removes a string, so the same records are rejected.
    """

    deny_keys: frozenset[str] = field(default_factory=frozenset)
    media_keys: frozenset[str] = field(default_factory=frozenset)
    media_quorum: int = 0
    drop_null_fields: bool = False
    drop_media_fields: bool = False
    drop_empty_fields: bool = False
    drop_null_elements: bool = False
    drop_media_elements: bool = False
    drop_empty_object_elements: bool = False
    descend_nested_lists: bool = True
    clean_strings: bool = False
    reject_media_root: bool = False
    keep_root_keys: frozenset[str] | None = None
    reject_empty_root: bool = False
    clean_root_keys: frozenset[str] | None = None

    def is_media(self, value: object) -> bool:
        if self.media_quorum <= 0 or not isinstance(value, dict):
            return False
        hits = 0
        for key in self.media_keys:
            if key in value:
                hits += 1
                if hits >= self.media_quorum:
                    return True
        return False


def _rewrite(value: object, rule: TreeRule) -> object:
    if isinstance(value, dict):
        out: dict = {}
        for key, child in value.items():
            if key in rule.deny_keys:
                continue
            if child is None:
                if not rule.drop_null_fields:
                    out[key] = None
                continue
            if rule.drop_media_fields and rule.is_media(child):
                continue
            new = _rewrite(child, rule)
            if rule.drop_empty_fields and isinstance(new, (dict, list)) and not new:
                continue
            out[key] = new
        return out
    if isinstance(value, list):
        items: list = []
        for child in value:
            if child is None:
                if not rule.drop_null_elements:
                    items.append(None)
                continue
            if rule.drop_media_elements and rule.is_media(child):
                continue
            if isinstance(child, list) and not rule.descend_nested_lists:
                items.append(child)
                continue
            new = _rewrite(child, rule)
            if rule.drop_empty_object_elements and isinstance(new, dict) and not new:
                continue
            items.append(new)
        return items
    if rule.clean_strings and type(value) is str:
        return clean_string(value)
    return value


class Number(str):
    """A number beyond the range of a float, kept as it was written."""

    mark = "\ue000number:"  # of a private character: no text starts so

    @classmethod
    def read(cls, written: str) -> float | Number:
        value = float(written)
        return cls(cls.mark + written) if math.isinf(value) else value


_NUMBERS = re.compile(f'"{Number.mark}([^"]*)"')


def _no_constants(token: str) -> float:
    raise ValueError(f"not JSON: {token}")


def parse_object(text: str | None) -> dict | None:
    """The JSON object in ``text``, or None when it is not one (strict JSON)."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_no_constants, parse_float=Number.read)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def dump(value: object) -> str:
    """Compact JSON text that keeps non-ASCII characters as they are.

    Half a surrogate pair, such as a text cut inside an emoji leaves, has no UTF-8
    form and keeps its JSON escape.
    """
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    if Number.mark in text:
        text = _NUMBERS.sub(r"\1", text)
    return text.encode("utf-8", "backslashreplace").decode()


def rewrite_record(text: str | None, rule: TreeRule) -> tuple[str | None, str | None]:
    """Rewrite one JSON record; returns ``(record, reason)``.

    ``record`` is the rewritten object as JSON text, or None with ``reason``
    one of ``not_object``, ``media_root`` or ``empty``.
    """
    root = parse_object(text)
    if root is None:
        return None, NOT_OBJECT
    if rule.reject_media_root and rule.is_media(root):
        return None, MEDIA_ROOT
    if rule.keep_root_keys is not None:  # first, so that only kept fields are cleaned
        root = {k: v for k, v in root.items() if k in rule.keep_root_keys}
    read = rule.clean_root_keys
    if rule.clean_strings and read is not None:
        as_is = replace(rule, clean_strings=False)
        out = _rewrite({k: v for k, v in root.items() if k not in read}, as_is)
        out |= _rewrite({k: v for k, v in root.items() if k in read}, rule)
    else:
        out = _rewrite(root, rule)
    if rule.reject_empty_root and not out:
        return None, EMPTY
    return dump(out), None


def few_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``RECORDS`` at a time, so a worker's memory doesn't follow the size of a batch."""
    for batch in batches:
        for start in range(0, len(batch), RECORDS):
            yield batch.slice(start, RECORDS)


def rewrite_batches(batches: Iterator[pa.RecordBatch], doc: str, rule: TreeRule) -> Iterator[pa.RecordBatch]:
    """Rewrite the ``doc`` column of Arrow batches; other columns pass through untouched."""
    sys.setrecursionlimit(max(sys.getrecursionlimit(), MAX_DEPTH))
    for batch in few_records(batches):
        records: list[str | None] = []
        reasons: list[str | None] = []
        for text in batch.column(doc).to_pylist():
            record, reason = rewrite_record(text, rule)
            records.append(record)
            reasons.append(reason)
        columns = batch.columns + [pa.array(records, pa.string()), pa.array(reasons, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names + ["record", "reason"])


def rewrite_rows(df: DataFrame, doc: str, rule: TreeRule) -> DataFrame:
    """``df`` with ``record`` and ``reason`` added: column ``doc`` (JSON text) rewritten by ``rule``.

    Runs as ``mapInArrow``: tasks rewrite their partition in Arrow batches, a
    narrow step with no shuffle. Being its own plan node, the rewrite runs
    exactly once per row: a later filter on ``reason`` cannot be pushed below
    it as a second copy, and Spark can reuse a shuffle that follows it. The
    other columns stay in Arrow form, so 64-bit ids and timestamps pass exactly.
    """
    source = doc
    if doc in ("record", "reason"):
        # Rewriting a column that the result replaces: it travels as ``_doc``.
        df = df.withColumnRenamed(doc, "_doc")
        source = "_doc"
    if "record" in df.columns or "reason" in df.columns:
        raise ValueError("the input already has a record or reason column")
    schema = StructType(
        df.schema.fields + [StructField("record", StringType()), StructField("reason", StringType())]
    )
    out = df.mapInArrow(lambda batches: rewrite_batches(batches, source, rule), schema)
    return out.drop("_doc") if source != doc else out


def frozen(names: Iterable[str] | None) -> frozenset[str] | None:
    """A frozen set of ``names``, or None."""
    return None if names is None else frozenset(names)
