"""Records saved for a crawl held against those its captured responses give."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.tree import few_records

RESULT = "crawl_id string, id bigint, status string, changed_fields array<string>"


def canonical(value: object) -> object:
    """A parsed JSON value in a form that is equal for equal values: keys in any order, ``1`` like ``1.0``, not like ``true``."""
    if isinstance(value, dict):
        return {key: canonical(child) for key, child in value.items()}
    if isinstance(value, list):
        return [canonical(child) for child in value]
    return (value,) if isinstance(value, bool) else value


def changed_fields(captured: str, saved: str) -> list[str]:
    """The top-level keys, sorted, that differ between two records or that only one holds."""
    a, b = (canonical(json.loads(text, parse_int=Decimal, parse_float=Decimal)) for text in (captured, saved))
    return sorted(key for key in a.keys() | b.keys() if key not in a or key not in b or a[key] != b[key])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_records(batches):
        status, changed = [], []
        for captured, saved in zip(batch.column("captured").to_pylist(), batch.column("saved").to_pylist()):
            fields = None if captured is None or saved is None else changed_fields(captured, saved)
            changed.append(fields)
            alone = "not_captured" if captured is None else "not_exported"
            status.append(alone if fields is None else "changed" if fields else "same")
        columns = [batch.column("crawl_id"), batch.column("id"), pa.array(status, pa.string())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(changed, pa.list_(pa.string()))], ["crawl_id", "id", "status", "changed_fields"]
        )


def reconcile(captured: DataFrame, saved: DataFrame) -> DataFrame:
    """``crawl_id, id, status, changed_fields`` for every startup on either side.

    ``captured`` (``crawl_id, id, seq, record``) counts with its largest ``seq``,
    ``saved`` (``crawl_id, id, exported_at, export_id, seq, record``) with its latest
    export. ``status`` is ``same``, ``changed``, ``not_exported`` or ``not_captured``.
    """
    keys = ["crawl_id", "id"]
    ours = captured.groupBy(*keys).agg(F.max_by("record", "seq").alias("captured"))
    theirs = saved.groupBy(*keys).agg(F.max_by("record", F.struct("exported_at", "export_id", "seq")).alias("saved"))
    return ours.join(theirs.hint("merge"), keys, "full").mapInArrow(_compare, RESULT)
