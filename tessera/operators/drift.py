"""When each field of the captured records was seen, at any depth, to notice changes of the API."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.tree import Number, few_records, parse_object
from tessera.rules import Rules

TYPES = {dict: "dict", list: "list", bool: "bool", int: "int", float: "float", Number: "float", str: "str", type(None): "NoneType"}


def fields_of(record: dict) -> set[tuple[tuple[str, ...], str]]:
    """Each key path of ``record`` with the type name of its value; lists add nothing to a path."""
    found: set[tuple[tuple[str, ...], str]] = set()
    todo: list[tuple[tuple[str, ...], object]] = [((), record)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            for key, child in value.items():
                found.add(((*path, key), TYPES[type(child)]))
                todo.append(((*path, key), child))
        elif isinstance(value, list):
            todo += [(path, child) for child in value]
    return found


def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``path, type, at`` for every field of each ``body``."""
    for batch in few_records(batches):
        paths, types, times = [], [], []
        for body, at in zip(batch.column("body"), batch.column("at").to_pylist()):
            for path, kind in fields_of(parse_object(body.as_py()) or {}):
                paths.append([key.encode("utf-8", "replace").decode() for key in path])  # half a surrogate pair has no UTF-8 form
                types.append(kind)
                times.append(at)
        columns = [pa.array(paths, pa.list_(pa.string())), pa.array(types, pa.string()), pa.array(times, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["path", "type", "at"])


def field_drift(details: DataFrame, rules: Rules) -> DataFrame:
    """``path, type, captures, first_seen, last_seen, handling`` for every field of the captures ``details``.

    Repeated rows count once; bodies that are no JSON object are left out. ``handling`` tells what the
    cleaning rules do with a field: ``denied`` by a key on its path, ``unlisted`` at the top, or ``allowed``.
    """
    rows = details.distinct().select("body", F.unix_micros("fetched_at").alias("at"))
    fields = rows.mapInArrow(listed, "path array<string>, type string, at long")
    seen = fields.groupBy("path", "type").agg(F.count("*").alias("captures"), F.min("at").alias("a"), F.max("at").alias("b"))
    dropped = F.array(*(F.lit(k) for k in sorted(rules.prune_deny | rules.clean_deny))).cast("array<string>")
    denied = F.arrays_overlap("path", dropped)
    unlisted = ~F.col("path")[0].isin(*sorted(rules.allow))
    return seen.select(
        "path",
        "type",
        "captures",
        F.timestamp_micros("a").alias("first_seen"),
        F.timestamp_micros("b").alias("last_seen"),
        F.when(denied, "denied").when(unlisted, "unlisted").otherwise("allowed").alias("handling"),
    )
