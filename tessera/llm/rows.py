"""Helpers that the text operators share: per-row results and written stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Rows that are held as Python objects at a time.
ROWS = 256

Columns = list  # one list or Arrow array per result field


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with leading underscores until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def with_result(
    df: DataFrame,
    column: str,
    result: str,
    fields: str,
    compute: Callable[[list[str]], Columns] | Callable[[pa.Array], Columns],
    keep_column: bool = True,
    as_arrow: bool = False,
    rows: int = ROWS,
) -> DataFrame:
    """``df`` with a struct column ``result`` computed from the texts of ``column``.

    ``fields`` is the struct's DDL. ``compute`` gets the texts of one Arrow batch
    (null read as empty), or with ``as_arrow`` the column's Arrow array as it is, and
    returns the values field by field; it gets up to ``rows`` at a time. The step is
    narrow: no shuffle, and each text is seen once, whole. ``keep_column=False``
    leaves the text out of the output. A column that is called ``result`` already is replaced.
    """
    kind = StructType.fromDDL(fields)
    left_out = {result.lower()} if keep_column else {result.lower(), column.lower()}
    keep_at = [i for i, name in enumerate(df.columns) if name.lower() not in left_out]
    kept = [df.schema.fields[i] for i in keep_at]
    types = [f.type for f in to_arrow_schema(kind)]
    names = [f.name for f in kind.fields]
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, rows) for b in batches for i in range(0, len(b), rows)):
            texts = batch.column(at) if as_arrow else ["" if t is None else t for t in batch.column(at).to_pylist()]
            values = [
                v if isinstance(v, pa.Array) else pa.array(v, t)
                for v, t in zip(compute(texts), types, strict=True)
            ]
            struct = pa.StructArray.from_arrays(values, names)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in keep_at), struct],
                [*(batch.schema.names[i] for i in keep_at), result],
            )

    schema = StructType([*kept, StructField(result, kind)])
    return df.mapInArrow(run, schema)
