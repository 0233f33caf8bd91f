"""Reading and writing JSON records.

* :func:`read_records` reads files that each hold one JSON array of records
  (one row per element) or JSON Lines (one row per line).
* :func:`write_records` writes records as JSON Lines, replacing the folder.
* :func:`write_profile` writes a profile as one JSON object.

A JSON array file has no place to split it, so each is read by one task, element
by element, and must fit in a string (2 GB). Prefer JSON Lines for large exports,
which Spark splits freely. A file that is not one whole array fails the read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import json as J

#: Array elements held at a time.
ELEMENTS = 1000
_SPACE = re.compile(r"[ \t\r\n]*")

PROFILE_SCHEMA = (
    "total_startups bigint, fields_per_startup int, common_fields array<string>, "
    "field_usage map<string,bigint>, sample_startup map<string,string>"
)


def _file_name(path_col) -> F.Column:
    base = F.regexp_extract(path_col, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.(json|jsonl|ndjson)$", "")


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` when ``path`` does not exist."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"input path does not exist: {path}")


def read_elements(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """Every element of the input: ``file, pos, record, is_object``.

    ``file`` is the file name without its extension; ``pos`` is the 0-based
    position in the array (or the line number for JSON Lines).
    """
    require_path(spark, path)
    place = _file_name(F.col("_metadata.file_path")).alias("file")
    if lines:
        raw = (
            spark.read.text(path)
            .select(place, F.col("_metadata.file_block_start").alias("_block"), F.col("value"))
            .where(F.trim("value") != "")
            .withColumn("_order", F.monotonically_increasing_id())
        )
        # Lines are numbered within each split of a file; the splits before it are counted first.
        blocks = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"))
        before = F.sum("_n").over(Window.partitionBy("file").orderBy("_block")) - F.col("_n")
        within = F.row_number().over(Window.partitionBy("file", "_block").orderBy("_order")) - 1
        numbered = raw.withColumn("_within", within).join(
            blocks.select("file", "_block", before.alias("_before")), ["file", "_block"]
        )
        v = J.parse_captured("value")
        return numbered.select(
            "file",
            (F.col("_before") + F.col("_within")).cast("bigint").alias("pos"),
            F.when(v.isNotNull(), F.col("value")).alias("record"),
            J.is_object_text("value").alias("is_object"),
        )
    whole = spark.read.text(path, wholetext=True).select(place, "value")
    return whole.mapInArrow(_array_elements, "file string, pos bigint, record string, is_object boolean")


def split_array(text: str, name: str) -> Iterator[str]:
    """The JSON text of each element of the array in ``text``; ``name`` is for the error when it is not a whole array."""
    decode = json.JSONDecoder(parse_constant=_refuse).raw_decode
    at = _SPACE.match(text).end()
    if text[at : at + 1] != "[":
        raise ValueError(f"{name}: not a JSON array")
    at = _SPACE.match(text, at + 1).end()
    more = text[at : at + 1] != "]"
    while more:
        try:
            _, end = decode(text, at)
        except ValueError as error:
            raise ValueError(f"{name}: the JSON array is broken at character {at}: {error}") from None
        yield text[at:end]
        at = _SPACE.match(text, end).end()
        more = text[at : at + 1] == ","
        if more:
            at = _SPACE.match(text, at + 1).end()
    if text[at : at + 1] != "]" or _SPACE.match(text, at + 1).end() != len(text):
        raise ValueError(f"{name}: the JSON array does not end where the file does")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _array_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of whole array files, a bounded number of them at a time."""
    names = ["file", "pos", "record", "is_object"]
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            elements = enumerate(split_array(text.as_py(), name))
            while chunk := list(islice(elements, ELEMENTS)):
                pos, records = zip(*chunk)
                objects = [r.startswith("{") for r in records]
                columns = [pa.array([name] * len(pos)), pa.array(pos, pa.int64()), pa.array(records), pa.array(objects)]
                yield pa.RecordBatch.from_arrays(columns, names)


def read_records(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """``file, pos, record``: the JSON objects of the input; other elements are skipped.

    Raises ``FileNotFoundError`` when ``path`` is missing. Count the skipped
    elements with :func:`skipped_elements`.
    """
    return read_elements(spark, path, lines).where("is_object").drop("is_object")


def skipped_elements(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """``file, skipped``: elements per file that are not JSON objects."""
    return (
        read_elements(spark, path, lines)
        .where(~F.col("is_object"))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("skipped"))
    )


def write_records(df: DataFrame, path: str, keys: tuple[str, ...] = ("export_id", "seq"), record: str = "record") -> None:
    """Write records as JSON Lines under ``path``, replacing what was there.

    Each line is ``{<keys>..., "record": <record>}`` with the record text kept
    byte for byte, so non-ASCII characters stay unescaped and absent fields
    stay absent.
    """
    head = F.to_json(F.struct(*[F.col(k) for k in keys]))
    line = F.concat(
        F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"record":'), F.col(record), F.lit("}")
    )
    (
        df.select(head.alias("_head"), F.col(record))
        .select(line.alias("value"))
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .text(path)
    )


def read_written_records(
    spark: SparkSession, path: str, schema: str = "export_id string, seq bigint"
) -> DataFrame:
    """Records written by :func:`write_records`: the key columns and ``record`` as JSON text.

    The record comes back as the exact text that was written.
    """
    return spark.read.schema(f"{schema}, record string").json(path)


def write_profile(profile: DataFrame, path: str) -> None:
    """Write the one-row profile as a single JSON object, replacing the folder."""
    profile.coalesce(1).write.mode("overwrite").json(path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """A profile written by :func:`write_profile`, with its schema."""
    return spark.read.schema(PROFILE_SCHEMA).json(path)
