"""Structured Streaming jobs over captured responses as they arrive.

Both jobs read ``responses`` with ``readStream`` and write through
``foreachBatch`` into a folder with one sub-folder per micro-batch
(``batch=<id>``, under ``crawl_id=<c>`` for the detail table). A replayed
batch overwrites only what it wrote itself, and Spark's
checkpoint records which batches committed, so a job restarted after a stop
neither loses nor repeats rows.

* :func:`start_detail_ingest`: successful detail responses, pruned with
  pass 1, one row per ``(crawl_id, url)``: the earliest capture wins (ties by
  the smaller body). Each batch appends its own earliest captures and
  readers resolve a key over all batches with :func:`detail_table`.
* :func:`start_fetch_counts`: running per-crawl counts of detail requests by
  outcome, kept by Spark's state store (one small row per crawl).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import json as J
from tessera.operators.listing import answered_details
from tessera.operators.records import prune_records
from tessera.rules import Rules

RESPONSES_SCHEMA = (
    "crawl_id string, url string, page_offset bigint, status int, body string, fetched_at timestamp"
)


def response_stream(
    spark: SparkSession, folder: str, name_glob: str = "*", files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of ``responses`` in ``folder`` (those matching ``name_glob``) read as a stream.

    New files that land in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(RESPONSES_SCHEMA).option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _earliest(answered: DataFrame) -> DataFrame:
    """``crawl_id, url, body, fetched_at``: per URL, the earliest capture whose body is
    a JSON object, ties by the smaller body.

    Validity is the first key of one ``min`` over the captures, so bodies are
    checked inside the aggregation (not in a filter pushed to the scan), and a
    URL without a valid capture drops out.
    """
    ranked = F.struct(
        (~J.is_object_text("body")).alias("bad"),
        F.col("fetched_at").alias("fetched_at"),
        F.col("body").alias("body"),
    )
    return (
        answered.groupBy("crawl_id", "url")
        .agg(F.min(ranked).alias("r"))
        .where(~F.col("r.bad"))
        .select("crawl_id", "url", "r.body", "r.fetched_at")
    )


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id}"


DETAIL_SCHEMA = "crawl_id string, url string, id bigint, fetched_at timestamp, body string, record string"


def start_detail_ingest(
    stream: DataFrame,
    rules: Rules,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting successful details from the ``responses`` stream.

    Each micro-batch keeps, per ``(crawl_id, url)``, its earliest capture, prunes
    it with pass 1 and appends it under ``crawl_id=<c>/batch=<id>``. Nothing held
    is read back; :func:`detail_table` picks the earliest of all batches. A batch
    replayed after a stop overwrites only its own partitions.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = _earliest(answered_details(batch))
        pruned = prune_records(candidates, rules, doc="body")
        out = pruned.select(
            "crawl_id",
            "url",
            J.bigint_at(J.parse("record"), "id").alias("id"),
            "fetched_at",
            "body",
            "record",
            F.lit(batch_id).cast("long").alias("batch"),
        )
        (
            out.hint("rebalance", "crawl_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("crawl_id", "batch")
            .parquet(table_dir)
        )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def detail_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """``crawl_id, url, id, fetched_at, record``: one row per key, the earliest capture."""
    rows = spark.read.schema(f"{DETAIL_SCHEMA}, batch long").parquet(table_dir)
    first = Window.partitionBy("crawl_id", "url").orderBy("fetched_at", "body", "batch")
    return (
        rows.withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") == 1)
        .select("crawl_id", "url", "id", "fetched_at", "record")
    )


def fetch_count_updates(stream: DataFrame) -> DataFrame:
    """The running per-crawl aggregate of detail requests by outcome."""
    details = stream.where(F.col("page_offset").isNull())
    ok = F.coalesce(F.col("status") < 400, F.lit(False)) & J.is_object_text("body")
    return details.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(ok).alias("ok"),
        F.count_if(F.col("status") == 429).alias("throttled"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


COUNT_SCHEMA = "crawl_id string, requests bigint, ok bigint, throttled bigint, last_fetched_at timestamp"


def start_fetch_counts(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the running counts; each batch writes the crawls whose counts changed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))

    writer = (
        fetch_count_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def fetch_count_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """``crawl_id, requests, ok, throttled, failed, last_fetched_at``: the latest counts per crawl."""
    rows = spark.read.schema(f"{COUNT_SCHEMA}, batch long").parquet(table_dir)
    latest = Window.partitionBy("crawl_id").orderBy(F.desc("batch"))
    return (
        rows.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .select(
            "crawl_id",
            "requests",
            "ok",
            "throttled",
            (F.col("requests") - F.col("ok")).alias("failed"),
            "last_fetched_at",
        )
    )
