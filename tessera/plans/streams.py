"""Streaming jobs over the captured responses, run to completion.

Each job reads the ``responses`` files of a data folder as a stream, processes
everything available (``availableNow``) and returns the resulting table. The
same functions run continuously on a cluster when started without
``available_now``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import output_dir
from tessera.sources.tables import read_rules, table_path
from tessera.streaming.responses import (
    detail_table,
    fetch_count_table,
    response_stream,
    start_detail_ingest,
    start_fetch_counts,
)


def _arriving(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``responses`` table as a stream, whether it is one file or a folder of files."""
    return response_stream(spark, table_path(data_dir, "{responses}"))  # a pattern: Spark streams no path of a single file


def stream_detail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, url, id, fetched_at, record``: details ingested from the response stream."""
    out = output_dir(spark, "stream_detail_ingest")
    query = start_detail_ingest(
        _arriving(spark, data_dir),
        read_rules(spark, data_dir),
        f"{out}/table",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    return detail_table(spark, f"{out}/table")


def stream_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``crawl_id, requests, ok, throttled, failed, last_fetched_at`` over the response stream."""
    out = output_dir(spark, "stream_fetch_counts")
    query = start_fetch_counts(_arriving(spark, data_dir), f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return fetch_count_table(spark, f"{out}/table")
