"""What changed in a catalogue between consecutive crawls of the same listing.

A catalogue is refreshed by crawling it again. Comparing each finished crawl
with the finished crawl of the same listing before it tells which startups were
added, which dropped out and whose record changed. Records are compared by a
fingerprint of their parsed JSON, so key order and number spelling do not
count as a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import json as J


def crawl_pairs(crawls: DataFrame) -> DataFrame:
    """``site, crawl_id, previous_crawl_id``: each finished crawl and the one of its listing before it.

    A listing is a site in one locale and page type. Its crawls are ordered by
    ``started_at``, then ``crawl_id``; the first has a null ``previous_crawl_id``.
    """
    order = Window.partitionBy("site", "locale", "content_type").orderBy("started_at", "crawl_id")
    return crawls.where(F.col("outcome") == "finished").select(
        "site", "crawl_id", F.lag("crawl_id").over(order).alias("previous_crawl_id")
    )


def fingerprints(records: DataFrame) -> DataFrame:
    """``crawl_id, id, fp``: one fingerprint per startup and crawl.

    ``records`` has ``crawl_id, seq, id, record``. A startup listed twice in a
    crawl counts with its first listing (smallest ``seq``). The fingerprint is
    a hash of the record as canonical JSON (keys sorted by the variant form).
    """
    fp = F.sha2(F.to_json(J.parse("record")), 256)
    keyed = records.where(F.col("id").isNotNull()).select("crawl_id", "id", "seq", fp.alias("fp"))
    return keyed.groupBy("crawl_id", "id").agg(F.min_by("fp", "seq").alias("fp"))


CHANGES = ("added", "dropped", "changed")


def record_changes(items: DataFrame, records: DataFrame, crawls: DataFrame) -> DataFrame:
    """``site, crawl_id, previous_crawl_id, id, change`` for every startup that differs.

    ``change`` is ``added`` (listed now, not before), ``dropped`` (listed
    before, not now) or ``changed`` (listed in both with a different record).
    ``items`` are the kept listing items. A startup whose detail could not be
    fetched is still listed, so it is neither added nor dropped, and without both
    records no change is known. First crawls of a listing give no row. Both sides are
    keyed by ``(crawl pair, id)``, so a crawl holding many records is spread
    over all tasks; the pairs are one row per crawl.
    """
    pairs = crawl_pairs(crawls).where(F.col("previous_crawl_id").isNotNull())
    listed = items.where(F.col("id").isNotNull()).select("crawl_id", "id").distinct()
    prints = listed.join(fingerprints(records), ["crawl_id", "id"], "left")
    current = prints.withColumn("now", F.lit(True)).join(pairs, "crawl_id")
    before = prints.select(
        F.col("crawl_id").alias("previous_crawl_id"), "id", F.col("fp").alias("previous_fp"), F.lit(True).alias("before")
    ).join(pairs, "previous_crawl_id")
    both = current.join(before, ["site", "crawl_id", "previous_crawl_id", "id"], "full")
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("now").isNull(), "dropped")
        .when(F.col("fp") != F.col("previous_fp"), "changed")
    )
    return both.select("site", "crawl_id", "previous_crawl_id", "id", change.alias("change")).where(
        F.col("change").isNotNull()
    )
