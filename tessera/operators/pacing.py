"""How often a crawler is throttled at each request rate, and whether asking again helps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.facets import share

#: Windows of time that are counted in one go; a long crawl is cut into so many at a time.
WINDOWS = 360


def crawl_pacing(responses: DataFrame, seconds: int = 10) -> DataFrame:
    """``load, requests, throttled, pct, recovered``: requests by the load they were sent under.

    A request's load is the number of requests of its crawl in the ``seconds`` up to it, those of
    the same moment included. ``throttled`` were answered with status 429; ``recovered`` are those of them whose
    URL the crawl got later. Rows that are equal in every column are one request.

    A crawl is cut into stretches of time. Each also gets the requests of the last ``seconds`` before it,
    so even one crawl with most of the rows is counted in many tasks.
    """
    once = responses.select(
        "crawl_id", "url", "page_offset", "status", F.sha2("body", 256).alias("body"), F.unix_micros("fetched_at").alias("at")
    ).distinct()
    reach = seconds * 1_000_000
    stretch = F.floor(F.col("at") / F.lit(reach * WINDOWS))
    tail = F.floor((F.col("at") + reach) / F.lit(reach * WINDOWS))
    spread = once.withColumn("own", stretch).withColumn("stretch", F.explode(F.array_distinct(F.array(stretch, tail))))
    before = Window.partitionBy("crawl_id", "stretch").orderBy("at").rangeBetween(-reach, Window.currentRow)
    loaded = spread.withColumn("load", F.count("*").over(before)).where("own = stretch")

    got = once.where("status < 400").groupBy("crawl_id", "url").agg(F.max("at").alias("got_at"))
    throttled = loaded.where("status = 429").join(got, ["crawl_id", "url"], "left")
    others = loaded.where("status is null or status != 429")
    rows = others.select("load", F.lit(0).alias("throttled"), F.lit(0).alias("recovered")).union(
        throttled.select("load", F.lit(1), F.coalesce(F.col("got_at") > F.col("at"), F.lit(False)).cast("int"))
    )
    counts = rows.groupBy("load").agg(
        F.count("*").alias("requests"), F.sum("throttled").alias("throttled"), F.sum("recovered").alias("recovered")
    )
    return counts.select("load", "requests", "throttled", share("throttled", "requests").alias("pct"), "recovered")
