"""Quality selection by importance resampling: keep the texts that look like good ones.

Two generative models over hashed word n-grams are counted: one of the target
(texts labelled good) and one of the raw corpus. A text's log weight is the log
of the ratio of its likelihoods under the two. The selection draws k texts without
replacement, with probability by weight: Gumbel noise is added to each log weight
and the k largest sums are taken.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.rows import free_name, with_result
from tessera.sources.tables import written

#: Hashed n-grams fall into so many buckets; one more is for words that repeat the word before.
BUCKETS = 10_000
#: At most so many labelled texts of each kind are used: the good ones are the target, and both
#: set the size of the selection.
MAX_LABELLED = 20_000
#: How many bad texts kept are as harmful as one good text lost.
LOST_COST = 3
#: Scale of the noise. At 1 texts are drawn in proportion to their weight; lower values favour the heavier ones more.
TEMPERATURE = 0.25
SEED = 7

#: Words, and runs of signs.
TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]+")


def text_buckets(text: str) -> np.ndarray:
    """The buckets of the one- and two-word n-grams of ``text``."""
    tokens = TOKEN.findall(text.encode().lower())
    one = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) >> np.uint64(20)
    buckets = np.concatenate((one, two)) % np.uint64(BUCKETS)
    buckets[len(one) :][one[:-1] == one[1:]] = BUCKETS
    return buckets.astype(np.int64)


def count_buckets(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bucket counts of all of ``df`` (``text``, ``good``) and of its rows where ``good`` is true.

    Each task adds up its own texts, so at most ``BUCKETS + 1`` rows leave it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist()):
                found = text_buckets(text or "")
                np.add.at(raw, found, 1)
                if good:
                    np.add.at(target, found, 1)
        some = np.flatnonzero(raw)
        columns = [pa.array(some), pa.array(raw[some]), pa.array(target[some])]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "raw", "target"])

    counted = df.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    raw, target = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for bucket, r, t in counted.collect():  # BUCKETS + 1 rows at most
        raw[bucket], target[bucket] = r, t
    return raw, target


def log_ratio(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability in the target over that in the corpus.

    The target's counts are smoothed towards the corpus, so a bucket that a small
    target has not seen by chance weighs little. Without a target all ratios are 0.
    """
    if not target.sum():
        return np.zeros(len(raw))
    base = (raw + 1) / (raw + 1).sum()
    prior = 0.05 * target.sum() / len(raw) + 1
    near = (target + prior * len(raw) * base) / (target.sum() + prior * len(raw))
    return np.log(near / base)


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise by hash of ``key``: the same text gets the same noise in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12).cast("double") + 0.5) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def best_cut(good: list[float], bad: list[float]) -> float:
    """The weight from which texts are taken for good with the least harm, by the labelled ones; ``good`` is not empty."""
    both = sorted([(w, LOST_COST) for w in good] + [(w, -1) for w in bad])
    weights = np.array([w for w, _ in both])
    harm = np.cumsum([0, *(cost for _, cost in both)])[:-1]  # of a cut just below each weight
    first = np.concatenate(([True], weights[1:] > weights[:-1]))
    return float(weights[first][np.argmin(harm[first])])


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of ``column``, found by counting values in ever narrower ranges."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    bins = 1000
    above = 0  # values over `high`, of which fewer than k
    while high > low:
        step = (high - low) / bins
        at = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(step)), F.lit(bins - 1)).alias("bin")
        inside = df.where(F.col(column).between(low, high)).groupBy(at)
        found = inside.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(found, key=lambda r: -r["bin"]):
            if above + row["n"] >= k:
                if (row["low"], row["high"]) == (low, high):
                    return low
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def resample(
    df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
    max_labelled: int = MAX_LABELLED,
    temperature: float = TEMPERATURE,
    seed: int = SEED,
) -> DataFrame:
    """The selected keys of ``df`` with ``log_weight`` and ``draw`` (weight plus noise).

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad) for some rows. At most
    ``max_labelled`` of each, chosen by hash, are used; the corpus model counts every
    text. The size of the selection is the number of texts above the weight that best
    parts the labelled good texts from the bad. Without any good label nothing tells
    texts apart and all are selected. Null and empty texts weigh 0. Rows that repeat a
    key are drawn together when their texts are equal; a key labelled both ways counts as bad.
    """
    known = labels.where(F.col(quality).isin(0, 1) & F.col(key).isNotNull())
    known = known.groupBy(F.col(key).alias("key")).agg((F.min(quality) == 1).alias("good"))
    order = F.xxhash64("key", F.lit(seed))
    known = known.where("good").orderBy(order, "key").limit(max_labelled).union(
        known.where("not good").orderBy(order, "key").limit(max_labelled)
    )
    known = F.broadcast(written(known, "labelled"))  # at most 2 * max_labelled keys
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(known, "key", "left")
    weights = log_ratio(*count_buckets(docs.select("text", "good")))

    def weigh(texts: list[str]) -> list[list]:
        return [[float(weights[text_buckets(t)].sum()) for t in texts]]

    scored = with_result(docs, "text", "r", "log_weight double", weigh, keep_column=False)
    scored = scored.select("key", "good", F.col("r.log_weight").alias("log_weight"))
    scored = written(scored.withColumn("draw", F.col("log_weight") + temperature * gumbel(F.col("key"), seed)), "weights")
    labelled = scored.where("good is not null").groupBy("key", "good").agg(F.min("log_weight").alias("log_weight"))
    tried = labelled.collect()  # one row for each labelled key, however often it stands in `df`
    good = [r.log_weight for r in tried if r.good]
    if good:
        size = scored.where(F.col("log_weight") >= best_cut(good, [r.log_weight for r in tried if not r.good])).count()
        scored = scored.where(F.col("draw") >= kth_largest(scored, "draw", size))
    return scored.select(F.col("key").alias(key), "log_weight", "draw")


def keep_selected(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``df`` that :func:`resample` selects, with the columns of ``df``."""
    name = free_name(df, "selected_key")
    chosen = resample(df, labels, key, text, **options).select(F.col(key).alias(name)).distinct()
    return df.join(chosen, F.col(key).eqNullSafe(F.col(name)), "left_semi")
