"""Near-duplicate texts by SimHash: fingerprints within a few bits are linked.

Pairs within ``radius`` bits are found without comparing all pairs. The 64 bits
are cut into ``radius + 2`` blocks; two fingerprints within the radius agree on
at least two whole blocks, so they meet under one of the block pairs. Within such
a bucket fingerprints are compared bit-sliced: 64 of them lie across 64 words, one
word per bit position, and a carry-save counter adds up the differing bits of all
64 at once, stopping when every one has passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.rows import free_name, with_result
from tessera.operators.components import connected_components
from tessera.sources.tables import written

SEED = 42
#: Fingerprints of one bucket that are compared in one go; larger buckets are cut into pieces.
PIECE = 4096
#: Pieces of a bucket that a task compares with those after them.
BAND = 4
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)


def fingerprint(text: str, shingle: int) -> int:
    """A bit is set where over half the shingles' XXH64 hashes have it. No word gives zero."""
    words = text.encode().lower().split()  # of bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:count].tolist(), (last - 1).tolist())), np.dtype(">u8"), count
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, count, PIECE):
        votes += np.unpackbits(hashes[at : at + PIECE].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Groups of 64 fingerprints turned on their side: word ``[g, b]`` holds bit ``b`` of each of group ``g``."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")[:, :, 0]


def within(prints: np.ndarray, planes: np.ndarray, group: np.ndarray, lanes: np.ndarray, radius: int) -> tuple:
    """For each fingerprint the lanes of its plane group within ``radius`` bits, among ``lanes``.

    Returns the indexes of fingerprints with such lanes, and the lanes as bits.
    """
    width = (radius + 1).bit_length()
    at = np.flatnonzero(lanes)
    own, where, far = prints[at], group[at], ~lanes[at]
    # Counters start so that the carry out of the last one means "over the radius".
    start = (1 << width) - radius - 1
    counters = [np.full(len(at), ALL if start >> i & 1 else 0, np.uint64) for i in range(width)]
    for bit in range(64):
        carry = planes[where, bit] ^ (np.uint64(0) - (own >> np.uint64(bit) & ONE))
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        far |= carry
        if bit % 8 == 7:
            open_ = far != ALL
            if not open_.all():
                at, own, where, far = at[open_], own[open_], where[open_], far[open_]
                counters = [c[open_] for c in counters]
                if not len(at):
                    break
    return at, ~far


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links ``a``-``b`` connect, each node at most once on the left."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        x, y = root[left], root[right]
        apart = x != y
        if not apart.any():
            break
        left, right, x, y = left[apart], right[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


class Links:
    """Links found so far, thinned to a forest when many."""

    def __init__(self) -> None:
        self.a, self.b, self.size = [], [], 0

    def add(self, a: np.ndarray, lanes: np.ndarray, others: np.ndarray, first: np.ndarray) -> None:
        """Fingerprints ``a`` link with ``others[first + lane]`` for each lane set in ``lanes``."""
        if not len(a):
            return
        bits = np.unpackbits(lanes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(bits)
        self.a.append(a[row])
        self.b.append(others[first[row] + lane])
        self.size += len(row)
        if self.size > 1_000_000:
            self.thin()

    def thin(self) -> tuple[np.ndarray, np.ndarray]:
        if self.a:
            a, b = forest(np.concatenate(self.a), np.concatenate(self.b))
            self.a, self.b, self.size = [a], [b], len(a)
            return a, b
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)


def link_sorted(keys: np.ndarray, prints: np.ndarray, radius: int, links: Links) -> None:
    """Adds the links between fingerprints of equal key; ``keys`` are sorted."""
    index = np.arange(len(keys))
    end = np.searchsorted(keys, keys, "right")
    index = index[end > index + 1]  # all but the last of each key have others after them
    if not len(index):
        return
    planes = bit_planes(prints)
    group = index // 64
    while len(index):
        first = group * 64
        low = np.clip(index + 1 - first, 0, 64).astype(np.uint64)  # lanes from low ...
        high = np.clip(end[index] - first, 0, 64).astype(np.uint64)  # ... to before high
        upto = np.where(high == 64, ALL, (ONE << (high % np.uint64(64))) - ONE)
        below = np.where(low == 64, ALL, (ONE << (low % np.uint64(64))) - ONE)
        at, lanes = within(prints[index], planes, group, upto & ~below, radius)
        links.add(prints[index[at]], lanes, prints, first[at])
        group = group + 1
        more = group * 64 < end[index]
        index, group = index[more], group[more]


def link_across(left: np.ndarray, right: np.ndarray, radius: int, links: Links) -> None:
    """Adds the links between the fingerprints of two pieces of one bucket."""
    planes = bit_planes(right)
    for g in range(len(planes)):
        size = min(64, len(right) - g * 64)
        lanes = np.full(len(left), ALL if size == 64 else (1 << size) - 1, np.uint64)
        at, near = within(left, planes, np.full(len(left), g), lanes, radius)
        links.add(left[at], near, right, np.full(len(at), g * 64))


FOUND = "a long, b long, key long, piece int, prints binary"


def found_batch(links: Links, pieces: list[tuple[int, int, np.ndarray]] = ()) -> pa.RecordBatch:
    """A batch of ``FOUND``: rows with a link, then rows with a piece of a large bucket."""
    a, b = links.thin()
    n, m = len(a), len(pieces)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([*a.view(np.int64).tolist(), *[None] * m], pa.int64()),
            pa.array([*b.view(np.int64).tolist(), *[None] * m], pa.int64()),
            pa.array([*[None] * n, *(p[0] for p in pieces)], pa.int64()),
            pa.array([*[None] * n, *(p[1] for p in pieces)], pa.int32()),
            pa.array([*[None] * n, *(p[2].tobytes() for p in pieces)], pa.binary()),
        ],
        ["a", "b", "key", "piece", "prints"],
    )


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct 64-bit fingerprints. Of the links inside
    a bucket only a spanning forest is returned, so a dense group of n
    fingerprints gives about n links, not n². A bucket of more than ``PIECE``
    fingerprints is cut into pieces, whose pairs are shared out by bands of ``BAND`` pieces.
    """
    (name,) = prints.columns
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col(name).bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    buckets = prints.select(F.col(name).alias("print"), F.explode(keys).alias("key"))
    sorted_ = buckets.repartition("key").sortWithinPartitions("key", "print")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        piece = 0  # pieces given out of the key held
        for batch in filter(len, batches):
            links, pieces = Links(), []
            keys = np.concatenate((keys, batch.column("key").to_numpy()))
            held = np.concatenate((held, batch.column("print").to_numpy().view(np.uint64)))
            if piece and keys[0] != keys[-1]:  # the large bucket ended: its rest is a piece too
                cut = int(np.searchsorted(keys, keys[0], "right"))
                pieces.append((int(keys[0]), piece, held[:cut]))
                link_sorted(keys[:cut], held[:cut], radius, links)
                keys, held, piece = keys[cut:], held[cut:], 0
            last = int(np.searchsorted(keys, keys[-1]))
            link_sorted(keys[:last], held[:last], radius, links)
            keys, held = keys[last:], held[last:]
            while len(held) > PIECE:
                pieces.append((int(keys[0]), piece, held[:PIECE]))
                link_sorted(keys[:PIECE], held[:PIECE], radius, links)
                keys, held, piece = keys[PIECE:], held[PIECE:], piece + 1
            yield found_batch(links, pieces)
        links = Links()
        link_sorted(keys, held, radius, links)
        yield found_batch(links, [(int(keys[0]), piece, held)] if piece else [])

    def compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = Links()
            for left, right in zip(batch.column("prints").to_pylist(), batch.column("others").to_pylist()):
                link_across(np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64), radius, links)
            yield found_batch(links)

    found = written(sorted_.mapInArrow(compare, FOUND), "near")
    pieces = found.where("piece is not null").select("key", "piece", "prints")
    # Each band of pieces meets those from its own on under a key of its own, so a large bucket is shared out.
    band = F.floor(F.col("piece") / F.lit(BAND)).cast("int")
    others = pieces.select("key", F.col("piece").alias("other"), F.col("prints").alias("others"), band.alias("last"))
    others = others.withColumn("band", F.explode(F.sequence(F.lit(0), "last")))
    pairs = pieces.withColumn("band", band).join(others, ["key", "band"]).where("piece < other").select("prints", "others")
    across = pairs.mapInArrow(compare_pieces, FOUND)
    return found.where("a is not null").select("a", "b").union(across.select("a", "b"))


def group_rows(df: DataFrame, key: str, text: str, shingle: int, radius: int) -> DataFrame:
    """``key, text_hash, print, component, component_id`` of every row of ``df``.

    ``component`` is a group's smallest fingerprint, ``component_id`` its smallest key.
    """

    def compute(texts: list[str]) -> list[list]:
        return [[fingerprint(t, shingle) for t in texts]]

    texts = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    hashed = with_result(texts, "text", "r", "print long", compute, keep_column=False)
    rows = written(hashed.select("key", "text_hash", "r.print"), "fingerprints")
    prints = written(rows.groupBy("print").agg(F.min("key").alias("low")), "prints")
    groups = written(connected_components(near_links(prints.select("print"), radius)), "groups")
    joined = prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
    grouped = written(joined.select("print", "low", F.coalesce("component", "print").alias("component")), "grouped")
    smallest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    labels = written(grouped.join(smallest, "component").select("print", "component", "component_id"), "labels")
    return rows.join(labels, "print")


def simhash_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """``key, fingerprint, component_id`` of every row of ``df``.

    Texts whose ``shingle``-word fingerprints differ in ``radius`` bits or fewer are
    linked; ``component_id`` is the smallest key reachable by links. Null and empty
    texts have fingerprint zero and link like others. Rows that repeat a key stay,
    each with its own fingerprint; a null key is never a group's smallest key.
    """
    return group_rows(df, key, text, shingle, radius).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """One row of each group of near-copies, one with the group's smallest key; the columns of ``df``.

    Rows with a null key are kept as they are. Rows that repeat a key can lie in different
    groups, and each group keeps its own. Of several rows with a group's smallest key one stays.
    """
    hashed, rank = free_name(df, "text_hash"), free_name(df, "rank")
    groups = group_rows(df.where(F.col(key).isNotNull()), key, text, shingle, radius)
    first = groups.where("key = component_id").groupBy("key", "component").agg(F.min("text_hash")).drop("component")
    own = [free_name(df, "first_key"), free_name(df, "first_hash")]
    same = (F.col(key) == F.col(own[0])) & (F.col(hashed) == F.col(own[1]))
    kept = df.withColumn(hashed, F.xxhash64(text)).join(first.toDF(*own), same, "left_semi")
    order = Window.partitionBy(key, hashed).orderBy(text)
    once = kept.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).select(*df.columns)
    return once.union(df.where(F.col(key).isNull()))
