"""Near-duplicate embeddings: exact links by cosine, found through 8-bit products.

Vectors of one label are laid in tiles and each pair of tiles is multiplied once.
The product uses vectors rounded to 8-bit integers, whose sums 32-bit floats hold
exactly. The length of each vector's rounding error bounds how far the rounded
cosine can be off, so only pairs that may reach the threshold are computed again,
in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.simhash import forest
from tessera.operators.components import connected_components
from tessera.sources.tables import written

#: Vectors of one tile.
TILE = 1024
#: Tiles that a task multiplies with the others of their label.
BAND = 4
#: Room for the rounding of the bound itself.
SLACK = 1e-9


class Tile:
    """Unit vectors with their 8-bit form and its error."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> None:
        self.nodes, self.copies, self.vectors = nodes, copies, vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        unit = vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(((unit - self.codes * self.scale[:, None]) ** 2).sum(1))

    def links(self, other: Tile, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions here and in ``other`` of the pairs with a cosine of ``threshold`` or more."""
        exact = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        product = self.codes.astype(exact) @ other.codes.astype(exact).T
        # u.v = (u' + e).(v' + f), with |u| = |v| = 1 and |v'| <= 1 + |f|
        bound = product * self.scale[:, None] * other.scale + self.error[:, None] * (1 + other.error) + other.error
        a, b = np.nonzero(bound >= threshold - SLACK)
        cosine = np.einsum("ij,ij->i", self.vectors[a], other.vectors[b]) / (self.norms[a] * other.norms[b])
        return a[cosine >= threshold], b[cosine >= threshold]


def tile_links(left: Tile, right: Tile, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes with a link in this pair of tiles, how many vectors each links to, and a node it is connected to."""
    a, b = left.links(right, threshold)
    if same:
        a, b = a[a != b], b[a != b]
        nodes, n = left.nodes, np.bincount(a, right.copies[b], len(left.nodes))
    else:
        nodes = np.concatenate((left.nodes, right.nodes))
        n = np.concatenate((np.bincount(a, right.copies[b], len(left.nodes)), np.bincount(b, left.copies[a], len(right.nodes))))
    low, root = forest(left.nodes[a], right.nodes[b])
    to = dict(zip(low.tolist(), root.tolist()))
    some = np.flatnonzero(n)
    linked = nodes[some]
    return linked, n[some].astype(np.int64), np.array([to.get(x, x) for x in linked.tolist()], np.int64)


def vector_groups(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.98,
) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row of ``df``.

    Rows of equal label whose vectors have a cosine of ``threshold`` or more are
    linked. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest key reachable, and ``kept`` tells whether that is the row's own. A vector
    that is null, zero, or has null or non-finite components, or whose label or key
    is null, links with nothing. Vectors of different length don't link. Equal
    vectors are compared once and counted by their number, so a large group of
    copies costs no more than one vector.
    """
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    number = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x)
    usable = number.isNotNull() & (number > 0) & (number < float("inf")) & F.col("label").isNotNull() & F.col("key").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    grouped = rows.where("vector is not null").groupBy("label", "vector")
    distinct = written(grouped.agg(F.min("key").cast("long").alias("node"), F.count("*").alias("copies")), "vectors")

    by = ["label", "width"]
    sized = distinct.withColumn("width", F.size("vector"))
    tiles = F.ceil(F.count("*") / F.lit(TILE)).cast("int").alias("tiles")
    counts = written(sized.groupBy(*by).agg(tiles), "tile_counts")
    dealt = sized.join(counts, by).withColumn("tile", F.pmod(F.hash("vector"), F.col("tiles")))
    # A hash deals each tile about TILE vectors, whatever the size of the label.
    tiled = written(dealt.groupBy(*by, "tile").agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows")), "tiles")
    # Each band of tiles meets the tiles from its own on under a key of its own, so a large label is shared out.
    band = F.floor(F.col("tile") / F.lit(BAND)).cast("int")
    left = tiled.withColumn("band", band)
    right = tiled.withColumn("band", F.explode(F.sequence(F.lit(0), band)))
    pairs = left.alias("a").join(right.alias("b"), [*by, "band"]).where("a.tile <= b.tile")
    pairs = pairs.select(F.col("a.rows").alias("a"), F.col("b.rows").alias("b"), F.expr("a.tile = b.tile").alias("same"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                left, right = (read_tile(batch.column(side)[i].values) for side in ("a", "b"))
                found = tile_links(left, right, batch.column("same")[i].as_py(), threshold)
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["node", "n", "other"])

    found = written(pairs.mapInArrow(multiply, "node long, n long, other long"), "links")
    linked = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("node != other").select("node", "other"))
    nodes = distinct.join(linked, "node", "left").join(groups, "node", "left")
    nodes = nodes.select(
        "label",
        "vector",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    nodes = written(nodes, "nodes")
    return rows.join(nodes, ["label", "vector"], "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", F.col("key").cast("long")).alias("component_id"),
        F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def read_tile(rows: pa.StructArray) -> Tile:
    """A tile from its rows as Spark gathered them."""
    vectors = rows.field("vector")
    width = len(vectors[0])
    flat = vectors.flatten().to_numpy().reshape(-1, width)
    return Tile(rows.field("node").to_numpy(), rows.field("copies").to_numpy(), flat)
