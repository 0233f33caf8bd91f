"""A Merkle tree over a dataset, with a proof for each row.

Rows are leaves in order of their key, one tree for each section (a language, a source)
and one over the sections' roots. A parent is the hash of its children in a row, so it
keeps a copy of the hash state from before each child: when a child is replaced, hashing
resumes there with the new child and those right of it.

Trees grow in chunks of consecutive nodes, each hashed within one task some levels up.
Only a chunk's top goes on to the next round, and only the way from there to the root comes
back, so no task sees more than one chunk, however many rows a section has.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.sources.tables import written

NODES = "section long, at long, digest string, height int"


class Shape(NamedTuple):
    """Children of a parent, and the levels of the tree that one task hashes at a time."""

    fanout: int = 2
    levels: int = 12

    @property
    def chunk(self) -> int:
        """Nodes below one top of a chunk."""
        return self.fanout**self.levels


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of the values in turn: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


class Subtree:
    """Some levels above a row of nodes. ``before[level][i]`` is the parent's hash state before child ``i``."""

    def __init__(self, digests: list[bytes], levels: int, fanout: int) -> None:
        self.fanout, self.levels, self.before = fanout, [digests], []
        for _ in range(levels):
            states, parents = [], []
            for first in range(0, len(digests), fanout):
                state = sha256()
                for child in digests[first : first + fanout]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.before.append(states)
            self.levels.append(digests := parents)

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """The digests left and right of the way up from node ``at``, joined, level by level."""
        for digests in self.levels[:-1]:
            first = at - at % self.fanout
            yield b"".join(digests[first:at]), b"".join(digests[at + 1 : first + self.fanout])
            at //= self.fanout

    def fold(self, at: int, digest: bytes) -> bytes:
        """The top after node ``at`` is replaced by ``digest``."""
        for digests, states in zip(self.levels, self.before):
            state = states[at].copy()
            state.update(digest)
            for right in digests[at + 1 : at - at % self.fanout + self.fanout]:
                state.update(right)
            digest = state.hexdigest().encode()
            at //= self.fanout
        return digest


def numbered(df: DataFrame, section: str, order: list[str]) -> DataFrame:
    """``df`` with ``at``, each row's place within its section, and ``size``, the section's rows.

    Rows are sorted in ranges, so a large section is shared out over many tasks.
    """
    keys = [section, *order]
    ranges = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = written(ranges.withColumn("row", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("part", F.shiftright("row", 33))  # the number of the range
    counts = rows.groupBy(section, "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy(section)  # one row for each range that the section reaches into
    counts = counts.withColumns(
        {"shift": F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first"), "size": F.sum("n").over(whole)}
    )
    return rows.join(counts.drop("n", "first"), [section, "part"]).withColumn("at", F.col("row") + F.col("shift")).drop(
        "row", "part", "shift"
    )


def height_of(size: Column, fanout: int) -> Column:
    """Levels above the leaves until one node remains."""
    powers, most = [], 1
    while most < 1 << 62:
        powers.append(F.lit(most))
        most *= fanout
    return F.size(F.filter(F.array(*powers), lambda p: p < size))


def chunk_subtree(nodes: pa.Table, digest: str, shape: Shape) -> tuple[pa.Table, Subtree]:
    """The nodes of a chunk in order, and the levels above them that are hashed with it."""
    nodes = nodes.sort_by("at")
    levels = min(shape.levels, nodes["height"][0].as_py())
    return nodes, Subtree([d.encode() for d in nodes[digest].to_pylist()], levels, shape.fanout)


def climb(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """Rounds of ``NODES``, from those given (of one height in a section) to one for each section."""
    def top(chunk: pa.Table) -> pa.Table:
        first = {name: chunk[name][0].as_py() for name in ("section", "at", "height")}
        _, tree = chunk_subtree(chunk, "digest", shape)
        height = max(0, first["height"] - shape.levels)
        row = {"section": first["section"], "at": first["at"] // shape.chunk, "digest": tree.levels[-1][0].decode(), "height": height}
        return pa.Table.from_pylist([row], pa.schema([("section", "int64"), ("at", "int64"), ("digest", "string"), ("height", "int32")]))

    rounds = [nodes]
    while True:
        chunks = rounds[-1].groupBy("section", F.floor(F.col("at") / F.lit(shape.chunk)).alias("chunk"))
        rounds.append(written(chunks.applyInArrow(top, NODES), "nodes"))
        if rounds[-1].where("height > 0").isEmpty():
            return rounds


WAY = "array<struct<left: string, right: string>>"


def ways_down(nodes: DataFrame, above: DataFrame, shape: Shape) -> DataFrame:
    """``section, at, way``: what lies left and right of the way from each of ``nodes`` to the root.

    ``above`` has the ways of the chunks' tops.
    """
    def extend(chunk: pa.Table, top: pa.Table) -> pa.Table:
        chunk, tree = chunk_subtree(chunk, "digest", shape)
        onward = top["way"][0].as_py()
        ways = [
            [{"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(i)] + onward for i in range(len(chunk))
        ]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"section": chunk["section"], "at": chunk["at"], "way": pa.array(ways, kind)})

    chunks = nodes.groupBy("section", F.floor(F.col("at") / F.lit(shape.chunk)).alias("chunk"))
    found = chunks.cogroup(above.groupBy("section", F.col("at").alias("chunk")))
    return written(found.applyInArrow(extend, f"section long, at long, way {WAY}"), "ways")


def prove_rows(
    df: DataFrame, leaf: Column, changed: Column, key: str = "doc_id", section: str = "lang", shape: Shape = Shape()
) -> DataFrame:
    """``key, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``df``.

    ``leaf`` and ``changed`` are the hashes of each row as recorded and as found now. Each section's
    leaves ascend by ``key`` (null first; rows of equal key by leaf). While several nodes remain, every
    ``shape.fanout`` consecutive ones become the hash of their hexadecimal digests, the last run also when it is
    shorter. The sections' roots, ordered by section (null first), give ``root`` in the same way.
    ``proof_sha256`` is the hash of all siblings on the way up. ``folded_root`` is the root that ``changed`` gives
    with these siblings; ``verified`` tells whether it is ``root``. No rows give no rows.
    """
    rows = df.select(F.col(key).alias("key"), F.col(section).alias("name"), leaf.alias("leaf"), changed.alias("changed"))
    rows = written(rows, "leaves")
    names = numbered(rows.select("name").distinct().withColumn("section", F.lit(0).cast("long")), "section", ["name"])
    names = written(names.select("name", F.col("at").alias("section"), F.col("size").alias("sections")), "sections")
    known = names.select(F.col("name").alias("own_name"), F.col("section"))
    rows = rows.join(known, F.col("name").eqNullSafe(F.col("own_name"))).drop("name", "own_name")
    leaves = numbered(rows, "section", ["key", "leaf"]).withColumn("height", height_of(F.col("size"), shape.fanout))
    leaves = written(leaves.drop("size"), "leaves")

    rounds = climb(leaves.select("section", "at", F.col("leaf").alias("digest"), "height"), shape)
    subroots = rounds[-1].select("section", F.col("digest").alias("subroot"))
    heights = names.select("section", height_of(F.col("sections"), shape.fanout).alias("height"))
    tops = subroots.join(heights, "section").select(
        F.lit(0).cast("long").alias("section"), F.col("section").alias("at"), F.col("subroot").alias("digest"), "height"
    )
    top_rounds = climb(tops, shape)

    ways = top_rounds[-1].select("section", "at", F.array().cast(WAY).alias("way"))
    for nodes in reversed(top_rounds[:-1]):
        ways = ways_down(nodes, ways, shape)
    ways = ways.select(F.col("at").alias("section"), F.lit(0).cast("long").alias("at"), "way")
    for nodes in reversed(rounds[1:-1]):
        ways = ways_down(nodes, ways, shape)
    top = top_rounds[-1].first()  # the only row, unless there are no leaves
    ways = ways.join(subroots, "section").withColumn("root", F.lit(top.digest if top else None).cast("string"))

    def fold(chunk: pa.Table, top: pa.Table) -> pa.Table:
        chunk, tree = chunk_subtree(chunk, "leaf", shape)
        onward = [(w["left"].encode(), w["right"].encode()) for w in top["way"][0].as_py()]
        states = [(sha256(left), right) for left, right in onward]
        rest = b"".join(side for way in onward for side in way)
        proofs, folded = [], []
        for i, digest in enumerate(chunk["changed"].to_pylist()):
            proofs.append(sha256(b"".join(side for way in tree.siblings(i) for side in way) + rest).hexdigest())
            digest = tree.fold(i, digest.encode())
            for before, right in states:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
        columns = {"key": chunk["key"], "leaf": chunk["leaf"]}
        columns |= {name: pa.array([top[name][0].as_py()] * len(chunk), pa.string()) for name in ("subroot", "root")}
        return pa.table(columns | {"proof_sha256": pa.array(proofs), "folded_root": pa.array(folded)})

    chunks = leaves.groupBy("section", F.floor(F.col("at") / F.lit(shape.chunk)).alias("chunk"))
    kind = rows.schema["key"].dataType.simpleString()
    fields = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proved = chunks.cogroup(ways.groupBy("section", F.col("at").alias("chunk"))).applyInArrow(fold, fields)
    return proved.withColumn("verified", F.expr("folded_root = root")).withColumnRenamed("key", key)
