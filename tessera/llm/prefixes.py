"""The tree of shared beginnings of conversations: what can be computed once for many of them.

A conversation may begin with the turns of another before its own go on. Such texts are
never put together. Each run of turns has a fingerprint, and fingerprints multiply: that of a
beginning is the product of another conversation's head and of the own turns after it. The
product is associative, so a conversation is also cut freely into ranges for many tasks.

A fingerprint is a number of turns and a sum of their hashes, each times a power of a weight,
modulo a prime. Conversations with equal fingerprints of the same depth share a node of the tree. A
node's members all refer to the turn it ends with; when these references (hashes of
the turn's role and text) are equal at every node, so are the beginnings. If they are not, the tree is built
anew with another weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tessera.llm.manifest import leaf_hash
from tessera.sources.tables import written

PRIME = (1 << 127) - 1
NOTHING = bytes(16)
#: Conversation ids that are joined to one text before hashing.
ID_RANGE = 4096
WORD = r"[^\x20\x09-\x0D]+"


def number(data: bytes) -> int:
    """A 128-bit hash or fingerprint as a number below ``PRIME``."""
    return int.from_bytes(data[:16], "big") % PRIME


def packed(value: int) -> bytes:
    return (value % PRIME).to_bytes(16, "big")


def narrow_turns(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn without its text: ``conv_id, turn, ref, words``."""
    said = F.coalesce(F.col(text), F.lit(""))
    ref = F.unhex(leaf_hash(F.coalesce(F.col(role), F.lit("")), said))
    words = F.regexp_count(said, F.lit(WORD)).cast("long")
    return df.select(F.col(conv).cast("long").alias("conv_id"), F.col(turn).alias("turn"), ref.alias("ref"), words.alias("words"))


def multiplied(turns: DataFrame, weight: int) -> DataFrame:
    """``conv_id, at, print, ref, words``: each turn's place from 1 on and the fingerprint of the turns up to it.

    Turns are sorted in ranges. Each range multiplies its own; what the ranges before hold of
    its first conversation is one product, put in front afterwards.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), count()
        last, at, value, power = None, 0, 0, 1
        for batch in batches:
            places, prints = [], []
            for conv, ref in zip(batch.column("conv_id").to_pylist(), batch.column("ref").to_pylist()):
                if conv != last or not at:
                    last, at, value, power = conv, 0, 0, 1
                at, value, power = at + 1, (value + power * number(ref)) % PRIME, power * weight % PRIME
                places.append(at)
                prints.append(packed(value))
            rows = [next(row) for _ in places]
            columns = [pa.array([part] * len(rows), pa.int32()), pa.array(rows, pa.int64()), batch.column("conv_id")]
            columns += [pa.array(places, pa.int64()), pa.array(prints, pa.binary()), batch.column("ref"), batch.column("words")]
            yield pa.RecordBatch.from_arrays(columns, ["part", "row", "conv_id", "at", "print", "ref", "words"])

    keys = ["conv_id", "turn", "ref"]
    ranges = turns.repartitionByRange(*keys).sortWithinPartitions(*keys)
    fields = "conv_id long, at long, print binary, ref binary, words long"
    runs = written(ranges.mapInArrow(within, f"part int, row long, {fields}"), "runs")

    ends = runs.groupBy("part").agg(
        F.min_by("conv_id", "row").alias("first"), F.max_by(F.struct("conv_id", "at", "print"), "row").alias("last")
    )
    before: dict[int, tuple] = {}  # by range: conversation, turns and fingerprint to put in front
    conv, at, value = None, 0, 0
    for end in ends.orderBy("part").collect():  # a row for each range
        if at and conv == end.first:
            before[end.part] = conv, at, value
        else:
            at = value = 0
        if end.first != end.last.conv_id:
            at = value = 0
        value = (value + pow(weight, at, PRIME) * number(end.last.print)) % PRIME
        conv, at = end.last.conv_id, at + end.last.at

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = {part: (conv, at, value, pow(weight, at, PRIME)) for part, (conv, at, value) in before.items()}
        for batch in batches:
            places, prints = batch.column("at").to_pylist(), batch.column("print").to_pylist()
            for i, (part, conv) in enumerate(zip(batch.column("part").to_pylist(), batch.column("conv_id").to_pylist())):
                if part in shifts and shifts[part][0] == conv:
                    _, at, value, power = shifts[part]
                    places[i] += at
                    prints[i] = packed(value + power * number(prints[i]))
            columns = [batch.column("conv_id"), pa.array(places, pa.int64()), pa.array(prints, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*columns, batch.column("ref"), batch.column("words")], ["conv_id", "at", "print", "ref", "words"]
            )

    return runs.mapInArrow(joined, fields) if before else runs.drop("part", "row")


def beginnings(turns: DataFrame, base: Column, head: Column, longest_head: int, weight: int) -> DataFrame:
    """Every beginning of every rebuilt conversation: ``conv_id, depth, print, ref, words, ends``."""
    own = F.when(F.col("at") <= longest_head, F.struct("at", "print", "ref", "words"))
    convs = turns.groupBy("conv_id").agg(F.max("at").alias("n"), F.sort_array(F.collect_list(own)).alias("turns"))
    convs = written(convs.withColumns({"base": base, "head": head.cast("int")}), "conversations")
    bases = convs.select(F.col("conv_id").alias("base"), F.slice("turns", 1, longest_head).alias("base_turns"))
    taken = F.coalesce(F.slice("base_turns", F.lit(1), F.col("head")), F.array().cast(convs.schema["turns"].dataType))
    convs = convs.join(bases, "base", "left").withColumn("taken", taken)
    skipped = F.least(F.col("head"), F.size("turns"))
    rebuilt = F.size("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0))
    print_of = [F.coalesce(F.get(c, n - 1)["print"], F.lit(NOTHING)) for c, n in (("taken", F.size("taken")), ("turns", skipped))]
    convs = convs.select("conv_id", "head", "taken", rebuilt.alias("length"), *(p.alias(n) for p, n in zip(print_of, ("front", "cut"))))
    convs = written(convs, "conversations")

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.lit(NOTHING).alias("print"), F.lit(b"").alias("ref"), F.lit(0).cast("long").alias("words"))
    heads = convs.select("conv_id", "length", F.inline(F.concat(F.array(nothing), "taken")))
    heads = heads.select("conv_id", F.col("at").alias("depth"), "print", "ref", "words", F.expr("at = length").alias("ends"))

    shifts = convs.select("conv_id", "head", "length", F.size("taken").alias("taken"), "front", "cut")
    rest = turns.join(shifts, "conv_id").where("at > head")
    rest = rest.withColumn("depth", F.col("at") - F.col("head") + F.col("taken"))

    order = heads.columns

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = [pow(weight, -n, PRIME) for n in range(longest_head + 1)]  # for heads shorter than what they replace
        for batch in batches:
            names = ("print", "front", "cut", "head", "taken")
            prints = [
                packed(number(front) + back[head - taken] * (number(own) - number(cut)))
                for own, front, cut, head, taken in zip(*(batch.column(n).to_pylist() for n in names))
            ]
            columns = {n: batch.column(n) for n in ("conv_id", "depth", "ref", "words", "ends")}
            columns["print"] = pa.array(prints, pa.binary())
            yield pa.RecordBatch.from_arrays([columns[n] for n in order], order)

    return heads.union(rest.withColumn("ends", F.expr("depth = length")).mapInArrow(moved, heads.schema))


def with_parents(nodes: DataFrame, weight: int) -> DataFrame:
    """``nodes`` with ``parent``: the fingerprint without the last turn; null for the root."""

    def divided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(n).to_pylist() for n in ("depth", "print", "ref")))
            parents = [packed(number(p) - pow(weight, d - 1, PRIME) * number(ref)) if d else None for d, p, ref in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parents, pa.binary())], [*batch.schema.names, "parent"])

    return nodes.mapInArrow(divided, StructType([*nodes.schema, StructField("parent", BinaryType())]))


def ends_hashed(members: DataFrame) -> DataFrame:
    """``depth, print, ends_sha256``: a hash of the ids of the conversations that end at a node, in ascending order.

    Ids are joined in ranges first, so the task that hashes a large node's ids gets few rows.
    """
    own = ["depth", "print"]
    ranges = members.where("ends").groupBy(*own, F.floor(F.col("conv_id") / ID_RANGE).alias("ids"))
    texts = ranges.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()

        def found(nodes: list[tuple[int, bytes, str]]) -> pa.RecordBatch:
            columns = zip(*nodes) if nodes else ((), (), ())
            kinds = (pa.int64(), pa.binary(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*own, "ends_sha256"])

        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(n).to_pylist() for n in (*own, "text"))):
                if key == node:
                    state.update(b"," + text.encode())
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = key, sha256(text.encode())
            yield found(done)
        yield found([(*node, state.hexdigest())] if node else [])

    ordered = texts.repartition(*own).sortWithinPartitions(*own, "ids")
    return ordered.mapInArrow(hashed, "depth long, print binary, ends_sha256 string")


def subtree_sums(nodes: DataFrame, members: DataFrame, columns: list[str]) -> DataFrame:
    """``nodes`` with each of ``columns`` summed over the node and all below it.

    The first round adds what lies one level below, the next two levels, then four and
    so on. Who lies above a node is looked up along the beginnings of one of its conversations.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    far = 1
    while far <= deepest:
        above = members.select("conv_id", (F.col("depth") + far).alias("depth"), F.col("print").alias("above"))
        below = nodes.where(F.col("depth") >= far).select("conv_id", "depth", *columns).join(above, ["conv_id", "depth"])
        added = below.groupBy((F.col("depth") - far).alias("depth"), F.col("above").alias("print"))
        added = added.agg(*(F.sum(c).alias(f"{c}_below") for c in columns))
        sums = {c: F.col(c) + F.coalesce(f"{c}_below", F.lit(0)) for c in columns}
        joined = nodes.join(added, ["depth", "print"], "left").withColumns(sums)
        nodes = written(joined.select(*nodes.columns), "sums")
        far *= 2
    return nodes


def prefix_tree(
    df: DataFrame,
    base: Column,
    head: Column,
    longest_head: int,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each different beginning of the rebuilt conversations of ``df``, the empty one included.

    A conversation's turns go by ``turn``, nulls first; those of equal number by a hash of role and
    text. Null roles and texts count as empty. Each conversation is rebuilt from the first
    ``head`` turns of conversation ``base`` (as many as there are, up to ``longest_head``) and its own after its first ``head``;
    both are expressions on ``conv_id``. Rows without a conversation are left out.

    ``conv_id`` is the smallest conversation with the beginning, ``depth`` its turns, ``parent_conv_id`` the
    ``conv_id`` of the beginning without the last turn. ``n_convs`` counts the conversations that share it,
    ``n_children`` the different next turns, ``n_leaves`` the beginnings at or below it that nothing follows.
    ``saved_tokens`` are the words that need no second reading at or below it. ``ends_sha256`` is a
    hash of the ids, joined by commas, of those that end here. No rows give no rows.
    """
    turns = narrow_turns(df.where(F.col(conv).isNotNull()), conv, turn, role, text)
    own = ["depth", "print"]
    for attempt in count():
        weight = number(sha256(b"weight %d" % attempt).digest())
        members = written(beginnings(multiplied(turns, weight), base, head, longest_head, weight), "beginnings")
        nodes = members.groupBy(*own).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("words").alias("words"),
            F.min("ref").alias("ref"),
            F.max("ref").alias("last_ref"),
        )
        nodes = written(with_parents(nodes, weight), "nodes")
        if nodes.where("ref != last_ref").isEmpty():
            break

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), own, "left")
    nodes = nodes.select(
        *own,
        "conv_id",
        "n_convs",
        "parent",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    nodes = subtree_sums(written(nodes, "nodes"), members, ["n_leaves", "saved_tokens"])
    nodes = written(nodes.join(ends_hashed(members), own, "left"), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["depth", "parent"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
