"""The tree of shared beginnings against rebuilt conversations held in memory."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tessera.llm.prefixes import prefix_tree

FIELDS = "conv_id long, turn int, role string, text string, depth string"  # depth: a name that the result has too


def tree(df):
    """Conversation c begins with up to c % 3 turns of the first of its ten."""
    conv = F.col("conv_id")
    return prefix_tree(df, conv - conv % 10, conv % 3, longest_head=2).collect()


def plain_tree(rows) -> list[tuple]:
    convs: dict[int, list] = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: -1 if r[1] is None else r[1]):
        convs.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {c: tuple(convs.get(c - c % 10, [])[: c % 3] + turns[c % 3 :]) for c, turns in convs.items()}
    members: dict[tuple, list[int]] = {}
    for conv in sorted(rebuilt):
        for depth in range(len(rebuilt[conv]) + 1):
            members.setdefault(rebuilt[conv][:depth], []).append(conv)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {len(node) + 1: 0} | {len(node) + 1: sum(len(n) == len(node) + 1 for n in below)}
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in own if rebuilt[c] == node)
        parent = members[node[:-1]][0] if node else None
        out.append(
            (own[0], len(node), parent, len(own), children[len(node) + 1], len(leaves), saved, sha256(ends.encode()).hexdigest())
        )
    return out


def test_shared_beginnings(spark):
    draw = random.Random(5)  # made-up turns from few words, so that many are equal
    rows = []
    for conv in draw.sample(range(200), 90):
        for turn in range(draw.choice([1, 2, 3, 5])):
            role, text = draw.choice(["user", "bot", None]), draw.choice(["yes", "no no", "", None])
            rows.append((conv, turn if turn else None, role, text, "x"))
    rows += [(40, turn, "user", f"step {turn % 7}", "x") for turn in range(10, 400)]  # much longer than the others
    rows += [(31, 7, "user", "twice", "x")] * 2
    df = spark.createDataFrame(rows, FIELDS)
    assert sorted(map(tuple, tree(df)), key=str) == sorted(plain_tree(rows), key=str)


def test_conversations_of_missing_ids_and_none_at_all(spark):
    df = spark.createDataFrame([(None, 1, "user", "lost", None), (11, 0, "user", "gone", None)], FIELDS)
    (root,) = tree(df)  # 11 takes two turns from 10, which is not there
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_leaves) == (11, 0, None, 1, 1)
    assert root.ends_sha256 == sha256(b"11").hexdigest()
    assert tree(df.where("false")) == []
