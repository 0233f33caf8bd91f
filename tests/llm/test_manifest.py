"""Merkle proofs against a tree built plainly in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import Shape, leaf_hash, prove_rows


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_root(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def plain_siblings(nodes: list[str], at: int, fanout: int) -> list[str]:
    found = []
    while len(nodes) > 1:
        first = at - at % fanout
        found += [n for i, n in enumerate(nodes[first : first + fanout], first) if i != at]
        nodes, at = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)], at // fanout
    return found


@pytest.mark.parametrize("shape", [Shape(), Shape(2, 1), Shape(3, 2)])
def test_proofs_and_changed_rows(spark, shape):
    rows = [(i, "long", f"text {i}") for i in range(43)] + [(i, None, "é" * i) for i in range(50, 57)]
    rows += [(3, "one", None), (60, "two", "a"), (60, "two", "a"), (None, "two", ""), (61, "", "b")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, root string")  # root: a name that the result has too
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("else")).otherwise(F.col("root"))
    leaves = [leaf_hash(F.col("doc_id"), text) for text in (F.col("root"), changed)]
    got = prove_rows(df, *leaves, shape=shape).collect()

    sections: dict = {}
    for key, lang, text in rows:
        new = "else" if key is not None and key % 5 == 0 else text
        sections.setdefault(lang, []).append((-1 if key is None else key, plain_leaf(key, text), plain_leaf(key, new), key))
    names = sorted(sections, key=lambda n: (n is not None, n))
    nodes = {n: [leaf for _, leaf, *_ in sorted(sections[n], key=lambda r: r[:2])] for n in names}
    tops = [plain_root(nodes[n], shape.fanout) for n in names]
    root = plain_root(tops, shape.fanout)
    want = []
    for n, name in enumerate(names):
        for at, (_, leaf, new, key) in enumerate(sorted(sections[name], key=lambda r: r[:2])):
            siblings = plain_siblings(nodes[name], at, shape.fanout) + plain_siblings(tops, n, shape.fanout)
            folded_top = plain_root([*nodes[name][:at], new, *nodes[name][at + 1 :]], shape.fanout)
            folded = plain_root([*tops[:n], folded_top, *tops[n + 1 :]], shape.fanout)
            want.append((key, leaf, tops[n], root, digest(*siblings), folded, folded == root))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r.doc_id for r in got if not r.verified} == {r[0] for r in rows if r[0] is not None and r[0] % 5 == 0}


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    df = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, text string")
    leaf = leaf_hash(F.col("text"))
    (row,) = prove_rows(df, leaf, leaf).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == plain_leaf("a")
    assert row.proof_sha256 == digest()
    assert prove_rows(df.where("false"), leaf, leaf).collect() == []
