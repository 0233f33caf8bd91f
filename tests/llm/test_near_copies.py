"""Components, SimHash groups and embedding groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash, vectors
from tessera.operators.components import connected_components


def smallest_reachable(nodes, links) -> dict:
    """Union by repeated minimum; ``links`` are pairs of nodes."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(200, 201), (201, 202), (202, 200)]
    links += [(5, 5), (300, 299), (300, 299), (299, 300)]
    df = spark.createDataFrame([*links, (None, 1), (2, None)], "x long, y long")
    want = smallest_reachable({n for link in links for n in link}, links)
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want
    assert connected_components(df.where("false")).collect() == []


def slow_fingerprint(text: str | None, size: int = 4) -> int:
    words = [w for w in (text or "").translate({i: i + 32 for i in range(65, 91)}).replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts() -> list:
    random.seed(11)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        base = random.choices(words, k=random.choice((1, 3, 4, 30, 300)))
        for _ in range(random.choice((1, 3, 8))):
            copy = list(base)
            copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0], None, "", "É Été ÀB\ncd", "é Été Àb cd"]


@pytest.mark.parametrize("piece", [simhash.PIECE, 3])
def test_simhash_groups_match_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(simhash, "PIECE", piece)
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("print", F.lit("x"))
    prints = [slow_fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = smallest_reachable(range(len(texts)), links)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.simhash_groups(df).collect()}
    assert got == {i: (prints[i], want[i]) for i in range(len(texts))}


def test_links_across_pieces_of_a_large_bucket():
    random.seed(2)
    base = random.getrandbits(64)
    prints = np.unique(np.array([base ^ sum(1 << b for b in random.sample(range(64), 3)) for _ in range(300)], np.uint64))
    links = simhash.Links()
    simhash.link_sorted(np.zeros(100, np.int64), prints[:100], 4, links)
    simhash.link_sorted(np.zeros(len(prints) - 100, np.int64), prints[100:], 4, links)
    simhash.link_across(prints[:100], prints[100:], 4, links)
    a, b = links.thin()
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    want = smallest_reachable(prints.tolist(), [(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(near))])
    got = smallest_reachable(prints.tolist(), list(zip(a.tolist(), b.tolist())))
    assert got == want


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e", "x"), (2, "a b c d e", "y"), (2, "a b c d e", "y"), (3, "other words stand here now", "z")]
    rows += [(3, "other words stand here now", "z"), (None, "a b c d e", "n")]
    rows += [(3, "a third text under a key used before", "w"), (1, None, "v"), (4, "", "u")]
    df = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    kept = simhash.drop_near_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.rank) for r in kept.collect()) == [(0, "n"), (1, "v"), (1, "x"), (3, "w"), (3, "z")]
    assert simhash.drop_near_copies(df.where("false")).count() == 0


@pytest.mark.parametrize("tile", [vectors.TILE, 7, 2])
def test_vector_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    made = [centres[i % 12] * rng.uniform(0.1, 9) + rng.normal(size=16) * 0.12 for i in range(90)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 12 % 3) for i, v in enumerate(made)]
    rows += [(i + 100, list(rows[i][1]), rows[i][2]) for i in (0, 0, 5)] + [(103, list(rows[0][1]), rows[0][2])]
    bad = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, []]
    rows += [(200 + 10 * j + i, v, 0) for i, v in enumerate(bad) for j in (0, 1)] + [(300, rows[0][1], None), (301, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")

    def cosine(a, b) -> float:
        if any(v is None or not v or None in v or not np.isfinite(v).all() or not np.any(v) for v in (a, b)):
            return 0.0
        return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))

    links = [
        (i, j)
        for i, (_, v, a) in enumerate(rows)
        for j, (_, w, b) in enumerate(rows)
        if i != j and a is not None and a == b and cosine(v, w) >= 0.98
    ]
    ids = [r[0] for r in rows]
    low = smallest_reachable(ids, [(ids[i], ids[j]) for i, j in links])
    want = sorted((ids[i], sum(a == i for a, _ in links), low[ids[i]], low[ids[i]] == ids[i]) for i in range(len(rows)))
    assert len(links) > 100
    assert sorted(map(tuple, vectors.vector_groups(df).collect())) == want
