"""Cover-tree links of embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salarium.llm import embedding_dedup
from salarium.llm.embedding_dedup import CoverTree, least_labels, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, cell string, weight int"


def table(spark, vectors: dict):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 7) for i, v in vectors.items()]
    return spark.createDataFrame(rows, SCHEMA)


def all_pairs(vectors: dict, cosine: float = 0.9) -> dict:
    ids = sorted(vectors)
    units = np.array([vectors[i] for i in ids], dtype=float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= cosine
    label = least_labels(len(ids), *np.nonzero(near))
    return {i: (int(near[k].sum()) - 1, ids[label[k]]) for k, i in enumerate(ids)}


def found(df) -> dict:
    rows = df.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows if r.vec_id is not None)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


@pytest.mark.parametrize("dimensions", [2, 12])
def test_links_equal_all_pairs(spark, monkeypatch, dimensions):
    """Groups of every tightness, some across the threshold, over several blocks and cells."""
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 60)
    rng = np.random.default_rng(5)
    rows = [rng.normal(size=dimensions) for _ in range(120)]
    for spread in (0.0, 0.01, 0.1, 0.25, 0.4):
        centre = rng.normal(size=dimensions)
        rows += [centre + spread * rng.normal(size=dimensions) for _ in range(40)]
    rows += [3 * rows[i] for i in range(20)]
    vectors = {int(i): r for i, r in zip(rng.permutation(len(rows)), rows)}
    assert found(near_duplicate_vectors(table(spark, vectors))) == all_pairs(vectors)


def test_blocks_compared_in_teams(spark, monkeypatch):
    """Many blocks in few teams, with equal and near vectors spread over all of them."""
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 10)
    monkeypatch.setattr(embedding_dedup, "TEAMS", 4)
    rng = np.random.default_rng(8)
    centre = rng.normal(size=6)
    rows = [*rng.normal(size=(200, 6)), *(centre + 0.2 * rng.normal(size=(100, 6)))]
    vectors = {int(i): r for i, r in zip(rng.permutation(len(rows)), rows)}
    assert found(near_duplicate_vectors(table(spark, vectors))) == all_pairs(vectors)


def test_trees_are_sent_to_a_bounded_number_of_tasks():
    """However many blocks there are, until teams reach their largest size."""
    pivots = np.eye(90)
    parts = np.arange(90) % 5
    size, left, right = embedding_dedup._teams(np.ones(90), parts, pivots, 0.4)
    teams = -(-parts.sum() // size)
    assert teams <= embedding_dedup.TEAMS
    assert sorted(zip(left, right)) == [(a, b) for a in range(teams) for b in range(a, teams)]
    # Cells that lie apart meet only where they share a team.
    size, left, right = embedding_dedup._teams(np.zeros(90), np.full(90, 16), pivots, 0.4)
    assert size == 16 and (left == right).all() and len(left) == 90


def test_odd_vectors(spark):
    good = {1: [1, 0, 0], 2: [1, 0.1, 0], 3: [2, 0, 0], 4: [0, 0, 1], 5: [-1, 0, 0]}
    odd = {10: None, 11: [0, 0, 0], 12: [1, None, 0], 13: [float("nan"), 1, 0], 14: [float("inf"), 0, 0], 15: [1, 0], 16: []}
    rows = table(spark, good | odd)
    rows = rows.unionByName(rows.where("vec_id < 3")).unionByName(rows.where("vec_id = 1").withColumn("vec_id", F.lit(None).cast("long")))
    want = all_pairs(good) | {i: (0, i) for i in odd} | {None: (0, None)}
    got = near_duplicate_vectors(rows)
    assert found(got) == want and got.count() == len(want)
    assert found(near_duplicate_vectors(rows.where("vec_id = 11"))) == {11: (0, 11)}
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


def test_tree_covers_its_members():
    rng = np.random.default_rng(1)
    units = rng.normal(size=(300, 3))
    units /= np.linalg.norm(units, axis=1)[:, None]
    tree = CoverTree.build(np.arange(300), np.ones(300, np.int64), units)
    for lo, hi, radius, child, n in zip(tree.lo, tree.hi, tree.radius, tree.child, tree.children):
        assert np.linalg.norm(tree.units[lo:hi] - tree.units[lo], axis=1).max() <= radius
        assert n == 0 or (tree.lo[child] == lo and tree.hi[child + n - 1] == hi)
        halved = 2.0 ** (np.ceil(np.log2(radius)) - 1) if n else 0
        assert n == 0 or tree.radius[child : child + n].max() <= halved + 1e-6
    assert sorted(tree.ids) == list(range(300))
