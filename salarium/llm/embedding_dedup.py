"""Near-duplicate embeddings: exact cosine links found by walking pairs of cover trees.

Unit vectors with cosine c lie sqrt(2 - 2c) apart, so the wanted links are the pairs
within one distance.  A cover tree has nested levels with halving radii: a node holds
the vectors within its covering radius of its centre, its children cover them with
half of it.  Two nodes are walked together:

- centres further apart than the distance and both radii: no link below, skipped;
- centres so near that both radii still fit into the distance: everything below is
  linked, counted for whole nodes without visiting a pair;
- otherwise the wider node is opened; single vectors are decided by their cosine.

So a group of thousands of near copies costs a few node pairs.  Vectors are dealt to
cells around a bounded sample of them (the top level), and each cell is cut into
blocks of bounded size with a tree each.  Blocks are compared in teams: a task takes two
teams and walks each block of one with each of the other, so a tree is sent once per
team and not once per block.  Teams whose cells are all kept apart by their radii never
meet, and a team has a bounded size, whatever the size of the data.

Equal vectors are compared once, with their number as weight.  Null and zero vectors,
vectors with null or non-finite components, and vectors of another length than most
are linked with nothing.  Rows that repeat a vec_id are one vector, the one that
sorts first; rows without a vec_id are returned unlinked.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.llm.components import connected_components
from salarium.sources.tables import new_run_dir, write_table

BLOCK_VECTORS = 4096
MOST_CELLS = 1024
# A tree is sent to about this many tasks, until teams reach their largest size.
TEAMS = 16
TEAM_BLOCKS = 16
# Distances near zero are known to about 1e-8 in double precision.
SLACK = 1e-7
TILE = 1024
PAIRS_AT_ONCE = 1 << 16


def distance_of(cosine: float) -> float:
    """Distance of unit vectors with this cosine."""
    return float(np.sqrt(2 - 2 * cosine))


def _distances(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * dots))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, in their own number type if numpy has it."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    return (numbers.astype(np.float64) if numbers.dtype == object else numbers).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Scale to length one, as doubles; by the largest component first, so that no square overflows."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CoverTree:
    """Vectors in tree order; a node is a run of them that begins with its centre.

    `lo`, `hi`: the run; `radius`: covering radius; `child`, `children`: first child and
    their number, 0 for single vectors.  Node 0 is the root.  Trees are packed with the
    vectors as given, which often take half the room of `units`."""

    FIELDS = ("ids", "weights", "vectors", "lo", "hi", "radius", "child", "children")
    PLACES = ("lo", "hi", "child", "children")

    def __init__(self, **fields: np.ndarray):
        self.__dict__.update(fields)
        self.units = _units(self.vectors)
        self.total = np.append(0, np.cumsum(self.weights))

    @classmethod
    def build(cls, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> CoverTree:
        units = _units(vectors)
        members = [np.arange(len(ids))]
        lo, radius, child, children = [0], [], [], []
        node = 0
        while node < len(members):
            own = members[node]
            reach = float(_distances(units[own] @ units[own[0]]).max()) if len(own) > 1 else 0.0
            radius.append(reach + SLACK if len(own) > 1 else 0.0)
            child.append(len(members))
            parts = cls._cover(units, own, reach) if len(own) > 1 else []
            children.append(len(parts))
            at = lo[node]
            for part in parts:
                members.append(part)
                lo.append(at)
                at += len(part)
            node += 1
        order = np.empty(len(ids), np.int64)
        sizes = np.array([len(m) for m in members])
        for start, own in zip(lo, members):
            if len(own) == 1:
                order[start] = own[0]
        lo = np.array(lo)
        return cls(
            ids=ids[order], weights=weights[order], vectors=vectors[order], lo=lo, hi=lo + sizes,
            radius=np.array(radius), child=np.array(child), children=np.array(children),
        )

    @staticmethod
    def _cover(units: np.ndarray, own: np.ndarray, reach: float) -> list[np.ndarray]:
        """Cut a node into children that cover it with the next smaller power of two, centre first."""
        if reach < 8 * SLACK:
            return [own[i : i + 1] for i in range(len(own))]
        radius = 2.0 ** (np.ceil(np.log2(reach)) - 1)
        least = 1 - radius * radius / 2
        parts = []
        while len(own):
            tried = own[:256]
            dots = units[own] @ units[tried].T
            centres: list[int] = []
            for i in range(len(tried)):
                if not centres or dots[i, centres].max() < least:
                    centres.append(i)
            nearest = dots[:, centres].argmax(axis=1)
            covered = dots[np.arange(len(own)), np.array(centres)[nearest]] >= least
            covered[centres], nearest[centres] = True, np.arange(len(centres))
            inside = np.flatnonzero(covered)
            inside = inside[np.argsort(nearest[inside], kind="stable")]
            groups = np.split(own[inside], np.flatnonzero(np.diff(nearest[inside])) + 1)
            for c, group in zip(centres, groups):
                parts.append(np.concatenate([tried[c : c + 1], group[group != tried[c]]]))
            own = own[~covered]
        return parts

    def level(self, radius: float) -> np.ndarray:
        """The widest nodes that stay within a radius; together they hold every vector once."""
        inner = np.flatnonzero(self.children)
        above = np.full(len(self.lo), np.inf)
        above[1:] = np.repeat(self.radius[inner], self.children[inner])
        return np.flatnonzero((self.radius <= radius) & (above > radius))

    def pack(self) -> bytes:
        out = io.BytesIO()
        fields = {f: getattr(self, f) for f in self.FIELDS}
        np.savez(out, **fields | {f: fields[f].astype(np.int32) for f in self.PLACES})
        return out.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as fields:
            return cls(**{f: fields[f].astype(np.int64) if f in cls.PLACES else fields[f] for f in cls.FIELDS})

    def apart(self, other: CoverTree, distance: float) -> bool:
        """Whether no vector here is within the distance of one there."""
        between = float(_distances(self.units[0] @ other.units[0]))
        return between > distance + self.radius[0] + other.radius[0] + SLACK


def least_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of n points reaches over the edges a-b."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


class _Walk:
    """All links between two trees (or within one, where `right` is `left`)."""

    def __init__(self, left: CoverTree, right: CoverTree, cosine: float):
        self.trees = (left, right)
        self.cosine, self.distance = cosine, distance_of(cosine)
        self.counts = [np.zeros(len(t.ids) + 1, np.int64) for t in self.trees]
        self.shift = 0 if left is right else len(left.ids)
        self.n = self.shift + len(right.ids)
        self.joined = np.zeros(self.n + 1, np.int64)
        self.edges = np.empty((2, 0), np.int64)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with links, the number of vectors they are linked with, and the smallest id they reach."""
        left, right = self.trees
        tops = [t.level(self.distance) for t in self.trees]
        a, b = (self._reach_columns(t, top, side) for side, (t, top) in enumerate(zip(self.trees, tops)))
        for i in range(0, len(a), TILE):
            for j in range(0, len(b), TILE):
                near = a[i : i + TILE] @ b[j : j + TILE].T >= 1 - 1e-4
                rows = np.flatnonzero(near.any(axis=1))
                u, v = np.nonzero(near[rows])
                self._descend(tops[0][i + rows[u]], tops[1][j + v])
        return self._result()

    def _reach_columns(self, tree: CoverTree, nodes: np.ndarray, side: int) -> np.ndarray:
        """Centres with three more columns, so that a product of two rows is at least 1 where
        the nodes are within reach: x.y + (distance + r + s)^2 / 2 >= 1."""
        r = tree.radius[nodes]
        own = (r * r / 2 + r * self.distance + self.distance**2 / 4)[:, None]
        one = np.ones_like(own)
        extra = [own, one, r[:, None]] if side == 0 else [one, own, r[:, None]]
        return np.hstack([tree.units[tree.lo[nodes]], *extra]).astype(np.float32)

    def _descend(self, u: np.ndarray, v: np.ndarray) -> None:
        left, right = self.trees
        waiting = [(u, v)]
        while waiting:
            u, v = waiting.pop()
            if len(u) > PAIRS_AT_ONCE:
                waiting += [(u[i : i + PAIRS_AT_ONCE], v[i : i + PAIRS_AT_ONCE]) for i in range(0, len(u), PAIRS_AT_ONCE)]
                continue
            dots = np.einsum("ij,ij->i", left.units[left.lo[u]], right.units[right.lo[v]])
            apart, radii = _distances(dots), left.radius[u] + right.radius[v]
            single = (left.children[u] == 0) & (right.children[v] == 0)
            linked = np.where(single, dots >= self.cosine, apart + radii <= self.distance - SLACK)
            self._link(u[linked], v[linked])
            open_ = ~single & ~linked & (apart <= self.distance + radii + SLACK)
            u, v = u[open_], v[open_]
            wider = left.radius[u] >= right.radius[v]
            for tree, nodes, others, first in ((left, u[wider], v[wider], True), (right, v[~wider], u[~wider], False)):
                # A node of very many children is opened for few partners at a time.
                ends = np.cumsum(tree.children[nodes])
                cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1] if len(ends) else 0, PAIRS_AT_ONCE))
                for own, other in zip(np.split(nodes, cuts), np.split(others, cuts)):
                    if len(own):
                        n = tree.children[own]
                        below = np.repeat(tree.child[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
                        other = np.repeat(other, n)
                        waiting.append((below, other) if first else (other, below))

    def _link(self, u: np.ndarray, v: np.ndarray) -> None:
        """Count everything below u as linked with everything below v."""
        left, right = self.trees
        for counts, tree, nodes, other, partners in (
            (self.counts[0], left, u, right, v),
            (self.counts[1], right, v, left, u),
        ):
            weight = other.total[other.hi[partners]] - other.total[other.lo[partners]]
            np.add.at(counts, tree.lo[nodes], weight)
            np.subtract.at(counts, tree.hi[nodes], weight)
        for tree, nodes, shift in ((left, u, 0), (right, v, self.shift)):
            np.add.at(self.joined, tree.lo[nodes] + shift + 1, 1)
            np.subtract.at(self.joined, tree.hi[nodes] + shift, 1)
        self.edges = np.hstack([self.edges, [left.lo[u], right.lo[v] + self.shift]])
        if self.edges.shape[1] > 1 << 20:
            label = least_labels(self.n, *self.edges)
            self.edges = np.array([np.arange(self.n), label])[:, label != np.arange(self.n)]

    def _result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right = self.trees
        chained = np.flatnonzero(np.cumsum(self.joined)[: self.n] > 0)
        label = least_labels(self.n, *np.hstack([self.edges, [chained, chained - 1]]))
        if left is right:
            # Each vector met itself and its equals here.
            ids, links = left.ids, np.cumsum(self.counts[0][:-1]) - left.weights
        else:
            ids = np.concatenate([left.ids, right.ids])
            links = np.concatenate([np.cumsum(c[:-1]) for c in self.counts])
        least = np.full(self.n, np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        some = links > 0
        return ids[some], links[some], least[label][some]


def _nearest_cell(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                rows = batch.slice(first, BLOCK_VECTORS)
                dots = _units(_matrix(rows.column("embedding"))) @ pivots.T
                cell = dots.argmax(axis=1)
                far = _distances(dots[np.arange(len(cell)), cell])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(cell, pa.int64()), pa.array(far)], [*rows.schema.names, "cell", "far"]
                )

    return run


def _plant(key: tuple, rows: pa.Table) -> pa.Table:
    tree = CoverTree.build(rows["id"].to_numpy(), rows["weight"].to_numpy(), _matrix(rows["embedding"]))
    return pa.table({"block": [key[0].as_py()], "tree": [tree.pack()]})


def _together(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Results of several walks as one: each id once, with all its links and the smallest id it reaches."""
    ids, links, least = (np.concatenate(column) for column in zip(*found))
    every, place = np.unique(np.concatenate([ids, least]), return_inverse=True)
    total = np.zeros(len(every), np.int64)
    np.add.at(total, place[: len(ids)], links)
    return every, total, every[least_labels(len(every), place[: len(ids)], place[len(ids) :])]


def _compare(cosine: float):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        left, right = (k.as_py() for k in key)
        teams = rows["team"].to_numpy()
        sides = [[rows["tree"][int(i)] for i in np.flatnonzero(teams == team)] for team in (left, right)]
        found = [(np.empty(0, np.int64),) * 3]
        for i, packed in enumerate(sides[0]):
            tree = CoverTree.unpack(packed.as_py())
            if left == right:
                found.append(_Walk(tree, tree, cosine).run())
            for packed_other in sides[1][i + 1 if left == right else 0 :]:
                other = CoverTree.unpack(packed_other.as_py())
                if not tree.apart(other, distance_of(cosine)):
                    found.append(_Walk(tree, other, cosine).run())
            found = [_together(found)]
        return pa.table(dict(zip(("id", "links", "least"), map(pa.array, found[0]))))

    return run


def _comparable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors that can be compared: id (the smallest of equal ones), weight, embedding."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    sound = vectors.where("embedding IS NOT NULL").where(finite)
    usual = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1)
    sizes = [r["size"] for r in usual.collect()]
    sound = sound.where(F.size("embedding") == (sizes[0] if sizes else 0))
    return sound.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))


def _teams(far: np.ndarray, parts: np.ndarray, pivots: np.ndarray, distance: float) -> tuple[int, np.ndarray, np.ndarray]:
    """Blocks per team, and the pairs of teams with cells within reach of each other.

    `far` and `parts`: radius and number of blocks of each cell.  Blocks are numbered cell by
    cell, and a team is a run of them."""
    size = int(min(TEAM_BLOCKS, max(1, -(-parts.sum() // TEAMS))))
    cell = np.repeat(np.arange(len(parts)), parts)
    team = np.arange(len(cell)) // size
    holds = np.zeros((len(parts), team[-1] + 1), np.float32)
    holds[cell, team] = 1
    near = _distances(pivots @ pivots.T) <= distance + far[:, None] + far[None] + SLACK
    left, right = np.nonzero(np.triu(holds.T @ near.astype(np.float32) @ holds))
    return size, left, right


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Every vector's number of links and component.

    `vectors` needs vec_id and embedding (an array of numbers); other columns are
    ignored.  Vectors are linked when their cosine is at least `cosine` (above 0).
    Returns vec_id, n_links, component_id (smallest vec_id reachable, itself
    included) and kept (vec_id = component_id).
    """
    spark = vectors.sparkSession
    root = new_run_dir(spark, "embedding_dedup")
    vectors = vectors.select("vec_id", "embedding")
    known = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    classes = write_table(_comparable(known), f"{root}/classes")
    n_cells = min(MOST_CELLS, -(-classes.count() // BLOCK_VECTORS))
    unlinked = vectors.where("vec_id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if n_cells == 0:
        alone = known.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
        return alone.unionByName(unlinked)
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(n_cells).select("embedding").toArrow()
    pivots = _units(_matrix(sample["embedding"]))
    kind = classes.schema["embedding"].dataType.simpleString()
    dealt = classes.mapInArrow(_nearest_cell(pivots), f"embedding {kind}, id long, weight long, cell long, far double")
    dealt = write_table(dealt, f"{root}/cells")
    far, parts = np.zeros(len(pivots)), np.zeros(len(pivots), np.int64)
    for r in dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far")).collect():
        far[r["cell"]], parts[r["cell"]] = r["far"], -(-r["n"] // BLOCK_VECTORS)
    size, left, right = _teams(far, parts, pivots, distance_of(cosine))
    cells = spark.createDataFrame(pa.table({"cell": np.arange(len(parts)), "parts": parts, "first": np.cumsum(parts) - parts}))
    blocks = dealt.join(F.broadcast(cells), "cell").withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), "parts"))
    # Few trees per file, as readers hold many rows at once.
    blocks = blocks.select("block", "id", "weight", "embedding").repartition(-(-int(parts.sum()) // 4), "block")
    trees = write_table(blocks.groupBy("block").applyInArrow(_plant, "block long, tree binary"), f"{root}/trees")
    pairs = spark.createDataFrame(pa.table({"left": left, "right": right}))
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("team"))
    met = trees.select(F.floor(F.col("block") / size).alias("team"), "tree").join(F.broadcast(sides), "team")
    met = met.repartition(min(len(left), 10_000), "left", "right").groupBy("left", "right")
    links = write_table(met.applyInArrow(_compare(cosine), "id long, links long, least long"), f"{root}/links")
    reached = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")), f"{root}/components")
    found = classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(reached, "id", "left")
    # Equal vectors share what their representative found.
    found = found.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    result = known.join(found, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", F.expr("vec_id = component_id")).unionByName(unlinked)
