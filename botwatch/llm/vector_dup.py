"""Near-duplicate vectors by a subspace pigeonhole join.

The squared distance of two unit vectors is ``2 - 2 * cosine``.  A fixed
random rotation spreads it evenly over the dimensions, which are cut into
subspaces.  In at least one of them, two linked vectors are no further apart
than that subspace's share of the allowed distance.  So each subspace is
joined by range, and whatever one of them finds is checked on the full
vectors.  No link can be missed.

For the range join, a subspace is cut into slabs across the direction in
which it spreads most.  Only slabs within range of each other meet, and
each is dealt to parts of bounded size, so a task holds two parts at most.
A pair counts in the subspace where it is closest; tasks return counts and
groups, never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.components import connected_components
from botwatch.session import run_dir

SUBSPACES = 4
# Vectors in a part, and slabs in a subspace at most.
PART_VECTORS = 25_000
MOST_SLABS = 256
# Vectors that the slabs are laid out by; where they lie changes no result.
SAMPLED = 10_000
ROWS_AT_ONCE = 128

# Distances in subspaces are compared in steps of this size, so that every
# task finds the same closest subspace in spite of rounding.
STEP = 1e-6


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def unit_vectors(rows: pd.Series, dimensions: int) -> np.ndarray:
    """Rows as unit vectors in double precision; zeros follow a shorter vector."""
    out = np.zeros((len(rows), dimensions))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def subspaces(dimensions: int) -> list[slice]:
    edges = np.linspace(0, dimensions, min(SUBSPACES, dimensions) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _range(space: slice, cosine: float, dimensions: int) -> float:
    """The squared distance in a subspace that a link may have, with room for rounding."""
    width = space.stop - space.start
    return (2 - 2 * cosine) * width / dimensions + 2 * STEP * width + 1e-5


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


def _groups(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over edges ``a``-``b``."""
    least = np.arange(size)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        for end in (a, b, before[a], before[b]):
            np.minimum.at(least, end, low)
        least = least[least]
        if (least == before).all():
            return least


def _spanning(linked: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Few links that hold together what the matrix ``linked`` does: first one for each node, then any that are missing."""
    open_links, edges = linked, np.zeros((0, 2), np.int64)
    while open_links.any():
        rows, columns = open_links.any(axis=1), open_links.any(axis=0)
        edges = np.concatenate([edges, np.stack([a[rows], b[open_links[rows].argmax(axis=1)]], axis=1),
                                np.stack([a[open_links[:, columns].argmax(axis=0)], b[columns]], axis=1)])
        least = _groups(edges[:, 0], edges[:, 1], size)
        open_links = linked & (least[a][:, None] != least[b])
    return edges


def join_parts(rows: pd.DataFrame, space: int, same: bool, cosine: float, dimensions: int) -> pd.DataFrame:
    """Links between two parts (column ``side`` 0 and 1), or inside one: ``node, links, root``.

    Each linked vector gets the number of its links in this task, counting
    copies, and one vector that stands for all it hangs together with here.
    """
    units = unit_vectors(rows["embedding"], dimensions)
    turned = units @ rotation(dimensions)
    spaces = subspaces(dimensions)
    copies = rows["copies"].to_numpy(np.int64)
    left = np.arange(len(rows)) if same else np.flatnonzero(rows["side"] == 0)
    right = left if same else np.flatnonzero(rows["side"] == 1)
    single = turned[:, spaces[space]].astype(np.float32)
    squares, ones = (single * single).sum(axis=1), np.ones(len(rows), np.float32)
    # The product of a row of the one and a row of the other is their squared distance.
    from_left = np.column_stack([-2 * single, squares, ones])
    from_right = np.column_stack([single, ones, squares])[right]
    share = _range(spaces[space], cosine, dimensions)
    links = np.zeros(len(rows), np.int64)
    edges = [np.zeros((0, 2), np.int64)]
    for start in range(0, len(left), ROWS_AT_ONCE):
        a = left[start:start + ROWS_AT_ONCE]
        after = start if same else 0
        near = from_left[a] @ from_right[after:].T <= share
        a, b = a[near.any(axis=1)], right[after:][near.any(axis=0)]
        linked = units[a] @ units[b].T >= cosine
        linked &= (a[:, None] < b) if same else True
        some_a, some_b = linked.any(axis=1), linked.any(axis=0)
        if not some_a.any():
            continue
        # Few vectors are linked, and only their closest subspace matters.
        a, b, linked = a[some_a], b[some_b], linked[np.ix_(some_a, some_b)]
        apart = np.stack([np.floor(_squares(turned[a][:, s], turned[b][:, s]) / (s.stop - s.start) / STEP + 0.5) for s in spaces])
        linked &= apart.argmin(axis=0) == space
        links[a] += linked @ copies[b]
        links[b] += copies[a] @ linked
        edges.append(_spanning(linked, a, b, len(rows)))
    edges = np.concatenate(edges)
    least = _groups(edges[:, 0], edges[:, 1], len(rows))
    nodes, found = rows["node"].to_numpy(), np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[found], "links": links[found], "root": nodes[least[found]]})


def _slabs(sample: np.ndarray, count: int, cosine: float) -> tuple[list[np.ndarray], list[np.ndarray], list[tuple]]:
    """For each subspace the direction and bounds of its slabs, and all pairs of slabs within range."""
    dimensions = sample.shape[1]
    turned = sample @ rotation(dimensions)
    directions, bounds, near = [], [], []
    for number, space in enumerate(subspaces(dimensions)):
        part = turned[:, space]
        direction = np.linalg.svd(part - part.mean(axis=0), full_matrices=False)[2][0]
        cuts = np.quantile(part @ direction, np.arange(1, count) / count)
        reach = _range(space, cosine, dimensions) ** 0.5
        directions.append(direction)
        bounds.append(cuts)
        near += [(number, low, high) for low in range(count) for high in range(low, count)
                 if high - low < 2 or cuts[high - 1] - cuts[low] <= reach]
    return directions, bounds, near


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """How many vectors each one is linked with, and which group it belongs to.

    ``vectors`` needs ``vec_id, embedding``; other columns are ignored.  Two
    vectors are linked if their cosine is at least ``cosine``.  A vector that
    is null, empty or zero, or holds a null or a value that isn't finite,
    has no links and is its own group.  Zeros are taken to follow a vector
    that is shorter than others.  Repeated rows are vectors of their own.
    Output, one row for each input row: ``vec_id, n_links, component_id``
    (the smallest ``vec_id`` of the group; nulls count only in a group without
    others) and ``kept`` (whether the two ids are equal).
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector_links")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    different = rows.where(F.col("embedding").isNotNull()).groupBy("embedding").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    different = stored(different.withColumn("node", F.monotonically_increasing_id()), "different")
    total, dimensions = different.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))

    count = min(-(-total // PART_VECTORS), MOST_SLABS)
    sample = different.select("embedding").sample(min(1.0, SAMPLED / total), seed=7).limit(2 * SAMPLED).toPandas()
    if sample.empty:
        sample = different.select("embedding").limit(1).toPandas()
    directions, bounds, near = _slabs(unit_vectors(sample["embedding"], dimensions), count, cosine)

    def place(batches):
        spaces = subspaces(dimensions)
        for batch in batches:
            turned = unit_vectors(batch["embedding"], dimensions) @ rotation(dimensions)
            yield batch.assign(slabs=list(np.stack(
                [np.searchsorted(cuts, turned[:, s] @ direction) for s, direction, cuts in zip(spaces, directions, bounds)], axis=1)))

    placed = stored(different.select("node", "copies", "embedding").mapInPandas(
        place, "node bigint, copies bigint, embedding array<float>, slabs array<int>"), "placed")
    slabs = placed.select("node", "copies", "embedding", F.posexplode("slabs").alias("space", "slab"))
    sizes = slabs.groupBy("space", "slab").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).alias("parts"))
    parts = stored(sizes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))), "parts")

    def end(name: str) -> DataFrame:
        return parts.select("space", F.col("slab").alias(name), F.col("part").alias(f"{name}_part"))

    tasks = (spark.createDataFrame(near, "space int, low int, high int").join(end("low"), ["space", "low"])
             .join(end("high"), ["space", "high"]).where("low < high OR low_part <= high_part"))
    same = (F.col("low") == F.col("high")) & (F.col("low_part") == F.col("high_part"))
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("low").alias("slab"), F.col("low_part").alias("part")),
                    F.struct(F.lit(1).alias("side"), F.col("high").alias("slab"), F.col("high_part").alias("part")))
    task = ["space", "low", "low_part", "high", "high_part"]
    roles = tasks.select(*task, F.inline(F.when(same, F.slice(sides, 1, 1)).otherwise(sides)))

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return join_parts(rows, int(key[0]), key[1:3] == key[3:5], cosine, dimensions)

    at_home = slabs.join(sizes, ["space", "slab"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    found = stored(at_home.join(roles, ["space", "slab", "part"]).select(*task, "side", "node", "copies", "embedding")
                   .groupBy(*task).applyInPandas(join, "node bigint, links bigint, root bigint"), "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = (different.select("node", "embedding", "copies", "first").join(links, "node", "left")
               .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = grouped.join(smallest, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    # Rows are sorted for this join, and numbers compare faster than whole vectors.
    hashed = lambda frame: frame.withColumn("hash", F.xxhash64("embedding"))
    return (hashed(rows).join(hashed(known), ["hash", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
