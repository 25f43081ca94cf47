"""Near-duplicate documents by a chosen-path similarity join.

Documents with the same set of word runs are taken as one.  Each set has 64
minwise samples.  In every tree, a node picks one or two sample places at
random and passes each of its sets to a child for the value found there, so
similar sets travel together and others part.  Nodes that have become small
are compared exhaustively, by their samples first and then on their full
sets.  Two sets with similarity s share a child in s * 4/3 of the picks on
average, so pairs at the threshold of 3/4 survive from level to level, and
several independent trees find nearly all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from botwatch.llm import words
from botwatch.llm.components import connected_components
from botwatch.session import run_dir

RUN_WORDS = 5
THRESHOLD_PERCENT = 75

PLACES = 64
TREES = 10
LEAF_SETS = 512

# Sets that are still together after so many levels are mostly near-duplicates
# of each other, which further levels would not part.
MAX_LEVELS = 4

# Sets that agree in fewer places are not compared in full: at the threshold,
# about one pair in a hundred thousand agrees in less than half of them.
MIN_AGREEMENT = 0.5

_FACTORS = words.mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)
SET = "struct<doc_id: bigint, set_id: binary>"


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words."""
    return np.unique(words.runs(words.word_hashes(text), RUN_WORDS))


def minima(runs: np.ndarray) -> np.ndarray:
    """Minwise samples of a set, as 32-bit numbers."""
    least = np.full(PLACES, 2 ** 64 - 1, np.uint64)
    for at in range(0, len(runs), 1024):
        least = np.minimum(least, (runs[at:at + 1024, None] * _FACTORS).min(axis=0))
    return (words.mix(least) >> np.uint64(32)).astype("<u4")


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, minima`` of every row of ``docs``."""

    @F.pandas_udf("n_shingles bigint, set_id binary, minima binary")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        sets = map(shingles, texts)
        return pd.DataFrame([(len(s), xxh3_128_digest(s.tobytes()), minima(s).tobytes()) for s in sets],
                            columns=["n_shingles", "set_id", "minima"])

    return (docs.select("doc_id", sketches(F.coalesce("text", F.lit(""))).alias("s"))
            .select("doc_id", "s.n_shingles", "s.set_id", "s.minima"))


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each ``key``, from batches sorted by it."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[key].to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield rows.iloc[start:end]
        rest = rows.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


@F.pandas_udf(T.ArrayType(T.LongType()))
def _children(node: pd.Series, minima: pd.Series) -> pd.Series:
    """The children that a set goes to from a node."""
    values = np.frombuffer(b"".join(minima), "<u4").reshape(-1, PLACES).astype(np.uint64)
    node = words.mix(node.to_numpy(np.int64).view(np.uint64) + np.uint64(1))
    first = node % np.uint64(PLACES)
    second = (first + np.uint64(1) + (node >> np.uint64(8)) % np.uint64(PLACES - 1)) % np.uint64(PLACES)
    both = (node >> np.uint64(32)) % np.uint64(3) == 0
    rows = np.arange(len(node))
    child = [words.mix(node ^ words.mix(values[rows, place.astype(np.int64)] + (place << np.uint64(32)))).view(np.int64)
             for place in (first, second)]
    return pd.Series([[a, b] if two else [a] for a, b, two in zip(child[0].tolist(), child[1].tolist(), both)])


def _leaves(sets: DataFrame, trees: int, leaf_sets: int) -> tuple[DataFrame, DataFrame | None]:
    """``node, set`` for all nodes that are small enough to be compared, and for those that stay large.

    A node that is still large after the last level is also dealt into
    blocks that share one of its sets.  They link most of its sets cheaply;
    ``_open_pairs`` gives the pairs that are then still to be compared.
    """
    spark, folder = sets.sparkSession, run_dir(sets.sparkSession, "paths")
    roots = F.explode(F.array(*(F.lit(tree).cast("long") for tree in range(trees))))
    parents, leaves, left = sets.select(roots.alias("node"), "set", "minima"), [], None
    for level in range(MAX_LEVELS):
        path = f"{folder}/{level}"
        parents.select(F.explode(_children("node", "minima")).alias("node"), "set").distinct().write.parquet(path)
        rows = spark.read.schema(f"node bigint, set {SET}").parquet(path)
        sizes = rows.groupBy("node").agg(F.count("*").alias("n"), F.min("set").alias("pivot")).where("n > 1")
        leaves.append(rows.join(sizes.where(F.col("n") <= leaf_sets), "node").select("node", "set"))
        large = sizes.where(F.col("n") > leaf_sets)
        if large.isEmpty():
            break
        rows = rows.join(large, "node")
        if level < MAX_LEVELS - 1:
            parents = rows.select("node", "set").join(sets, "set")
    else:
        left = rows.select("node", "set")
        blocks = F.ceil(F.col("n") / leaf_sets)
        block = lambda number: F.xxhash64("node", number).alias("node")
        leaves.append(rows.select(block(F.pmod(F.xxhash64("set"), blocks)), "set"))
        leaves.append(large.select("node", F.col("pivot").alias("set"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("b"))
                      .select(block(F.col("b")), "set"))
    every = leaves[0]
    for more in leaves[1:]:
        every = every.unionByName(more)
    return every.withColumn("root", F.xxhash64("set")), left


def _open_pairs(nodes: DataFrame, components: DataFrame, leaf_sets: int) -> DataFrame:
    """``node, set, root``: small nodes in which all sets of a large one meet that no links connect yet.

    The sets outside the largest component of a node are dealt into blocks,
    and so are those in it.  Each block of the first kind meets every other
    block in a node of their own.  ``root`` tells the components apart.
    """
    spark, folder = nodes.sparkSession, run_dir(nodes.sparkSession, "open_pairs")
    (nodes.join(components.withColumnRenamed("node", "set"), "set", "left")
     .select("node", "set", F.xxhash64(F.coalesce("component", "set")).alias("root")).write.parquet(folder))
    rows = spark.read.schema(f"node bigint, set {SET}, root bigint").parquet(folder)
    sizes = (rows.groupBy("node", "root").agg(F.count("*").alias("n"))
             .groupBy("node").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n"))
             .where(F.col("n") > F.col("most.n")))
    half = max(leaf_sets // 2, 1)
    outside = F.col("root") != F.col("most.root")
    n_outside, n_inside = F.ceil((F.col("n") - F.col("most.n")) / half), F.ceil(F.col("most.n") / half)
    place = F.xxhash64("set")
    block = F.when(outside, F.pmod(place, n_outside)).otherwise(n_outside + F.pmod(place, n_inside))
    others = F.sequence(F.lit(0).cast("long"), F.when(outside, n_outside + n_inside).otherwise(n_outside) - 1)
    return (rows.join(sizes, "node").select("node", "set", "root", block.alias("block"), F.explode(others).alias("other"))
            .where("block != other")
            .select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "set", "root"))


def _alike(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """``cluster, set``: the sets of a node that agree in enough places, each cluster once.

    Sets with the same ``root`` are linked already and are not compared.
    """

    def clusters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for group in _groups(batches, "node"):
            ids = group["set_id"].to_numpy()
            roots = group["root"].to_numpy()
            values = np.frombuffer(b"".join(group["minima"]), "<u4").reshape(-1, PLACES)
            cluster = np.arange(len(ids))
            for i in range(len(ids) - 1):
                near = np.flatnonzero(((values[i + 1:] == values[i]).mean(axis=1) >= MIN_AGREEMENT)
                                      & (roots[i + 1:] != roots[i])) + i + 1
                if len(near):
                    joined = np.unique(cluster[[i, *near]])
                    cluster[np.isin(cluster, joined)] = joined[0]
            for c, n in zip(*np.unique(cluster, return_counts=True)):
                if n > 1:
                    members = sorted(set(ids[cluster == c]))
                    name = xxh3_128_digest(b"".join(members))
                    found += [(name, member) for member in members]
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["cluster", "set_id"])
                found = []
        yield pd.DataFrame(found, columns=["cluster", "set_id"])

    rows = leaves.join(sets, "set").select("node", "root", "set.set_id", "minima")
    return (rows.repartition("node").sortWithinPartitions("node")
            .mapInPandas(clusters, "cluster binary, set_id binary").distinct())


def _linked(clusters: DataFrame, sets: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """Edges ``a, b`` that join all sets of a cluster whose links hold on their full sets."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for group in _groups(batches, "cluster"):
            # Rows that share a doc_id bring each other's texts; only the wanted set counts.
            full = {}
            for doc_id, set_id, text in zip(group["doc_id"], group["set_id"], group["text"]):
                if set_id not in full:
                    runs = shingles(text)
                    if xxh3_128_digest(runs.tobytes()) == set_id:
                        full[set_id] = doc_id, runs
            found += _edges(full, threshold)
        yield pd.DataFrame(found, columns=["doc_a", "set_a", "doc_b", "set_b"])

    wanted = (clusters.join(sets.select("set", "set.set_id"), "set_id")
              .groupBy("set").agg(F.collect_set("cluster").alias("clusters"))
              .select(F.col("set.doc_id").alias("id"), "set.set_id", "clusters"))
    texts = (docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")))
             .select("doc_id", "set_id", "text", F.explode("clusters").alias("cluster")))
    pair = lambda x: F.struct(F.col(f"doc_{x}").alias("doc_id"), F.col(f"set_{x}").alias("set_id")).alias(x)
    return (texts.where(F.col("text").isNotNull()).repartition("cluster").sortWithinPartitions("cluster")
            .mapInPandas(links, "doc_a bigint, set_a binary, doc_b bigint, set_b binary")
            .select(pair("a"), pair("b")).distinct())


def _edges(full: dict[bytes, tuple[int, np.ndarray]], threshold: int) -> list[tuple]:
    """Groups of sets that links connect, as edges from each member to the first."""
    full = dict(sorted(full.items(), key=lambda item: (item[1][0] or 0, item[0])))
    names, ids, runs = list(full), [d for d, _ in full.values()], [r for _, r in full.values()]
    sizes = np.array([len(r) for r in runs])
    part = np.arange(len(runs))
    for i in range(len(runs) - 1):
        others = np.flatnonzero(part[i + 1:] != part[i]) + i + 1
        if not len(others):
            continue
        flat = np.concatenate([runs[j] for j in others])
        at = np.minimum(np.searchsorted(runs[i], flat), sizes[i] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        shared = np.add.reduceat((runs[i][at] == flat).astype(np.int64), starts)
        for j in others[100 * shared >= threshold * (sizes[i] + sizes[others] - shared)]:
            part[(part == part[j]) | (part == part[i])] = min(part[i], part[j])
    return [(ids[i], names[i], ids[j], names[j]) for j, i in enumerate(part) if i != j]


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD_PERCENT, trees: int = TREES,
                    leaf_sets: int = LEAF_SETS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    Documents are linked if their sets of five-word runs have a Jaccard
    similarity of ``threshold`` percent or more; ``component_id`` is the
    smallest doc_id that links lead to.  Documents without words are linked
    with nothing.  A null doc_id counts as the smallest.  Rows that share a
    doc_id are separate documents.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    sketches = sketch(docs)
    sketches.write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(sketches.schema).parquet(f"{folder}/sketches")
    (sketches.where("n_shingles > 0").groupBy("set_id")
     .agg(F.min(F.struct("doc_id", "set_id")).alias("set"), F.first("minima").alias("minima"))
     .select("set", "minima").write.parquet(f"{folder}/sets"))
    sets = spark.read.schema(f"set {SET}, minima binary").parquet(f"{folder}/sets")

    def links(nodes: DataFrame, name: str) -> DataFrame:
        _alike(nodes, sets).write.parquet(f"{folder}/{name}_clusters")
        clusters = spark.read.schema("cluster binary, set_id binary").parquet(f"{folder}/{name}_clusters")
        _linked(clusters, sets, docs, threshold).write.parquet(f"{folder}/{name}_links")
        return spark.read.schema(f"a {SET}, b {SET}").parquet(f"{folder}/{name}_links")

    leaves, large = _leaves(sets, trees, leaf_sets)
    found = links(leaves, "leaf")
    components = connected_components(found)
    if large is not None:
        more = links(_open_pairs(large, components, leaf_sets), "pair")
        if not more.isEmpty():
            components = connected_components(found.unionByName(more))
    smallest = (sets.join(components.withColumnRenamed("node", "set"), "set", "left")
                .select("set.set_id", F.coalesce("component", "set").alias("root")))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("root.doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(smallest, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
