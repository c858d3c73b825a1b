"""Near-duplicate embeddings through a pivot-permutation index."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarity.llm.blocks import cells, deal_cells, smallest_linked
from rarity.llm.components import connected_components
from rarity.session import shared_dir

# Rows of one inverted list that are compared at a time.
BLOCK_ROWS = 1024
SAMPLE_FACTOR = 4
# Largest cosine between two pivots.
PIVOTS_APART = 0.7


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null or zero and all its components are finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows scaled to length 1; all vectors have the same number of components."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def choose_pivots(classes: DataFrame, pivots: int) -> dict[int, np.ndarray]:
    """Reference points: for each vector length, up to ``pivots`` distinct vectors that lie apart.

    They are taken in the order of their hashes from ``SAMPLE_FACTOR`` times as many
    vectors; one close to an earlier pivot is passed over, since near-duplicates among
    the pivots would order themselves at random around their own copies.
    """
    by_hash = Window.partitionBy("size").orderBy(F.xxhash64("vector"), "rep")
    rows = classes.select("rep", "vector", F.size("vector").alias("size"))
    chosen = rows.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= SAMPLE_FACTOR * pivots)
    found: dict[int, list] = {}
    for row in chosen.select("size", "vector").collect():
        found.setdefault(row["size"], []).append(row["vector"])
    points = {}
    for size, sample in found.items():
        unit = _unit(pa.array(sample, type=pa.list_(pa.float64())))
        apart: list[int] = []
        for i in range(len(unit)):
            if len(apart) < pivots and (unit[apart] @ unit[i] < PIVOTS_APART).all():
                apart.append(i)
        points[size] = unit[apart]
    return points


def inverted_lists(classes: DataFrame, points: dict[int, np.ndarray], nearest: int, shared: int) -> DataFrame:
    """Posts every vector under each set of ``shared`` of its ``nearest`` closest pivots.

    Two vectors meet in a list exactly if they share that many of their closest
    pivots.  Returns ``rep``, ``list_key`` and the pivots of the list as ``pivots``.
    """
    picks = np.array(list(itertools.combinations(range(nearest), shared)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == size))
                near = np.argsort(-(_unit(rows.column("vector")) @ points[size].T), axis=1, kind="stable")
                near = np.sort(near[:, :nearest], axis=1)
                sets = near[:, picks[picks.max(axis=1) < near.shape[1]]] if near.shape[1] >= shared else near[:, None, :]
                count = sets.shape[1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(rows.column("rep").to_numpy(), count)),
                    pa.FixedSizeListArray.from_arrays(pa.array(sets.reshape(-1).astype(np.int32)), sets.shape[2]).cast(pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(near) * count + 1, dtype=np.int32) * near.shape[1]),
                        pa.array(np.repeat(near, count, axis=0).reshape(-1).astype(np.int32)),
                    ),
                ], ["rep", "pivots", "near"])

    return classes.select("rep", "vector").mapInArrow(post, "rep long, pivots array<int>, near array<int>")


def _compare(threshold: float):
    """Verifies the candidates of each list by cosine."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            rep, copies = cell.column("rep").to_numpy(), cell.column("copies").to_numpy()
            unit = _unit(cell.column("vector"))
            links = unit @ unit.T >= threshold
            np.fill_diagonal(links, False)
            if cell.column("cell_low")[0].as_py() != cell.column("cell_high")[0].as_py():
                block = cell.column("block").to_numpy()
                links &= block[:, None] != block[None, :]
            if not links.any():
                continue
            first = smallest_linked(links)
            # A pair meets in every list of pivots that it shares; it counts in the first of them.
            pivots = np.array(cell.column("pivots")[0].as_py())
            near = cell.column("near").flatten().to_numpy().reshape(len(rep), -1)
            earlier = np.zeros((len(rep), pivots.max() + 1), dtype=np.float32)
            row, col = np.nonzero(near <= pivots.max())
            earlier[row, near[row, col]] = 1
            counted = links & (earlier @ earlier.T == len(pivots))
            linked = links.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rep[linked]), pa.array((counted @ copies)[linked]), pa.array(rep[first][linked])],
                ["rep", "links", "first"],
            )

    return compare


def near_duplicates(vectors: DataFrame, id_col: str, vector_col: str, group_col: str, threshold: float,
                    pivots: int = 256, nearest: int = 8, shared: int = 3) -> DataFrame:
    """Links vectors of the same group whose cosine is at least ``threshold``.

    Returns one row per input row: ``id``, ``n_links`` (other vectors linked
    directly) and ``component`` (smallest id reachable by links, its own included).

    Each vector is described by its ``nearest`` closest pivots and posted to inverted
    lists, candidates share at least ``shared`` pivots, and every candidate pair
    is verified in double precision.  No link is false; a pair that shares fewer
    pivots is missed, so more ``nearest`` pivots raise recall, and more ``pivots`` or
    ``shared`` ones shorten the lists of a larger collection.  Equal vectors are
    handled as one with a count.  Rows whose group is null or whose vector is
    null, zero, or has null or non-finite components link with nothing, and so do
    rows without an id.  Vectors of different lengths never link.  Rows with the same
    id are vectors of their own, each with its own links.  No rows give no rows.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("grp"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    valid = F.col("id").isNotNull() & F.col("grp").isNotNull() & usable(F.col("vector"))
    good = rows.where(valid)
    # Equal vectors of a group are one class, known by a hash of both: an id may occur in several groups.
    classes = good.groupBy("grp", "vector").agg(F.min("id").alias("smallest"), F.count("*").alias("copies"))
    classes = classes.withColumn("rep", F.xxhash64("grp", "vector")).checkpoint()
    postings = inverted_lists(classes, choose_pivots(classes, pivots), nearest, shared)
    postings = postings.join(classes.select("rep", "grp", F.size("vector").alias("size")), "rep")
    postings = postings.withColumn("list_key", F.xxhash64("grp", "size", "pivots")).drop("grp", "size").checkpoint()
    sizes = postings.groupBy("list_key").agg(F.count("*").alias("n")).where("n > 1")
    met = postings.join(sizes, "list_key").join(classes.select("rep", "vector", "copies"), "rep")
    dealt = deal_cells(met, F.col("list_key"), "rep", F.ceil(F.col("n") / BLOCK_ROWS))
    found = dealt.mapInArrow(_compare(threshold), "rep long, links long, first long").checkpoint()
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "rep", "first").withColumnRenamed("node", "rep")
    first = groups.join(classes.select("rep", "smallest"), "rep").groupBy("component").agg(F.min("smallest").alias("first"))
    groups = groups.join(first, "component").select("rep", "first")
    result = (
        classes.join(links, "rep", "left").join(groups, "rep", "left")
        .select(F.struct("grp", "vector").alias("key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("first", "smallest").alias("component"))
    )
    linked = good.withColumn("key", F.struct("grp", "vector")).join(result, "key").select("id", "n_links", "component")
    alone = rows.where(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone)
