"""Centroid clustering over zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve, which keeps near ones together, and stored in blocks with the
smallest and largest value of each component. Such a box bounds how much nearer one centroid can be than
another for every vector in it, which leaves a block few centroids to compare. All arithmetic is on whole
numbers, so results don't depend on how the vectors are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.llm.batches import checkpointed
from plantstream.sources.tables import read_table

CLUSTERS, ROUNDS, COMPONENTS, SCALE = 40, 5, 64, 256
#: Vectors of a block, and bits of each component that the curve tells apart.
BLOCK_ROWS, CURVE_BITS = 256, 2
#: Whole components stay below this, so that a squared distance fits in 64 bits.
LARGEST = 1 << 27


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place of each row of cells, numbers of so many bits, on a Hilbert curve, as sortable bytes.

    Follows J. Skilling, "Programming the Hilbert curve" (2004).
    """
    cells = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in cells:
            high = (axis >> bit) & 1 == 1
            swap = np.where(high, 0, (cells[0] ^ axis) & below)
            cells[0] ^= np.where(high, below, swap)
            axis ^= swap
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    turn = np.zeros_like(cells[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((cells[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    cells ^= turn
    planes = np.concatenate([(cells >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes.astype(np.uint8), axis=0).T


def near_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers of all centroids that can be nearest to a vector in the box, ties included."""
    twice = low + high
    best = np.argmin(((2 * centroids - twice) ** 2).sum(axis=1))
    # By how much a vector is farther from the best centroid than from another is linear in the vector.
    apart = centroids - centroids[best]
    farther = (centroids[best] ** 2).sum() - (centroids**2).sum(axis=1) + np.maximum(2 * low * apart, 2 * high * apart).sum(axis=1)
    return np.flatnonzero(farther >= 0)


def assign(codes: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a block, the first of equally near ones, and its squared distance."""
    near = near_centroids(low, high, centroids)
    # Doubles hold sums of small whole numbers exactly, and multiply faster.
    small = max(np.abs(codes).max(), np.abs(centroids).max()) < 1 << 22
    x, c = (part.astype(np.float64 if small else np.int64) for part in (codes, centroids[near]))
    distance = (x**2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c**2).sum(axis=1)
    nearest = distance.argmin(axis=1)
    return near[nearest], distance[np.arange(len(x)), nearest].astype(np.int64)


def whole_components(vector: Column, components: int, scale: int) -> Column:
    """floor(scale * x) of each component; null unless there are so many, all of them finite and below LARGEST."""
    scaled = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))
    return F.when((F.size(vector) == components) & sound, scaled)


def _blocks(rows: DataFrame, components: int) -> DataFrame:
    """Blocks (ids, codes, low, high) of rows (id, codes), sorted along the curve."""
    least, most = rows.agg(F.min(F.array_min("codes")), F.max(F.array_max("codes"))).first()

    def matrix(column: pa.ListArray) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((matrix(batch.column("codes")) - least) << CURVE_BITS) // (most - least + 1)
            keys = [key.tobytes() for key in hilbert_keys(cells)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *batch.columns], ["key", "id", "codes"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = matrix(batch.column("codes")).astype(np.int32)
            parts = [codes[first : first + BLOCK_ROWS] for first in range(0, len(codes), BLOCK_ROWS)]
            cuts = pa.array(np.minimum(np.arange(len(parts) + 1) * BLOCK_ROWS, len(codes)), pa.int32())
            boxes = [[getattr(part, bound)(axis=0).tobytes() for part in parts] for bound in ("min", "max")]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(cuts, batch.column("id")), pa.array([part.tobytes() for part in parts], pa.binary()),
                 *(pa.array(box, pa.binary()) for box in boxes)], ["ids", "codes", "low", "high"])

    kind = rows.schema["id"].dataType.simpleString()
    # Equal vectors may be many; their ids and a random number tell them apart, so no task gets them all.
    curve = rows.mapInArrow(keyed, f"key binary, id {kind}, codes array<long>").withColumn("chance", F.rand(1))
    curve = curve.repartitionByRange("key", "id", "chance").sortWithinPartitions("key", "id").select("id", "codes")
    return checkpointed(curve.mapInArrow(packed, f"ids array<{kind}>, codes binary, low binary, high binary"))


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(codes, cluster, distance) of each block."""
    for codes, low, high in zip(*(batch.column(name).to_pylist() for name in ("codes", "low", "high"))):
        low, high = (np.frombuffer(box, np.int32).astype(np.int64) for box in (low, high))
        codes = np.frombuffer(codes, np.int32).reshape(-1, len(low)).astype(np.int64)
        yield codes, *assign(codes, low, high, centroids)


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple]:
    """Per non-empty cluster its number of vectors, their summed distances, and their componentwise sums."""
    count, components = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((count, components + 2), np.int64)
            for codes, cluster, distance in _assigned(batch, centroids):
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                rows = np.column_stack([np.ones(len(codes), np.int64), distance, codes])[order]
                sums[found] += np.add.reduceat(rows, first)
            there = np.flatnonzero(sums[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(list(sums[there]), pa.list_(pa.int64()))], ["cluster", "sums"])

    partial = blocks.mapInArrow(run, "cluster long, sums array<long>")
    columns = [F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(components + 2)]
    return {row[0]: tuple(map(int, row[1:])) for row in partial.groupBy("cluster").agg(*columns).collect()}


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """(id, cluster, distance) of each vector, and (cluster, size, inertia, centroid) of each centroid.

    Components are scaled and rounded down to whole numbers; distances are squared, and the lower number
    wins a tie. Centroids start as vectors that a hash of seed and id chooses, fewer if there are fewer
    vectors; one that loses all its vectors stays where it is. Vectors of another length, or with a
    component that is null, not finite or too large for exact distances, are left out. Rows that repeat
    an id or a vector each count; a null id is hashed as an empty one. An empty table gives no rows.
    """
    codes = whole_components(F.col(vector_column), components, scale)
    rows = vectors.select(F.col(id_column).alias("id"), codes.alias("codes")).where("codes is not null")
    label = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chosen = rows.withColumn("hash", F.sha2(label, 256))
    # Vectors are fetched only up to the last hash that can count.
    last = chosen.select("hash").orderBy("hash").limit(clusters).agg(F.max("hash")).first()[0]
    first = chosen.where(F.col("hash") <= last).orderBy("hash", "codes").limit(clusters).collect()
    spark, kind = vectors.sparkSession, vectors.schema[id_column].dataType.simpleString()
    table = "cluster int, size long, inertia long, centroid array<long>"
    if not first:
        return (spark.createDataFrame([], f"{id_column} {kind}, cluster int, distance long"), spark.createDataFrame([], table))
    centroids = np.array([row["codes"] for row in first], np.int64)
    blocks = _blocks(rows, components)
    for _ in range(rounds):
        for cluster, (size, _, *sums) in _totals(blocks, centroids).items():
            centroids[cluster] = [total // size for total in sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = zip(*_assigned(batch, centroids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids").flatten(), pa.array(np.concatenate(cluster), pa.int32()), pa.array(np.concatenate(distance))],
                [id_column, "cluster", "distance"])

    totals = _totals(blocks, centroids)
    found = [(k, *totals.get(k, (0, 0))[:2], centroid.tolist()) for k, centroid in enumerate(centroids)]
    return blocks.mapInArrow(run, f"`{id_column}` {kind}, cluster int, distance long"), spark.createDataFrame(found, table)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with how tight that cluster and all clusters are."""
    assigned, clusters = cluster_vectors(read_table(spark, folder, "embeddings"))
    clusters = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    # One row for each centroid.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
