"""K-means over vectors of integers, with squared distances looked up in tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import staged

#: Vectors stored together with one list of the values that occur in them.
_BLOCK = 4096
_PACKED = "codes binary, values array<bigint>, ends array<int>"


def _packed(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Usable vectors as blocks: per dimension the integers that occur, and for each vector
    the place of its own among them."""
    limit = (2.0**62 / size) ** 0.5 / 2
    for batch in batches:
        right = pc.equal(pc.fill_null(pc.list_value_length(batch.column(1)), -1), size)
        batch = batch.filter(right)
        numbers = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        numbers = np.floor(numbers * scale)
        fits = np.abs(numbers) < limit
        batch, numbers = batch.filter(pa.array(fits.all(axis=1))), numbers[fits.all(axis=1)].astype(np.int64)
        for at in range(0, len(numbers), _BLOCK):
            block = numbers[at : at + _BLOCK]
            found = [np.unique(column, return_inverse=True) for column in block.T]
            codes = np.array([places for _, places in found], np.uint16)
            ids = batch.column(0).slice(at, len(block))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), ids),
                    pa.array([codes.tobytes()]),
                    pa.array([np.concatenate([values for values, _ in found])]),
                    pa.array([np.cumsum([len(values) for values, _ in found], dtype=np.int32)]),
                ],
                ["ids", "codes", "values", "ends"],
            )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    """Ids, codes (one row per dimension) and each dimension's occurring values."""
    for batch in batches:
        for ids, codes, values, ends in zip(*batch.columns, strict=True):
            ends = np.array(ends.as_py())
            yield ids.values, np.frombuffer(codes.as_py(), np.uint16).reshape(len(ends), -1), np.split(values.values.to_numpy(), ends[:-1])


def _nearest(codes: np.ndarray, values: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the nearest centroid, the first of equals, and the squared distance. Each
    difference is squared once per occurring value and centroid, then only looked up."""
    far = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for places, occurring, centre in zip(codes, values, centroids.T, strict=True):
        far += ((occurring[:, None] - centre) ** 2)[places]
    near = far.argmin(axis=1)
    return near, far[np.arange(len(far)), near]


def _first_vectors(batches: Iterator[pa.RecordBatch], clusters: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The vectors of each block whose ids have the smallest hashes."""
    for ids, codes, values in _blocks(batches):
        names = ["" if x is None else str(x) for x in ids.to_pylist()]
        drawn = np.array([hashlib.sha256(f"{seed}:{x}".encode()).hexdigest() for x in names])
        first = np.argsort(drawn)
        first = first[drawn[first] <= drawn[first][: clusters][-1]]
        vectors = np.array([occurring[places[first]] for places, occurring in zip(codes, values, strict=True)]).T
        yield pa.RecordBatch.from_arrays([pa.array(drawn[first].tolist()), pa.array(list(vectors))], ["drawn", "vector"])


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per cluster the number of a task's vectors, their squared distances and their sums."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
    for _, codes, values in _blocks(batches):
        near, far = _nearest(codes, values, centroids)
        totals[:, 0] += np.bincount(near, minlength=len(centroids))
        np.add.at(totals[:, 1], near, far)
        for d, (places, occurring) in enumerate(zip(codes, values, strict=True)):
            np.add.at(totals[:, d + 2], near, occurring[places])
    cluster, column = np.divmod(np.arange(totals.size, dtype=np.int32), totals.shape[1])
    yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(column), pa.array(totals.reshape(-1))], ["cluster", "part", "total"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, codes, values in _blocks(batches):
        near, far = _nearest(codes, values, centroids)
        yield pa.RecordBatch.from_arrays([ids, pa.array(near.astype(np.int32)), pa.array(far)], ["id", "cluster", "distance"])


def centroid_clusters(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """K-means with whole numbers, so that reruns on any cluster agree to the last bit.

    Returns the vectors as (id, ``cluster``, squared ``distance``) and the clusters as
    (``cluster``, ``centroid``, ``members``, ``inertia``), inertia being the sum of distances.

    Components become ``floor(scale * x)``. The first centroids are the vectors whose ids
    have the smallest SHA-256 of ``seed:id``. In each round every vector joins its nearest
    centroid (the first of equals), and a centroid with members moves to the floor of their
    mean. Vectors are stored once, in blocks that list the values which occur per dimension.
    A round squares the difference between each of those values and each centroid, and adds
    up table entries instead of multiplying. Only sums per cluster leave a task.

    Left out are vectors that are missing, have another number of components than ``size``,
    or hold one that is missing, not finite, or so large (over 10^8 after scaling, at 64
    components) that a squared distance would not fit in 64 bits. Repeated ids and vectors
    count each for itself; a missing id stays missing. With fewer vectors than clusters
    there are as many clusters as vectors, and with none both results are empty. Other
    columns are ignored.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    chosen = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    blocks, _ = staged(chosen.mapInArrow(partial(_packed, size=size, scale=scale), f"ids array<{kind}>, {_PACKED}"), "vector-blocks")
    first = blocks.mapInArrow(partial(_first_vectors, clusters=clusters, seed=seed), "drawn string, vector array<bigint>")
    centroids = np.array([row.vector for row in first.orderBy("drawn", "vector").limit(clusters).collect()], np.int64).reshape(-1, size)
    inertia = [0] * len(centroids)
    members = [0] * len(centroids)
    for k in range(rounds + 1 if len(centroids) else 0):
        parts = blocks.mapInArrow(partial(_sums, centroids=centroids), "cluster int, part int, total bigint")
        totals = {(r.cluster, r.part): int(r.total) for r in parts.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
        members = [totals[c, 0] for c in range(len(centroids))]
        inertia = [totals[c, 1] for c in range(len(centroids))]
        if k < rounds:
            for c in np.flatnonzero(members):
                centroids[c] = [totals[c, d + 2] // members[c] for d in range(size)]
    rows = blocks.mapInArrow(partial(_assigned, centroids=centroids), f"id {kind}, cluster int, distance bigint") if len(centroids) else blocks.select(
        F.explode("ids").alias("id"), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")
    )
    table = [(c, centroids[c].tolist(), members[c], inertia[c]) for c in range(len(centroids))]
    return rows.withColumnRenamed("id", id_col), spark.createDataFrame(table, "cluster int, centroid array<bigint>, members bigint, inertia bigint")
