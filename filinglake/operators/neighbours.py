"""Exact k-nearest-neighbour search for low-dimensional points.

Space is split at quantiles, one axis at a time, into cells of bounded size. Each point first
searches its own cell, which gives an upper bound on the distance to its true neighbours. It then
searches only the other cells within that radius. Cells and splits stay in DataFrames and are never
collected to the driver.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    array_size,
    asc,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from filinglake.operators.ordering import top_n_per_group
from filinglake.operators.skew import salted_join
from filinglake.scratch import materialize

CELL_SIZE = 1_024
MAX_SLABS = 16
QUERY_BATCH_SIZE = 1_024

NEIGHBOUR_SCHEMA = "place bigint, neighbour bigint, distance double"

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``id`` by ``point``, with ``rank``, ``neighbour``
    and Euclidean ``distance``. IDs must be distinct integers; ties go to the smaller ID.
    """
    points = materialize(points.select("id", "point"), "points")

    # Among IDs with identical coordinates, only the k + 1 smallest can be in any k-nearest result.
    # Each distinct point is keyed by its smallest ID (``place``) and queried once for all its IDs.
    unique_points = (
        top_n_per_group(points, ["point"], [asc("id")], k + 1, "rank")
        .groupBy("point")
        .agg(F.min("id").alias("place"), collect_list("id").alias("ids"))
    )
    unique_points, splits_by_level = _assign_cells(unique_points, dimensions, cell_size)
    candidates = _search_cells(unique_points, unique_points, k + 1)
    if splits_by_level:
        candidates = materialize(candidates, "neighbours")
        queries = _find_candidate_cells(
            unique_points, candidates, splits_by_level, dimensions, k + 1
        )
        candidates = candidates.unionByName(
            _search_cells(queries, unique_points, k + 1)
        )

    by_distance = [asc("distance"), asc("neighbour")]
    nearest = (
        top_n_per_group(candidates, ["place"], by_distance, k + 1, "rank")
        .groupBy("place")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest"))
        .join(unique_points.select("place", "point"), "place")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda other: other["neighbour"] != col("id")), 1, k
    )
    return (
        salted_join(points, nearest, ["point"])
        .select("id", posexplode(neighbours).alias("index", "other"))
        .select(
            "id", (col("index") + 1).alias("rank"), "other.neighbour", "other.distance"
        )
    )


def _assign_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a ``cell`` (its path of slab indices) and return each level's splits too."""
    points = materialize(points.withColumn("cell", lit("")), "cells")
    splits_by_level = []
    while True:
        oversized_cells = (
            points.groupBy("cell").count().filter(col("count") > cell_size)
        )
        if oversized_cells.isEmpty():
            return points, splits_by_level
        splits = materialize(_compute_splits(points, dimensions, cell_size), "cuts")
        coordinate = col("point")[col("axis")]
        slab = array_size(F.filter("cuts", lambda cut: cut <= coordinate))
        assigned = salted_join(points, splits, ["cell"], "left").withColumn(
            "cell", _child_cell_id(slab)
        )
        points = materialize(assigned.drop("axis", "cuts"), "cells")
        splits_by_level.append(splits)


def _compute_splits(points: DataFrame, dimensions: int, cell_size: int) -> DataFrame:
    """Return each oversized cell's ``axis`` of widest spread and its split values (``cuts``)."""
    fractions = [step / MAX_SLABS for step in range(1, MAX_SLABS)]

    def compute_axis_stats(axis: int) -> Column:
        coordinate = col("point")[axis]
        quantiles = percentile_approx(coordinate, fractions, 100 * MAX_SLABS)
        return struct(
            (array_max(quantiles) - array_min(quantiles)).alias("width"),
            (F.max(coordinate) - F.min(coordinate)).alias("extent"),
            lit(axis).alias("axis"),
            quantiles.alias("quantiles"),
            F.min(coordinate).alias("low"),
            F.max(coordinate).alias("high"),
        )

    widest_axis = array_max(array(*map(compute_axis_stats, range(dimensions))))
    n_slabs = least(F.pow(2, ceil(log2(col("count") / cell_size))), lit(MAX_SLABS))
    stride = (MAX_SLABS / n_slabs).cast("int")
    interior_cuts = F.filter(
        "quantiles",
        lambda cut, index: (pmod(index + 1, stride) == 0) & (cut > col("low")),
    )

    # Points are distinct, so splitting at the maximum coordinate always separates some of them.
    cuts = when(size(interior_cuts) > 0, array_distinct(interior_cuts)).otherwise(
        array("high")
    )
    return (
        points.groupBy("cell")
        .agg(count("*").alias("count"), widest_axis.alias("widest"))
        .filter(col("count") > cell_size)
        .select("cell", "count", "widest.*")
        .select("cell", "axis", cuts.alias("cuts"))
    )


def _child_cell_id(slab: Column) -> Column:
    """Return a slab's cell ID. A null slab means the cell was not split and keeps its ID."""
    return concat_ws("/", "cell", slab.cast("string"))


def _find_candidate_cells(
    points: DataFrame,
    candidates: DataFrame,
    splits_by_level: list[DataFrame],
    dimensions: int,
    k: int,
) -> DataFrame:
    """Pair each point with every other cell that could contain one of its ``k`` nearest neighbours.

    Traversal starts at the root of the point's cell path and descends into each slab within its
    search radius.
    """
    radius = when(count("*") == k, F.max("distance")).otherwise(float("inf"))
    squared_radii = candidates.groupBy("place").agg(
        (F.pow(radius, 2) * (1 + 1e-9)).alias("reach")
    )
    queries = points.join(squared_radii, "place").select(
        "place",
        "point",
        "reach",
        col("cell").alias("home"),
        substring_index("cell", "/", 1).alias("cell"),
        array_repeat(lit(0.0), dimensions).alias("gaps"),
    )

    # ``gaps`` holds the per-axis distances from the point to the current cell.
    coordinate = col("point")[col("axis")]
    slab = col("slab")
    below = get("cuts", slab - 1) - coordinate
    above = coordinate - get("cuts", slab)
    gaps = transform(
        "gaps",
        lambda gap, axis: when(
            axis == col("axis"), greatest(gap, below, above)
        ).otherwise(gap),
    )
    squared_distance = aggregate("gaps", lit(0.0), lambda acc, gap: acc + gap * gap)
    for splits in splits_by_level:
        queries = (
            salted_join(queries, splits, ["cell"], "left")
            .withColumn("slab", explode_outer(sequence(lit(0), array_size("cuts"))))
            .withColumns({"gaps": gaps, "cell": _child_cell_id(slab)})
            .filter(squared_distance <= col("reach"))
            .drop("axis", "cuts", "slab")
        )
    return queries.filter(col("cell") != col("home"))


def _search_cells(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest IDs for each query point within the cell it is paired with."""
    query_points = queries.select("cell", "place", "point").toDF(
        "visited", "place", "origin"
    )
    cell_points = points.select("cell", explode("ids").alias("id"), "point")
    cogrouped = query_points.groupBy("visited").cogroup(cell_points.groupBy("cell"))
    return cogrouped.applyInArrow(partial(_search_cell, k), NEIGHBOUR_SCHEMA)


def _search_cell(k: int, seekers: pa.Table, residents: pa.Table) -> pa.Table:
    residents = residents.sort_by("id")
    ids = residents["id"].to_numpy()
    target_coords = _as_matrix(residents["point"])
    query_coords = _as_matrix(seekers["origin"])
    k = min(k, len(ids))
    nearest = np.empty((len(query_coords), k), dtype=np.int64)
    distances = np.empty((len(query_coords), k))
    for start in range(0, len(query_coords) if k else 0, QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        axes = zip(query_coords[batch].T, target_coords.T, strict=True)
        distance_matrix = np.sqrt(
            sum(np.subtract.outer(query, target) ** 2 for query, target in axes)
        )
        row_indices = np.arange(len(distance_matrix))
        for rank in range(k):
            closest = distance_matrix.argmin(axis=1)
            nearest[batch, rank], distances[batch, rank] = (
                closest,
                distance_matrix[row_indices, closest],
            )
            distance_matrix[row_indices, closest] = np.inf
    return pa.table(
        {
            "place": np.repeat(seekers["place"].to_numpy(), k),
            "neighbour": ids[nearest.ravel()],
            "distance": distances.ravel(),
        }
    )


def _as_matrix(points: pa.ChunkedArray) -> np.ndarray:
    coordinates = points.combine_chunks().flatten().to_numpy()
    return coordinates.reshape(len(points), len(coordinates) // max(len(points), 1))
