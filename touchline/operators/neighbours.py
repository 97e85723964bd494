"""Exact k-nearest-neighbour search in low dimensions, using equi-joins on grid cells.

Adjacent points on a Z-order curve give each point a search radius that is guaranteed to contain its neighbours
(Yao, Li and Kumar, 2010). Each point then probes a grid with a cell size close to that radius: fine in dense
regions, coarse in sparse ones. This keeps the number of candidates per point small regardless of dataset size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import sum_columns
from touchline.operators.keys import lookup
from touchline.session import shuffle_partitions
from touchline.sources.workspace import materialize

MAX_DIMENSIONS = 5

_NUM_CURVES = 3
_MIN_CELL_SIZE = 2.0**-40


class _BoundingCube(NamedTuple):
    """The axis-aligned cube that contains all points."""

    axes: Sequence[str]
    low: float
    span: float

    def distance(self, left: Column, right: Column) -> Column:
        deltas = [left[axis] - right[axis] for axis in self.axes]
        return F.sqrt(sum_columns(delta * delta for delta in deltas))

    def cell(self, coordinate: Column, cell_size: Column) -> Column:
        return F.floor((coordinate - self.low) / cell_size)

    def z_order(self, point: Column, shift: Column) -> list[Column]:
        """Return the Z-order index as two integers: the interleaved high bits and low bits of all axes."""
        bits = 60 // len(self.axes)
        cells = [
            self.cell(point[axis] + shift * self.span, F.lit(2 * self.span / 4**bits))
            for axis in self.axes
        ]

        def interleave_bits(values: list[Column]) -> Column:
            # Parsing binary digits in base 2 ** n spreads them n bits apart, where n is the number of axes.
            spread_values = [
                F.conv(F.bin(value), 2 ** len(values), 10).cast("bigint")
                for value in values
            ]
            return sum_columns(
                F.shiftleft(value, offset) for offset, value in enumerate(spread_values)
            )

        return [
            interleave_bits([F.shiftright(c, bits) for c in cells]),
            interleave_bits([c % 2**bits for c in cells]),
        ]


def nearest_neighbours(
    rows: DataFrame, id_column: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each row's ``k`` nearest other rows by Euclidean distance, as ``rank``, ``neighbour``, ``distance``.

    IDs must be unique and coordinates finite. Ties are broken by the smaller ID.
    """
    if not 1 <= len(axes) <= MAX_DIMENSIONS:
        raise ValueError(
            f"A grid search suits 1 to {MAX_DIMENSIONS} dimensions, not {len(axes)}"
        )
    point = F.struct(*(F.col(axis).cast("double").alias(axis) for axis in axes)).alias(
        "point"
    )
    points = materialize(rows.select(F.col(id_column).alias("id"), point))
    coordinates = F.array(*(F.col("point")[axis] for axis in axes))
    low, high = points.agg(
        F.min(F.array_min(coordinates)), F.max(F.array_max(coordinates))
    ).first()
    cube = _BoundingCube(axes, low or 0.0, (high - low) if high != low else 1.0)

    # Keep k + 1 rows per point to allow for the self-match. Further duplicates of a point can never be selected.
    targets = materialize(_top_n_per_key(points, "point", ["id"], k + 1).drop("place"))
    candidates = _search_within_radius(
        materialize(_compute_search_radii(targets, cube, k + 1)), targets, cube
    )
    top_candidates = (
        _top_n_per_key(candidates, "point", ["distance", "neighbour"], k + 1)
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "shortlist"
            )
        )
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda entry: entry["neighbour"] != F.col("id")), 1, k
    )
    return (
        lookup(points, top_candidates, ["point"])
        .select("id", F.posexplode(neighbours).alias("place", "entry"))
        .select("id", F.col("place") + 1, "entry.neighbour", "entry.distance")
        .toDF(id_column, "rank", "neighbour", "distance")
    )


def _top_n_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def _compute_search_radii(targets: DataFrame, cube: _BoundingCube, k: int) -> DataFrame:
    """For each distinct point, compute a ``radius`` containing ``k`` targets and the grid cell size (``side``).

    Any ``k`` targets give a valid upper bound, so splitting the curves across partitions does not affect correctness.
    """
    point = F.col("point")
    z_order_columns = ["coarse", "fine"]
    num_partitions = shuffle_partitions(targets.sparkSession)
    curve_points = (
        targets.withColumn("curve", F.explode(F.lit(list(range(_NUM_CURVES)))))
        .withColumns(
            dict(
                zip(z_order_columns, cube.z_order(point, F.col("curve") / _NUM_CURVES))
            )
        )
        .repartitionByRange(num_partitions, "curve", *z_order_columns)
        .withColumn("stretch", F.spark_partition_id())
        .repartitionById(num_partitions, "stretch")
    )
    window = (
        Window.partitionBy("stretch", "curve")
        .orderBy(*z_order_columns)
        .rowsBetween(-2 * k, 2 * k)
    )
    distances = F.sort_array(
        F.transform("nearby", lambda other: cube.distance(point, other))
    )
    radius = F.coalesce(
        F.min(F.get(distances, k - 1)), F.lit(cube.span * len(cube.axes))
    )
    cell_size = F.pow(
        2.0, F.ceil(F.log2(F.greatest("radius", F.lit(cube.span * _MIN_CELL_SIZE))))
    )
    return (
        curve_points.withColumn("nearby", F.collect_list(point).over(window))
        .groupBy(point)
        .agg((radius * (1 + 1e-9)).alias("radius"))
        .withColumn("side", cell_size)
    )


def _search_within_radius(
    queries: DataFrame, targets: DataFrame, cube: _BoundingCube
) -> DataFrame:
    """Find the targets within each point's radius. Cell sizes are powers of two, so at most about 40 are in use.

    A coarse cell may contain most of the targets, but only a few outliers probe it. To limit skew, cells are salted:
    the fewer points use a cell size, the more salt buckets its cells get, and those points probe every bucket.
    """
    point, target, radius, cell_size = map(F.col, ("point", "target", "radius", "side"))
    counts = dict(queries.groupBy(cell_size).count().collect())
    cell_columns = {f"cell_{axis}": axis for axis in cube.axes}
    num_partitions = shuffle_partitions(targets.sparkSession)
    cell_sizes = F.lit(list(counts)).cast("array<double>")
    salt_counts = F.lit(
        [min(num_partitions, max(counts.values()) // n) for n in counts.values()]
    ).cast("array<int>")
    num_salts = F.get(
        salt_counts, F.array_position(cell_sizes, cell_size).cast("int") - 1
    )

    grid_index = targets.select(
        F.col("id").alias("neighbour"),
        point.alias("target"),
        F.explode(cell_sizes).alias("side"),
    ).withColumns(
        {
            name: cube.cell(target[axis], cell_size)
            for name, axis in cell_columns.items()
        }
    )
    grid_index = grid_index.withColumn("slice", F.pmod(F.hash("neighbour"), num_salts))
    probes = queries.repartition(num_partitions, point).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    for name, axis in cell_columns.items():
        cell_range = F.sequence(
            cube.cell(point[axis] - radius, cell_size),
            cube.cell(point[axis] + radius, cell_size),
        )
        probes = probes.withColumn(name, F.explode(cell_range))
    # Force a sort-merge join: Spark's size estimates ignore the explodes, so it could wrongly broadcast either side.
    return (
        probes.join(grid_index.hint("merge"), ["side", "slice", *cell_columns])
        .withColumn("distance", cube.distance(point, target))
        .filter(F.col("distance") <= radius)
        .select(point, "neighbour", "distance")
    )
