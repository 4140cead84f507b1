"""Partition similar documents into size-balanced shards using a k-d tree over their metadata.

All cells of a level are split at once, each along its widest dimension at the weighted median. The medians are
found by refining histograms over all rows, so building the tree shuffles only partial aggregates, whose number
doesn't grow with the row count. A row hash breaks ties, so a skewed source or a group of duplicates can be split.
The documents themselves are shuffled once, in chunks of equal byte size, to assign their slots.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    lit,
    shiftleft,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillmark.llm.frames import (
    broadcast_if_small,
    pack_columns,
    uniform,
    unpack_columns,
)
from tillmark.sources.scratch import materialize_with_shuffle_cleanup

# A sort key is a 30-bit coordinate followed by a 32-bit tiebreaker hash.
_GRID_STEPS = 2**30 - 2
_TIEBREAKER_BITS = 32
_SORT_KEY_UPPER_BOUND = 2**62
_BINS_PER_LEVEL = 32_768
_MIN_BINS_PER_CELL = 8
_CHUNK_BYTES = 32 << 20
_CHUNKS_PER_TASK = 16
# The tree is embedded in the query plan, at about 40 bytes per shard.
MAX_SHARDS = 1 << 20


@dataclass
class _Cell:
    """A k-d tree node. ``low`` and ``high`` bound the search for its split key, ``cut``."""

    first_shard: int
    shards: int
    bytes_before: int
    dimension: int = 0
    low: int = 0
    high: int = -1
    bytes_left: int = 0
    cut: int = _SORT_KEY_UPPER_BOUND

    @property
    def middle_shard(self) -> int:
        return self.first_shard + (self.shards + 1) // 2

    def halves(self) -> list["_Cell"]:
        return [
            _Cell(self.first_shard, (self.shards + 1) // 2, self.bytes_before),
            _Cell(
                self.middle_shard, self.shards // 2, self.bytes_before + self.bytes_left
            ),
        ]


def _lookup_cell_value(
    values: Sequence[int], cell_index: Column | None = None
) -> Column:
    """Look up a cell's value in a single array literal. ``cell_index`` defaults to the row's ``cell`` column."""
    return from_json(lit(json.dumps(values)), "array<bigint>")[
        col("cell") if cell_index is None else cell_index
    ]


def _sort_key(cells: Sequence[_Cell], cell_index: Column | None = None) -> Column:
    coordinate = col("point")[
        _lookup_cell_value([cell.dimension for cell in cells], cell_index).cast("int")
    ]
    return shiftleft(coordinate, _TIEBREAKER_BITS) + shiftrightunsigned(
        "tie", 64 - _TIEBREAKER_BITS
    )


def _split_side(cells: Sequence[_Cell], cell_index: Column | None = None) -> Column:
    """Return 0 if the row's sort key is below its cell's split key, otherwise 1."""
    return (
        _sort_key(cells, cell_index)
        >= _lookup_cell_value([cell.cut for cell in cells], cell_index)
    ).cast("int")


def _find_leaf(tree: Sequence[_Cell]) -> Column:
    """Return each row's leaf index by traversing a tree stored in level order.

    Uses a single ``aggregate`` because the optimizer could collapse chained steps into an exponential-size expression.
    """
    levels = array_repeat(lit(0), len(tree).bit_length())
    return aggregate(
        levels, lit(0), lambda index, _: 2 * index + 1 + _split_side(tree, index)
    ) - len(tree)


def _collect_cell_extents(points: DataFrame, num_dims: int) -> list:
    """Collect each cell's total ``bytes`` and its ``lowest`` and ``highest`` coordinate in each dimension."""
    mins, maxes = (
        array(*(agg_fn(col("point")[i]) for i in range(num_dims)))
        for agg_fn in (F.min, F.max)
    )
    aggregates = (
        F.sum("size").alias("bytes"),
        mins.alias("lowest"),
        maxes.alias("highest"),
    )
    return points.groupBy("cell").agg(*aggregates).collect()


def _find_median_bins(
    points: DataFrame, cells: Sequence[_Cell], targets: Sequence[int]
) -> list:
    """Find the bin in each cell's search range where the cumulative bytes from ``low`` reach the cell's target."""
    keyed = points.select("cell", "size", _sort_key(cells).alias("key"))
    low = _lookup_cell_value([cell.low for cell in cells])
    high = _lookup_cell_value([cell.high for cell in cells])
    num_bins = max(_MIN_BINS_PER_CELL, _BINS_PER_LEVEL // max(8, len(cells)))
    bin_width = _lookup_cell_value(
        [max(0, cell.high - cell.low) // num_bins + 1 for cell in cells]
    )
    histogram = (
        keyed.where(col("key").between(low, high))
        .groupBy("cell", call_function("div", col("key") - low, bin_width).alias("bin"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("bytes"),
        )
    )
    bins = histogram.toArrow().to_pandas().sort_values(["cell", "bin"])
    bins["before"] = bins.groupby("cell")["bytes"].cumsum() - bins["bytes"]
    candidate_bins = bins[bins["before"] <= np.maximum(targets, 0)[bins["cell"]]]
    return list(candidate_bins.groupby("cell").tail(1).itertuples())


def _split_cells(
    points: DataFrame,
    cells: list[_Cell],
    num_dims: int,
    shard_bytes: float,
    tolerance: float,
) -> None:
    """Set each multi-shard cell's split key, targeting multiples of ``shard_bytes`` so errors don't accumulate."""
    for extent in _collect_cell_extents(points, num_dims):
        if (cell := cells[extent.cell]).shards > 1:
            cell.dimension = max(
                range(num_dims), key=lambda i: extent.highest[i] - extent.lowest[i]
            )
            cell.low = extent.lowest[cell.dimension] << _TIEBREAKER_BITS
            cell.high = ((extent.highest[cell.dimension] + 1) << _TIEBREAKER_BITS) - 1

    while any(cell.low <= cell.high for cell in cells):
        targets = [
            round(cell.middle_shard * shard_bytes) - cell.bytes_before - cell.bytes_left
            for cell in cells
        ]
        for median_bin in _find_median_bins(points, cells, targets):
            cell = cells[median_bin.cell]
            cell.low, cell.high, cell.bytes_left = (
                median_bin.low,
                median_bin.high,
                cell.bytes_left + median_bin.before,
            )
            if (
                median_bin.low == median_bin.high
                or median_bin.bytes <= tolerance * shard_bytes
            ):
                goes_left = (
                    median_bin.before + median_bin.bytes / 2 <= targets[median_bin.cell]
                )
                cell.cut = median_bin.high + 1 if goes_left else median_bin.low
                cell.bytes_left += median_bin.bytes if goes_left else 0
                cell.high = -1


def _scale_to_grid(
    mins: Sequence[float | None], maxes: Sequence[float | None]
) -> Column:
    """Min-max scale coordinates to a grid of equal width in every dimension. Nulls map below all other values."""
    steps = [
        floor(
            try_divide(
                col("point")[i] / 2 - (low or 0) / 2,
                lit((high or 0) / 2 - (low or 0) / 2),
            )
            * _GRID_STEPS
        )
        for i, (low, high) in enumerate(zip(mins, maxes))
    ]
    return array(*(coalesce(step + 1, lit(0)) for step in steps))


def _raw_coordinates(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    columns = [
        col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    coordinates = [
        (column if isinstance(field.dataType, NumericType) else xxhash64(column)).cast(
            "double"
        )
        for column, field in zip(columns, docs.select(*columns).schema)
    ]
    return array(*(when(F.abs(value) < math.inf, value) for value in coordinates))


def _with_slots(rows: DataFrame, points: DataFrame, num_chunks: int) -> DataFrame:
    """Number each shard's rows in hash order, using ``num_chunks`` window partitions per shard plus their offsets."""
    hash_order = uniform("tie")
    rows, points = (
        df.withColumn("piece", floor(hash_order * num_chunks)) for df in (rows, points)
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - col("count")
    offsets = materialize_with_shuffle_cleanup(
        points.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", rows_before.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "piece").orderBy(hash_order)
    )
    rows_with_offsets = rows.join(
        broadcast_if_small(offsets), ["shard", "piece"], "left"
    )
    return rows_with_offsets.withColumn("slot", col("start") + row_number - 1)


def with_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column,
    *,
    target_bytes: int = 256 << 20,
    shards: int | None = None,
    key: str = "doc_id",
    tolerance: float = 0.002,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, where ``slot`` is the row's pseudorandom position in its shard.

    The shard count is ``shards`` if given, otherwise the total ``size`` divided by ``target_bytes``, rounded up.
    A shard's size differs from the mean by at most the largest row or the fraction ``tolerance``, whichever is
    greater. Numeric ``dimensions`` are split by value; the others are treated as categorical and ordered by hash.

    Null, NaN and infinite coordinates sort first, and a null or negative size counts as 0. Rows with the same
    key, size and dimensions are assigned to a shard as one large row, but get distinct slots. Some shards stay
    empty when there are too few rows to fill them, and empty input returns an empty result.
    """
    weight = greatest(size.cast("bigint"), lit(0))
    rows = pack_columns(
        docs,
        size=weight,
        tie=xxhash64(key, weight),
        point=_raw_coordinates(docs, dimensions),
        cell=lit(0),
    )
    points = materialize_with_shuffle_cleanup(rows.drop("row"))
    if not (extents := _collect_cell_extents(points, len(dimensions))):
        return unpack_columns(rows, shard=lit(0), slot=lit(0).cast("bigint"))
    (root,) = extents
    shards = max(1, math.ceil(root.bytes / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {shards}"
        )
    rows, points = (
        df.withColumn("point", _scale_to_grid(root.lowest, root.highest))
        for df in (rows, points)
    )

    tree, cells = [], [_Cell(0, shards, 0)]
    while cells[0].shards > 1:
        points = materialize_with_shuffle_cleanup(points)
        _split_cells(points, cells, len(dimensions), root.bytes / shards, tolerance)
        points = points.withColumn("cell", 2 * col("cell") + _split_side(cells))
        tree, cells = tree + cells, [child for cell in cells for child in cell.halves()]
    rows = rows.withColumn("cell", _find_leaf(tree))

    shard = (
        _lookup_cell_value([cell.first_shard for cell in cells])
        .cast("int")
        .alias("shard")
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = math.ceil(
        max(root.bytes / _CHUNK_BYTES, _CHUNKS_PER_TASK * num_partitions) / shards
    )
    return unpack_columns(
        _with_slots(
            rows.select("row", "tie", shard), points.select("tie", shard), num_chunks
        ),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``with_shards`` output to a new directory, partitioned by ``shard``, with files and rows in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
