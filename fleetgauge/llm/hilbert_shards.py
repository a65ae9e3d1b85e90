"""Shard a table along a Hilbert curve, so that filters on any clustering column can skip most files.

Each column is bucketed into quantiles with roughly equal row counts. The curve traverses the resulting grid
through adjacent cells, and rows are split into equal-sized shards in that order. Implemented entirely in Spark SQL.
"""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.llm.output_folders import get_completed_output, create_output_folder
from fleetgauge.llm.running_totals import with_exclusive_prefix_sum
from fleetgauge.plans.concurrency import run_concurrently
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.numbering import with_row_number
from fleetgauge.sources.outputs import Edition

ADDED_COLUMNS = ("curve_index", "shard", "slot")


def write_shards(
    table: DataFrame,
    folder: str,
    n_shards: int,
    dimensions: Sequence[str],
    id_column: str = "doc_id",
    bits: int = 8,
) -> Edition:
    """Write `table` to a new `folder` as `n_shards` Parquet shards whose row counts differ by at most one.

    The grid has `2 ** bits` cells along each of `dimensions`, which may be numeric, string, date or time columns.
    The grid and shard boundaries are computed exactly from the key columns alone, so full rows are shuffled only
    once. Rows within a cell are ordered by id, so a skewed cell can span shards and a large shard can be written
    by several tasks.

    Nulls sort first and duplicate rows are kept. Rows with the same cell and id are written by one task in
    arbitrary order, and may straddle a shard boundary. Input columns named in `ADDED_COLUMNS` are replaced, and
    all others are stored unchanged. Empty input produces no shards.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 63:
        raise ValueError(
            "There must be at least one shard, and between 1 and 62 bits in all dimensions together."
        )
    spark, n_rows = table.sparkSession, table.count()
    create_output_folder(spark, folder)
    cells = run_concurrently(
        spark,
        *(
            functools.partial(_quantile_cell, table, name, bits, n_rows)
            for name in dimensions
        ),
    )

    def select_with_sort_keys(*columns: Column) -> DataFrame:
        return with_curve_index(
            table, cells, bits, F.col(id_column).alias("id"), *columns
        )

    payload = F.struct(
        *(table[f"`{name}`"] for name in table.drop(*ADDED_COLUMNS).columns)
    ).alias("content")
    sharded = (
        select_with_sort_keys(payload)
        .repartitionByRange("curve_index", "id")
        .transform(
            _with_shard,
            _compute_shard_boundaries(select_with_sort_keys(), n_shards, n_rows),
        )
        .sortWithinPartitions("shard", "curve_index", "id")
        .select("content.*", "curve_index", "shard")
    )
    output = Edition(spark, folder)
    sharded.write.partitionBy("shard").parquet(output / "rows", compression="zstd")
    _compute_file_stats(
        spark.read.schema(sharded.schema).parquet(output / "rows"), dimensions
    ).write.parquet(output / "files")
    return output.publish(
        rows=n_rows,
        shards=n_shards,
        dimensions=list(dimensions),
        schema=sharded.schema.jsonValue(),
    )


def list_shard_files(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple] | None = None
) -> DataFrame:
    """List the files that may contain rows within `ranges`, a mapping of dimension to inclusive (low, high) bounds.

    Each row has `shard`, `file_name`, `rows`, `first_slot`, and per-dimension min/max stats in `least` and `greatest`.
    """
    files = spark.read.parquet(get_completed_output(spark, folder) / "files")
    for name, (low, high) in (ranges or {}).items():
        files = files.filter(
            (F.col("greatest")[name] >= low) & (F.col("least")[name] <= high)
        )
    return files


def read_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read the stored rows with their `curve_index`, `shard` and `slot` (the zero-based position within the shard).

    If `ranges` is given, return only matching rows and prune shards that cannot contain any.
    """
    output = get_completed_output(spark, folder)
    df = spark.read.schema(StructType.fromJson(output.facts["schema"])).parquet(
        output / "rows"
    )
    files = list_shard_files(spark, folder, ranges)
    if ranges:
        df = df.filter(
            F.col("shard").isin(
                [shard for (shard,) in files.select("shard").distinct().collect()]
            )
        )
        for name, (low, high) in ranges.items():
            df = df.filter(F.col(name).between(low, high))
    metadata = df.metadataColumn("_metadata")
    rows_with_metadata = df.select(
        F.struct("*").alias("content"),
        "shard",
        metadata.file_name.alias("file_name"),
        metadata.row_index.alias("row_index"),
    )
    file_offsets = Lookup.measure(files.select("shard", "file_name", "first_slot"))
    rows_with_offsets = file_offsets.join(
        rows_with_metadata, ["shard", "file_name"], "row_index", "inner"
    )
    return rows_with_offsets.select(
        "content.*", (F.col("first_slot") + F.col("row_index")).alias("slot")
    )


def with_curve_index(
    table: DataFrame, cells: Sequence[Column], bits: int, *columns: Column
) -> DataFrame:
    """Select `columns` and add `curve_index`, the Hilbert index of each row's grid cell.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004). Each step is a separate
    projection, because a single expression would double in size with every step.
    """
    axis_names = [f"axis_{i}" for i in range(len(cells))]
    axes = [F.col(name) for name in axis_names]
    points = table.select(
        *columns,
        *(cell.cast("long").alias(name) for cell, name in zip(cells, axis_names)),
    )
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for name, axis in zip(axis_names, axes):
            # If the bit is set, invert the low bits of the first axis; otherwise swap them with those of this axis.
            is_set = axis.bitwiseAND(2**level) != 0
            swap_mask = axes[0].bitwiseXOR(axis).bitwiseAND(low_mask)
            axis_update = {
                name: F.when(is_set, axis).otherwise(axis.bitwiseXOR(swap_mask))
            }
            first_axis_update = {
                axis_names[0]: axes[0].bitwiseXOR(
                    F.when(is_set, low_mask).otherwise(swap_mask)
                )
            }
            points = points.withColumns(axis_update | first_axis_update)

    interleaved = (
        F.shiftleft(
            F.shiftright(axis, level).bitwiseAND(1), level * len(axes) + bit_offset
        )
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    )
    points = points.withColumn(
        "curve_index", functools.reduce(operator.add, interleaved)
    ).drop(*axis_names)
    # Convert the index from Gray code to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        points = points.withColumn(
            "curve_index",
            F.col("curve_index").bitwiseXOR(F.shiftright("curve_index", shift)),
        )
    return points


def _quantile_cell(table: DataFrame, dimension: str, bits: int, rows: int) -> Column:
    """Return an expression mapping each value of `dimension` to a quantile bucket by its mid-rank among all rows."""
    counts = table.groupBy(F.col(dimension).alias("value")).agg(
        F.count("*").alias("rows")
    )
    ranked = with_exclusive_prefix_sum(counts, "before", "rows", ["value"]).filter(
        F.col("value").isNotNull()
    )
    cell = F.floor((F.col("before") + F.col("rows") / 2) / max(rows, 1) * 2**bits)
    boundaries = ranked.groupBy(cell.alias("step")).agg(F.min("value").alias("value"))
    return _bucketize(
        F.col(dimension),
        [
            (bucket_id, F.lit(value))
            for bucket_id, value in sorted(boundaries.collect())
        ],
    )


def _compute_shard_boundaries(
    sort_keys: DataFrame, n_shards: int, rows: int
) -> DataFrame:
    """Return the `first` row of each `shard`: its `curve_index`, `id` and `copy` (its row number among ties on both)."""
    numbered = with_row_number(sort_keys, "number", ["curve_index", "id"])
    numbered = numbered.select(
        F.struct("curve_index", "id").alias("place"),
        (F.col("number") - 1).alias("before"),
    )
    first_rows = numbered.filter(
        F.col("before") * n_shards % max(rows, 1) < n_shards
    ).selectExpr(
        "place", "before AS cut", f"before * {n_shards} DIV {max(rows, 1)} AS shard"
    )
    # Safe to broadcast: there is at most one row per shard.
    tied_rows = numbered.join(F.broadcast(first_rows), "place").filter("before <= cut")
    tie_counts = tied_rows.groupBy("shard", "place").agg(F.count("*").alias("copy"))
    return tie_counts.select(
        "shard", F.struct("place.curve_index", "place.id", "copy").alias("first")
    )


def _with_shard(ranged: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add a `shard` column to rows already partitioned by `curve_index` and `id`, without another shuffle."""
    first_rows = sorted(cuts.collect())
    key_type = cuts.schema["first"].dataType
    boundaries = [
        (shard, F.struct(*map(F.lit, first_key)).try_cast(key_type))
        for shard, first_key in first_rows
    ]
    # Numbering tied rows requires a sort, so skip it unless a shard boundary splits a tie.
    splits_ties = any(first_key["copy"] > 1 for _, first_key in first_rows)
    tiebreaker = (
        F.row_number().over(Window.partitionBy("curve_index", "id").orderBy("id"))
        if splits_ties
        else F.lit(1)
    )
    numbered = ranged.withColumn("copy", tiebreaker.cast("long"))
    return numbered.withColumn(
        "shard", _bucketize(F.struct("curve_index", "id", "copy"), boundaries)
    )


def _bucketize(value: Column, boundaries: Sequence[tuple[int, Column]]) -> Column:
    """Return the id of the last bucket whose lower bound is at most `value`, or 0 if there is none.

    Uses binary search, so `boundaries` must be `(bucket_id, lower_bound)` pairs in ascending order.
    """
    if not boundaries:
        return F.lit(0)
    bucket_ids = F.lit([0, *(bucket_id for bucket_id, _ in boundaries)])
    lower_bounds = F.array(*(bound for _, bound in boundaries))
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def bisect(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return bucket_ids[F.aggregate(strides, F.lit(0), bisect)]


def _compute_file_stats(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    file_name = rows.metadataColumn("_metadata").file_name.alias("file_name")
    points = rows.select("shard", file_name, F.struct(*dimensions).alias("point"))
    file_stats = points.groupBy("shard", "file_name").agg(
        F.count("*").alias("rows"),
        F.struct(
            *(F.min(F.col("point")[name]).alias(name) for name in dimensions)
        ).alias("least"),
        F.struct(
            *(F.max(F.col("point")[name]).alias(name) for name in dimensions)
        ).alias("greatest"),
    )
    partition_id = F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("long")
    shard_window = Window.partitionBy("shard").orderBy(partition_id, "file_name")
    return file_stats.withColumn(
        "first_slot", F.sum("rows").over(shard_window) - F.col("rows")
    )
