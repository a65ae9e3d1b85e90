"""Gradient boosting with squared error loss, using histograms that Spark aggregates over all rows.

MLlib's boosting keeps several objects per row and visits them for every level of every tree. Here Spark caches the
rows as columnar blocks, with a byte per feature and the current residual, and each task returns one histogram per
level. If the shared folder is mounted, the arrays are stored there and the cached blocks hold only references.
"""

import contextlib
import functools
import itertools
import json
import math
import shutil
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.draws import DEFAULT_SEED
from fleetgauge.models.bin_combinations import Combinations
from fleetgauge.models.joint_histograms import (
    MAX_CELLS,
    JointHistogram,
    bundle_features,
)
from fleetgauge.models.regression_tree import (
    Comparisons,
    Levels,
    Tree,
    to_bit_planes,
    comparisons,
    grow_tree,
    node_indices_from_comparisons,
    plane_comparisons,
    iter_rows_per_node,
    find_rows_in_nodes,
)
from fleetgauge.plans.mapped_arrays import (
    MappedArray,
    mounted_folder,
    create_array_file,
    opened,
)
from fleetgauge.plans.short_tasks import map_partitions

# Arrow batches per block, sized to fit in the CPU cache.
BATCHES_PER_BLOCK = 6
# Training concatenates this many small blocks (parts) to amortise the fixed per-block cost of each tree node.
PARTS_PER_BLOCK = 64
# Minimum row counts for a block, and a node within it, to be aggregated by bin combination.
MIN_COMBINED_BLOCK = 150_000
MIN_COMBINED_NODE = 8_000
# Memory-intensive steps process this many rows at a time to stay in the CPU cache.
ROWS_PER_SLICE = 2**15
TREES_PER_CHECKPOINT = 25
# Above this many tasks, results are merged on the executors before being collected.
FAN_IN = 32
# Maximum number of values in a feature's quantile summary.
SUMMARY_POINTS = 4096
_PACKED_CELL = np.dtype([("sum", "<f4"), ("count", "<i8")])


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 6
    # Smaller leaves overfit outliers, which on a small dataset gives implausible or even negative litres.
    min_leaf_rows: int = 20
    bins: int = 128
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = DEFAULT_SEED

    def random(self, *spawn_key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed % 2**64, spawn_key=spawn_key)
        )


class _Block(NamedTuple):
    """A columnar training block built from consecutive parts of a partition.

    `place` is (partition index, first part index), and `drawn` is a bitmask of the sampled rows. A large block
    also has the fields of its `Combinations`, and stores its bins as bit planes (see `to_bit_planes`).
    """

    place: tuple[int, int]
    bins: np.ndarray | MappedArray
    residuals: np.ndarray | MappedArray
    part_rows: Sequence[int] = ()
    drawn: np.ndarray | MappedArray | None = None
    groups: Sequence[tuple] = ()
    numbers: np.ndarray | MappedArray | None = None
    meanings: np.ndarray | MappedArray | None = None

    def comparisons(self) -> Comparisons:
        return (plane_comparisons if self.groups else comparisons)(opened(self.bins))


@dataclass(frozen=True)
class StoredExamples:
    """Training examples read once and persisted to executor disks for reuse across models."""

    spark: SparkSession
    parts: RDD
    summary: list

    @classmethod
    @contextlib.contextmanager
    def of(cls, examples: DataFrame) -> Iterator["StoredExamples"]:
        parts = (
            _value_blocks(examples)
            .map(_dictionary_encode)
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            summaries = parts.map(
                lambda part: [(values, np.bincount(codes)) for values, codes in part]
            )
            summaries = summaries.mapPartitions(
                lambda partition: [_merge_summaries(partition)]
            )
            yield cls(
                examples.sparkSession,
                parts,
                _merge_summaries(_collected(summaries, _merge_summaries)),
            )
        finally:
            parts.unpersist()


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over features binned by `thresholds`. Leaf values are expressed in multiples of `unit`."""

    thresholds: Sequence[Sequence[float]]
    unit: float
    trees: Sequence[Tree]

    @classmethod
    def fit(cls, examples: DataFrame, settings: BoostingSettings) -> "BoostedTrees":
        """Fit with the first column as the target and the rest as features. All must be finite doubles.

        Each tree samples rows by position within a partition, so the same partitioning and order give the same trees.
        """
        with StoredExamples.of(examples) as stored:
            return cls.fit_stored(stored, settings)

    @classmethod
    def fit_stored(
        cls, examples: StoredExamples, settings: BoostingSettings
    ) -> "BoostedTrees":
        (targets, _), *feature_summaries = examples.summary
        thresholds = [
            _compute_bin_thresholds(*summary, settings.bins)
            for summary in feature_summaries
        ]
        # Scale the targets so that the float32 residuals cannot overflow.
        unit = 2.0 ** (math.frexp(np.abs(targets).max())[1] - 1)
        columns = examples.parts.map(
            lambda part: [values.take(codes) for values, codes in part]
        )
        blocks = columns.mapPartitionsWithIndex(
            functools.partial(_build_training_blocks, thresholds, unit)
        )
        if blocks.getNumPartitions() == 1:
            trees = blocks.mapPartitions(
                functools.partial(_boost_within_task, settings, len(feature_summaries))
            ).collect()
        else:
            with mounted_folder(examples.spark, "boosting") as folder:
                trees = list(
                    _boost(
                        settings,
                        [len(edges) + 1 for edges in thresholds],
                        blocks,
                        folder,
                    )
                )
        return cls(thresholds, unit, trees)

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        payload = json.loads(text)
        return cls(
            payload["thresholds"],
            payload["unit"],
            [Tree(*tree) for tree in payload["trees"]],
        )

    def to_json(self) -> str:
        return json.dumps(vars(self))

    def gains(self) -> list[float]:
        """Return each feature's total split gain (reduction in squared error), in multiples of `unit` squared."""
        gains = [0.0] * len(self.thresholds)
        for tree in self.trees:
            for _, feature, _, gain in itertools.chain(*tree.levels):
                gains[feature] += gain
        return gains

    def predict(self, features: Column | str) -> Column:
        """Return the prediction column for an array column of features."""

        @F.arrow_udf("double")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in map(
                pa.concat_arrays, itertools.batched(batches, BATCHES_PER_BLOCK)
            ):
                yield pa.array(sum(self._steps(rows)) * self.unit)

        return predict_batches(features)

    def squared_errors(self, examples: DataFrame) -> DataFrame:
        """Return per-partition sums of `squared_error` and `rows` by `round_no` and `is_test`.

        `examples` must have the columns `is_test`, `target` and `features`.
        """

        def aggregate_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            errors = np.zeros((len(self.trees), 2))
            row_counts = np.zeros(2, np.int64)
            for block in map(
                pa.concat_batches, itertools.batched(batches, BATCHES_PER_BLOCK)
            ):
                block = block.sort_by("is_test")
                residuals = block["target"].to_numpy().copy()
                num_train = block["is_test"].false_count
                row_counts += num_train, len(block) - num_train
                splits = residuals[:num_train], residuals[num_train:]
                for sums, tree_output in zip(errors, self._steps(block["features"])):
                    tree_output *= self.unit
                    residuals -= tree_output
                    sums += [np.einsum("i,i", split, split) for split in splits]
            tree_no, split = np.indices(errors.shape, np.int32).reshape(2, -1)
            yield pa.record_batch(
                {
                    "round_no": tree_no + 1,
                    "is_test": split == 1,
                    "squared_error": errors.ravel(),
                    "rows": row_counts[split],
                }
            )

        return examples.mapInArrow(
            aggregate_errors,
            "round_no int, is_test boolean, squared_error double, rows bigint",
        )

    def _steps(self, rows: pa.Array) -> Iterator[np.ndarray]:
        bins = _bin_features(
            self.thresholds,
            rows.flatten().to_numpy().reshape(-1, len(self.thresholds)).T,
        )
        bin_comparisons = comparisons(bins)
        return (tree.predict(bins, bin_comparisons) for tree in self.trees)


def _value_blocks(table: DataFrame) -> RDD:
    """Convert a DataFrame of doubles to an RDD of arrays with shape (columns, rows)."""
    num_cols = len(table.columns)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "values": [
                        np.stack(
                            [column.to_numpy() for column in batch.columns]
                        ).tobytes()
                    ]
                }
            )

    batches = table.mapInArrow(serialize_batches, "values binary").rdd.map(
        lambda row: np.frombuffer(row[0]).reshape(num_cols, -1)
    )
    return batches.mapPartitions(
        lambda arrays: map(np.hstack, itertools.batched(arrays, BATCHES_PER_BLOCK))
    )


def _dictionary_encode(columns: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encode each column as its sorted distinct values and a compact per-row index into them."""
    encoded = (np.unique(column, return_inverse=True) for column in columns)
    return [
        (values, codes.astype(np.min_scalar_type(len(values))))
        for values, codes in encoded
    ]


def _collected(results: RDD, merge: Callable[[Iterable], object]) -> list:
    """Tree-reduce one result per task in a deterministic order until at most `FAN_IN` remain, then collect them."""
    while (num_partitions := math.ceil(results.getNumPartitions() / FAN_IN)) > 1:
        keyed = results.mapPartitionsWithIndex(
            lambda task_no, parts: ((task_no, part) for part in parts)
        )
        results = keyed.partitionBy(num_partitions, int).mapPartitions(
            lambda pairs: [merge(part for _, part in sorted(pairs))]
        )
    return results.collect()


def _merge_summaries(summaries: Iterable[list]) -> list:
    """Merge quantile summaries column by column.

    For each column, a summary holds sorted values and the row count in each interval (previous value, value].
    """

    def merge_column(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
        values, codes = np.unique(np.append(left[0], right[0]), return_inverse=True)
        return _compress_summary(
            values, np.bincount(codes, np.append(left[1], right[1]))
        )

    merged = []
    for summary in filter(None, summaries):
        merged = (
            list(map(merge_column, merged, summary))
            if merged
            else [_compress_summary(*column) for column in summary]
        )
    return merged


def _compress_summary(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = _quantile_indices(counts, SUMMARY_POINTS)
    return values[indices], np.diff(counts.cumsum()[indices], prepend=0)


def _quantile_indices(counts: np.ndarray, max_points: int) -> np.ndarray:
    """Return up to `max_points` indices at roughly evenly spaced quantiles, including the first and last index."""
    if len(counts) <= max_points:
        return np.arange(len(counts))
    return np.unique(
        np.searchsorted(counts.cumsum(), np.linspace(0, counts.sum(), max_points))
    )


def _compute_bin_thresholds(
    values: np.ndarray, counts: np.ndarray, bins: int
) -> list[float]:
    bin_ends = _quantile_indices(counts, bins)[:-1]
    return (values[bin_ends] / 2 + values[bin_ends + 1] / 2).tolist()


def _bin_features(
    thresholds: Sequence[Sequence[float]], columns: np.ndarray
) -> np.ndarray:
    return np.array(
        list(map(np.searchsorted, thresholds, columns)),
        np.min_scalar_type(max(map(len, thresholds))),
    )


def _build_training_blocks(
    thresholds: Sequence[Sequence[float]],
    unit: float,
    task_no: int,
    values: Iterable[np.ndarray],
) -> Iterator[_Block]:
    parts = (
        (_bin_features(thresholds, part[1:]), (part[0] / unit).astype(np.float32))
        for part in values
    )
    for block_no, block_parts in enumerate(itertools.batched(parts, PARTS_PER_BLOCK)):
        bins, targets = zip(*block_parts)
        block = _Block(
            (task_no, block_no * PARTS_PER_BLOCK),
            np.hstack(bins),
            np.hstack(targets),
            [*map(len, targets)],
        )
        if len(block.residuals) >= MIN_COMBINED_BLOCK:
            block = block._replace(
                bins=to_bit_planes(block.bins), **Combinations.of(block.bins)._asdict()
            )
        yield block


def _subsample_block(settings: BoostingSettings, tree_no: int, block: _Block) -> _Block:
    """Add a tree's row sample mask unless the block already has one. Each part uses its own random stream."""
    if block.drawn is not None:
        return block
    task_no, first_part = block.place

    def sample_rows(part_no: int, rows: int) -> np.ndarray:
        if settings.row_share >= 1:
            return np.ones(rows, bool)
        bits = settings.random(tree_no, task_no, part_no).bit_generator.random_raw(
            rows // 4 + 1
        )
        return bits.view(np.uint16)[:rows] < int(settings.row_share * 2**16)

    masks = [
        sample_rows(*part)
        for part in enumerate(block.part_rows or block.residuals.shape, first_part)
    ]
    return block._replace(drawn=np.packbits(np.concatenate(masks), bitorder="little"))


def _memory_map_blocks(
    fields: Sequence[str], folder: str, blocks: Iterable[_Block]
) -> Iterator[_Block]:
    with create_array_file(folder) as file:
        for block in blocks:
            populated = (field for field in fields if getattr(block, field) is not None)
            yield block._replace(
                **{
                    field: MappedArray.append_to(file, getattr(block, field))
                    for field in populated
                }
            )


def _prepare_blocks_for_tree(
    settings: BoostingSettings,
    tree_no: int,
    previous: Tree | None,
    folder: str | None,
    blocks: Iterable[_Block],
) -> Iterator[_Block]:
    """Update each block's residuals with the previous tree and sample rows for the current one."""
    prepared = (
        _subsample_block(
            settings, tree_no, _update_residuals(previous, block) if previous else block
        )
        for block in blocks
    )
    return (
        _memory_map_blocks(["residuals", "drawn"], f"{folder}/{tree_no}", prepared)
        if folder
        else prepared
    )


def _compute_packed_histograms(
    count: Callable, used: np.ndarray, blocks: Iterable[_Block]
) -> list[bytes]:
    return [
        _pack_histogram(
            count(blocks).reshape(len(used), -1, used.shape[1]).swapaxes(1, 2)[used]
        )
    ]


def _boost(
    settings: BoostingSettings, sizes: Sequence[int], blocks: RDD, folder: str | None
) -> Iterator[Tree]:
    """Grow the trees with one Spark job per level. A tree's first job also caches its residuals and sample mask."""
    # Tasks return only the bins that each feature uses.
    used = np.arange(settings.bins) < np.array(sizes)[:, None]

    def aggregate_histograms(
        count: Callable[[Iterable[_Block]], np.ndarray],
    ) -> np.ndarray:
        partials = map_partitions(
            blocks,
            _compute_packed_histograms,
            functools.partial(count, sizes=sizes),
            used,
        )
        sums = _sum_packed_histograms(
            _collected(
                partials, lambda group: _pack_histogram(_sum_packed_histograms(group))
            )
        )
        cells = np.zeros((*used.shape, len(sums) // sum(sizes)), complex)
        cells[used] = sums.reshape(sum(sizes), -1)
        return cells.swapaxes(1, 2)

    if folder:
        blocks = blocks.mapPartitions(
            functools.partial(
                _memory_map_blocks, ["bins", "numbers", "meanings"], f"{folder}/bins"
            )
        )
    cached_rdds = []
    written_tree_nos = set()
    tree = None
    try:
        for tree_no in range(settings.trees):
            blocks = map_partitions(
                blocks, _prepare_blocks_for_tree, settings, tree_no, tree, folder
            )
            if folder:
                written_tree_nos.add(tree_no)
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_no % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            yield (
                tree := _fit_next_tree(
                    settings, len(sizes), tree_no, aggregate_histograms
                )
            )
            if tree_no:
                cached_rdds.pop(0).unpersist()
            # Keep the last checkpoint's residuals, which are needed to recompute blocks if an executor is lost.
            for stale_tree_no in written_tree_nos - {
                tree_no,
                tree_no - tree_no % TREES_PER_CHECKPOINT,
            }:
                shutil.rmtree(f"{folder}/{stale_tree_no}", ignore_errors=True)
                written_tree_nos.remove(stale_tree_no)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _boost_within_task(
    settings: BoostingSettings, features: int, blocks: Iterable[_Block]
) -> Iterator[Tree]:
    """Grow all trees in one task. Used for single-partition data, which needs no histogram exchange."""
    blocks = list(blocks)
    for tree_no in range(settings.trees):
        blocks[:] = [_subsample_block(settings, tree_no, block) for block in blocks]
        yield (
            tree := _fit_next_tree(
                settings, features, tree_no, lambda count: count(blocks)
            )
        )
        blocks[:] = [_update_residuals(tree, block) for block in blocks]


def _fit_next_tree(
    settings: BoostingSettings,
    features: int,
    tree_no: int,
    aggregate_histograms: Callable,
) -> Tree:
    """Fit one tree, with rows sampled per tree and features per node. The first tree uses a learning rate of 1."""
    rng = settings.random(tree_no)

    def compute_node_histograms(levels: Levels, places: list[int]) -> np.ndarray:
        cells = aggregate_histograms(
            functools.partial(
                _build_histograms, settings, features, tree_no, levels, places
            )
        )
        return cells.reshape(features, len(places), settings.bins).swapaxes(0, 1)

    def sample_features(num_nodes: int, num_features: int) -> np.ndarray:
        return rng.random((num_nodes, num_features)).argsort(axis=1) < math.ceil(
            settings.feature_share * num_features
        )

    learning_rate = settings.learning_rate if tree_no else 1.0
    return grow_tree(
        compute_node_histograms,
        sample_features,
        settings.max_depth,
        settings.min_leaf_rows,
        learning_rate,
    )


def _build_histograms(
    settings: BoostingSettings,
    features: int,
    tree_no: int,
    levels: Levels,
    places: list[int],
    blocks: Iterable[_Block],
    sizes: Sequence[int] = (),
) -> np.ndarray:
    """Build per-feature histograms of the tree's sampled rows, concatenated across the nodes in `places`.

    If `sizes` (the bin count of each feature) is given, features are bundled, which is faster for large row counts.
    """
    groups = (
        bundle_features(sizes, MAX_CELLS // len(places))
        if sizes
        else bundle_features([settings.bins] * features, 0)
    )
    cells = np.zeros((features, len(places), settings.bins), complex)
    for block in blocks:
        accumulate = (
            _accumulate_by_combinations
            if block.groups
            else functools.partial(_accumulate_by_bundles, groups)
        )
        accumulate(cells, levels, places, _subsample_block(settings, tree_no, block))
    return cells.reshape(features, -1)


def _accumulate_by_bundles(
    groups: list[dict],
    cells: np.ndarray,
    levels: Levels,
    places: list[int],
    block: _Block,
) -> None:
    """Accumulate histograms for all nodes in a single pass."""
    histograms = [JointHistogram(group, len(places)) for group in groups]
    for node_no, bins, sums, counts in _iter_sampled_rows(levels, places, block):
        updates = _to_histogram_cells(sums, counts)
        for histogram in histograms:
            histogram.add(node_no, bins, updates)
    for feature, marginal in itertools.chain.from_iterable(
        histogram.margins() for histogram in histograms
    ):
        cells[feature, :, : marginal.shape[1]] += marginal


def _accumulate_by_combinations(
    cells: np.ndarray, levels: Levels, places: list[int], block: _Block
) -> None:
    """Accumulate histograms one node at a time so that they stay in the CPU cache."""
    residuals, sample_mask, codes, codebook = map(
        opened, (block.residuals, block.drawn, block.numbers, block.meanings)
    )
    combinations = Combinations(block.groups, codes, codebook)
    if not levels:
        counts = np.unpackbits(sample_mask, count=len(residuals), bitorder="little")
        updates = (
            _to_histogram_cells(residuals[chunk] * counts[chunk], counts[chunk])
            for chunk in _row_slices(len(counts))
        )
        combinations.add_to(
            cells[:, 0],
            zip((codes[chunk] for chunk in _row_slices(len(counts))), updates),
        )
        return
    for node_no, rows in enumerate(
        iter_rows_per_node(places, levels, block.comparisons(), sample_mask)
    ):
        if len(rows) >= MIN_COMBINED_NODE:
            batches = (rows[chunk] for chunk in _row_slices(len(rows)))
            batches = (
                (
                    codes.take(chunk, axis=0),
                    _to_histogram_cells(residuals.take(chunk), 1),
                )
                for chunk in batches
            )
            combinations.add_to(cells[:, node_no], batches)
        else:
            updates = _to_histogram_cells(residuals.take(rows), 1)
            for histogram, feature_bins in zip(
                cells[:, node_no], combinations.bins_of(rows)
            ):
                np.add.at(histogram, feature_bins, updates)


def _to_histogram_cells(sums: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    cells = np.empty(len(sums), complex)
    cells.real, cells.imag = sums, counts
    return cells


def _iter_sampled_rows(
    levels: Levels, places: list[int], block: _Block
) -> Iterator[tuple]:
    """Yield chunks of (node numbers, bins, residuals, counts) for the sampled rows of the nodes in `places`."""
    bins, residuals, sample_mask = map(
        opened, (block.bins, block.residuals, block.drawn)
    )
    if levels:
        rows, node_no = find_rows_in_nodes(places, levels, bins, sample_mask)
        for chunk in _row_slices(len(rows)):
            yield node_no[chunk], bins.take(rows[chunk], axis=1), residuals.take(
                rows[chunk]
            ), 1
    else:
        # The root holds most rows, so giving unsampled rows zero weight is cheaper than filtering them out.
        counts = np.unpackbits(sample_mask, count=len(residuals), bitorder="little")
        for chunk in _row_slices(len(counts)):
            yield np.zeros_like(counts[chunk]), bins[:, chunk], residuals[
                chunk
            ] * counts[chunk], counts[chunk]


def _row_slices(rows: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_SLICE) for start in range(0, rows, ROWS_PER_SLICE)
    )


def _update_residuals(tree: Tree, block: _Block) -> _Block:
    old_residuals = opened(block.residuals)
    leaves = np.array(tree.leaves)
    leaf_indices = node_indices_from_comparisons(
        tree.levels, block.comparisons(), len(old_residuals)
    )
    residuals = np.empty_like(old_residuals)
    for chunk in _row_slices(len(leaf_indices)):
        residuals[chunk] = old_residuals[chunk] - leaves.take(leaf_indices[chunk])
    return block._replace(residuals=residuals, drawn=None)


def _pack_histogram(cells: np.ndarray) -> bytes:
    """Serialize a histogram as exact counts and float32 sums, byte-shuffled for better compression."""
    records = np.rec.fromarrays(
        [cells.real.ravel(), cells.imag.ravel()], dtype=_PACKED_CELL
    )
    return zlib.compress(
        np.frombuffer(records.tobytes(), np.uint8)
        .reshape(len(records), -1)
        .T.tobytes(),
        1,
    )


def _sum_packed_histograms(payloads: Iterable[bytes]) -> np.ndarray:
    decompressed = (
        np.frombuffer(zlib.decompress(payload), np.uint8).reshape(
            _PACKED_CELL.itemsize, -1
        )
        for payload in payloads
    )
    return sum(
        records["sum"] + 1j * records["count"]
        for records in (planes.T.ravel().view(_PACKED_CELL) for planes in decompressed)
    )
