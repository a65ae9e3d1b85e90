"""Set-similarity self-join over size-bounded blocks of shingle sets.

Each set probes the blocks that share one of its prefix shingles. A tile is one block plus a bounded subset of
its probe sets, and is joined in a single task using `size_aware`. No task receives an entire group of similar
sets, and candidate pairs are never materialized as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.components import connected_components
from fleetgauge.llm.running_totals import with_exclusive_prefix_sum
from fleetgauge.llm.size_aware import Tile
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.staging import (
    checkpointed,
    repartition_for_compute,
    new_scratch_path,
    materialize_as_parquet,
)

# Fixed overhead, in shingles, added to each set's weight. This also bounds the number of sets per block.
SET_OVERHEAD = 128
# Shingles that occur in more than this many sets sort after all other shingles, by ascending frequency.
RARE_SHINGLE_SETS = 4


@dataclass(frozen=True)
class BlockedSets:
    """Shingle sets assigned to blocks, one row per set: `id`, globally ordered `shingles`, `weight` and `block`."""

    sets: DataFrame
    percent: int
    block_weight: int

    @classmethod
    def pack(cls, sets: DataFrame, percent: int, block_weight: int) -> "BlockedSets":
        """Pack rows of `id` and sorted `shingles` into blocks, dropping duplicate rows."""
        spark = sets.sparkSession
        sets = materialize_as_parquet(
            sets.withColumn("set_no", F.monotonically_increasing_id()),
            new_scratch_path(spark, "shingle-sets"),
        )

        postings = sets.select("set_no", F.explode("shingles").alias("shingle"))
        frequent = Lookup.compute(
            postings.groupBy("shingle")
            .count()
            .filter(F.col("count") > RARE_SHINGLE_SETS)
        )
        suffix = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
        suffixes = (
            frequent.join(postings, ["shingle"], "set_no", "inner")
            .groupBy("set_no")
            .agg(suffix.alias("last"))
        )

        # Similar sets usually share their minimum hash, so sorting by it tends to co-locate them.
        min_hash = F.col("shingles")[0].alias("lowest")
        weight = (F.size("shingles") + SET_OVERHEAD).alias("weight")
        offsets = sets.groupBy("id", min_hash, weight, F.xxhash64("shingles")).agg(
            F.min("set_no").alias("set_no")
        )
        offsets = with_exclusive_prefix_sum(
            offsets.select("lowest", "set_no", "weight"),
            "start",
            "weight",
            ["lowest", "set_no"],
        )

        suffix = F.coalesce("last", F.array())
        packed = sets.join(offsets.join(suffixes, "set_no", "left"), "set_no").select(
            "id",
            F.concat(F.array_except("shingles", suffix), suffix).alias("shingles"),
            "weight",
            F.expr(f"start DIV {block_weight}").alias("block"),
        )
        return cls(
            materialize_as_parquet(packed, new_scratch_path(spark, "packed-sets")),
            percent,
            block_weight,
        )

    def components(self) -> DataFrame:
        """Return `node` and `component` for each id that has an edge in the similarity graph.

        The first pass self-joins each block, and each shingle's sets probe only the block containing most of them.
        This fully resolves shingles that span at most two blocks and connects nearly all of a large group. In the
        second pass, sets outside a shingle's largest component probe all of that shingle's blocks, so no edge
        between components is missed.
        """
        postings, block_index = self._postings()
        top_block = F.max_by(
            "host", F.struct(F.floor(F.log2("sets")), -F.col("host"))
        ).alias("host")
        aggregates = F.count("*").alias("hosts"), F.max("held_early").alias("early")
        shingle_stats = block_index.groupBy("shingle").agg(top_block, *aggregates)
        shingle_stats = Lookup.compute(
            shingle_stats.filter("hosts > 1 AND early").drop("early")
        )
        postings = checkpointed(
            shingle_stats.join(postings, ["shingle"], "id", "inner")
        )
        singletons = self.sets.withColumn("label", F.col("id"))
        first_pass = connected_components(
            self._links(
                singletons, postings.filter("host != block"), with_self_joins=True
            )
        )

        labels = Lookup.measure(first_pass.toDF("id", "label")).hinted

        def with_label(df: DataFrame) -> DataFrame:
            return df.join(labels, "id", "left").withColumn(
                "label", F.coalesce("label", "id")
            )

        unresolved = checkpointed(
            with_label(postings.filter("hosts > 2").drop("host", "hosts"))
        )
        component_sizes = unresolved.groupBy("shingle", "label").count()
        largest = F.max(F.struct("count", "label"))["label"].alias("largest")
        split_shingles = (
            component_sizes.groupBy("shingle")
            .agg(largest, F.count("*").alias("labels"))
            .filter("labels > 1")
        )
        minority_postings = (
            Lookup.compute(split_shingles)
            .join(unresolved, ["shingle"], "id", "inner")
            .filter("label != largest")
        )
        probes = minority_postings.join(block_index, "shingle").filter(
            "host != block AND (is_early OR held_early)"
        )
        return connected_components(
            self._links(with_label(self.sets), probes, with_self_joins=False).union(
                first_pass
            )
        )

    def link_counts(self, members: DataFrame) -> DataFrame:
        """Return each `id` with its weighted degree, `links`: the sum of `members` over all other similar ids."""

        def count_links(tile: Tile, rows: pa.Table) -> pa.Table:
            weights = rows["members"].to_numpy()
            degrees = np.zeros(len(rows), np.int64)
            for probe in tile.probes:
                matches = tile.partners(probe)
                degrees[matches] += weights[probe]
                degrees[probe] += weights[matches].sum()
            return pa.table({"id": rows["id"], "links": degrees})

        postings, block_index = self._postings()
        probes = postings.join(block_index, "shingle").filter(
            "host < block AND (is_early OR held_early)"
        )
        counts = self._join_tiles(
            self.sets.join(members, "id"),
            probes,
            True,
            count_links,
            "id long, links long",
        )
        return counts.groupBy("id").agg(F.sum("links").alias("links"))

    def _postings(self) -> tuple[DataFrame, DataFrame]:
        """Return the prefix postings of each set, and an index counting those `sets` per shingle and `host` block.

        Prefix filtering: the first shingle shared by two similar sets is in both prefixes, and within the shorter
        indexing prefix (`is_early`) of the smaller set (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
        near duplicate detection", 2008).
        """
        size = F.size("shingles").cast("long")
        prefix = F.slice("shingles", 1, size - F.ceil(size * self.percent / 100) + 1)
        index_prefix_end = size - F.ceil(size * 2 * self.percent / (100 + self.percent))
        prefixes = self.sets.select(
            "id", "block", prefix.alias("prefix"), index_prefix_end.alias("last_early")
        )
        postings = prefixes.select(
            "id",
            "block",
            "last_early",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        postings = checkpointed(
            postings.selectExpr(
                "id", "block", "shingle", "place <= last_early AS is_early"
            )
        )
        aggregates = F.count("*").alias("sets"), F.max("is_early").alias("held_early")
        return postings, checkpointed(
            postings.groupBy("shingle", F.col("block").alias("host")).agg(*aggregates)
        )

    def _links(
        self, sets: DataFrame, probes: DataFrame, with_self_joins: bool
    ) -> DataFrame:
        def find_spanning_edges(tile: Tile, rows: pa.Table) -> pa.Table:
            edges = np.array(
                tile.spanning_links(rows["label"].to_numpy()), np.int64
            ).reshape(-1, 2)
            return pa.table(
                {"a": rows["id"].take(edges[:, 0]), "b": rows["id"].take(edges[:, 1])}
            )

        return self._join_tiles(
            sets, probes, with_self_joins, find_spanning_edges, "a long, b long"
        )

    def _join_tiles(
        self,
        sets: DataFrame,
        probes: DataFrame,
        with_self_joins: bool,
        tile_func: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply `tile_func` to the tiles built from `probes` (`id`, `host`), optionally self-joining each block.

        Skew is handled by salting: a heavily probed block is replicated, and each replica receives a bounded
        subset of the probes.
        """
        probes = checkpointed(probes.select("id", "host").distinct())
        probe_weights = probes.join(self.sets.select("id", "weight"), "id").select(
            "host", "weight"
        )
        if with_self_joins:
            probe_weights = probe_weights.union(self.sets.select("block", F.lit(0)))
        replica_counts = probe_weights.groupBy("host").agg(
            F.expr(f"sum(weight) DIV {2 * self.block_weight} + 1").alias("copies")
        )
        replica_counts = Lookup.compute(replica_counts)

        build_side = sets.withColumn("host", F.col("block")).join(
            replica_counts.hinted, "host"
        )
        build_side = build_side.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        salted_probes = replica_counts.join(probes, ["host"], "id").withColumn(
            "copy", F.pmod(F.xxhash64("id"), F.col("copies"))
        )
        probe_side = sets.join(Lookup.measure(salted_probes).hinted, "id")
        percent = self.percent

        def join_tile(key: tuple, rows: pa.Table) -> pa.Table:
            host_block, replica = (part.as_py() for part in key)
            is_probe_side = rows["block"].to_numpy() != host_block
            rows = rows.take(np.lexsort([rows["id"].to_numpy(), is_probe_side]))
            shingles = rows["shingles"].combine_chunks()
            n_build_rows = int((~is_probe_side).sum())
            first_probe = 0 if with_self_joins and replica == 0 else n_build_rows
            sizes = shingles.value_lengths().to_numpy()
            return tile_func(
                Tile(
                    shingles.flatten().to_numpy(),
                    sizes,
                    n_build_rows,
                    first_probe,
                    percent,
                ),
                rows,
            )

        tiles = repartition_for_compute(
            build_side.unionByName(probe_side), "host", "copy"
        )
        return tiles.groupBy("host", "copy").applyInArrow(join_tile, schema)
