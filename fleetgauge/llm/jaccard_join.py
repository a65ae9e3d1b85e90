"""Exact Jaccard similarity self-join on word shingles, used to cluster near-duplicate documents.

1. Group documents with identical shingle sets into equivalence classes, each with one representative (`leader`).
2. Prune classes with too many unique shingles to reach the similarity threshold (`shingle_screening`). This
   eliminates most of a corpus.
3. Pack the remaining representatives into blocks and compare them in bounded-size tiles (`blocked_sets`).
4. Within a tile, join small sets on their subsets and large sets through an inverted index (`size_aware`).

No sampling or capping is applied. Shingles are compared by 64-bit hashes, and sets by 128-bit digests.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import to_list_array, lengths_to_offsets
from fleetgauge.llm.blocked_sets import BlockedSets
from fleetgauge.llm.selections import semi_join, anti_join
from fleetgauge.llm.shingle_screening import tag_of, count_unique_shingles
from fleetgauge.llm.shingles import shingle_sets
from fleetgauge.llm.texts import (
    select_id_and_text,
    map_text_blocks,
    ensure_min_partitions,
)
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.staging import checkpointed

# Screen this multiple of the fraction of a set that may be unique, which prunes nearly all sets without a match.
SCREENING_MARGIN = 1.6
OWNERS_PER_CLASS = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`%."""

    width: int = 5
    percent: int = 80
    block_shingles: int = 2**18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
            )

    def groups(
        self,
        documents: DataFrame,
        count_links: bool = False,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id, `n_shingles` and `component_id`, the smallest id in its connected component.

        Pairs already known to be connected are skipped, so even a very large near-duplicate cluster takes linear
        time. `count_links` adds `n_links`, the number of rows that each row matches. This requires comparing all
        of those pairs, although they are never shuffled.

        Null texts and texts without words have no shingles and match nothing. Duplicate input rows produce
        duplicate output rows. Rows with a null id are not matched and get a null component. Different texts that
        share an id are connected through it only if both are class representatives. Other columns are ignored,
        and the input may be empty.
        """
        texts = ensure_min_partitions(
            select_id_and_text(documents, id_column, text_column)
        )
        texts = texts.withColumn("row_key", F.xxhash64("id", "text"))
        summaries = checkpointed(self._summaries(texts))
        classes = checkpointed(
            summaries.filter("n_shingles > 0 AND id IS NOT NULL")
            .groupBy("digest", "tag", "n_shingles")
            .agg(
                F.min("id").alias("leader"),
                F.min_by("row_key", "id").alias("row_key"),
                F.count("*").alias("members"),
            )
        )
        candidates = semi_join(
            texts,
            F.col("row_key"),
            self._possible_partners(texts, classes).select("row_key"),
        )
        blocked_sets = BlockedSets.pack(
            self._sets(candidates), self.percent, self.block_shingles
        )

        duplicate_lookup = Lookup.measure(
            classes.filter("members > 1").select("digest", "leader", "members")
        )
        summaries = duplicate_lookup.join(summaries, ["digest"], "id")
        summaries = summaries.withColumn(
            "leader", F.when(F.isnotnull("id"), F.coalesce("leader", "id"))
        )
        summaries = Lookup.measure(
            blocked_sets.components().toDF("leader", "component")
        ).join(summaries, ["leader"], "id")
        columns = [
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce("component", "leader").alias("component_id"),
        ]
        if count_links:
            member_counts = classes.groupBy(F.col("leader").alias("id")).agg(
                F.sum("members").alias("members")
            )
            summaries = Lookup.compute(
                blocked_sets.link_counts(member_counts).toDF("leader", "links")
            ).join(summaries, ["leader"], "id")
            columns.append(
                F.expr(
                    "if(id IS NULL, 0, coalesce(members - 1, 0) + coalesce(links, 0)) AS n_links"
                )
            )
        return summaries.select(*columns)

    def keep_one_per_group(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Deduplicate to one row per cluster, the one with the smallest id. Keep all columns and null-id rows."""
        clusters = self.groups(documents, False, id_column, text_column).toDF(
            "id", "n_shingles", "component_id"
        )
        id_stats = clusters.groupBy("id").agg(
            F.count("id").alias("rows"),
            F.max(F.expr("id = component_id")).alias("stays"),
        )
        id_stats = checkpointed(id_stats.filter("rows > 1 OR NOT stays"))
        unique_docs = anti_join(documents, F.col(id_column), id_stats.select("id"))
        duplicate_ids = id_stats.filter("stays").select("id")
        if duplicate_ids.isEmpty():
            return unique_docs
        duplicate_docs = semi_join(documents, F.col(id_column), duplicate_ids).select(
            F.struct("*").alias("row")
        )
        tiebreaker = F.coalesce(F.col("row")[text_column], F.lit(""))
        deduplicated = duplicate_docs.groupBy(F.col("row")[id_column].alias("id")).agg(
            F.max_by("row", tiebreaker).alias("row")
        )
        return unique_docs.union(deduplicated.select("row.*"))

    def _summaries(self, texts: DataFrame) -> DataFrame:
        def summarise_block(block: pa.RecordBatch) -> list:
            sets = shingle_sets(block["text"], self.width)
            summary_columns = (
                list(map(summary_fn, sets))
                for summary_fn in (len, tag_of, xxhash.xxh3_128_digest)
            )
            return [block["id"], block["row_key"], *summary_columns]

        return map_text_blocks(
            texts,
            summarise_block,
            "id long, row_key long, n_shingles long, tag long, digest binary",
        )

    def _sets(self, texts: DataFrame) -> DataFrame:
        def extract_shingles(block: pa.RecordBatch) -> list:
            sets = shingle_sets(block["text"], self.width)
            return [
                block["id"],
                to_list_array(
                    np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
                ),
            ]

        return map_text_blocks(texts, extract_shingles, "id long, shingles array<long>")

    def _possible_partners(self, texts: DataFrame, classes: DataFrame) -> DataFrame:
        """Return the candidate classes, which may share enough shingles with others to reach the threshold.

        Only one hash range is checked. Shingles outside it are assumed to be shared, and classes that collide in
        an `owner` bucket are evaluated together. Both can cause false positives, but never false negatives.
        """
        n_classes, total_shingles = classes.agg(
            F.count("*"), F.sum("n_shingles")
        ).first()
        n_buckets = OWNERS_PER_CLASS * n_classes + 1
        hash_fraction = min(1.0, SCREENING_MARGIN * (101 - self.percent) / 100)
        unique_counts = count_unique_shingles(
            texts, self.width, hash_fraction, total_shingles or 0, n_buckets
        )
        bucketed = classes.select(
            (F.col("tag") % n_buckets).alias("owner"), "n_shingles", "row_key"
        )
        max_overlap = F.sum("n_shingles") - F.coalesce(F.sum("unique"), F.lit(0))
        bucket_flags = (
            bucketed.unionByName(unique_counts, allowMissingColumns=True)
            .groupBy("owner")
            .agg(
                (100 * max_overlap >= self.percent * F.min("n_shingles")).alias(
                    "may_link"
                )
            )
        )
        return bucketed.join(bucket_flags.filter("may_link"), "owner", "left_semi")
