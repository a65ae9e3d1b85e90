"""Detect benchmark contamination: items copied verbatim or with names, numbers and units substituted.

Template windows from the documents and the benchmark are joined on their hashes. Matches that place an item at
the same document offset form an alignment. Its slot bindings must be consistent: every occurrence of the item's
"Mia" or "12" must map to the same value, and distinct names must stay distinct. An alignment must also match
some of the item's literal words, because slots alone would match any numeric table.
"""

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from fleetgauge.llm.bloom_filter import BloomFilter
from fleetgauge.llm.selections import anti_join
from fleetgauge.llm.templates import LITERAL, NAME, Template
from fleetgauge.llm.texts import (
    select_id_and_text,
    map_text_blocks,
    ensure_min_partitions,
)
from fleetgauge.plans.lookups import Lookup

WINDOW_SCHEMA = "id long, n_words int, n_literals int, position int, hash long, words array<long>, slots array<tinyint>"
FILTER_BITS_PER_WINDOW = 256
# Minimum literal words needed to distinguish a rewrite from a chance match, such as numbers following "of the".
# Items with fewer literals must match all of them.
MIN_LITERALS = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_overlap_ratio: float = 0.5,
    min_item_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each document and each `benchmark` item (`item_id`, `text`) that contaminates it.

    An item is reported when matching spans of at least `window` words cover at least `min_words` of its words or
    `min_overlap_ratio` of them. Items shorter than the window must match in full, and items shorter than
    `min_item_words` are skipped as too generic. The output columns are the document id, `item_id`,
    `matched_words`, `item_words` and `changed_slots` (the number of substituted names, numbers and units). Items
    made up only of slots have no literals to identify a rewrite, so they only match verbatim.

    Null and empty texts on either side never match. Rows with the same id, including null, are aggregated together,
    so duplicate rows do not affect the result. Other columns are ignored. Either input may be empty.
    """
    widths = range(min(min_item_words, window), window + 1)
    item_windows = _extract_windows(
        select_id_and_text(benchmark, "item_id", "text"),
        widths,
        lambda hashes: slice(None),
    )
    item_lookup = Lookup.compute(
        item_windows.filter(F.size("words") == F.least("n_words", F.lit(window)))
    )
    used_widths = sorted(
        item_lookup.table.agg(F.collect_set(F.size("words"))).first()[0]
    ) or [window]

    # Filter map-side to avoid shuffling documents: only the few windows that pass the Bloom filter are emitted.
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_lookup.table, FILTER_BITS_PER_WINDOW)
    )
    texts = ensure_min_partitions(select_id_and_text(documents, id_column, text_column))
    candidate_windows = _extract_windows(
        texts, used_widths, lambda hashes: bloom_broadcast.value.passing(hashes)
    ).select(
        F.col("id").alias("doc"),
        F.col("position").alias("doc_position"),
        F.col("words").alias("doc_words"),
        "hash",
    )
    alignments = _aggregate_alignments(
        item_lookup.join(candidate_windows, ["hash"], "doc", "inner")
    )

    def count_distinct_elements(array_column: str) -> Column:
        return F.size(_array_union_agg(F.col(array_column)))

    overlaps = alignments.groupBy(
        F.col("doc").alias(id_column), F.col("id").alias("item_id")
    ).agg(
        count_distinct_elements("matched").alias("matched_words"),
        F.max("n_words").alias("item_words"),
        count_distinct_elements("changed").alias("changed_slots"),
    )
    return overlaps.filter(
        F.col("matched_words")
        >= F.least(F.lit(min_words), F.col("item_words") * min_overlap_ratio)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **settings
) -> DataFrame:
    """Drop documents flagged by `find_contamination`, preserving the schema. Only the text is considered, not the id."""
    text_hash = F.xxhash64(text_column)
    keyed_texts = documents.select(
        text_hash.alias("doc_id"), F.col(text_column).alias("text")
    )
    return anti_join(
        documents,
        text_hash,
        find_contamination(keyed_texts, benchmark, **settings).select("doc_id"),
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Return the item's `matched` positions and `changed` slots for each document, item and alignment offset."""
    positions = F.sequence("position", F.col("position") + F.size("words") - 1)
    word_pairs = F.arrays_zip(
        F.col("slots").alias("slot"),
        F.col("words").alias("asked"),
        F.col("doc_words").alias("found"),
    )
    alignments = matches.groupBy(
        "doc", "id", "n_words", "n_literals", F.col("doc_position") - F.col("position")
    ).agg(
        _array_union_agg(positions).alias("positions"),
        _array_union_agg(
            F.filter(positions, lambda _, index: F.get("slots", index) == LITERAL)
        ).alias("literals"),
        _array_union_agg(F.when(F.col("words") == F.col("doc_words"), positions)).alias(
            "verbatim"
        ),
        _array_union_agg(F.filter(word_pairs, lambda pair: pair.slot != LITERAL)).alias(
            "bindings"
        ),
    )
    bindings = F.col("bindings")
    name_bindings = F.filter(bindings, lambda pair: pair.slot == NAME)
    slots = F.transform(bindings, lambda pair: F.struct(pair.slot, pair.asked))
    is_consistent = (F.array_distinct(slots) == slots) & (
        F.array_distinct(name_bindings.found) == name_bindings.found
    )
    has_enough_literals = F.size("literals") >= F.least(
        F.greatest("n_literals", F.lit(1)), F.lit(MIN_LITERALS)
    )
    is_rewrite = is_consistent & has_enough_literals
    return alignments.select(
        "doc",
        "id",
        "n_words",
        F.when(is_rewrite, F.col("positions"))
        .otherwise(F.col("verbatim"))
        .alias("matched"),
        F.when(
            is_rewrite, F.filter(bindings, lambda pair: pair.asked != pair.found).asked
        ).alias("changed"),
    )


def _array_union_agg(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. They all refer to one item, which bounds the result size."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    select: Callable[[np.ndarray], np.ndarray | slice],
) -> DataFrame:
    """Extract template windows of the given widths as `WINDOW_SCHEMA` rows, using `select` to filter by hash."""
    return map_text_blocks(
        texts, functools.partial(_extract_block_windows, widths, select), WINDOW_SCHEMA
    )


def _extract_block_windows(
    widths: Sequence[int], select: Callable, block: pa.RecordBatch
) -> list:
    template = Template.of(block["text"])
    selected_windows = []
    for width in widths:
        starts, hashes = template.window_hashes(width)
        hashes = mix64(hashes)
        selection = select(hashes)
        starts = starts[selection]
        hashes = hashes[selection].view(np.int64)
        row_indices = np.searchsorted(template.offsets, starts, side="right") - 1
        windows = np.stack([row_indices, starts, np.full_like(starts, width), hashes])
        selected_windows.append(
            windows[:, starts + width <= template.offsets[row_indices + 1]]
        )
    row_indices, starts, lengths, hashes = np.concatenate(selected_windows, axis=1)
    word_indices = concat_ranges(starts, lengths)
    offsets = lengths_to_offsets(lengths)
    return [
        block["id"].take(row_indices),
        np.diff(template.offsets)[row_indices],
        np.diff(lengths_to_offsets(template.slots == LITERAL)[template.offsets])[
            row_indices
        ],
        starts - template.offsets[row_indices],
        hashes,
        to_list_array(template.words[word_indices].view(np.int64), offsets),
        to_list_array(template.slots[word_indices], offsets),
    ]
