"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import re

import pyarrow as pa
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.decontamination import drop_contaminated, find_contamination
from fleetgauge.llm.templates import LITERAL, NAME, NUMBER, UNIT, Template
from fleetgauge.plans import lookups
from fleetgauge.plans.staging import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to meet {} at the old mill, and then {} walks the {} {} back. How far does {} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mia", 12, "km", "Tom", "Mia", 12, "km", "Mia"
)
SHORT_ITEM = "Welche Straße führt nach Köln hinein?"
DIGITS_ONLY_ITEM = " ".join("123456789" * 2)
ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_ITEM),
    (3, "a long text"),
    (4, None),
    (5, ""),
    (6, DIGITS_ONLY_ITEM),
]


def test_template_assigns_slot_type_to_each_word():
    template = Template.of(
        pa.array(["Then Émile ran 3.5km in Twelve", "hours, 1,200 MILES."])
    )
    assert template.slots.tolist() == [
        LITERAL,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        NUMBER,
        LITERAL,
        NUMBER,
        UNIT,
    ]
    assert template.offsets.tolist() == [0, 7, 10]


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_flags_copies_and_consistent_substitutions_but_not_near_misses(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    expected_by_text = {
        f"Try this: {ORIGINAL_QUESTION} Good luck.": (1, 0),
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): (1, 0),
        ORIGINAL_QUESTION.lower(): (1, 0),
        ORIGINAL_QUESTION.replace("mill,", "mill, far away,"): (1, 0),
        "filler " * 200_000 + ORIGINAL_QUESTION: (1, 0),
        QUESTION_TEMPLATE.format(
            "Omar", "3.5", "miles", "Lena", "Omar", "3.5", "miles", "Omar"
        ): (1, 4),
        QUESTION_TEMPLATE.format(
            "Tom", "seven", "km", "Mia", "Tom", "seven", "km", "Tom"
        ): (1, 3),
        f"so {SHORT_ITEM.upper()}": (2, 0),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format("Omar", 3, "miles", "Lena", "Ravi", 5, "miles", "Ana"),
        QUESTION_TEMPLATE.format(
            "Omar", 3, "miles", "Omar", "Omar", 3, "miles", "Omar"
        ),
        "She walks to meet him at the old mill, and then goes home.",
        " ".join("987654321" * 2),
        "so Welche Straße führt",
        "nach Köln hinein",
        *EDGE_CASE_TEXTS,
    ]
    matches_df = find_contamination(
        documents(spark, [*expected_by_text, *clean_texts]),
        create_small_dataframe(spark, ITEMS, ITEM_SCHEMA),
    )
    assert sorted(
        matches_df.select("doc_id", "item_id", "changed_slots").collect()
    ) == [
        (doc_id, *expected) for doc_id, expected in enumerate(expected_by_text.values())
    ]


def test_flags_rewrites_of_slot_heavy_items_but_not_numeric_tables(spark):
    race_template = (
        "If {} ran {} km in {} minutes and {} ran {} km in {} minutes, who was faster?"
    )
    item_numbers, doc_numbers = (
        " ".join(map(str, range(start, start + 30))) for start in (1, 51)
    )
    items = [
        race_template.format("Mia", 5, 20, "Tom", 3, 15),
        f"What is the mean of {item_numbers}?",
        "What is 2+4+6+8?",
        item_numbers,
    ]
    texts = [
        race_template.format("Omar", 8, 40, "Lena", 6, 25),
        f"What is the mean of {doc_numbers}?",
        "What is 3+5+7+9?",
        race_template.format("Omar", 8, 40, "Omar", 6, 25),
        doc_numbers,
        f"a table of {doc_numbers}",
    ]
    matches_df = find_contamination(
        documents(spark, texts),
        create_small_dataframe(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    assert sorted(matches_df.collect()) == [
        (0, 0, 19, 19, 6),
        (1, 1, 35, 35, 30),
        (2, 2, 6, 6, 4),
    ]


def test_query_returns_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_sample_rows(medium_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_sample_rows(medium_dir)
    }
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert (
        expected
        and {
            row[:2] for row in queries.find_benchmark_leaks(spark, medium_dir).collect()
        }
        == expected
    )


def test_drop_contaminated_filters_by_text_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [ORIGINAL_QUESTION, ORIGINAL_QUESTION, "clean", "clean", None],
            [1, None, 1, 1, None],
        )
    )
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            create_small_dataframe(spark, [(None, ORIGINAL_QUESTION)], ITEM_SCHEMA)
        ),
    )
    assert clean_df.dtypes == docs_df.dtypes and sorted(
        str(row.text) for row in clean_df.collect()
    ) == ["None", "clean", "clean"]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), create_small_dataframe(spark, ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [ORIGINAL_QUESTION]),
            create_small_dataframe(spark, [], ITEM_SCHEMA),
        ).count()
        == 1
    )
