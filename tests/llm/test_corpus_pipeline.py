import numpy as np

import corpus_pipeline
from fleetgauge.llm.queries import BYTE_BPE
from fleetgauge.plans.staging import create_small_dataframe, materialize_as_parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    library_tokenizer,
    read_sample_rows,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    sample_rows = read_sample_rows(small_dir)
    benchmark_text = read_sample_rows(small_dir, "benchmark")[0]["text"]
    words = [
        word
        for row in sample_rows
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    clean_text, contaminated_prefix, secret_prefix = (
        " ".join(words[start::7][:300]) for start in range(3)
    )
    # The password is a dummy value, not a real credential.
    texts = {
        1000: clean_text,
        1001: clean_text + " the",
        1002: f"{contaminated_prefix} {benchmark_text}",
        1003: secret_prefix + " password=made-up-for-the-test",
        1004: "совсем другой язык " * 20,
        1005: None,
        1006: "",
        None: " ".join(words[::5] * 30),
    }
    rows = [row.values() for row in sample_rows]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (1000, clean_text)]
    ]
    docs_df = input_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_as_parquet(
            stage(spark, docs_df, small_dir), f"{tmp_path}/{name}"
        )
        ids_by_stage[name] = sorted(
            row.doc_id
            for row in docs_df.filter("doc_id >= 1000").select("doc_id").collect()
        )
    assert list(ids_by_stage.values()) == [
        [1000, 1000, 1001, 1002, 1003],
        [1000, 1002, 1003],
        *[[1000, 1003]] * 3,
    ]

    encoded = {row.doc_id: row for row in docs_df.collect()}
    assert (
        None in encoded
        and len(encoded) > 0.75 * len(sample_rows)
        and all(row.is_lossless for row in encoded.values())
    )
    decoded = library_tokenizer(BYTE_BPE).decode(
        np.frombuffer(encoded[1003].ids, "<u4").tolist()
    )
    assert decoded == secret_prefix + " password=[SECRET]"


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_dataframe(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "is_lossless"]
        and result_df.isEmpty()
    )
