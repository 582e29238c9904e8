"""Stage-level and end-to-end tests for the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import corpus_pipeline
from policyrisk.sources.scratch import materialize
from policyrisk.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def test_each_stage_processes_full_output_of_previous_stage(spark):
    long_text = prose(1000, 4000)
    # Inject synthetic low-quality documents and a near-duplicate pair.
    injected_rows = [
        (300 + i, " ".join(f"{word}$$$" for word in prose(i).split()), "web")
        for i in range(5)
    ]
    injected_rows += [
        (200, long_text, "books"),
        (201, long_text + " The end.", "books"),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(
            spark, make_edge_case_rows() + injected_rows, DOCUMENT_SCHEMA
        )
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert set(filtered) >= {*range(100, 130), 200, 201} and not set(filtered) & {
        0,
        1,
        2,
        3,
        *range(300, 305),
    }
    assert set(filtered) - set(deduplicated) == {*range(125, 130), 201} and set(
        deduplicated.values()
    ) == {1}
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2
    assert encoded == mixed
    assert Counter(row.decoded_sha256 for row in stage_outputs[3]) == Counter(
        sha256(row.text.encode()).hexdigest() for row in stage_outputs[2]
    )


def test_tokenizes_sample_documents_end_to_end(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    output_ids = {row.doc_id for row in rows}
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > 0.6 * len(texts)
    )
    assert all(
        row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_small_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
