"""Tests for the corpus pipeline on injected cases. All texts and the email address are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from listing_lake.llm.corpus import read_documents
from tests.frames import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    JUNK_TRANSFORMS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def run_and_capture_stages(spark, monkeypatch, corpus_dir, records):
    """Run the pipeline and return each stage's input, followed by the final output."""
    with_conflicting_columns(make_documents_df(spark, records)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda session, df, corpus: stage_inputs.append(df) or stage(
            session, df, corpus
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(corpus_dir))
    assert all(
        df.dtypes == read_documents(spark, str(corpus_dir)).dtypes
        for df in stage_inputs
    )
    return *stage_inputs, packed_df


def collect_doc_ids(df) -> set:
    return {doc_id for (doc_id,) in rows(df.select("doc_id"))}


def test_each_stage_processes_previous_stage_output(spark, monkeypatch, tmp_path):
    rng = random.Random(25)
    languages = ["en", "de", None]
    sources = ["src1", "web", None]
    clean = [
        (n, generate_prose(rng, 150), rng.choice(languages), rng.choice(sources))
        for n in range(200)
    ]
    clean += [(None, generate_prose(rng, 50)), (200, generate_prose(rng, 20_000))]
    junk = [
        (300 + n, corrupt(generate_prose(rng, 100)))
        for n, corrupt in enumerate(list(JUNK_TRANSFORMS.values()) * 8)
    ]
    duplicates = [clean[0], (400, clean[1][1]), (401, clean[2][1] + " More.")]
    pii_record = (500, generate_prose(rng, 80) + " Write to someone@example.org today.")
    records = [*clean, *junk, *duplicates, pii_record, (600, None), (601, "")]
    _, filtered_df, deduplicated_df, masked_df, mixed_df, packed_df = (
        run_and_capture_stages(spark, monkeypatch, tmp_path, records)
    )

    expected_texts = {row[0]: row[1] for row in clean} | {
        500: pii_record[1].replace("someone@example.org", "[EMAIL]")
    }
    assert collect_doc_ids(filtered_df) == {*expected_texts, 400, 401}
    assert collect_doc_ids(deduplicated_df) == set(
        expected_texts
    ) and deduplicated_df.count() == len(expected_texts)
    assert dict(rows(masked_df.select("doc_id", "text"))) == expected_texts
    assert (
        dict(rows(mixed_df.select("doc_id", "text"))).items() < expected_texts.items()
        and mixed_df.count() > 100
    )
    assert collect_doc_ids(packed_df) == collect_doc_ids(mixed_df)


@pytest.fixture(scope="module")
def unfiltered(spark):
    """Return null, empty and duplicate documents that the first two stages would normally filter out."""
    text = "Write to someone@example.org about the six red doors."
    records = [
        (1, None, None, None),
        (2, "", "en", None),
        (None, text, None, "web"),
        (3, text),
        (3, text),
    ]
    return with_conflicting_columns(make_documents_df(spark, records))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.deduplicate, [1, 2, None, 3]),
        (corpus_pipeline.mask_pii, [1, 2, None, 3, 3]),
        (corpus_pipeline.mix_sources, [1, 2, None, 3, 3]),
    ],
)
def test_downstream_stages_handle_nulls_and_duplicate_rows(
    spark, unfiltered, stage, kept
):
    result_df = stage(spark, unfiltered, "")
    assert result_df.dtypes == unfiltered.dtypes
    assert Counter(rows(result_df.select("doc_id", *CONFLICTING_COLUMNS))) == Counter(
        (doc_id, *CONFLICTING_COLUMNS) for doc_id in kept
    )


def test_packing_stage_handles_nulls_and_duplicate_rows(spark, unfiltered):
    pieces = rows(
        corpus_pipeline.pack_sequences(spark, unfiltered, "").select("doc_id", "length")
    )
    assert Counter(doc_id for doc_id, _ in pieces) == Counter([1, 2, None, 3, 3])
    assert {doc_id for doc_id, length in pieces if length == 1} == {1, 2}


def test_all_stages_handle_empty_corpus(spark, monkeypatch, tmp_path):
    assert all(
        df.isEmpty() for df in run_and_capture_stages(spark, monkeypatch, tmp_path, [])
    )
