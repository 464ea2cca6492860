"""Tests for the corpus pipeline on synthetic documents, with a test case injected for each stage."""

import random

import pytest

import corpus_pipeline
from deskpulse.sources.scratch import materialize
from tests.llm.corpora import apply_random_edits, generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "What is the answer to this made-up test question?"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    base_texts = {
        doc_id: generate_text(rng, 200) + " idiot blorf moron" * 2 * (doc_id % 5 == 4)
        for doc_id in range(100)
    }
    return {
        **base_texts,
        101: base_texts[1],
        102: apply_random_edits(rng, base_texts[2], 1),
        103: f"own start\n{' '.join(base_texts[3].split()[20:90])}\nown end",
        104: f"{generate_text(rng, 50)} what is the answer to this made up test question",
        105: None,
        106: "",
        107: generate_text(rng, 20_000),
    }


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, texts) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": table(
            spark,
            [*rows, rows[0], (None, "nameless", None, None, None)],
            DOCUMENT_SCHEMA,
        ),
        "labels": table(
            spark,
            {doc_id: int(doc_id % 5 == 4) for doc_id in range(80)},
            "doc_id long, toxic int",
        ),
        "benchmark": table(spark, {1: QUESTION}, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, data_dir, texts):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = {
        row.doc_id: row.asDict()
        for row in docs_df.where("doc_id IS NOT NULL").collect()
    }
    dropped_ids_by_stage = {
        "toxicity": range(4, 100, 5),
        "near_duplicates": [101, 102],
        "decontamination": [104],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids_by_stage.get(name, []):
            del expected[doc_id]
        if name == "substring_dedup":
            expected[103] |= {"text": "own start\nown end", "n_chars": 17}
        assert output_df.dtypes == docs_df.dtypes
        assert {row.doc_id: row.asDict() for row in output_df.collect()} == expected
        assert output_df.count() == len(expected) + (name == "toxicity")
        docs_df = output_df

    chunks_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(
        row.doc_id for row in chunks_df.where("start = 0").collect()
    ) == sorted(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_output_is_empty_without_valid_rows(spark, data_dir, name, stage):
    assert stage(
        spark,
        table(spark, [(None, "nameless", None, None, None)], DOCUMENT_SCHEMA),
        data_dir,
    ).isEmpty()
