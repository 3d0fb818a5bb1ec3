"""End-to-end and per-stage tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airwarden.sources.files import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_prose,
    table,
    with_conflicting_columns,
    make_words,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = make_prose("item", 20)
PASSAGE = make_prose("passage", 60)
CLEAN_TEXTS = {n: make_prose(n, 100 + 5 * n) for n in range(80)}
LOW_QUALITY_TEXTS = {
    100 + n: "!! ".join(make_words(n, 100 + 20 * n)).upper() for n in range(20)
}
PLANTED_DUPLICATES = {
    200: CLEAN_TEXTS[79].replace(" ", "  ", 1),
    201: f"{make_prose(201, 150)} {PASSAGE}",
    202: f"{make_prose(202, 150)} {PASSAGE}",
    203: f"{make_prose(203, 150)} {ITEM}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    texts = [
        *(CLEAN_TEXTS | LOW_QUALITY_TEXTS | PLANTED_DUPLICATES).items(),
        (0, CLEAN_TEXTS[0]),
        (300, None),
    ]
    tables = {
        "documents": table(
            spark,
            ((n, text, "xx", f"s{n % 3}", len(text or "")) for n, text in texts),
            DOCUMENT_SCHEMA,
        ),
        "labels": table(
            spark,
            ((n, int(n in CLEAN_TEXTS)) for n in CLEAN_TEXTS | LOW_QUALITY_TEXTS),
            "doc_id bigint, quality int",
        ),
        "benchmark": table(spark, [(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def test_pipeline_removes_planted_cases_and_retains_clean_documents(spark, corpus_dir):
    mix = corpus_pipeline.run(spark, corpus_dir).collect()
    first_epoch = [row for row in mix if row.epoch == 0]
    expected = CLEAN_TEXTS | {
        201: PLANTED_DUPLICATES[201],
        202: f"{make_prose(202, 150)} ",
    }
    assert (
        len(first_epoch)
        == len({row.doc_id for row in first_epoch})
        > len(expected) * 3 / 4
    )
    assert all(
        expected[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in mix
    )
    assert sum(row.taken for row in mix) == pytest.approx(
        1.5 * sum(len(text.split()) for text in expected.values()), abs=2
    )


# IDs retained by each stage, given edge-case texts 0-6, two copies of a clean text with a null ID, and clean text 50.
EXPECTED_RETAINED_IDS = {
    "near_duplicates": [0, 3, 4, 5, 6, 50, None],
    "repeated_passages": [0, 1, 2, 3, 4, 5, 6, 50, None, None],
    "decontamination": [0, 1, 2, 3, 4, 5, 6, 50, None, None],
    "mixing": [3, 4, 5, 6, 50, None, None],
}


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    rows = [
        (n, text, None, None, None)
        for n, text in [
            *enumerate(EDGE_CASE_TEXTS),
            *[(None, CLEAN_TEXTS[9])] * 2,
            (50, CLEAN_TEXTS[50]),
        ]
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    result = materialize(stage(spark, docs, corpus_dir))
    assert result.columns == docs.columns
    assert preserves_conflicting_columns(
        result, *(["epoch", "taken"] if name == "mixing" else [])
    )
    first_epoch = result.where("epoch = 0") if name == "mixing" else result
    retained_ids = [
        row.doc_id
        for row in first_epoch.select("doc_id")
        .orderBy(F.asc_nulls_last("doc_id"))
        .collect()
    ]
    if name == "quality":
        assert retained_ids[-3:] == [50, None, None] and not {0, 1, 2} & set(
            retained_ids
        )
    else:
        assert retained_ids == EXPECTED_RETAINED_IDS[name]
    assert (
        stage(
            spark, table(spark, [], DOCUMENT_SCHEMA).drop("n_chars", "lang"), corpus_dir
        ).collect()
        == []
    )
