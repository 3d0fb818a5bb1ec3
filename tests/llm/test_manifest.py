"""Test Merkle manifests against the Python reference implementation. All documents are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from airwarden.llm.merkle import Manifest, TreeShape, folded_root, write_manifest
from airwarden.llm.queries import manifest_audit
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# The last two sources would sort in the opposite order in UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "a": 16,
    "b": 17,
    "c": 256,
    "hot": 257,
    "～": 3,
    "😀": 1,
}
ROWS = [
    *(
        (7 * n - 50, source, "en", n, f"Text {n}")
        for source, size in SOURCE_SIZES.items()
        for n in range(size)
    ),
    *((n, f"lone {n}", None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)),
    *[(None, "odd", None, None, None)] * 2,
    *[(5, "odd", "en", 1, "copy")] * 40,
    (5, "odd", "en", 1, "same id"),
    (0, "odd", "-", 1, "-"),
]


def collect_proofs(proofs_df):
    rows = proofs_df.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    return sorted(
        ((*row[:4], [tuple(step) for step in row.proof]) for row in rows), key=repr
    )


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(fanout=2, stride=3), TreeShape(fanout=7, stride=1)]
)
def test_proofs_match_reference_regardless_of_stored_levels(spark, as_if_huge, shape):
    manifest = write_manifest(table(spark, ROWS, SCHEMA).repartition(3), shape=shape)
    assert collect_proofs(manifest.proofs()) == sorted(
        plain.build_manifest(ROWS, shape.fanout), key=repr
    )


def test_manifest_stores_strided_levels_and_returns_proofs_for_requested_ids(
    spark, tmp_path
):
    write_manifest(
        table(spark, ROWS, SCHEMA),
        str(tmp_path / "manifest"),
        shape=TreeShape(fanout=4, stride=3),
    )
    assert sorted(level.name for level in tmp_path.glob("manifest/rows/*")) == [
        "level-000",
        "level-003",
        "level-006",
    ]
    manifest = Manifest.open(spark, str(tmp_path / "manifest"))
    proofs_df = manifest.proofs(
        table(spark, [(1742,), (6,), (6,), (10**9,)], "wanted bigint")
    )
    assert collect_proofs(proofs_df) == sorted(
        (row for row in plain.build_manifest(ROWS, 4) if row[0] in (6, 1742)), key=repr
    )
    assert {
        root for (root,) in proofs_df.select(folded_root("leaf", "proof")).collect()
    } == {manifest.root}


def test_only_changed_texts_fail_the_audit(spark):
    docs_df = table(spark, ROWS, SCHEMA).withColumn(
        "found", F.expr("if(doc_id = 1742, concat(text, ' '), text)")
    )
    failed_rows = manifest_audit(docs_df, "found").where("NOT verified").collect()
    (proof,) = (row[4] for row in plain.build_manifest(ROWS) if row[0] == 1742)
    assert [row.folded_root for row in failed_rows] == [
        plain.root_from_proof(
            plain.leaf_hash(1742, "hot", "en", 256, "Text 256 "), proof
        )
    ]


def test_single_row_manifest_uses_leaf_as_root_and_preserves_requested_columns(spark):
    manifest = write_manifest(
        with_conflicting_columns(table(spark, [(1, None, "en", 1, "é")], SCHEMA)),
        keep=CONFLICTING_COLUMNS,
    )
    digest = plain.sha256("1:1-2:en1:12:é")
    assert collect_proofs(manifest.proofs()) == [(1, digest, digest, digest, [])]
    assert preserves_conflicting_columns(manifest.proofs(), "leaf", "proof")


def test_empty_table_has_no_root(spark):
    manifest = write_manifest(table(spark, [], SCHEMA))
    assert (manifest.root, collect_proofs(manifest.proofs())) == (None, [])


def test_differences_reports_missing_added_changed_and_moved_rows(spark):
    manifest = write_manifest(table(spark, ROWS, SCHEMA))
    assert (
        manifest.differences(
            with_conflicting_columns(table(spark, ROWS[::-1], SCHEMA))
        ).collect()
        == []
    )
    updated_rows = [
        *ROWS,
        (9, "new", None, None, None),
        (-50, "😀", "en", 0, "Edited"),
        (-50, None, "en", 0, "Text 0"),
    ]
    for row in [
        (-50, "😀", "en", 0, "Text 0"),
        (-50, "", "en", 0, "Text 0"),
        (None, "odd", None, None, None),
    ]:
        updated_rows.remove(row)
    assert set(
        map(tuple, manifest.differences(table(spark, updated_rows, SCHEMA)).collect())
    ) == {
        ("new", 9, "added", 0, 1),
        ("😀", -50, "changed", 1, 1),
        ("", -50, "missing", 1, 0),
        (None, -50, "added", 0, 1),
        ("odd", None, "missing", 1, 0),
    }
    assert manifest.differences(table(spark, [], SCHEMA)).agg(
        F.sum("missing_rows")
    ).first()[0] == len(ROWS)


def test_detects_tampered_leaf_and_incorrect_root(spark, tmp_path):
    manifest = write_manifest(table(spark, ROWS, SCHEMA), str(tmp_path / "manifest"))
    assert manifest.damaged_nodes().collect() == []
    path = str(tmp_path / "manifest/rows/level-000")
    tampered_digest = F.expr("if(position = 256, sha2('forged', 256), digest)")
    leaves_df = spark.read.parquet(path).withColumn("digest", tampered_digest)
    spark.createDataFrame(leaves_df.toArrow()).write.mode("overwrite").parquet(path)
    corrupt_nodes_df = replace(manifest, root="0" * 64).damaged_nodes()
    assert set(map(tuple, corrupt_nodes_df.collect())) == {
        ("rows", "hot", 2, 1),
        ("sources", None, 2, 0),
    }


def test_empty_manifest_has_no_corrupt_nodes_and_reports_all_rows_as_added(spark):
    manifest = write_manifest(table(spark, [], SCHEMA))
    assert manifest.damaged_nodes().collect() == []
    assert [
        row.status
        for row in manifest.differences(table(spark, ROWS[:2], SCHEMA)).collect()
    ] == ["added"] * 2
