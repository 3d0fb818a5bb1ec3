"""Synthetic texts and tables for the corpus preparation tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vor",
    "pel",
    "din",
    "us",
    "ob",
    "eg",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "İß 𝒜😀 \x00   end",
    "long " * 60_000,
    "z" * 300_000,
)
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "score",
    "salt",
    "key",
    "size",
    "node",
    "repeats",
    "cut",
    "found",
    "guess",
    "a.b c",
    "tree",
    "position",
    "digest",
    "leaf",
    "proof",
    "runs",
    "id",
    "rank",
    "offset",
    "epoch",
    "taken",
    "removed_spans",
    "contaminated",
    "lang_pred",
)


def make_words(
    seed: object, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed: object, count: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate `count` random words, grouped into ten-word sentences."""
    words = make_words(seed, count, syllables)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.table(
            dict(zip(column_names, map(list, zip(*rows, strict=True)), strict=True))
        ),
        schema,
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(
    result_df: DataFrame, *overwritten_columns: str
) -> bool:
    rows = [row.asDict() for row in result_df.collect()]
    has_unique_columns = len(set(result_df.columns)) == len(result_df.columns)
    return has_unique_columns and all(
        row[name] == "own"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )


def min_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges are pairs of indices into `ids`."""
    parent = list(range(len(ids)))

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)), key=ids.__getitem__)
        parent[high] = low
    return [ids[find(node)] for node in range(len(ids))]
