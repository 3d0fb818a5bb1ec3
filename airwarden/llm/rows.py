"""DataFrame helpers shared by several operators: row keys, salted joins for skewed keys, and capped training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_SIZE_COLUMN = "group_rows"

_ROWS_PER_SALT = 200
_MAX_SALTS = 2_000
_MAX_SALTED_KEYS = 10_000


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null 128-bit join key that is shared only by rows with the same id and text."""
    return F.struct(F.xxhash64(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns, and add ``columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns``. Each result replaces the same-named column or is appended."""
    result_cols = {name.lower(): column.alias(name) for name, column in results.items()}
    restored_cols = [
        result_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*restored_cols, *result_cols.values())


def salted_join_groups(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join rows to their group's attributes, salting hot keys to handle skew.

    ``groups`` has one row per key with its row count in ``GROUP_SIZE_COLUMN``, and should be materialized. The largest
    groups are salted by ``salt_by``. The number of salted keys is capped so that they can be broadcast.
    """
    largest_groups = (
        groups.where(F.col(GROUP_SIZE_COLUMN) > _ROWS_PER_SALT)
        .orderBy(F.desc(GROUP_SIZE_COLUMN), key)
        .limit(_MAX_SALTED_KEYS)
    )
    hot_key_salt_count = F.least(
        F.ceil(F.col(GROUP_SIZE_COLUMN) / _ROWS_PER_SALT), F.lit(_MAX_SALTS)
    )
    hot_keys = F.broadcast(
        largest_groups.select(key, hot_key_salt_count.alias("salts"))
    )
    salt_count = F.coalesce("salts", F.lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), salt_count)
    )
    replicated_groups = groups.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_rows.drop("salts")
        .join(replicated_groups.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the distinct ``text`` and 0/1 ``label`` of at most ``max_documents`` labelled documents, sampled by hash.

    Labels other than 0 and 1 are ignored, as are null or blank texts. Conflicting labels for the same id or text are
    resolved by majority vote, and ties are dropped.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    votes = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    resolved_labels = _majority_vote(votes.where(F.col("label").isin(0, 1)), "id").join(
        texts.select("id"), "id", "left_semi"
    )
    sampled_labels = resolved_labels.orderBy(F.xxhash64("id"), "id").limit(
        max_documents
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").where(
        F.col("text").rlike(r"\S")
    )
    return _majority_vote(
        examples.withColumn("text", F.make_valid_utf8("text")), "text"
    )


def _majority_vote(votes: DataFrame, key: str) -> DataFrame:
    positive_rates = votes.groupBy(key).agg(F.avg("label").alias("share"))
    return positive_rates.where(F.col("share") != 0.5).select(
        key, (F.col("share") > 0.5).cast("int").alias("label")
    )
