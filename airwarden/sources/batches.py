"""Exactly-once writes for streaming micro-batches.

Spark replays a batch if the query stopped before committing it to the checkpoint, so writes must be idempotent. The
batch ID alone is not enough: a new checkpoint restarts at 0, and its batches would be skipped as duplicates. Each
output is therefore owned by the first query that writes to it and rejects writes from any other.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airwarden.sources.archive import stream_parquet
from airwarden.sources.files import Location, read_parquet_folder

_NO_STREAM = "named loads"


@dataclass(frozen=True)
class Batch:
    stream: str
    """The query ID that Spark assigns when the checkpoint directory is created."""
    number: int


Load = Batch | int | str
"""The idempotency key of a write: a micro-batch, or a caller-supplied number or name, such as a date."""


class CheckpointMismatchError(ValueError):
    """Raised when an output does not match the checkpoint of the query writing to it."""

    def __init__(self, output: Location) -> None:
        super().__init__(
            f"{output.path} was written under other or later progress: use that progress folder, or a new output"
        )


def claim_output(output: Location, query_id: str | None) -> None:
    """Claim an output directory for a query, or raise if another owns it. A query has no ID before its first start."""
    owner_file = output / "_stream"
    if owner_file.exists():
        if owner_file.read_text() != query_id:
            raise CheckpointMismatchError(output)
    elif query_id:
        owner_file.write_text(query_id)
    elif output.find("_spark_metadata/*"):
        raise CheckpointMismatchError(output)


@contextmanager
def draft_in(output: Location) -> Iterator[Location]:
    """Yield a new staging subdirectory that readers ignore. Anything left in it is deleted on exit."""
    staging_dir = output / f"_draft-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        staging_dir.remove()


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


class Journal:
    """An append-only Parquet table with one subdirectory per load, committed by rename without a transaction log.

    Unlike Spark's file sink, it accepts update-mode output, and one batch can write to several journals. A journal
    stores either a single query's micro-batches or named loads.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Location(spark, path)

    def holds(self, load: Load) -> bool:
        if isinstance(load, Batch):
            claim_output(self._root, load.stream)
            if self._folder(Batch(load.stream, load.number + 1)).exists():
                raise CheckpointMismatchError(self._root)
        else:
            claim_output(self._root, _NO_STREAM)
        return self._folder(load).exists()

    def append(self, df: DataFrame, load: Load) -> None:
        if not self.holds(load):
            with draft_in(self._root) as staging_dir:
                cast_to_schema(df, self.schema).write.parquet(staging_dir.path)
                staging_dir.move_to(self._folder(load))

    def read(self) -> DataFrame:
        return read_parquet_folder(
            self._root.spark, self._root.path, self.schema
        ).select(*self.schema.names)

    def by_batch(self) -> DataFrame:
        """Return the rows written by a streaming query, including the ``batch_no`` partition column."""
        batch_schema = StructType(self.schema.fields.copy()).add("batch_no", "long")
        return read_parquet_folder(self._root.spark, self._root.path, batch_schema)

    def latest(self, key: str, keys_df: DataFrame) -> DataFrame:
        """Return the latest row by batch number for each key in ``keys_df``."""
        grouped = (
            self.by_batch().join(keys_df.select(key), key, "left_semi").groupBy(key)
        )
        return grouped.agg(
            F.max_by(F.struct(*self.schema.names), "batch_no").alias("last")
        ).select("last.*")

    def stream(self) -> DataFrame:
        """Stream the rows of each load as it is committed."""
        self._root.make_folder()
        return stream_parquet(
            self._root.spark, self._root.path, self.schema, recursiveFileLookup="true"
        )

    def is_empty(self) -> bool:
        return not self._root.find("*=*")

    def _folder(self, load: Load) -> Location:
        return self._root / (
            f"batch_no={load.number}"
            if isinstance(load, Batch)
            else f"load={quote(str(load), '')}"
        )
