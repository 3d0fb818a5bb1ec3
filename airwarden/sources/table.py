"""A Parquet table with atomic, idempotent partition overwrites.

Overwriting in place offers neither guarantee: an interrupted write leaves a partial table, and a retry double-counts
a load. Instead, each write goes to new directories, and a small commit file then lists the table's active directories.
Writes never delete data, so readers keep a consistent snapshot. Concurrent writers are not supported. For append-only
data, use Spark's file sink or a ``Journal`` instead.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airwarden.functions.measures import all_not_null
from airwarden.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    fits_broadcast,
    estimate_row_bytes,
)
from airwarden.sources.batches import (
    Batch,
    Load,
    CheckpointMismatchError,
    cast_to_schema,
)
from airwarden.sources.files import Location, Scratch

_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MOST_FOLDERS = 16

MergeFunction = Callable[[DataFrame], DataFrame]


class Table:
    """A Parquet table backed by a commit log. Writes for an already committed ``load`` are skipped.

    Only the stream's last committed batch is tracked. Earlier batches and batches from other streams are rejected.
    ``partitions`` are partition values as strings. The partition column must contain dates, numbers or plain words.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._root = Location(spark, path)
        commit_files = (self._root / "_commits").find("*.json")
        self._next_commit = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )
        self._state = {"folders": [], "last_batch": None, "named_loads": []}
        self._written: set[str] = set()

    def holds(self, load: Load | None) -> bool:
        if not isinstance(load, Batch):
            return load in self._current()["named_loads"]
        last = self.last_batch()
        if last and (load.stream != last.stream or load.number < last.number):
            raise CheckpointMismatchError(self._root)
        return load == last

    def last_batch(self) -> Batch | None:
        last = self._current()["last_batch"]
        return Batch(**last) if last else None

    def is_empty(self) -> bool:
        return not self._folders(None)

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        folders = self._folders(partitions)
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        storage_schema = StructType(self.schema.fields.copy()).add(_WRITE_ID, "string")
        reader = self.spark.read.schema(storage_schema).option(
            "basePath", self._root.path
        )
        return reader.parquet(
            *(f"{self._root.path}/{folder}" for folder in folders)
        ).select(*self.schema.names)

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        self.replace(rows, load, partitions=())

    def replace(
        self,
        rows: DataFrame,
        load: Load | None = None,
        partitions: Collection[str | None] | None = None,
    ) -> None:
        """Atomically add the rows and drop the previous contents of ``partitions`` (the whole table if None)."""
        if self.holds(load):
            return
        write_id = uuid.uuid4().hex
        partition_cols = (
            [self.partition_by, _WRITE_ID] if self.partition_by else [_WRITE_ID]
        )
        output_df = cast_to_schema(rows, self.schema).withColumn(
            _WRITE_ID, F.lit(write_id)
        )
        output_df.write.mode("append").partitionBy(*partition_cols).parquet(
            self._root.path
        )
        new_folders = self._on_disk(write_id)
        self._commit(load, new_folders, partitions)
        self._written.update(new_folders)

    def clear(self, partitions: Collection[str | None]) -> None:
        self._commit(None, [], partitions)

    def merge(self, rows: DataFrame, merge_fn: MergeFunction, load: Load) -> None:
        """Apply ``merge_fn`` to the union of existing and new rows, rewriting only partitions with new rows."""
        if self.holds(load):
            return
        affected_partitions = self.partitions_of(rows) if self.partition_by else None
        self.replace(
            merge_fn(self.read(affected_partitions).unionByName(rows)),
            load,
            affected_partitions,
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        merge_fn: MergeFunction,
        load: Load | None = None,
        within: Collection[str | None] | None = None,
    ) -> None:
        """Like ``merge``, but for insert-heavy loads: only partitions containing a matching key are rewritten.

        Keys are looked up ``within`` the given partitions, or by default in all that could contain them. ``merge_fn``
        must process each key independently, because unmatched existing rows bypass it and are copied without a shuffle.
        """
        if self.holds(load):
            return
        lookups = [(rows.select(*key), within)]
        if within is None and self.partition_by in key and not self.is_empty():
            lookups = self._late_and_other_keys(rows.select(*key))
        matches = [
            self._held(keys, partitions)
            for keys, partitions in lookups
            if self._folders(partitions)
        ]
        with Scratch() as scratch:
            matched_df = (
                scratch.materialize(reduce(DataFrame.union, matches))
                if matches
                else None
            )
            affected_partitions = self.partitions_of(matched_df) if matches else []
            existing_df = unchanged_df = self.read(affected_partitions)
            if affected_partitions:
                matched_keys = broadcast_if_small(matched_df.select(*key))
                has_key = all_not_null(*key)
                unchanged_df = existing_df.where(has_key).join(
                    matched_keys, list(key), "left_anti"
                )
                existing_df = existing_df.join(
                    matched_keys, list(key), "left_semi"
                ).unionByName(existing_df.where(~has_key))
            merged_df = cast_to_schema(
                merge_fn(existing_df.unionByName(rows)), self.schema
            )
            self.replace(merged_df.unionByName(unchanged_df), load, affected_partitions)

    def _late_and_other_keys(
        self, keys: DataFrame
    ) -> list[tuple[DataFrame, list[str]]]:
        """Split keys for existing partitions into a broadcastable group and the rest, as (keys, partitions) pairs.

        Even a large load has few rows for each older partition, and those partitions make up most of the table.
        """
        partition = F.col(self.partition_by).cast("string")
        partition_stats = (
            keys.groupBy(partition)
            .agg(F.count("*").alias("rows"), F.sum(estimate_row_bytes(keys)))
            .collect()
        )
        existing = self.partitions() - {None}
        small = []
        large = []
        total_rows = 0
        total_bytes = 0
        for name, row_count, size_bytes in sorted(
            partition_stats, key=lambda stats: stats["rows"]
        ):
            if name in existing:
                total_rows = total_rows + row_count
                total_bytes = total_bytes + size_bytes
                (
                    small
                    if fits_broadcast(self.spark, total_rows, total_bytes)
                    else large
                ).append(name)
        return [
            (keys.where(partition.isin(group)), group)
            for group in (small, large)
            if group
        ]

    def _held(
        self, keys: DataFrame, partitions: Collection[str | None] | None
    ) -> DataFrame:
        """Return matching keys with their partition values, broadcasting a small side to avoid shuffling the other."""
        existing_keys = self.read(partitions).select(
            *dict.fromkeys([*keys.columns, self.partition_by])
        )
        if can_broadcast(keys):
            return existing_keys.join(F.broadcast(keys), keys.columns, "left_semi")
        if can_broadcast(existing_keys):
            keys = keys.join(F.broadcast(existing_keys), keys.columns, "left_semi")
        return existing_keys.join(keys.distinct(), keys.columns, "left_semi")

    def compact(self) -> None:
        """Compact partitions fragmented by repeated appends, skipping those modified by the latest write."""
        folders = self._folders(None)
        active = {
            _parse_partition_value(folder)
            for folder in folders
            if folder.endswith(folders[-1].split("/")[-1])
        }
        fragmented = {
            name
            for name, count in Counter(map(_parse_partition_value, folders)).items()
            if count > _MOST_FOLDERS
        }
        if to_compact := fragmented - active:
            self.replace(self.read(to_compact), partitions=to_compact)

    def partitions(self) -> set[str | None]:
        return set(map(_parse_partition_value, self._folders(None)))

    def partitions_of(self, rows: DataFrame) -> list[str | None]:
        values = (
            rows.select(self.partition_by)
            .distinct()
            .select(F.col(self.partition_by).cast("string"))
        )
        return [value for (value,) in values.collect()]

    def retired_folders(self) -> list[str]:
        """List directories not referenced by the current commit. They are safe to delete when no job uses the table."""
        return sorted(
            f"{self._root.path}/{folder}"
            for folder in set(self._on_disk("*")) - set(self._folders(None))
        )

    def purge(self) -> None:
        """Delete unreferenced directories written by this instance. Those from earlier runs need separate cleanup."""
        for folder in self._written.difference(self._folders(None)):
            (self._root / folder).remove()
            self._written.remove(folder)

    def _on_disk(self, write_id: str) -> list[str]:
        return self._root.find(
            f"{'*/' if self.partition_by else ''}{_WRITE_ID}={write_id}"
        )

    def _folders(self, partitions: Collection[str | None] | None) -> list[str]:
        """Return the active directories of the given partitions (all if None), in write order."""
        selected = None if partitions is None else set(partitions)
        return [
            folder
            for folder in self._current()["folders"]
            if selected is None or _parse_partition_value(folder) in selected
        ]

    def _commit_file(self) -> Location:
        return self._root / f"_commits/{self._next_commit:010d}.json"

    def _current(self) -> dict:
        while (commit := self._commit_file()).exists():
            self._state, self._next_commit = (
                json.loads(commit.read_text()),
                self._next_commit + 1,
            )
        return self._state

    def _commit(
        self,
        load: Load | None,
        new_folders: list[str],
        replaced_partitions: Collection[str | None] | None,
    ) -> None:
        removed_folders = set(self._folders(replaced_partitions))
        state = {
            **self._state,
            "folders": [
                name for name in self._state["folders"] if name not in removed_folders
            ]
            + new_folders,
        }
        if isinstance(load, Batch):
            state["last_batch"] = asdict(load)
        elif load is not None:
            state["named_loads"] = [*state["named_loads"], load]
        self._commit_file().write_text(json.dumps(state))


def _parse_partition_value(folder: str) -> str | None:
    value = folder.split("/")[0].partition("=")[2]
    return None if value == _NULL_PARTITION else value
