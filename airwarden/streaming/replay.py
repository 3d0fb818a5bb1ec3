"""Replay an archived table as a stream when a job has no live source.

A file stream can split micro-batches only at file boundaries, and those are arbitrary in an archive. Rows from files
added since the last run are therefore staged, partitioned by load, so that ``maxFilesPerTrigger`` splits them into the
micro-batches of a single query. The staged copy is deleted once the job has processed it.
"""

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.wire import MESSAGE_POSITION_COLUMNS
from airwarden.operators.joins import join_lookup
from airwarden.operators.sequences import Sequences, before
from airwarden.sources.archive import Archive, stream_parquet
from airwarden.sources.batches import draft_in
from airwarden.sources.channels import Channel
from airwarden.sources.files import Location, materialize
from airwarden.streaming.jobs import BatchSink, to_batch_sink

LOAD = "load_no"
INTAKE = "intake_no"

_SEGMENT_ROWS = 1_000_000


@dataclass(frozen=True)
class BatchingStrategy:
    """Defines how an archived table is split into micro-batches."""

    split: Callable[[DataFrame], DataFrame]
    """Adds ``LOAD``, an integer column that determines the replay order."""
    loads_per_batch: int = 1
    copies_by: Sequence[str] = ()
    """Optional key columns for deduplicating against previously ingested files. The first must be an integer column."""


@dataclass(frozen=True)
class _IntakeRecord:
    """Manifest of the files ingested by one run."""

    number: int
    token: str
    files: list[str]
    files_per_load: int
    loads_per_batch: int
    last_modified: int


class Replay:
    """Context manager that provides a replay stream. The ``with`` block must drain the stream.

    The list of ingested files is part of the job's checkpoint and is stored with it in ``progress`` under ``work``.
    If the block fails, the next replay in the same ``work`` folder resumes its loads. A replay deletes only the loads
    it staged itself, so resumed loads are left for cleanup: see ``leftovers``.
    """

    def __init__(
        self,
        archive: Archive,
        table: str,
        work: str,
        strategy: BatchingStrategy,
        *columns: str,
    ) -> None:
        """``columns`` selects the stream's columns and may include ``LOAD`` and ``INTAKE``. Defaults to the table's."""
        archive.require_same_file(table, work)
        source_df = archive.read(table)
        root = Location(archive.spark, work) / "progress/replay"
        self._spark = archive.spark
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        template_df = source_df.withColumns(
            {name: F.lit(0).cast("bigint") for name in (LOAD, INTAKE)}
        )
        self._schema = template_df.select(*(columns or source_df.columns)).schema
        manifests = self._waiting.find("*/_note.json")
        self._intakes = [
            _IntakeRecord(**json.loads((self._waiting / path).read_text()))
            for path in manifests
        ]
        self._inbox.make_folder()
        self._own = self._take_in(source_df, strategy)
        self._intakes += self._own

    def __enter__(self) -> DataFrame:
        for load_dir, target_dir in self._undelivered():
            load_dir.move_to(target_dir)
        return self.stream()

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        if exc_type is None:
            self._finish()

    def stream(self) -> DataFrame:
        max_files = min(
            (
                intake.files_per_load * intake.loads_per_batch
                for intake in self._pending()
            ),
            default=1,
        )
        # Disable Spark's file listing cache: a batch that exhausts it would end early.
        options = {
            "maxFilesPerTrigger": max_files,
            "maxCachedFiles": 0,
            "recursiveFileLookup": "true",
        }
        return stream_parquet(self._spark, self._inbox.path, self._schema, **options)

    def load_by_load(self) -> Iterator[DataFrame]:
        """Yield the stream with one more load on each iteration, for jobs that stop between loads.

        The first iteration adds no load if none is staged, or if a previous run may not have finished its last load.
        """
        undelivered = self._undelivered()
        if not undelivered or self._pending() != self._own:
            yield self.stream()
        for load_dir, target_dir in undelivered:
            load_dir.move_to(target_dir)
            yield self.stream()
        self._finish()

    def leftovers(self) -> list[str]:
        """Return the directories staged by interrupted runs and processed by later ones. They are safe to delete."""
        pending_tokens = {intake.token for intake in self._pending()}
        return [
            (self._inbox / token).path
            for token in self._inbox.find("*")
            if token not in pending_tokens
        ]

    def _folder(self, intake_number: int) -> Location:
        return self._waiting / f"{intake_number:010d}"

    def _pending(self) -> list[_IntakeRecord]:
        return self._intakes[len(self._waiting.find("*/_done")) :]

    def _undelivered(self) -> list[tuple[Location, Location]]:
        """Return the staged loads in order, each paired with its destination in the stream's input directory."""
        moves = []
        for intake in self._pending():
            source, target = self._folder(intake.number), self._inbox / intake.token
            target.make_folder()
            moves += [
                (source / load, target / load)
                for load in sorted(source.find("part=*"), key=_parse_load_number)
            ]
        return moves

    def _finish(self) -> None:
        for intake in self._pending():
            (self._folder(intake.number) / "_done").write_text("")
        for intake in self._own:
            (self._inbox / intake.token).remove()

    def _take_in(
        self, df: DataFrame, strategy: BatchingStrategy
    ) -> list[_IntakeRecord]:
        seen_files = {file for intake in self._intakes for file in intake.files}
        all_files = set(df.inputFiles())
        if all_files <= seen_files:
            return []
        reader = self._spark.read.schema(df.schema)
        files = sorted(all_files - seen_files)
        number = len(self._intakes)
        new_df = reader.parquet(*files)
        if strategy.copies_by and all_files & seen_files:
            new_df = _drop_seen_keys(
                new_df, reader.parquet(*all_files & seen_files), strategy.copies_by
            )
        load = F.col(LOAD).cast("bigint")
        loads_df = strategy.split(new_df).withColumns(
            {LOAD: load, INTAKE: F.lit(number).cast("bigint"), "part": load}
        )
        # The same maxFilesPerTrigger must apply to these loads and to any left by an interrupted run.
        num_files = max(
            (intake.files_per_load for intake in self._pending()), default=0
        )
        with draft_in(self._inbox) as staging_dir:
            output_df = (
                loads_df.coalesce(num_files) if num_files else loads_df
            ).select(*self._schema.names, "part")
            output_df.write.option("maxRecordsPerFile", 0).partitionBy("part").parquet(
                staging_dir.path
            )
            start_mtime = max(
                [
                    round(time.time() * 1000),
                    *(intake.last_modified for intake in self._intakes),
                ]
            )
            num_files, last_mtime = _align_load_files(
                staging_dir, num_files, start_mtime
            )
            intake = _IntakeRecord(
                number,
                uuid.uuid4().hex,
                files,
                num_files,
                strategy.loads_per_batch,
                last_mtime,
            )
            (staging_dir / "_note.json").write_text(json.dumps(asdict(intake)))
            self._waiting.make_folder()
            staging_dir.move_to(self._folder(number))
        return [intake]


def _drop_seen_keys(
    new_df: DataFrame, seen_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate new rows against earlier files, reading only their key columns within the new rows' key range."""
    min_key, max_key = new_df.agg(F.min(key_columns[0]), F.max(key_columns[0])).first()
    seen_keys = (
        seen_df.select(*key_columns)
        .where(F.col(key_columns[0]).between(min_key, max_key))
        .distinct()
    )
    return new_df.distinct().join(seen_keys, list(key_columns), "left_anti")


def _parse_load_number(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])


def _align_load_files(
    staging_dir: Location, min_files: int, mtime: int
) -> tuple[int, int]:
    """Pad all loads to the same file count with empty files, and give them increasing modification times.

    A file stream batches by file count and modification time. Returns the files per load and the last time assigned.
    """
    files_by_load: dict[str, list[str]] = {}
    for path in staging_dir.find("part=*/*.parquet"):
        files_by_load.setdefault(path.split("/")[0], []).append(path)
    num_files = max(1, min_files, *map(len, files_by_load.values()))
    for load in sorted(files_by_load, key=_parse_load_number):
        padding_files = [
            f"{load}/empty-{index}.parquet"
            for index in range(len(files_by_load[load]), num_files)
        ]
        for path in padding_files:
            (staging_dir / path).write_text("")
        mtime += 1000
        for path in files_by_load[load] + padding_files:
            (staging_dir / path).set_modified(mtime)
    return num_files, mtime


def open_stream(
    live_df: DataFrame | None,
    archive: Archive,
    table: str,
    work: str,
    strategy: BatchingStrategy,
    *columns: str,
) -> AbstractContextManager[DataFrame]:
    """Return a context manager for the live stream, batched by its own source, or else for a replay of the table."""
    if live_df is None:
        return Replay(archive, table, work, strategy, *columns)
    return nullcontext(live_df.select(*(columns or live_df.columns)))


def open_message_stream(
    channel: Channel | None,
    archive: Archive,
    work: str,
    strategy: BatchingStrategy,
    max_per_batch: int | None = None,
) -> AbstractContextManager[DataFrame]:
    """Like ``open_stream`` for a readings topic: read the channel with its own batch limit, or replay the archive."""
    live_df = channel.stream(max_per_batch) if channel else None
    return open_stream(live_df, archive, "sensor_messages", work, strategy)


def drain_to_sink(
    sink: BatchSink,
    live_df: DataFrame | None,
    archive: Archive,
    table: str,
    work: str,
    strategy: BatchingStrategy,
    *columns: str,
) -> None:
    """Write the backlog from ``open_stream`` to a sink, one micro-batch at a time."""
    with open_stream(live_df, archive, table, work, strategy, *columns) as stream_df:
        to_batch_sink(stream_df, sink, f"{work}/progress").drain()


def batch_by_period(
    time_column: str, period_micros: int, dedup_keys: Sequence[str] = ()
) -> BatchingStrategy:
    """Create one batch per non-empty period. Rows added to an already processed period go in a later batch."""
    return BatchingStrategy(
        lambda df: df.withColumn(LOAD, clock.period_index(time_column, period_micros)),
        copies_by=dedup_keys,
    )


def batch_by_quarter_day() -> BatchingStrategy:
    return batch_by_period("broker_ts", clock.DAY // 4)


def batch_by_arrival_day(*, distinct: bool = False) -> BatchingStrategy:
    """Create one batch per arrival day. With ``distinct``, drop readings already ingested by a previous run."""
    return batch_by_period("received_ts", clock.DAY, ["reading_id"] if distinct else [])


def batch_by_position(position: Column, num_loads: int = 3) -> BatchingStrategy:
    """Create batches of roughly equal size, ordered by an integer column. Ties stay in the same batch."""

    def assign_loads(df: DataFrame) -> DataFrame:
        quantiles = [index / num_loads for index in range(1, num_loads + 1)]
        (boundaries,) = df.agg(F.percentile_approx(position, quantiles, 100)).first()
        return df.withColumn(LOAD, bucket_index(position, (boundaries or [])[:-1]))

    return BatchingStrategy(assign_loads)


def batch_by_arrival_order(num_loads: int = 3) -> BatchingStrategy:
    return batch_by_position(F.unix_micros("received_ts"), num_loads)


def batch_by_offset(num_loads: int = 3) -> BatchingStrategy:
    """Batch by offset range, so that each batch resumes every topic partition where the previous batch ended."""

    def assign_loads(df: DataFrame) -> DataFrame:
        offset = F.col("msg_offset").cast("double")
        ranges = df.groupBy("topic", "partition_id").agg(
            F.min(offset).alias("low"), F.max(offset).alias("high")
        )
        offset_fraction = (offset - F.col("low")) / (F.col("high") - F.col("low") + 1)
        joined_df = join_lookup(
            df, materialize(ranges), ["topic", "partition_id"], skew_of=df
        )
        return joined_df.withColumn(LOAD, F.floor(offset_fraction * num_loads))

    return BatchingStrategy(assign_loads)


def batch_by_max_rows(max_rows: int) -> BatchingStrategy:
    """Split rows in storage order into files sized so that ``maxFilesPerTrigger`` limits a batch to ``max_rows``."""
    num_segments, segment_size = _plan_segments(max_rows)
    return BatchingStrategy(
        lambda df: df.withColumn(
            LOAD, F.expr(f"monotonically_increasing_id() DIV {segment_size}")
        ),
        num_segments,
    )


def batch_log_by_max_rows(max_rows: int) -> BatchingStrategy:
    """Like ``batch_by_max_rows``, but deduplicate messages and keep each topic partition in offset order."""
    num_segments, segment_size = _plan_segments(max_rows)

    def assign_loads(df: DataFrame) -> DataFrame:
        log = Sequences.of(df, [], MESSAGE_POSITION_COLUMNS, distinct=True).scan(
            earlier=before(F.sum, F.lit(1))
        )
        return log.rows.withColumn(
            LOAD, F.expr(f"coalesce(earlier, 0) DIV {segment_size}")
        ).repartition(LOAD)

    return BatchingStrategy(
        assign_loads, num_segments, copies_by=MESSAGE_POSITION_COLUMNS[::-1]
    )


def _plan_segments(max_rows: int) -> tuple[int, int]:
    """Return the number of files per batch and the number of rows per file."""
    if max_rows < 1:
        raise ValueError("a batch must hold at least one row")
    num_segments = math.ceil(max_rows / _SEGMENT_ROWS)
    return num_segments, max_rows // num_segments


def default_batch_size(df: DataFrame) -> int:
    """Return a batch size, at least five rows, that splits a backlog into about eight batches."""
    return max(5, math.ceil(df.count() / 8))


def bucket_index(position: Column, boundaries: list[int]) -> Column:
    return sum(((position > boundary).cast("int") for boundary in boundaries), F.lit(0))
