"""Web archives: writing pages as WARC, normalising whole-file gzip streams for random access, and reading by index.

A WARC gzipped as one stream can only be read sequentially. ``normalise`` decompresses it once and rewrites each record
as a separate gzip member, with a sidecar index of offsets. Duplicate payloads are replaced with revisit records in the
same pass. Deduplication uses only the digests, so payloads are never shuffled.

Tasks access the files through PyArrow, which supports shared file systems, HDFS, S3 and Google Cloud Storage.
"""

import functools
import gzip
import hashlib
import io
import itertools
import json
import posixpath
import urllib.parse
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airwarden.llm.rows import GROUP_SIZE_COLUMN, salted_join_groups
from airwarden.llm.warc_records import (
    Record,
    create_file,
    digest_as_hex,
    format_digest,
    open_file,
    parse_records,
)
from airwarden.sources.files import Location, materialize

INDEX_SUFFIX = ".index.jsonl"

_MANIFEST_SCHEMA = (
    "path string, number bigint, record_id string, date string, page_id bigint, url string, "
    "payload_bytes bigint, payload_digest string"
)
_REPORT_SCHEMA = "path string, output string, records bigint, error string"
_INDEX_SCHEMA = "path string, offset bigint, length bigint, record_type string, record_id string, url string"
_RECORD_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "url string, record_id string, path string, offset bigint, payload binary"
)
_BATCH_BYTES = 8 << 20
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_pages(
    pages: DataFrame,
    folder: str,
    *,
    date: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a response record for each row of ``page_id``, ``url`` and ``html``, and return a manifest of all records.

    Each task writes whole-file gzip streams of up to about ``file_bytes`` before compression. The manifest lists the
    valid files; failed task attempts may leave orphan files. Null html becomes an empty payload and a null url becomes
    ``about:blank``. Characters not allowed in a header are percent-encoded. Rows are not deduplicated, and other
    columns are ignored.
    """
    target = Location(pages.sparkSession, folder)
    target.make_folder()
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    responses_df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    write_partition = functools.partial(
        _write_files, target.uri(), timestamp, file_bytes
    )
    return materialize(_map_rows(responses_df, write_partition, _MANIFEST_SCHEMA))


def find_revisits(manifest: DataFrame, min_bytes: int = 1_000) -> DataFrame:
    """Return the ``path`` and ``number`` of each record with a duplicate payload, and the ``original`` it duplicates.

    Among identical payloads of at least ``min_bytes``, the original is the record with the largest ``page_id``. Null
    ids rank last, and ties are broken by ``record_id``.
    """
    candidates_df = manifest.where(F.col("payload_bytes") >= min_bytes)
    original = F.max(F.struct("page_id", "record_id", "url", "date")).alias("original")
    duplicate_groups_df = (
        candidates_df.groupBy("payload_digest")
        .agg(original, F.count("*").alias(GROUP_SIZE_COLUMN))
        .where(F.col(GROUP_SIZE_COLUMN) > 1)
    )
    duplicates_df = salted_join_groups(
        candidates_df,
        materialize(duplicate_groups_df),
        "payload_digest",
        F.col("record_id"),
    )
    return duplicates_df.where(
        F.col("record_id") != F.col("original.record_id")
    ).select("path", "number", "original")


def normalise(
    files: DataFrame, folder: str, revisits: DataFrame | None = None
) -> DataFrame:
    """Rewrite each gzipped WARC listed in ``path`` to ``folder``, with one gzip member per record and a sidecar index.

    Records are copied unchanged, except for those listed in ``revisits``. Null and duplicate paths are ignored. Returns
    one row per file with its ``output`` path, its number of ``records``, and an ``error`` if it is corrupt; records
    read before the error are kept. Each file is processed by a single task because gzip is not splittable, and only one
    record is in memory at a time.
    """
    target = Location(files.sparkSession, folder)
    target.make_folder()
    paths_df = materialize(files.select("path").dropna().distinct())
    if revisits is not None:
        revisits_by_path_df = revisits.groupBy("path").agg(
            F.collect_list(F.struct("number", "original")).alias("revisits")
        )
        jobs_df = paths_df.join(revisits_by_path_df, "path", "left")
    else:
        jobs_df = paths_df
    normalise_partition = functools.partial(_normalise_files, target.uri())
    return materialize(
        _map_rows(
            jobs_df.repartition(max(paths_df.count(), 1)),
            normalise_partition,
            _REPORT_SCHEMA,
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: each record's ``path``, ``offset``, ``length``, type, id and url."""
    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )
    archive_path = F.regexp_replace(
        F.col("_metadata.file_path"), r"\.index\.jsonl$", ""
    )
    return index_df.withColumn("path", archive_path)


def read_records(index: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Fetch the records referenced by the given index rows, decompressing only their gzip members.

    Size and SHA-1 are computed from each record's payload. A revisit record has no payload, so it reports the size and
    SHA-1 of the original, with the original's ``page_id`` in ``refers_to``.
    """
    records_df = _map_rows(
        index.select("path", "offset", "length"),
        functools.partial(_fetch_records, payloads),
        _RECORD_SCHEMA,
    )
    return records_df if payloads else records_df.drop("payload")


def _map_rows(df: DataFrame, func: functools.partial, schema: str) -> DataFrame:
    """Stream each partition's rows through ``func`` as dictionaries, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_bytes += 1_000 + len(result.get("payload") or b"")
            if buffer_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _write_files(
    folder: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    for first_page in pages:
        file_id = uuid.uuid4()
        path = posixpath.join(
            folder, f"pages-{TaskContext.get().partitionId():05d}-{file_id.hex}.warc.gz"
        )
        with create_file(path) as file, gzip.GzipFile(
            fileobj=file, mode="wb", compresslevel=1, mtime=0
        ) as stream:
            for record_number, page in enumerate(itertools.chain([first_page], pages)):
                payload, record_id = (
                    page["payload"],
                    f"<{uuid.uuid5(file_id, str(record_number)).urn}>",
                )
                url, sha1 = (
                    urllib.parse.quote(page["url"], _URL_SAFE_CHARS),
                    hashlib.sha1(payload).digest(),
                )
                fields = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": record_id,
                    "WARC-Date": date,
                    "WARC-Target-URI": url,
                    "WARC-Page-ID": page["page_id"],
                    "WARC-Payload-Digest": format_digest(sha1),
                    "Content-Type": "application/http; msgtype=response",
                }
                stream.write(
                    bytes(Record.of(fields, _HTTP_HEADERS % len(payload) + payload))
                )
                yield {
                    "path": path,
                    "number": record_number,
                    "record_id": record_id,
                    "date": date,
                    "page_id": page["page_id"],
                    "url": url,
                    "payload_bytes": len(payload),
                    "payload_digest": sha1.hex(),
                }
                if stream.tell() >= file_bytes:
                    break


def _normalise_files(folder: str, jobs: Iterable[dict]) -> Iterator[dict]:
    for job in jobs:
        # The file name depends only on the input path, so a retried task overwrites its own output.
        stem = (
            posixpath.basename(job["path"])
            .removesuffix(".gz")
            .removesuffix(".warc")
            .lstrip("._")
        )
        output_path = posixpath.join(
            folder,
            f"{stem}-{hashlib.sha1(job['path'].encode()).hexdigest()[:8]}.warc.gz",
        )
        originals = {
            revisit["number"]: revisit["original"]
            for revisit in job.get("revisits") or []
        }
        count, error = 0, None
        with open_file(job["path"]) as source, create_file(
            output_path + INDEX_SUFFIX
        ) as index, create_file(output_path) as archive:
            try:
                for record in parse_records(gzip.GzipFile(fileobj=source, mode="rb")):
                    _append_record(
                        (
                            record.as_revisit(originals[count])
                            if count in originals
                            else record
                        ),
                        archive,
                        index,
                    )
                    count += 1
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
                error = str(exc)
        yield {
            "path": job["path"],
            "output": output_path,
            "records": count,
            "error": error,
        }


def _append_record(
    record: Record, archive: pa.NativeFile, index: pa.NativeFile
) -> None:
    gzip_member = gzip.compress(bytes(record), compresslevel=6, mtime=0)
    entry = {
        "offset": archive.tell(),
        "length": len(gzip_member),
        "record_type": record.get("WARC-Type"),
        "record_id": record.get("WARC-Record-ID"),
        "url": record.get("WARC-Target-URI"),
    }
    archive.write(gzip_member)
    index.write(f"{json.dumps(entry)}\n".encode())


def _fetch_records(payloads: bool, entries: Iterable[dict]) -> Iterator[dict]:
    for path, file_entries in itertools.groupby(entries, lambda entry: entry["path"]):
        with open_file(path) as file:
            reader = io.BufferedReader(file, 1 << 20)
            for entry in file_entries:
                reader.seek(entry["offset"])
                (record,) = parse_records(
                    io.BytesIO(gzip.decompress(reader.read(entry["length"])))
                )
                yield {
                    **_record_to_row(record, payloads),
                    "path": path,
                    "offset": entry["offset"],
                }


def _record_to_row(record: Record, payloads: bool) -> dict:
    def get_int_field(name: str) -> int | None:
        value = record.get(name) or ""
        return int(value) if value.removeprefix("-").isdecimal() else None

    is_revisit = record.get("WARC-Type") == "revisit"
    payload = record.split_block()[1]
    return {
        "page_id": get_int_field("WARC-Page-ID"),
        "payload_bytes": (
            get_int_field("WARC-Payload-Length") if is_revisit else len(payload)
        ),
        "payload_digest": (
            digest_as_hex(record.get("WARC-Payload-Digest"))
            if is_revisit
            else hashlib.sha1(payload).hexdigest()
        ),
        "record_type": record.get("WARC-Type"),
        "refers_to": get_int_field("WARC-Refers-To-Page-ID"),
        "url": record.get("WARC-Target-URI"),
        "record_id": record.get("WARC-Record-ID"),
        "payload": payload if payloads and not is_revisit else None,
    }
