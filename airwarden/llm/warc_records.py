"""WARC 1.1 records as bytes, and the files that tasks keep them in."""

import base64
import contextlib
import functools
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_LINE_BYTES = 1 << 24


@dataclass(frozen=True)
class Record:
    head: bytes
    """The version line and the named fields, as they stand in the file."""
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> "Record":
        """Fields that are ``None`` are left out."""
        lines = (
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        return cls(
            f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n".encode(),
            block,
        )

    @functools.cached_property
    def _fields(self) -> dict[str, str]:
        unfolded = re.sub(r"\r?\n[ \t]+", " ", self.head.decode(errors="replace"))
        pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
        return {name.lower(): value.strip() for name, _, value in pairs}

    def get(self, name: str) -> str | None:
        return self._fields.get(name.lower())

    def split_block(self) -> tuple[bytes, bytes]:
        """The HTTP headers, if the block has any, and the payload."""
        if not (self.get("Content-Type") or "").startswith("application/http"):
            return b"", self.block
        headers, blank_line, payload = self.block.partition(_BLANK_LINE)
        return headers + blank_line, payload

    def as_revisit(self, original: Mapping[str, object]) -> "Record":
        """This response without its payload, pointing to the record that holds the same one."""
        headers, payload = self.split_block()
        fields = {
            "WARC-Type": "revisit",
            **{
                name: self.get(name)
                for name in (
                    "WARC-Record-ID",
                    "WARC-Date",
                    "WARC-Target-URI",
                    "WARC-Page-ID",
                )
            },
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Payload-Digest": format_digest(hashlib.sha1(payload).digest()),
            "WARC-Payload-Length": len(payload),
            "WARC-Truncated": "length",
            "Content-Type": self.get("Content-Type"),
        }
        return Record.of(fields, headers)

    def __bytes__(self) -> bytes:
        return b"".join([self.head, b"\r\n", self.block, _BLANK_LINE])


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def digest_as_hex(field: str | None) -> str | None:
    """The SHA-1 of a digest field, which writers give in base 32 or in hex; ``None`` for any other digest."""
    algorithm, _, value = (field or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated stream. Raises ``ValueError`` where it is cut off or is no WARC."""
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        head = bytearray(line)
        while (line := stream.readline(_MAX_HEADER_LINE_BYTES)).strip(b"\r\n"):
            head += line
        length = re.search(
            rb"^content-length:[ \t]*(\d+)", head, re.IGNORECASE | re.MULTILINE
        )
        if (
            not length
            or not line
            or len(block := stream.read(int(length[1]))) < int(length[1])
        ):
            raise ValueError("a record is cut off or has no length")
        yield Record(bytes(head), block)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


@contextlib.contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name and rename at the end, so that a lost or repeated task never leaves half a file."""
    file_system, path = _resolve_uri(uri)
    draft = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}.draft")
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, path)
