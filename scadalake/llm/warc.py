"""WARC archives: writing them, giving each record its own gzip member, and reading records back.

Archives that were compressed as one stream can only be read from the start.
``normalise`` inflates such a file once, from beginning to end, and writes every
record as a gzip member of its own, with a sidecar index of where each begins.
Readers then fetch any record alone. Files are streamed; only one record's
header is ever held whole.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake.llm.files import open_folder
from scadalake.llm.key_filter import may_hold

_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 20
_LINE = b"\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:x-page:"
# Begins the ids of pages without a key.
_NO_KEY = "none-"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload as archives write it: base 32 in upper case."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, key: str = "page_id", page: str = "html", least_bytes: int = 0, refers_to: str = "refers_to") -> DataFrame:
    """Add the key of the page that holds the same payload, or null for pages that are stored whole.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest key is stored. A null payload is empty. Pages without a key
    are each stored whole. Pages are only shuffled if they may have such a
    partner. A column that is already called ``refers_to`` is replaced.
    """
    payload = F.coalesce(F.col(page).cast("string"), F.lit(""))
    digests = pages.where(F.col(key).isNotNull() & (F.octet_length(payload) >= least_bytes)).select(F.col(key).alias("_key"), F.sha1(payload).alias("_digest"))
    stored = digests.groupBy("_digest").agg(F.max("_key").alias("_stored"), F.count("*").alias("_pages")).where("_pages > 1")
    revisits = digests.join(stored, "_digest").where("_key < _stored").select("_key", "_stored").distinct()
    candidate = F.coalesce(may_hold(revisits.select("_key"))(F.col(key)), F.lit(False))
    kind = pages.schema[key].dataType
    whole = pages.where(~candidate).withColumn(refers_to, F.lit(None).cast(kind))
    joined = pages.where(candidate).join(revisits, F.col(key) == F.col("_key"), "left").withColumn(refers_to, F.col("_stored"))
    return whole.unionByName(joined.drop("_key", "_stored"))


def _record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the headers of its page, but no payload."""
    http = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload), b"", b""]
    block = _LINE.join(http) + (payload if refers_to is None else b"")
    record_id = f"{_RECORD_ID}{f'{_NO_KEY}{uuid4().hex}' if key is None else key}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        # URLs are written as they are, but for characters that would end the line.
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else record_id,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    fields["Content-Length"] = str(len(block))
    head = _LINE.join(["WARC/1.1".encode(), *(f"{name}: {value}".encode() for name, value in fields.items()), b"", b""])
    return head + block + _LINE * 2


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", page: str = "html", refers_to: str = "refers_to", level: int = 6) -> DataFrame:
    """Write each partition as one gzip stream; returns the archives' locations.

    File names are unique for each attempt of a task. So write the returned
    rows to a table, and use only the archives that it names: a repeated task
    leaves others behind.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        name, packer, records = f"{uuid4().hex}.warc.gz", zlib.compressobj(level, wbits=_GZIP), 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as archive:
            for batch in batches:
                for own, place, text, other in zip(*(column for column in batch.columns)):
                    payload = (text.as_py() or "").encode()
                    archive.write(packer.compress(_record(own.as_py(), place.as_py(), payload, other.as_py(), date)))
                    records += 1
            archive.write(packer.flush())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records])], ["archive", "records"])

    columns = pages.select(key, F.col(url).cast("string"), F.col(page).cast("string"), refers_to)
    return columns.mapInArrow(write, "archive string, records long")


class _Inflated:
    """The inflated content of a file of one or more gzip members, read in order."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.unpacker, self.buffer = file, zlib.decompressobj(_GZIP), bytearray()

    def _more(self) -> bool:
        data = self.unpacker.unconsumed_tail or self.unpacker.unused_data or self.file.read(_READ_BYTES)
        if self.unpacker.eof:
            if not data:
                return False
            self.unpacker = zlib.decompressobj(_GZIP)
        elif not data:
            raise ValueError("the archive ends within a gzip member")
        self.buffer += self.unpacker.decompress(data, _READ_BYTES)
        return True

    def header(self) -> bytes:
        """The bytes up to and with the next empty line; nothing at the end of the file."""
        seen = 0
        while (end := self.buffer.find(_LINE * 2, seen)) < 0:
            seen = max(0, len(self.buffer) - 3)
            if not self._more():
                if self.buffer.strip():
                    raise ValueError("the archive ends within a record's header")
                return b""
        return self.take(end + 4)

    def take(self, size: int) -> bytes:
        """Exactly the next ``size`` bytes."""
        while len(self.buffer) < size:
            if not self._more():
                raise ValueError("the archive ends within a record")
        result = bytes(self.buffer[:size])
        del self.buffer[:size]
        return result

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, a limited part at a time."""
        while size:
            piece = self.take(min(size, _READ_BYTES))
            size -= len(piece)
            yield piece


def header_fields(header: bytes) -> dict[str, str]:
    """The named fields of a header, with their names in lower case."""
    lines = header.decode(errors="replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


@contextmanager
def _named(archive: str):
    """Say in errors which archive they are about."""
    try:
        yield
    except (ValueError, zlib.error) as error:
        raise ValueError(f"{archive}: {error}") from error


def normalise(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite archives with one gzip member per record; returns archive, offset and length of each.

    ``archives`` has a column ``archive`` of locations. Beside every new
    archive lies its index, a JSON line per record. An archive that breaks off
    is an error. As with ``write_archives``, store the rows and use the
    archives that they name.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                target = f"{folder}/{uuid4().hex}.warc.gz"
                with _named(source):
                    index = list(_rewrite(source, target, level))
                columns = [[target] * len(index), [row["offset"] for row in index], [row["length"] for row in index]]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["archive", "offset", "length"])

    return archives.select("archive").mapInArrow(rewrite, "archive string, offset long, length long")


def _rewrite(source: str, target: str, level: int) -> Iterator[dict]:
    read, path = open_folder(source)
    write, new_path = open_folder(target)
    write.create_dir(new_path.rpartition("/")[0], recursive=True)
    with (
        read.open_input_stream(path, compression=None) as old,
        write.open_output_stream(new_path, compression=None) as new,
        write.open_output_stream(f"{new_path}.index.jsonl", compression=None) as sidecar,
    ):
        records, offset = _Inflated(old), 0
        while header := records.header():
            packer, length = zlib.compressobj(level, wbits=_GZIP), 0
            fields = header_fields(header)
            for piece in (header, *records.pieces(int(fields["content-length"]) + len(_LINE * 2)), None):
                packed = packer.flush() if piece is None else packer.compress(piece)
                new.write(packed)
                length += len(packed)
            row = {"offset": offset, "length": length, "record": fields.get("warc-record-id"), "type": fields.get("warc-type")}
            sidecar.write(json.dumps(row).encode() + b"\n")
            offset += length
            yield row


def read_records(index: DataFrame) -> DataFrame:
    """The records at the given places: key, type, payload size and digest, and the key a revisit refers to.

    Pages without a key have none here either. Size and digest are those of the
    whole payload; revisits carry them in their headers. A response is checked against its stored digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, opened, file = [], None, None
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if archive != opened:
                    files, path = open_folder(archive)
                    opened, file = archive, files.open_input_file(path)
                with _named(archive):
                    rows.append(_parsed(zlib.decompress(file.read_at(length, offset), wbits=_GZIP)))
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    return index.select("archive", "offset", "length").mapInArrow(read, "key long, record_type string, payload_bytes long, payload_digest string, refers_to long")


_RECORDS = pa.schema(
    [("key", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
)


def _parsed(record: bytes) -> dict:
    header, _, rest = record.partition(_LINE * 2)
    fields = header_fields(header)
    http, _, payload = rest[: int(fields["content-length"])].partition(_LINE * 2)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
    refers_to = fields.get("warc-refers-to")
    return {
        "key": _key(fields["warc-record-id"]),
        "record_type": fields["warc-type"],
        "payload_bytes": int(header_fields(http)["content-length"]),
        "payload_digest": digest,
        "refers_to": _key(refers_to) if refers_to else None,
    }


def _key(record_id: str) -> int | None:
    name = record_id.strip("<>").removeprefix(_RECORD_ID)
    return None if name.startswith(_NO_KEY) else int(name)
