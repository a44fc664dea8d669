"""WARC archives written and read as streams, with payloads as a table of chunks.

A payload is a run of rows with the record's identifier and a chunk number, so
that a record of any length needs the memory of one chunk.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.storage import saved
from patchscope.session import work_dir

CHUNK_BYTES = 1 << 20
#: An archive is closed, and the next one begun, once this many payload bytes are in it.
ARCHIVE_BYTES = 1 << 30

CHUNKS = ("record_id string, page_id long, url string, record_type string, refers_to long, chunk_no int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def with_record_types(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` (hex SHA-1 of the UTF-8 html) and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the largest ``page_id`` holds the payload and the others refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
                         F.sha1(html.cast("binary")).alias("payload_digest"))
    same = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
            .agg(F.max("page_id").alias("holder"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    return pages.join(same, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))).drop("holder")


def _record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}')}>"


def _header(page, url, digest: str, size: int, refers_to) -> bytes:
    """The record's header and the HTTP header that begins its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page, digest)),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
              ("Content-Length", len(http) + (size if refers_to is None else 0))]
    if page is not None:
        fields.append(("Page-ID", page))
    if url is not None:  # kept on one line, as a header has to be
        fields.append(("WARC-Target-URI", url.encode("unicode_escape").decode()))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _record_id(refers_to, digest)), ("Refers-To-Page-ID", refers_to),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + http


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``with_record_types`` as gzipped WARC files; returns their ``path`` and number of ``records``.

    Each try of a task writes files of its own, and only those of the try that
    succeeded are listed. ``folder`` is one that all executors and later readers
    reach, as a URI that pyarrow's file systems know.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        archive, path, count, size = None, "", 0, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for page, url, html, digest, refers_to in zip(*batch.columns):
                if archive is None:
                    path, count, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    archive = store.open_output_stream(path, compression=None)
                payload = memoryview(html.as_buffer())
                with gzip.GzipFile(fileobj=archive, mode="wb", compresslevel=3, mtime=0) as record:  # a member for each
                    record.write(_header(page.as_py(), url.as_py(), digest.as_py(), len(payload), refers_to.as_py()))
                    if not refers_to.is_valid:
                        for at in range(0, len(payload), CHUNK_BYTES):
                            record.write(payload[at : at + CHUNK_BYTES])
                    record.write(b"\r\n\r\n")
                count, size = count + 1, size + len(payload)
                if size >= ARCHIVE_BYTES:
                    archive.close()
                    done.append((path, count))
                    archive = None
        if archive is not None:
            archive.close()
            done.append((path, count))
        paths, counts = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["path", "records"])

    columns = records.select("page_id", "url", "html", "payload_digest", "refers_to")
    return saved(columns.mapInArrow(rows, "path string, records long"), "archives")


def _fields(stream) -> tuple[dict[str, str], int]:
    """Header lines up to the empty one, and the bytes that they take."""
    fields, size = {}, 0
    while True:
        line = stream.readline()
        size += len(line)
        if not line.strip():
            return fields, size
        name, _, value = line.strip().decode().partition(": ")
        fields[name] = value


def _chunks(stream) -> Iterator[tuple]:
    """The rows of one archive, each payload's length and digest so far with every chunk."""
    while version := stream.readline():
        if not version.strip():
            continue
        record, _ = _fields(stream)
        status = stream.readline()
        http, size = _fields(stream)
        left = int(record["Content-Length"]) - len(status) - size
        page, refers_to = (int(record[n]) if n in record else None for n in ("Page-ID", "Refers-To-Page-ID"))
        url = record.get("WARC-Target-URI")
        known = (record["WARC-Record-ID"], page, url and url.encode().decode("unicode_escape"), record["WARC-Type"], refers_to)
        if record["WARC-Type"] == "revisit":
            digest = base64.b32decode(record["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            yield *known, 0, None, int(http["Content-Length"]), digest, True
            continue
        digest, size, number = hashlib.sha1(), 0, 0
        while left or not number:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise EOFError(f"the archive ends inside {record['WARC-Record-ID']}")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield *known, number, data, size, digest.hexdigest(), not left
            number += 1


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The archives that ``write_archives`` lists, as rows of at most ``CHUNK_BYTES`` payload bytes.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) hold for the payload up
    to and with the row's chunk, so that those of the row marked ``last`` hold
    for all of it. A revisit is one row without data, with its payload's length
    and digest as recorded. Each archive is read by one task, as a stream.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                with store.open_input_stream(path, compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
                    for row in _chunks(stream):
                        held.append(row)
                        size += len(row[6] or b"") + 500
                        if size >= 8 * CHUNK_BYTES:
                            yield _table(held)
                            held, size = [], 0
                yield _table(held)

    return archives.repartition(max(1, archives.count()), "path").mapInArrow(rows, CHUNKS)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
             ("refers_to", pa.int64()), ("chunk_no", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
             ("payload_digest", pa.string()), ("last", pa.bool_())]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, kinds)], [n for n, _ in kinds])


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive pages in the shared work folder and return what the archives hold, as ``read_archives`` does.

    Takes ``page_id``, ``url`` and ``html``. A null html is an empty payload; a
    page without an id never holds the payload for others that have one; of
    repeated rows each gives a record. An empty table gives an empty result, and
    other columns are ignored.
    """
    folder = work_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder else folder.removeprefix("file:")
    return read_archives(write_archives(with_record_types(pages), folder), folder)
