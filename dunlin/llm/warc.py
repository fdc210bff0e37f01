"""Web archives whose records are compressed one by one with a shared dictionary.

Each archive is a ``.warc.zst`` file: a skippable frame with the dictionary,
then one Zstandard frame per record, so any record can be read by itself and
small records still compress well.  Tasks write archives straight to storage
and report them; only reported archives count, so a task that is run again
leaves nothing double.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.session import checkpoint_dir, cut_lineage, read_table

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Leading records of an archive, in bytes, from which its dictionary is built.
DICTIONARY_SAMPLE = 4 * 1024 * 1024
ARCHIVE_BYTES = 1 << 30
RECORD_COLUMNS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def record_bytes(page_id, url, payload: bytes, refers_to, refers_url, date: str) -> bytes:
    """A WARC record: the response with its payload, or a revisit that names the response it equals."""
    digest = base32_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    one_line = lambda x: "".join(str(x or "").split())
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", one_line(url)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Page-ID", "" if page_id is None else page_id),
    ]
    if refers_to is not None:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", _record_id(refers_to, digest)),
            ("WARC-Refers-To-Target-URI", one_line(refers_url)),
            ("X-Refers-To-Page-ID", refers_to),
        ]
    block = http + (payload if refers_to is None else b"")
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for records like these; plain shared content where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_archive(out, records: Iterator[bytes], sample: list[bytes]) -> int:
    """Write an archive of ``records``, of which ``sample`` come first; returns their number."""
    import zstandard

    raw = build_dictionary(sample)
    packed = zstandard.ZstdCompressor(level=10).compress(raw)
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw), write_checksum=True)
    n = 0
    for part in (sample, records):
        for record in part:
            out.write(pack.compress(record))
            n += 1
    return n


def read_archive(source) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    import zstandard

    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    raw = zstandard.ZstdDecompressor().decompress(source.read(size))
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
    frame, record, rest = unpack.decompressobj(), [], source.read(1 << 20)
    while rest:
        record.append(frame.decompress(rest))
        rest = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield b"".join(record)
            frame, record = unpack.decompressobj(), []
        rest = rest or source.read(1 << 20)
    if any(record):
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> tuple:
    """``page_id``, payload size and digest, type and ``refers_to`` of a record; the payload of a response is checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or base32_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    number = lambda x: int(x) if x else None
    return number(fields["X-Page-ID"]), size, digest, fields["WARC-Type"], number(fields.get("X-Refers-To-Page-ID"))


def _file(uri: str):
    """File system and path of a URI or local path, for tasks."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else "file://" + uri.removeprefix("file:"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns ``path``, ``records`` of each archive.

    The payload is the html in UTF-8, empty for null.  Of records with equal
    payloads of ``min_revisit_bytes`` or more, the one with the largest id is
    the response and the others revisit it; smaller ones are all responses.
    Rows that repeat both id and html are alike, and a row without an id
    revisits any other.  An empty table gives no archive.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), body.alias("html"))
    keys = rows.select("page_id", "url", F.sha1(F.encode("html", "UTF-8")).alias("digest"), F.octet_length("html").alias("n"))
    keys = keys.where(F.col("n") >= min_revisit_bytes)
    last = keys.groupBy("digest").agg(F.count("*").alias("copies"), F.max(F.struct("page_id", "url")).alias("last")).where("copies > 1")
    revisits = (
        keys.join(last, "digest").where(~F.col("page_id").eqNullSafe(F.col("last.page_id")))
        .select(F.col("page_id").alias("id"), F.col("digest").alias("sha"), F.col("last.page_id").alias("refers_to"), F.col("last.url").alias("refers_url"))
        .distinct()
    )
    same = rows["page_id"].eqNullSafe(revisits["id"]) & (F.sha1(F.encode(rows["html"], "UTF-8")) == revisits["sha"])
    written = rows.join(revisits, same, "left").select("page_id", "url", "html", "refers_to", "refers_url")

    def write(batches):
        import pyarrow as pa

        files, root = _file(folder)

        def records():
            for rows in batches:
                for x in zip(*(rows.column(c) for c in ("page_id", "url", "html", "refers_to", "refers_url"))):
                    page_id, url, html, refers_to, refers_url = (value.as_py() for value in x)
                    yield record_bytes(page_id, url, html.encode(), refers_to, refers_url, date)

        def upto(limit: int):
            size = 0
            while size < limit and (record := next(source, None)) is not None:
                size += len(record)
                yield record

        source = records()
        while sample := list(upto(DICTIONARY_SAMPLE)):
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(posixpath.join(root, name)) as out:
                n = write_archive(out, upto(ARCHIVE_BYTES), sample)
            yield pa.RecordBatch.from_pydict({"path": [posixpath.join(folder, name)], "records": [n]})

    fs = pages.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    path = fs.Path(folder)
    path.getFileSystem(pages.sparkSession.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return cut_lineage(written.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of ``archives`` (``path``), read back from storage."""

    def read(batches):
        for rows in batches:
            for path in rows["path"]:
                files, name = _file(path)
                found = []
                with files.open_input_stream(name) as source:
                    for record in read_archive(source):
                        found.append(parse_record(record))
                        if len(found) == 10_000:
                            yield pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                            found = []
                yield pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    columns = [part.split()[0] for part in RECORD_COLUMNS.split(", ")]
    n = max(1, archives.count())
    return archives.select("path").repartition(n, "path").mapInPandas(read, RECORD_COLUMNS)


def page_archive_records(spark, data_dir: str) -> DataFrame:
    """Archive all pages, and list the records that the archives hold."""
    folder = posixpath.join(checkpoint_dir(spark), "archives", uuid.uuid4().hex)
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder))
