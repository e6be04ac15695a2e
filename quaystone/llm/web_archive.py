"""Web archives: WARC files and a two-level capture index.

``write_archive`` writes one WARC record for each page, every record a gzip
member of its own, so a reader can start at any of them. A page whose payload
another page has as well becomes a revisit record without the payload.

The index has two levels. Captures are sorted by URL with the host reversed
(``com,example)/path``), so pages of a site lie together, and packed into
compressed blocks of lines. The directory has one row for each block: its first
and last key, and where it lies. A look-up searches the directory, reads the
blocks that can hold the URL, and from these the records, by byte range.

Tasks write files under names of their own and report them in their result, so
a task that is lost and run again leaves a file that no index names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce
from operator import or_
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import stored
from quaystone.session import work_dir
from quaystone.sources.tables import read_table

BLOCK_CAPTURES = 1000
SCAN_RANGES = 32  # key ranges that a look-up asks of the directory at most
MAX_FILE_BYTES = 1_000_000_000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "key string, file string, offset long, length long"
BLOCK = "first_key string, last_key string, file string, offset long, length long"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


def url_key(url: str | None) -> str:
    """The index key of a URL: reversed host, then path and query. A null URL
    has the empty key; text that is no URL stands for itself."""
    url = re.sub(r"[\x00-\x20\x7f]", "", url or "")
    try:
        parts = urlsplit(url)
    except ValueError:
        return url
    host = ",".join(reversed((parts.netloc.rpartition("@")[2]).lower().split(".")))
    return f"{host}){parts.path}{'?' * bool(parts.query)}{parts.query}" if host else url


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class _RangedFile:
    """Files of gzip members in a shared folder; a new one begins when one is full."""

    def __init__(self, folder: str, ending: str):
        self.folder, self.ending, self.out, self.at = folder, ending, None, 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        """Append a member and return its file, offset and length."""
        if self.out is None or self.at > MAX_FILE_BYTES:
            self.close()
            self.name, self.at = f"{self.folder}/{uuid4().hex}{self.ending}", 0
            system, path = _file_system(self.name)
            system.create_dir(path.rpartition("/")[0], recursive=True)
            self.out = system.open_output_stream(path, compression=None)
        member = gzip.compress(data, 6, mtime=0)
        self.out.write(member)
        self.at += len(member)
        return self.name, self.at - len(member), len(member)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """The members at each row's ``file, offset, length``; rows of a file follow each other."""
    name, source = None, None
    for batch in batches:
        for file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
            if file != name:
                system, path = _file_system(file)
                name, source = file, system.open_input_file(path)
            source.seek(offset)
            yield gzip.decompress(source.read(length))


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names the page
    whose record has the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": len(payload),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORD``. Raises ValueError if a response's payload does
    not have the digest that its header names."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if kind == "response":
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    page, other = (re.sub(r"\D", "", fields.get(k, "")) if "-" not in fields.get(k, "") else
                   "-" + re.sub(r"\D", "", fields[k]) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return (int(page) if page else None, fields.get("WARC-Target-URI"), int(fields["X-Payload-Length"]), digest,
            kind, int(other) if other else None, payload)


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``original`` of pages whose payload of at least
    ``min_bytes`` bytes a page with a larger id has as well; the largest is the
    original. A null payload is an empty one."""
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.where(F.octet_length(payload) >= min_bytes).select("page_id", F.sha1(payload).alias("digest"))
    groups = (keyed.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return keyed.join(groups, "digest").where("page_id < original").select("page_id", "original").distinct()


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, block_captures: int = BLOCK_CAPTURES) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files and their index under
    ``folder``, which every executor must reach."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _RangedFile(f"{folder}/warc", ".warc.gz")
        for batch in batches:
            rows = []
            for page_id, url, html, original in zip(*batch.columns):
                url, payload = url.as_py(), (html.as_py() or "").encode("utf-8", "replace")
                record = warc_record(page_id.as_py(), url, payload, original.as_py(), date)
                rows.append((url_key(url), *out.add(record)))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["key", "file", "offset", "length"]))
        out.close()

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, rows, blocks = _RangedFile(f"{folder}/index", ".idx.gz"), [], []

        def flush():
            lines = "\n".join("\t".join(map(str, [*place, key])) for key, *place in rows)
            blocks.append((rows[0][0], rows[-1][0], *out.add(lines.encode("utf-8", "replace"))))
            rows.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                if len(rows) == block_captures:
                    flush()
        if rows:
            flush()
        out.close()
        if blocks:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                blocks, columns=["first_key", "last_key", "file", "offset", "length"]))

    revisits = find_revisits(pages, min_bytes).withColumnRenamed("page_id", "copy")
    captures = stored(pages.select("page_id", "url", "html").join(revisits, F.col("page_id") == F.col("copy"), "left")
                      .select("page_id", "url", "html", "original").mapInArrow(write_records, CAPTURE), "captures")
    (captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
     .mapInArrow(write_blocks, BLOCK).write.parquet(f"{folder}/directory"))


def read_archive(spark: SparkSession, folder: str, urls: list[str] | None = None,
                 with_payload: bool = True) -> DataFrame:
    """The records (see ``RECORD``) of the given URLs, or of all captures. A
    revisit record has no payload, but the length and digest of its original's."""
    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _read_ranges(batches):
            rows = [line.split("\t", 3) for line in lines.decode("utf-8").split("\n")]
            file, offset, length, key = zip(*rows)
            yield pa.record_batch({"key": list(key), "file": list(file),
                                   "offset": np.array(offset, np.int64), "length": np.array(length, np.int64)})

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])

        def packed(rows):
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        rows = []
        for record in _read_ranges(batches):
            *fields, payload = parse_record(record)
            rows.append((*fields, payload if with_payload else None))
            if len(rows) == 1000:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)

    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/directory")
    wanted = None if urls is None else np.array(sorted(map(url_key, urls)), object)
    if wanted is not None:
        @F.pandas_udf("boolean")
        def holds(first: pd.Series, last: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(wanted, first.to_numpy(object), "left")
                             < np.searchsorted(wanted, last.to_numpy(object), "right"))
        # Ranges around the keys reach the Parquet scan, which skips other parts of the directory.
        around = [(F.col("last_key") >= keys[0]) & (F.col("first_key") <= keys[-1])
                  for keys in np.array_split(wanted, min(len(wanted), SCAN_RANGES) or 1) if len(keys)]
        blocks = blocks.where(reduce(or_, around, F.lit(False))).where(holds("first_key", "last_key"))
    captures = blocks.select("file", "offset", "length").mapInArrow(read_blocks, CAPTURE)
    if wanted is not None:
        captures = captures.where(F.col("key").isin(wanted.tolist()))
    # The ranges are small but their records are not: a stated number of
    # partitions keeps adaptive execution from reading all files in a few tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (captures.select("file", "offset", "length").repartition(tasks, "file").sortWithinPartitions("file", "offset")
            .mapInArrow(read_records, RECORD))


def archived_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read every capture back through the index, and report
    each record: payload length and digest, its type, and the page a revisit
    refers to."""
    folder = work_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
