"""Archive web pages as WARC files that Zstandard compresses with a dictionary of their own, and read them back.

Each file starts with a skippable frame that holds the dictionary, built from the file's own records. Every record is
a frame of its own, so a reader can start at any record once it has the dictionary. Pages with a payload that another
page already has are written as revisits of it, without the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.common import rejoin, staged
from tambo.sources.io import work_root

#: Marks a skippable frame that holds the dictionary of the frames after it.
DICTIONARY_FRAME = 0x184D2A5D

#: Bytes of records that a dictionary is built from, its size, and the bytes of records after which a file ends.
SAMPLE_BYTES, DICTIONARY_BYTES, FILE_BYTES = 2 << 20, 64 << 10, 128 << 20


def record(page: dict, date: str) -> bytes:
    """One WARC record: an HTTP response with the payload, or a revisit that names the page holding the payload."""
    url = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in page["url"] or "")
    revisit = page["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + page["payload"]
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page['page_id']}>"),
              ("WARC-Target-URI", url or f"urn:page:{page['page_id']}"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{page['payload_digest']}"), ("X-Payload-Length", len(page["payload"]))]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_file(records: Iterator[bytes], folder: str, file_bytes: int = FILE_BYTES) -> tuple[str, int]:
    """Write records to a new file until it holds `file_bytes` of them; returns its name and the number of records.

    Files have unique names. One that a stopped task leaves behind isn't listed anywhere, so it is never read.
    """
    sample, held = [], 0
    for r in records:
        sample.append(r)
        held += len(r)
        if held >= SAMPLE_BYTES:
            break
    pieces = [r[i:i + 4096] for r in sample for i in range(0, len(r), 4096)]
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, held // 8), pieces, k=256, d=8)
    except zstandard.ZstdError:  # too few records to learn from
        dictionary = None
    packer = zstandard.ZstdCompressor(level=6, dict_data=dictionary, write_checksum=True)
    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root)
    path = f"{root}/{uuid.uuid4().hex}.warc.zst"
    count = 0
    with target.open_output_stream(path) as out:
        if dictionary is not None:
            content = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for batch in (sample, records):
            for r in batch:
                out.write(packer.compress(r))
                count, held = count + 1, held + len(r)
                if batch is records and held >= file_bytes:
                    return path.rpartition("/")[2], count
    return path.rpartition("/")[2], count


def read_file(folder: str, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the payload of each record of a file, in order. Reads a megabyte at a time."""
    source, root = fs.FileSystem.from_uri(folder)
    with source.open_input_stream(f"{root}/{name}") as stream:
        data = stream.read(8)
        dictionary = None
        if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<I", data[4:])[0]))
            data = b""
        unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
        while data := data or stream.read(1 << 20):
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else stream.read(1 << 20)
                if not data and not frame.eof:
                    raise ValueError(f"{name} ends within a record")
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add payload, payload_digest (SHA-1 in hex) and refers_to: the smallest page_id with an equal payload, if another.

    Payloads under `least_bytes` are never revisits.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    plain = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    repeated = (plain.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest")
                .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    other = F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("refers_to")), F.col("refers_to"))
    return rejoin(plain, repeated, ["payload_digest"]).withColumn(
        "refers_to", F.when(F.octet_length("payload") >= least_bytes, other))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: dt.datetime | None = None,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write `pages` (page_id, url, html) as WARC files into `folder`; returns the list of files with their records.

    NULL html is an empty payload; a page without a url is its own address. Equal rows are each written. Rows with a
    NULL page_id are written as page None. An empty table writes no file.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                digests = [base64.b32encode(bytes.fromhex(d)).decode() for d in batch["payload_digest"]]
                refers = [None if pd.isna(r) else int(r) for r in batch["refers_to"]]
                ids = [None if pd.isna(i) else int(i) for i in batch["page_id"]]
                for i, url, payload, digest, refer in zip(ids, batch["url"], batch["payload"], digests, refers):
                    yield record({"page_id": i, "url": url, "payload": bytes(payload), "payload_digest": digest,
                                  "refers_to": refer}, stamp)

        rest = records()
        for first in rest:
            # Unlike a generator, `chain` leaves `rest` open when a file is full, so the next file goes on with it.
            name, count = write_file(itertools.chain([first], rest), folder, file_bytes)
            yield pd.DataFrame({"name": [name], "records": [count]})

    return staged(mark_revisits(pages, least_bytes).mapInPandas(write, "name string, records long"))


def read_archive(files: DataFrame, folder: str) -> DataFrame:
    """The records of the listed files: page_id, payload_bytes, payload_digest, record_type, refers_to, payload.

    Length and digest of a response are worked out from its payload; a revisit has an empty payload and carries those
    of the page that it refers to.
    """
    def page(urn: str) -> int | None:
        number = urn.strip("<>").rpartition(":")[2]
        return None if number == "None" else int(number)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (n for batch in batches for n in batch["name"]):
            rows, held = [], 0
            for fields, payload in read_file(folder, name):
                revisit = fields["WARC-Type"] == "revisit"
                rows.append((page(fields["WARC-Record-ID"]),
                             int(fields["X-Payload-Length"]) if revisit else len(payload),
                             fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else
                             base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                             fields["WARC-Type"], page(fields["WARC-Refers-To"]) if revisit else None, payload))
                held += len(payload)
                if held > 16 << 20:
                    yield frame(rows)
                    rows, held = [], 0
            yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                          "payload"])
        return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    return files.select("name").repartition(max(1, files.count()), "name").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "payload binary")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and list the records as read back from the files."""
    folder = f"{work_root(spark)}/archive-{uuid.uuid4().hex}"
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    files = write_archive(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archive(files, folder).drop("payload")
