"""WARC archives whose records are compressed one by one with a Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from the archive's first
records; every record is a frame of its own, so a reader can start at any of them. Archives are
written by the tasks themselves, under new names, to a folder all executors share. Only the files of
tasks that succeeded are listed in the returned table, so a repeated task does no harm.

Payloads of at least ``min_bytes`` bytes that occur more than once are stored once, in the record
with the largest id; the others become ``revisit`` records that refer to it. A NULL payload is an
empty one, a NULL address is written as ``about:blank``. An empty table makes no archive.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgate.runtime import materialize

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, record_id: str, payload: str, min_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``refers_to``: the record that stores the same payload, or NULL for a record of its own.

    Only ids and digests are grouped; payloads move once, by record id.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    digests = pages.select(F.col(record_id), F.sha1(body).alias("_digest"), F.octet_length(body).alias("_bytes"))
    digests = materialize(digests.where(F.col("_bytes") >= min_bytes), "digests")
    keepers = digests.groupBy("_digest", "_bytes").agg(F.max(record_id).alias("refers_to"), F.count("*").alias("_copies"))
    copies = digests.join(keepers.where("_copies > 1"), ["_digest", "_bytes"]).where(F.col(record_id) < F.col("refers_to"))
    return pages.join(copies.select(record_id, "refers_to"), record_id, "left")


def _record(page, date: str) -> bytes:
    payload = (page.payload or "").encode()
    revisit = not pd.isna(page.refers_to)
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in page.url or "about:blank")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        **({"WARC-Refers-To": f"<urn:page:{int(page.refers_to)}>", "WARC-Profile": REVISIT_PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(content)),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + content + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the end of the samples as they are where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write(folder: str, date: str):
    def archives(records: Iterator[bytes]) -> Iterator[tuple[str, int]]:
        files, root = fs.FileSystem.from_uri(folder)
        record = next(records, None)
        while record is not None:
            samples, size = [], 0
            while record is not None and size < SAMPLE_BYTES:
                samples.append(record)
                size += len(record)
                record = next(records, None)
            dictionary = build_dictionary(samples)
            compress = zstandard.ZstdCompressor(level=6, dict_data=dictionary).compress
            name, count = f"{uuid.uuid4().hex}.warc.zst", len(samples)
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes())
                for sample in samples:
                    out.write(compress(sample))
                while record is not None and size < ARCHIVE_BYTES:
                    out.write(compress(record))
                    size, count = size + len(record), count + 1
                    record = next(records, None)
            yield f"{folder}/{name}", count

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (_record(page, date) for batch in batches for page in batch.itertuples())
        for path, count in archives(records):
            yield pd.DataFrame({"path": [path], "records": [count]})

    return write


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (``record_id``, ``url``, ``payload``, ``refers_to``) to ``folder``; returns path and record count of each archive."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    rows = pages.select("record_id", "url", "payload", "refers_to")
    return materialize(rows.mapInPandas(_write(folder, date), "path string, records long"), "archives")


def parse(stream) -> Iterator[dict]:
    """The records of a compressed archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    lines = io.BufferedReader(unpack.stream_reader(stream, read_across_frames=True), 1 << 20)
    while lines.readline():
        head = {}
        while (line := lines.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        http, _, payload = lines.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        lines.read(4)
        stored = head["WARC-Type"] == "response"
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
        if stored and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"{head['WARC-Record-ID']} does not match its digest")
        number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
        yield {
            "record_id": number(head["WARC-Record-ID"]), "record_type": head["WARC-Type"], "url": head["WARC-Target-URI"],
            "payload": payload if stored else None, "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest.hex(), "refers_to": number(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None,
        }


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path in (path for batch in batches for path in batch["path"]):
        files, name = fs.FileSystem.from_uri(path)
        with files.open_input_stream(name) as stream:
            rows, size = [], 0
            for record in parse(stream):
                rows.append(record)
                size += len(record["payload"] or b"") + 500
                if size >= BATCH_BYTES:
                    yield pd.DataFrame(rows).astype({"refers_to": "Int64"})
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows).astype({"refers_to": "Int64"})


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives listed in column ``path``; revisits have no payload but the original's size and digest."""
    schema = "record_id long, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    tasks = max(1, min(archives.count(), 10_000))
    return archives.select("path").repartition(tasks, "path").mapInPandas(_read, schema)
