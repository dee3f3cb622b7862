"""WARC archives on shared storage: write, normalise, index and read back.

Crawlers often leave an archive as one long gzip stream, which can only be read
from its start. The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own and writes a sidecar index of the members'
offsets, so that any record can be read alone. While it rewrites, it turns
records whose payload another record already holds into revisits.

Archive names are unique to a task attempt, and only the tables that Spark
commits name them, so a lost executor or a repeated task never leaves half an
archive in a result.
"""

from __future__ import annotations

import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.session import fresh_work_path

#: A new archive begins when the current one holds so many bytes before compression.
ARCHIVE_BYTES = 32 << 20
#: Compressed bytes that a task reads back.
READ_BYTES = 4 << 20
#: Shorter payloads are always stored, as a revisit record would save nothing.
REVISIT_FROM_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_READ = 1 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def _one_line(value: object) -> str:
    return " ".join(str(value).split())


def build_record(key: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None = None) -> bytes:
    """One WARC/1.1 record: a response, or with ``refers_to`` a revisit without its payload.

    Both hold an HTTP header whose Content-Length is that of the full payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(key, url, http if refers_to is not None else http + payload, digest, refers_to)


def _record(key: int | None, url: str | None, block: bytes, digest: str, refers_to: int | None) -> bytes:
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if key is None else key}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url:
        head.append(f"WARC-Target-URI: {_one_line(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Inflated(io.RawIOBase):
    """The bytes of a gzip stream of one or many members, inflated as they are read."""

    def __init__(self, source):
        self.source, self.inflate, self.rest = source, zlib.decompressobj(_GZIP), b""

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while True:
            if self.inflate.eof:
                self.rest, self.inflate = self.inflate.unused_data, zlib.decompressobj(_GZIP)
            data = self.rest or self.source.read(_READ)
            if not data:
                return 0
            out = self.inflate.decompress(data, len(target))
            self.rest = self.inflate.unconsumed_tail
            if out:
                target[:len(out)] = out
                return len(out)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an inflated WARC stream: lower-case header fields and the block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        length = int(head["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends within a record")
        yield head, block


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def normalise_archive(source: str, target: str, revisits: dict[int, int]) -> Iterator[tuple[int, int, dict]]:
    """Rewrite the archive ``source`` as ``target``, one gzip member for each record.

    ``revisits`` maps a record's place in the archive to the page that holds its
    payload. Yields offset, length and header of each member; the same lines go
    to ``target`` + ``.idx`` as JSON.
    """
    (source_fs, source_path), (target_fs, target_path) = _open(source), _open(target)
    offset = 0
    with source_fs.open_input_stream(source_path, compression=None) as raw, \
            target_fs.open_output_stream(target_path, compression=None) as out, \
            target_fs.open_output_stream(target_path + ".idx") as index:
        for place, (head, block) in enumerate(read_records(io.BufferedReader(_Inflated(raw), _READ))):
            refers_to = revisits.get(place)
            if refers_to is not None:
                block = block[:block.index(b"\r\n\r\n") + 4]
            record = _record(_page(head["warc-record-id"]), head.get("warc-target-uri"), block,
                             head["warc-payload-digest"].removeprefix("sha256:"), refers_to)
            packer = zlib.compressobj(4, wbits=_GZIP)
            member = packer.compress(record) + packer.flush()
            out.write(member)
            entry = {"offset": offset, "length": len(member), "id": head["warc-record-id"],
                     "type": "response" if refers_to is None else "revisit"}
            index.write(json.dumps(entry).encode() + b"\n")
            yield offset, len(member), entry
            offset += len(member)


def write_monolithic(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a response into whole-file gzip archives under ``folder``.

    Returns a row for each record: archive, place, page_id, payload_bytes, payload_digest.
    A null html is an empty payload.
    """
    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = packer = None
        name, place, held = "", 0, 0
        for batch in batches:
            rows = []
            for key, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                if out is None:
                    name, place, held = f"raw-{uuid.uuid4().hex}.warc.gz", 0, 0
                    system, base = _open(folder)
                    system.create_dir(base)
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                    packer = zlib.compressobj(1, wbits=_GZIP)
                payload = (html or "").encode("utf-8", "surrogatepass")
                digest = hashlib.sha256(payload).hexdigest()
                key = int(key) if key else None
                record = build_record(key, url, payload, digest)
                out.write(packer.compress(record))
                rows.append((name, place, key, len(payload), digest))
                place, held = place + 1, held + len(record)
                if held >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
            yield pd.DataFrame(rows, columns=["archive", "place", "page_id", "payload_bytes", "payload_digest"],
                               dtype=object).astype({"place": "int64", "page_id": "Int64", "payload_bytes": "int64"})
        if out is not None:
            out.write(packer.flush())
            out.close()

    keyed = pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return keyed.mapInPandas(write, "archive string, place long, page_id long, payload_bytes long, payload_digest string")


def find_revisits(records: DataFrame, keepers_path: str) -> DataFrame:
    """The records whose payload an earlier page holds: archive, place, refers_to.

    Of equal payloads of REVISIT_FROM_BYTES or more the smallest page_id keeps the
    payload; of several records of that page, the first by archive and place.
    """
    spark = records.sparkSession
    long = records.where(F.col("payload_bytes") >= REVISIT_FROM_BYTES)
    order = F.struct(F.col("page_id").isNull().alias("n"), "page_id", "archive", "place")
    (long.groupBy("payload_digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
     .select("payload_digest", "first").write.parquet(keepers_path))
    keepers = spark.read.parquet(keepers_path)
    return (long.join(keepers, "payload_digest").where(F.col("first") != order)
            .select("archive", "place", F.col("first.page_id").alias("refers_to")))


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the committed member index.

    Columns: archive (full path), offset, length, record_id, record_type. The raw archives
    stay in ``folder``/raw, the normalised ones with their ``.idx`` files in
    ``folder``/archives. Other columns are ignored; no pages give an empty index.
    """
    folder = folder or fresh_work_path(spark, "warc")
    write_monolithic(pages, f"{folder}/raw").write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    listed = (find_revisits(records, f"{folder}/keepers").groupBy("archive")
              .agg(F.collect_list(F.struct("place", "refers_to")).alias("revisits")))  # bounded by ARCHIVE_BYTES
    archives = records.groupBy("archive").agg(F.count("*").alias("records"))

    def normalise(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, revisits in zip(batch["archive"], batch["revisits"]):
                system, base = _open(f"{folder}/archives")
                system.create_dir(base)
                target = f"{folder}/archives/{name.removeprefix('raw-').removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.warc.gz"
                places = {r["place"]: r["refers_to"] for r in revisits} if revisits is not None else {}
                rows = [(target, offset, length, entry["id"], entry["type"])
                        for offset, length, entry in normalise_archive(f"{folder}/raw/{name}", target, places)]
                yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])

    # Rows that name archives are small, so without a number Spark would put them into one task.
    (archives.join(listed, "archive", "left").select("archive", "revisits").repartition(max(archives.count(), 1))
     .mapInPandas(normalise, "archive string, offset long, length long, record_id string, record_type string")
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read every indexed record: page_id, payload_bytes, payload_digest, record_type, refers_to, archive, offset.

    Members are fetched by their offsets, so a large archive can be read by many
    tasks. The digest of a response is computed from the payload read.
    """
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for archive, members in batch.groupby("archive", sort=False):
                system, path = _open(archive)
                with system.open_input_file(path) as source:
                    for offset, length in zip(members["offset"], members["length"]):
                        source.seek(int(offset))
                        member = io.BytesIO(zlib.decompress(source.read(int(length)), _GZIP))
                        head, block = next(read_records(member))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = head["warc-type"] == "revisit"
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        digest = head["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                        rows.append((_page(head["warc-record-id"]), size if revisit else len(payload), digest,
                                     head["warc-type"], _page(head.get("warc-refers-to")), archive, offset))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to", "archive", "offset"], dtype=object).astype(
                {"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64", "offset": "int64"})

    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // READ_BYTES)
    return index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "archive string, offset long")
