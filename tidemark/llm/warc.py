"""Write records as WARC archives in key order, and read them back."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLES_PER_SHARD = 50
#: Beyond this many shards, shards grow instead.
MOST_SHARDS = 4096
_MANIFEST = "shard long, part int, temporary string, name string, records long, bytes long, sha256 string"
_RECORD = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(number: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own; without payload it is a revisit of ``refers_to``."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + (payload or b"")
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:record:{number}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}"] if url else []),
        f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        *([f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def records_in(source: BinaryIO, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, a record at a time."""
    rest = b""
    while rest or (rest := source.read(chunk)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not rest and not (rest := source.read(chunk)):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, body[:int(headers["Content-Length"])]


def _shard_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most ``key``, by binary search."""
    levels = len(bounds).bit_length()
    padded = F.array(*[F.lit(b) for b in bounds + [2**63 - 1] * (2**levels - 1 - len(bounds))]) if bounds else None
    found = F.lit(0)
    if padded is not None:
        steps = F.array(*[F.lit(2**i) for i in range(levels - 1, -1, -1)])
        found = F.aggregate(steps, found, lambda at, step: F.when(F.element_at(padded, at + step) <= key, at + step).otherwise(at))
    return F.coalesce(found, F.lit(0)).cast("long")


def _write(folder: str, work: str, file_bytes: int, date: str):
    """Write each shard's records in turn, and start a file when the next record would pass ``file_bytes``.

    A row with a ``first`` notes which record the revisits that follow it refer to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        out, row = None, None

        def closed() -> pa.RecordBatch:
            out.close()
            row["sha256"] = row["sha256"].hexdigest()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("shard", pa.int64()), ("part", pa.int32()), ("temporary", pa.string()), ("name", pa.string()),
                            ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
        noted = None
        for batch in batches:
            for i in range(batch.num_rows):
                shard, number, sha1, first, url, payload, size = (c[i].as_py() for c in batch.columns)
                if first is not None:
                    noted = number, sha1, first
                    continue
                refers_to = noted[2] if noted and noted[:2] == (number, sha1) else None
                member = record_bytes(number, url, payload, size, base64.b32encode(bytes.fromhex(sha1)).decode(), refers_to, date)
                if row is None or row["shard"] != shard or row["bytes"] + len(member) > file_bytes:
                    part = row["part"] + 1 if row and row["shard"] == shard else 0
                    if row:
                        yield closed()
                    name = f"records-{shard:07d}-{part:04d}.warc.gz"
                    row = {"shard": shard, "part": part, "temporary": f"{work}/{uuid4().hex}-{name}", "name": name, "records": 0, "bytes": 0,
                           "sha256": hashlib.sha256()}
                    out = store.open_output_stream(f"{base}/{row['temporary']}", compression=None)
                out.write(member)
                row["records"] += 1
                row["bytes"] += len(member)
                row["sha256"].update(member)
        if row:
            yield closed()
    return run


def _commit(folder: str):
    """Give written files their names; a repeated task finds them done."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(f"{base}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{base}/{row['temporary']}", f"{base}/{row['name']}")
                if store.get_file_info(f"{base}/{row['name']}").size != row["bytes"]:
                    raise OSError(f"{row['name']} is not whole")
            yield batch
    return run


def write_archives(rows: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", date: str = "2024-01-01T00:00:00Z",
                   shard_bytes: int = 64 << 20, file_bytes: int = 1 << 30, revisit_from: int = 0) -> None:
    """Write a record per row to a new folder, a URI that all executors can write to.

    Records lie in order of ``key`` over all files.  Shards hold about ``shard_bytes`` of
    payload (more if there would be over MOST_SHARDS), and a file ends before it passes ``file_bytes`` compressed; one larger record
    has a file alone.  The same rows give the same files.  Of records with equal payloads
    of at least ``revisit_from`` bytes, the one with the smallest key is the response and
    the others are revisits.  Null payloads are empty; null urls are left out; null keys
    come first.  An empty table gives an empty manifest.

    Tasks write under temporary names.  Only files of finished tasks get their final names,
    and ``manifest`` lists them last, so readers never see half-written or repeated files.
    """
    text = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    source = rows.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), text.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1"))
    firsts = stage(source.groupBy("sha1", "size").agg(F.min("id").alias("first"), F.count("*").alias("n")), "payloads")
    total, count = firsts.agg(F.coalesce(F.sum(F.col("size") * F.col("n")), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = min(max(1, -(-total // shard_bytes)), MOST_SHARDS)
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < F.lit(shards * SAMPLES_PER_SHARD / max(count, 1) * (1 << 40))
    sample = sorted(r.id for r in source.where(drawn & F.col("id").isNotNull()).select("id").collect()) if shards > 1 else []
    bounds = sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []

    # Revisits are told on narrow rows, so that payloads move only once.
    copies = firsts.where("n > 1").where(F.col("size") >= revisit_from).select("sha1", "size", "first")
    notes = source.select("id", "sha1", "size").join(copies, ["sha1", "size"]).where("first < id").select("id", "sha1", "first").distinct()
    work = f"_temporary-{uuid4().hex}"
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{base}/{work}", recursive=True)
    records = source.select("id", "sha1", F.lit(None).cast("long").alias("first"), "url", "payload", "size").unionByName(notes, allowMissingColumns=True)
    ordered = (records.select(_shard_of(F.col("id"), bounds).alias("shard"), "*")
               .repartitionById(len(bounds) + 1, F.col("shard").cast("int")).sortWithinPartitions("shard", "id", "sha1", F.desc("first"), "url"))
    written = stage(ordered.mapInArrow(_write(folder, work, file_bytes, date), _MANIFEST), "archives")
    written.repartition("name").mapInArrow(_commit(folder), _MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    store.delete_dir(f"{base}/{work}")


def _number(reference: str | None) -> int | None:
    value = reference[len("<urn:record:"):-1] if reference else "None"
    return None if value == "None" else int(value)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """Every record of the archives that the manifest lists, with digests checked.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for revisits too;
    ``payload`` comes only on request and is null for revisits.
    """
    schema = _RECORD + (", payload binary" if with_payload else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as source:
                for headers, block in records_in(source):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = headers["WARC-Type"] == "response"
                    if headers["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}" or response and digest != payload_digest(payload):
                        raise ValueError(f"{headers['WARC-Record-ID']} in {name} is damaged")
                    size = next(int(line[16:]) for line in head.split(b"\r\n") if line.startswith(b"Content-Length: "))
                    rows.append({"id": _number(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
                                 "refers_to": _number(headers.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest,
                                 **({"payload": payload if response else None} if with_payload else {})})
                    held += len(payload) if with_payload else 200
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), *([("payload", pa.binary())] if with_payload else [])])
    names = spark.read.parquet(f"{folder}/manifest").select("name")
    # Names are few bytes for much reading; a fixed number keeps Spark from merging them into one task.
    return names.repartition(max(1, names.count()), "name").mapInArrow(run, schema)
