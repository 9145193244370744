"""Web archives (WARC 1.1) written and read as tables of payload chunks.

A payload travels as rows (record, chunk number, bytes), so neither writing nor
reading holds a whole one in memory, however large.  Reading carries the
length and the SHA-256 of the payload up to each chunk; the last chunk's are the
record's.  Records are gzip members of their own, as archives usually have.

Pages with the same payload are stored once: the others are ``revisit`` records
that name the first one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.storage import keep, open_store, replaced_file

CHUNK = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "chunk_number int, last boolean, chunk binary, bytes_so_far long, digest_so_far string")


def page_records(pages: DataFrame, least_bytes: int = 100, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Pages with digest, length and record type.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is the response and the others revisit it; shorter payloads are
    all responses.  Rows with equal id and payload get equal records.  A null
    page has an empty payload.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    first = (rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("response"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    # Only digests are compared; payloads stay where they were read, unless Spark splits the join.
    refers = (rows.select("page_id", "payload_digest").join(first, "payload_digest").where("page_id > response")
              .select("page_id", "payload_digest", "response").distinct())
    return (rows.join(refers, ["page_id", "payload_digest"], "left").withColumnRenamed("response", "refers_to")
            .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")))


def payload_chunks(records: DataFrame, size: int = CHUNK) -> DataFrame:
    """One row per ``size`` bytes of payload; revisits and empty payloads have one empty chunk."""
    length = F.when(F.col("record_type") == "revisit", 0).otherwise(F.col("payload_bytes"))
    count = F.greatest(F.lit(1), F.ceil(length / size)).cast("int")
    cut = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(
        F.substring("payload", F.col("chunk_number") * size + 1, size))
    return (records.withColumn("chunks", count).withColumn("chunk_number", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumn("chunk", cut).withColumn("last", F.col("chunk_number") == F.col("chunks") - 1).drop("payload", "chunks"))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _header(row: dict) -> bytes:
    revisit = row["record_type"] == "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {_name(row['page_id'])}",
             "WARC-Date: 1970-01-01T00:00:00Z",
             "WARC-Target-URI: " + " ".join((row["url"] or "").split()),
             f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
             f"Payload-Length: {row['payload_bytes']}",
             f"Content-Length: {0 if revisit else row['payload_bytes']}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_name(row['refers_to'])}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write chunk rows, each record's in order, to one archive per task; returns (path, records)."""
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "chunk_number", "last", "chunk"]

    def run(batches):
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        records, pack = 0, None
        with replaced_file(path) as out:
            while first is not None:
                for row in first.to_pylist():
                    if row["chunk_number"] == 0:
                        pack = zlib.compressobj(3, zlib.DEFLATED, 31)
                        out.write(pack.compress(_header(row)))
                        records += 1
                    out.write(pack.compress(row["chunk"]))
                    if row["last"]:
                        out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                first = next(batches, None)
        yield pa.RecordBatch.from_pylist([{"path": path, "records": records}])

    return keep(chunks.select(*columns).mapInArrow(run, "path string, records long"))


class _Unpacked:
    """Bytes of a file of gzip members, read as needed."""

    def __init__(self, file):
        self.file, self.raw, self.data, self.unpack = file, b"", bytearray(), None

    def fill(self) -> bool:
        self.raw = self.raw or self.file.read(CHUNK)
        if not self.raw:
            return False
        self.unpack = self.unpack or zlib.decompressobj(31)
        self.data += self.unpack.decompress(self.raw, CHUNK)
        self.raw = self.unpack.unconsumed_tail
        if self.unpack.eof:
            self.raw, self.unpack = self.unpack.unused_data, None
        return True

    def until(self, mark: bytes) -> bytes | None:
        while (at := self.data.find(mark)) < 0:
            if not self.fill():
                return None
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.data) < size and self.fill():
            pass
        found = bytes(self.data[:size])
        del self.data[:size]
        return found


def archive_chunks(file, size: int = CHUNK) -> Iterator[dict]:
    """Chunk rows of every record in an open archive."""
    source = _Unpacked(file)
    number = lambda name: int(name[len("<urn:page:"): -1]) if name and len(name) > len("<urn:page:>") else None
    while (head := source.until(b"\r\n\r\n")) is not None:
        field = dict(line.split(": ", 1) for line in head.decode().strip().split("\r\n")[1:])
        left, digest, done, at = int(field["Content-Length"]), hashlib.sha256(), 0, 0
        while True:
            chunk = source.take(min(size, left))
            if len(chunk) < min(size, left):
                raise EOFError("the archive ends within a record")
            digest.update(chunk)
            left, done = left - len(chunk), done + len(chunk)
            yield {"page_id": number(field["WARC-Record-ID"]), "record_type": field["WARC-Type"],
                   "refers_to": number(field.get("WARC-Refers-To")), "payload_bytes": int(field["Payload-Length"]),
                   "payload_digest": field["WARC-Payload-Digest"].removeprefix("sha256:"), "chunk_number": at,
                   "last": not left, "chunk": chunk, "bytes_so_far": done, "digest_so_far": digest.hexdigest()}
            at += 1
            if not left:
                break
        source.take(4)


def read_archives(files: DataFrame, with_chunks: bool = True) -> DataFrame:
    """The chunk table of all archives (``FIELDS``); without bytes if only digests are asked for."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, FIELDS.split(", "))])

    def run(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = open_store(path)
                with store.open_input_stream(name, compression=None) as file:
                    held, size = [], 0
                    for row in archive_chunks(file):
                        size += len(row["chunk"]) + 500
                        held.append(row if with_chunks else row | {"chunk": None})
                        if size >= 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)

    return files.select("path").repartition(tasks, "path").mapInArrow(run, FIELDS)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages and return what the archives hold: one row per page.

    Length and digest of a response are those of the bytes read back; a
    revisit has the ones its record names.
    """
    files = write_archives(payload_chunks(page_records(pages)), folder)
    response = F.col("record_type") == "response"
    return read_archives(files, with_chunks=False).where("last").select(
        "page_id", F.when(response, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
