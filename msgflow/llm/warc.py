"""Web archives (WARC 1.1) written from pages, and read as a table of payload chunks.

Payloads are read in chunks, one row each: the record's identifier, the chunk's number, its
bytes, and the count and SHA-256 digest of the payload up to its end.  A payload of any size
thus takes the memory of one chunk, and its last row has the digest of the whole.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.files import file_system, shared_uri
from msgflow.session import shared_dir

CHUNK = 1 << 18
#: Smaller payloads are written again and not referred to.
MIN_REVISIT = 100
#: The fields of a record or of its HTTP message take no more than this.
HEAD_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk long, last boolean, "
          "data binary, payload_bytes long, payload_digest string")
_CHUNKS = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to")] + [
    ("chunk", pa.int64()), ("last", pa.bool_()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string())])


def record_id(page_id: int | None) -> str:
    """The record's URI; pages without an id share one."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_record(out, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> None:
    """Write one record as a gzip member; a revisit has the response's head and no payload."""
    digest = hashlib.sha256(payload).hexdigest()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Length", len(head) + (len(payload) if refers_to is None else 0))]
    if url:
        fields.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", PROFILE)]
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    out.write(member.compress(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + head))
    if refers_to is None:
        for at in range(0, len(payload), CHUNK):
            out.write(member.compress(payload[at:at + CHUNK]))
    out.write(member.compress(b"\r\n\r\n") + member.flush())


class _Unpacked:
    """The bytes of concatenated gzip members, read a little at a time."""

    def __init__(self, source):
        self.source, self.member, self.held = source, zlib.decompressobj(31), bytearray()

    def _more(self) -> bool:
        packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        packed = packed or self.source.read(CHUNK)
        if self.member.eof:
            self.member = zlib.decompressobj(31)
        if packed:
            self.held += self.member.decompress(packed, CHUNK)
        return bool(packed)

    def read(self, n: int) -> bytes:
        """Up to n bytes; fewer only at the end."""
        while len(self.held) < n and self._more():
            pass
        out = bytes(self.held[:n])
        del self.held[:n]
        return out

    def head(self, most: int) -> tuple[dict[str, str], int]:
        """The fields up to an empty line and the bytes that they take; nothing is read if ``most`` bytes hold no such line."""
        while (end := self.held.find(b"\r\n\r\n", 0, most)) < 0:
            if len(self.held) >= most or not self._more():
                return {}, 0
        lines = self.read(end + 4).decode(errors="replace").split("\r\n")
        fields = (line.partition(":") for line in lines[1:])
        return {"": lines[0]} | {name.strip().lower(): value.strip() for name, colon, value in fields if colon}, end + 4


def read_records(source, chunk: int = CHUNK) -> Iterator[dict]:
    """The chunks of all records of a gzipped archive, in their order; every record has one at least.

    The payload of a record that holds an HTTP message is what follows the message's head, as it was
    sent; that of any other record, such as ``warcinfo`` or ``metadata``, is all of it.  A revisit has no
    payload of its own: its size and digest are those that it states, null if it does not.
    """
    data = _Unpacked(source)
    while True:
        fields, size = data.head(HEAD_BYTES)
        if not size:
            if data.read(1):
                raise ValueError("a record begins without its fields")
            return
        n = int(fields["content-length"])
        http, size = {}, 0
        if fields.get("content-type", "").startswith("application/http"):
            http, size = data.head(min(n, HEAD_BYTES))
        row = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
               "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to")}
        digest, at, nr, n = hashlib.sha256(), 0, 0, n - size
        revisit = row["record_type"] == "revisit"
        if revisit:
            stated = http.get("content-length", "")
            yield row | {"chunk": 0, "last": True, "data": b"", "payload_bytes": int(stated) if stated.isdecimal() else None,
                         "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None}
        while at < n or not (nr or revisit):
            part = data.read(min(chunk, n - at))
            if len(part) < min(chunk, n - at):
                raise ValueError(f"{row['record_id']} is cut short")
            at += len(part)
            if not revisit:
                digest.update(part)
                yield row | {"chunk": nr, "last": at == n, "data": part, "payload_bytes": at, "payload_digest": digest.hexdigest()}
            nr += 1
        data.read(4)


def first_of_equals(pages: DataFrame, min_bytes: int = MIN_REVISIT) -> DataFrame:
    """``page_id`` and ``refers_to`` of the pages whose payload a page with a smaller id has too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha2(payload, 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("most"))
    return digests.join(first.where("refers_to < most"), "digest").where("page_id > refers_to").select(
        "page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page, an archive per task, and return the table of archives.

    ``folder`` is a path or URI that all executors share.  The table, kept in ``folder``/archives,
    names the archives of tasks that succeeded; what a lost executor left is never read.  A null
    ``html`` is an empty payload; repeated rows are written as often as they come.
    """
    folder = shared_uri(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        files.create_dir(path, recursive=True)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(len(batch)):
                    page_id, url, html, refers_to = (c[i].as_py() for c in batch.columns)
                    write_record(out, page_id, url, (html or "").encode(), refers_to, date)
                    n += 1
        if n:
            yield pa.RecordBatch.from_pydict({"archive": [name], "n_records": [n]})

    rows = pages.select(F.col("page_id").cast("long"), "url", "html").join(first_of_equals(pages), "page_id", "left")
    rows.mapInArrow(write, "archive string, n_records long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_archives(spark: SparkSession, folder: str, chunk: int = CHUNK, with_data: bool = True,
                  archives: DataFrame | None = None) -> DataFrame:
    """The chunk table of all archives; without data, only each record's last chunk is kept, and no bytes.

    Archives from elsewhere are named by ``archives``, a table with the file names in ``archive``.
    """
    folder = shared_uri(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as source:
                    rows, held = [], 0
                    for row in read_records(source, chunk):
                        if not with_data:
                            if not row["last"]:
                                continue
                            row["data"] = None
                        rows.append(row)
                        held += len(row["data"] or b"") + 1000
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)

    archives = spark.read.parquet(f"{folder}/archives") if archives is None else archives
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)


def archive_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back, and list each record's payload and kind."""
    folder = f"{shared_dir(spark)}/warc/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, folder, with_data=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
