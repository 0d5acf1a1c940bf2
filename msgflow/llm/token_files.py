"""Token files: ids of documents in independent zstandard frames, with a table to seek by.

A file is a valid zstandard stream.  Its data frames hold whole documents' ids, as
little-endian unsigned 16-bit integers where the vocabulary allows and 32-bit ones else.
Two skippable frames follow: the documents of the file (id and number of ids, as an Arrow
stream), and the seek table of the seekable zstandard format, with the sizes and a checksum
of every frame.  A reader takes the end of the file, then only the frames that it needs.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.llm.files import file_system, shared_uri
from msgflow.llm.tokens import SLICE_BYTES, encoder, tokenizer_file, with_end
from msgflow.llm.words import text_slices
from msgflow.session import shared_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_TOKENS = 1 << 16
MANIFEST = "file string, first_id long, last_id long, n_docs long, n_tokens long"
_DOCS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


class TokenFileWriter:
    """Writes one token file; documents come in order."""

    def __init__(self, out, wide: bool, frame_tokens: int = FRAME_TOKENS):
        self.out, self.kind, self.frame_tokens = out, np.dtype("<u4" if wide else "<u2"), frame_tokens
        self.frames: list[tuple[int, int, int]] = []
        self.ids: list[np.ndarray] = []
        self.held = 0
        self.doc_ids: list = []
        self.counts: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids))
        self.ids.append(ids.astype(self.kind))
        self.held += len(ids)
        if self.held >= self.frame_tokens:
            self._frame()

    def _frame(self) -> None:
        if self.held:
            data = np.concatenate(self.ids).tobytes()
            packed = zstandard.ZstdCompressor(level=3).compress(data)
            self.out.write(packed)
            self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
            self.ids, self.held = [], 0

    def close(self) -> None:
        self._frame()
        docs = io.BytesIO()
        with pa.ipc.new_stream(docs, _DOCS) as stream:
            stream.write_table(pa.table([pa.array(self.doc_ids, pa.int64()), pa.array(self.counts, pa.int64())], schema=_DOCS))
        body = zstandard.ZstdCompressor(level=3).compress(docs.getvalue()) + struct.pack("<B", self.kind.itemsize)
        self.out.write(struct.pack("<II", SKIPPABLE, len(body)) + body)
        # The documents' frame counts as one that decompresses to nothing.
        table = b"".join(struct.pack("<III", *f) for f in [*self.frames, (len(body) + 8, 0, 0)])
        table += struct.pack("<IBI", len(self.frames) + 1, 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFile:
    """Random access to the documents of a token file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEKABLE:
            raise ValueError("not a token file: it has no seek table")
        self.table = np.frombuffer(self._read(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.starts = np.cumsum(self.table[:, 0]) - self.table[:, 0]
        docs = self._read(int(self.starts[-1]) + 8, int(self.table[-1, 0]) - 8)
        self.kind = np.dtype(f"<u{docs[-1]}")
        docs = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(docs[:-1])).read_all()
        self.doc_ids, self.counts = docs["doc_id"].to_pylist(), docs["n_tokens"].to_numpy()
        self.offsets = np.cumsum(self.counts) - self.counts
        self.frame_ends = np.cumsum(self.table[:-1, 1]) // self.kind.itemsize

    def _read(self, at: int, n: int) -> bytes:
        self.source.seek(at)
        return self.source.read(n)

    def frame(self, i: int) -> np.ndarray:
        """The ids of frame i, after a look at its checksum."""
        data = zstandard.ZstdDecompressor().decompress(self._read(int(self.starts[i]), int(self.table[i, 0])),
                                                       max_output_size=int(self.table[i, 1]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.table[i, 2]:
            raise ValueError(f"frame {i} of a token file is damaged")
        return np.frombuffer(data, self.kind)

    def documents(self, wanted: set | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, ids before it in the file, and ids of all documents or of those wanted; other frames stay packed."""
        held, ids = -1, np.zeros(0, self.kind)
        for doc_id, count, offset in zip(self.doc_ids, self.counts.tolist(), self.offsets.tolist(), strict=True):
            if wanted is not None and doc_id not in wanted:
                continue
            i = int(np.searchsorted(self.frame_ends, offset, "right"))
            if count and i != held:
                held, ids = i, self.frame(i)
            begin = offset - (int(self.frame_ends[i - 1]) if i else 0)
            yield doc_id, offset, ids[begin:begin + count]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Write the documents' ids in ascending id order, ``end_id`` after each, and return the manifest.

    ``folder`` is a path or URI that all executors share.  A task writes one file under a new
    name; the manifest, kept as Parquet in ``folder``/manifest, lists the files of the tasks that
    succeeded, so what a lost executor left is never read.  A null text is empty; documents
    without an id come first; repeated rows are all written.
    """
    folder = shared_uri(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        wide = encode.tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16
        files, path = file_system(folder)
        files.create_dir(path, recursive=True)
        name, writer = f"{uuid.uuid4().hex}.tokens.zst", None
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            writer = TokenFileWriter(out, wide)
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for at, texts in text_slices(batch.column(1), SLICE_BYTES):
                    tokens, counts = with_end(*encode.encode(texts), end_id)
                    for i, part in enumerate(np.split(tokens, np.cumsum(counts)[:-1])):
                        writer.add(ids[at + i], part)
            writer.close()
        if writer.counts:
            known = [x for x in writer.doc_ids if x is not None]
            yield pa.RecordBatch.from_pylist([{
                "file": name, "first_id": min(known, default=None), "last_id": max(known, default=None),
                "n_docs": len(writer.counts), "n_tokens": sum(writer.counts)}], schema=_MANIFEST)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_column)
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


_MANIFEST = pa.schema([("file", pa.string())] + [(n, pa.int64()) for n in ("first_id", "last_id", "n_docs", "n_tokens")])


def read_token_files(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, little-endian unsigned 32-bit.

    With ``first`` or ``last``, only documents with ids in that range are decompressed.
    """
    folder = shared_uri(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row per file, so this window stays small whatever the files hold.
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), F.col("last_id").asc_nulls_first(), "file")
    before = F.coalesce(F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    manifest = manifest.withColumn("before", before)
    if first is not None:
        manifest = manifest.where(F.col("last_id") >= first)
    if last is not None:
        manifest = manifest.where(F.col("first_id") <= last)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with files.open_input_file(f"{path}/{name}") as source:
                    held = TokenFile(source)
                    wanted = None if first is None and last is None else {
                        x for x in held.doc_ids if x is not None and (first is None or x >= first) and (last is None or x <= last)}
                    rows, n = [], 0
                    for doc_id, offset, ids in held.documents(wanted):
                        rows.append((doc_id, before + offset, len(ids), ids.astype("<u4").tobytes()))
                        n += len(ids)
                        if n > 1 << 20:
                            yield _rows(rows)
                            rows, n = [], 0
                    if rows:
                        yield _rows(rows)

    n_files = max(1, manifest.count())
    return manifest.select("file", "before").repartition(n_files).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      names=["doc_id", "start", "n_tokens", "ids"])


def token_file_digest(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids to token files, read them back, and give each document's place and checksum."""
    folder = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder, tokenizer_file(tokenizer), 1)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
