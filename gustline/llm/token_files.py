"""Token-id files: one id array per file, with document boundaries in Elias-Fano code.

Layout, all numbers big-endian unsigned 64-bit up to the sections: "TOKENS01", number of ids, number of documents, id of
the first document with its sign bit flipped, bytes of the first and of the second section. Then the sections: offsets
at which documents end (Elias-Fano), document ids less the first (Elias-Fano), and the token ids as little-endian
unsigned 16-bit or, if any is larger, 32-bit integers. A last line feed ends the file. A file holds no table of 64-bit
offsets: a document costs about two bits more than the logarithm of its length.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.storage import new_folder
from gustline.llm.tokens import default_tokenizer, worker_encoder

MAGIC = b"TOKENS01"
HEADER = struct.Struct(">8s5Q")
SAMPLE = 256


class EliasFano:
    """A non-decreasing sequence of unsigned integers: low bits packed as they are, high parts in unary.

    `select` finds one value from a sample of every 256th set bit and a short scan; `values` returns all.
    """

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.size, self.low_bits, self.low, self.high = size, low_bits, low, high
        self.sampled = np.zeros(0, np.uint32)
        if size:
            self.sampled = np.flatnonzero(np.unpackbits(high))[::SAMPLE].astype(np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> places & np.uint64(1)).astype(np.uint8).ravel())
        upper = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(upper[-1]) + 1 if n else 0, np.uint8)
        bits[upper] = 1
        return cls(n, low_bits, low, np.packbits(bits))

    def to_bytes(self) -> bytes:
        return struct.pack(">QBQ", self.size, self.low_bits, len(self.low)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, low_bits, n = struct.unpack_from(">QBQ", data)
        return cls(size, low_bits, np.frombuffer(data, np.uint8, n, 17), np.frombuffer(data, np.uint8, offset=17 + n))

    def _low(self, first: int, last: int) -> np.ndarray:
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[a // 8 : -(-b // 8)])[a % 8 : a % 8 + b - a].reshape(last - first, self.low_bits)
        return (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """Value number `i`, counted from 0."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        start, missing = int(self.sampled[i // SAMPLE]), i % SAMPLE
        at, width = start // 8, 64
        while True:
            bits = np.unpackbits(self.high[at : at + width])
            bits[: start - at * 8] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > missing:
                break
            width *= 4
        return (at * 8 + int(ones[missing]) - i << self.low_bits) + int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        upper = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.size)
        return (upper.astype(np.uint64) << np.uint64(self.low_bits)) + self._low(0, self.size)


def pack_file(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One file from ascending document ids, the offsets where they end, and all token ids."""
    bounds, names = EliasFano.encode(ends).to_bytes(), EliasFano.encode((doc_ids - doc_ids[0]).astype(np.uint64)).to_bytes()
    head = HEADER.pack(MAGIC, len(ids), len(ends), int(doc_ids[0]) + (1 << 63), len(bounds), len(names))
    return head + bounds + names + ids.astype("<u4" if len(ids) and ids.max() > 0xFFFF else "<u2").tobytes()


def unpack_file(data: bytes) -> tuple[np.ndarray, EliasFano, np.ndarray]:
    """Document ids, document ends and token ids of a file."""
    magic, n_ids, n_docs, first, a, b = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token-id file")
    at = HEADER.size
    names = EliasFano.from_bytes(data[at + a : at + a + b]).values().astype(np.int64) + (first - (1 << 63))
    kind = "<u4" if len(data) - at - a - b >= 4 * n_ids + (n_ids > 0) else "<u2"
    return names, EliasFano.from_bytes(data[at : at + a]), np.frombuffer(data, kind, n_ids, at + a + b)


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None, file_ids: int = 1 << 25) -> None:
    """Encode every whole text and write the ids under `path`, documents in ascending order within and across files.

    Spark's own writer stores the files, so any store that Spark reaches will do. Null texts read as empty. Rows without
    a doc_id are left out, as nothing could name them in a file. A file ends after about `file_ids` ids.
    """
    name = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, parts, held = worker_encoder(name), [], 0

        def file():
            sizes = np.concatenate([x[1] for x in parts])
            data = pack_file(np.concatenate([x[0] for x in parts]), np.cumsum(sizes), np.concatenate([x[2] for x in parts]))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for low, high, ids, first in encoder.encode(batch.column(1), end_id):
                parts.append((doc_ids[low:high], np.diff(first), ids.astype(np.uint16) if ids.max() <= 0xFFFF else ids))
                held += len(ids)
                if held >= file_ids:
                    yield file()
                    parts, held = [], 0
        if parts:
            yield file()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from the files: path, doc_id, start in its file, n_tokens, and `ids` as little-endian 32-bit."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                doc_ids, bounds, ids = unpack_file(content.as_buffer())
                ends = bounds.values().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                for a in range(0, len(ends), 1000):
                    b = min(len(ends), a + 1000)
                    own = [ids[x:y].astype("<u4").tobytes() for x, y in zip(starts[a:b].tolist(), ends[a:b].tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * (b - a)), pa.array(doc_ids[a:b]), pa.array(starts[a:b]), pa.array(ends[a:b] - starts[a:b]), pa.array(own, pa.binary())], ["path", "doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(run, "path string, doc_id bigint, start bigint, n_tokens bigint, ids binary")


def start_in_corpus(docs: DataFrame, path: str) -> DataFrame:
    """Turn `start` from a place in the file into one among the ids of all files under `path`, and drop the file's name.

    Only the files' headers are summed, a row per file. Drop `ids` first where they aren't needed: rows may move.
    """

    def number(at: int):
        return F.conv(F.hex(F.substring("content", at, 8)), 16, 10).cast("decimal(20,0)")

    files = docs.sparkSession.read.format("binaryFile").load(path).where("length > 0")
    order = Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)
    heads = files.select("path", number(9).cast("bigint").alias("n"), number(25).alias("first"))
    before = heads.select("path", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("__before"))
    return docs.join(before, "path").withColumn("start", F.col("start") + F.col("__before")).drop("path", "__before")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and state each document's place and a checksum of its ids."""
    path = new_folder(spark)
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    read = read_token_files(spark, path).select("path", "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return start_in_corpus(read, path)
