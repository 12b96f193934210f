"""Binary token files: every document as compressed token ids, in ascending doc_id order.

A folder of token files is written and read by Spark, so it can lie in any store Spark knows.
Each file holds records one after the other, each followed by a newline byte (the writer's
line end). A record is a header (magic, documents, crc32 of the index), the index (doc_id and
number of ids per document, plus a bit for a null doc_id) and the ids as coded blocks
(see ``id_coder``). Files by the numbers in their names, and records in file order, give the documents in order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.id_coder import BLOCK_IDS, decode_ids, encode_ids
from tabsight.llm.text_codes import text_slices
from tabsight.llm.token_ids import TokenEncoder, shared_encoder
from tabsight.session import new_run_dir

_RECORD = "<4sIQI"  # magic, documents, ids, crc32 of the index
_MAGIC = b"TIDF"
_END_ID = 0
#: Text of a record, encoded at once; one longer text has a record of its own. A worker's memory follows this size.
_RECORD_BYTES = 4 << 20
#: Records of a file.
_FILE_RECORDS = 16
#: The numbers of the writing task and of its file in a file's name.
_FILE_NUMBERS = r"part-(\d+)-[^/]*-c(\d+)[^/]*$"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode ``text`` of all documents and write them below ``path``, sorted by doc_id.

    Each document ends with id 0. A null or empty text has only that id; documents with equal
    doc_id are ordered by text, null ids come first. Columns other than doc_id and text are
    left out. An empty table gives a folder without records.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, _RECORD_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(_records(encoder, part), pa.binary())], ["record"])

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (rows.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.mode("errorifexists").option("maxRecordsPerFile", _FILE_RECORDS).text(path))


def _records(encoder: TokenEncoder, batch: pa.RecordBatch) -> list[bytes]:
    ids, sizes = encoder.encode(batch.column("text"))
    ends = np.cumsum(sizes)
    ids, sizes = np.insert(ids, ends, _END_ID), sizes + 1
    keys = batch.column("doc_id").cast(pa.int64())
    known = np.packbits(keys.is_valid().to_numpy(zero_copy_only=False))
    index = keys.fill_null(0).to_numpy().astype("<i8").tobytes() + sizes.astype("<u8").tobytes() + known.tobytes()
    blocks = b"".join(encode_ids(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS))
    return [struct.pack(_RECORD, _MAGIC, len(sizes), len(ids), zlib.crc32(index)) + index + blocks] if len(sizes) else []


def read_records(content: bytes) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(doc_ids, ids per document, all ids) of each record of one file; damage raises ValueError."""
    at = 0
    while at < len(content):
        magic, docs, total, crc = struct.unpack_from(_RECORD, content, at)
        at += struct.calcsize(_RECORD)
        index = content[at:at + 16 * docs + -(-docs // 8)]
        if magic != _MAGIC or zlib.crc32(index) != crc:
            raise ValueError("damaged record")
        at += len(index)
        keys = np.frombuffer(index, dtype="<i8", count=docs)
        sizes = np.frombuffer(index, dtype="<u8", count=docs, offset=8 * docs).astype(np.int64)
        known = np.unpackbits(np.frombuffer(index, dtype=np.uint8, offset=16 * docs), count=docs).astype(bool)
        blocks, left = [], total
        while left:
            ids, at = decode_ids(content, at)
            blocks.append(ids)
            left -= len(ids)
        at += 1  # the writer's line end
        yield pa.array(keys, mask=~known), sizes, np.concatenate(blocks)


def file_numbers(path: str) -> list[F.Column]:
    """The order of token files: the number of the task that wrote a file, then that of the file."""
    return [F.regexp_extract(path, _FILE_NUMBERS, k).cast("long") for k in (1, 2)]


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: doc_id, start (ids before the document), n_tokens, ids_crc32."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                before = 0
                for keys, sizes, ids in read_records(content.as_py()):
                    ends = np.cumsum(sizes)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    crcs = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends - sizes, ends, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(keys)), keys, pa.array(before + ends - sizes),
                         pa.array(sizes), pa.array(crcs, pa.int64())],
                        ["path", "doc_id", "start", "n_tokens", "ids_crc32"])
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "path string, doc_id long, start long, n_tokens long, ids_crc32 long"
    decoded = files.mapInArrow(decode, schema)
    kept = new_run_dir(spark, "token-digests")
    decoded.write.parquet(kept)
    decoded = spark.read.schema(schema).parquet(kept)
    totals = decoded.groupBy("path").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy(*file_numbers("path")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (decoded.join(totals.select("path", before.alias("before")), "path")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def encode_documents(spark: SparkSession, sf_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Write all documents as binary token files, read the files back and report each document's ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet") if docs is None else docs
    path = new_run_dir(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_digests(spark, path)
