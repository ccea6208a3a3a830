"""Token files: the ids of whole documents in doc_id order, coded by the range coder.

A file holds, after its magic bytes, the number of documents, their doc_ids and
whether they have one, how many ids each has, and the coded ids.  Executors write
files into a shared folder.  A manifest, written once all files exist, names them
with their order; files of tasks that were lost are never read.

Defined results: a missing or empty text is a document of its end id alone;
documents without an id come first; rows that are equal are documents of their
own; an empty table gives an empty manifest.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlaspark.llm import range_coder
from atlaspark.llm.tokens import encoder, vocabulary_path
from atlaspark.session import new_work_dir

MAGIC = b"TOKENS01"
END_ID = 0
FILE_IDS = range_coder.BLOCK_IDS * range_coder.BLOCKS_AT_ONCE


def pack_file(doc_ids: list[int | None], sizes: list[int], ids: np.ndarray) -> bytes:
    known = np.array([doc_id is not None for doc_id in doc_ids], np.uint8)
    numbers = np.array([doc_id or 0 for doc_id in doc_ids], "<i8")
    return b"".join([MAGIC, struct.pack("<Q", len(doc_ids)), numbers.tobytes(), known.tobytes(), np.array(sizes, "<u8").tobytes(), range_coder.encode(ids)])


def unpack_file(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The doc_ids, the number of ids of each, and all ids."""
    if not data.startswith(MAGIC):
        raise ValueError("this isn't a token file")
    (n,), at = struct.unpack_from("<Q", data, len(MAGIC)), len(MAGIC) + 8
    numbers, known = np.frombuffer(data, "<i8", n, at), np.frombuffer(data, np.uint8, n, at + 8 * n)
    sizes = np.frombuffer(data, "<u8", n, at + 9 * n).astype(np.int64)
    doc_ids = [int(x) if there else None for x, there in zip(numbers, known)]
    return doc_ids, sizes, range_coder.decode(data[at + 17 * n :])


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> None:
    """Write the ids of (doc_id, text) as files below the new ``folder``; its subfolder ``manifest`` names them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        (store, root), encode, task = fs.FileSystem.from_uri(f"{folder}/files"), encoder(vocabulary).encode, TaskContext.get().partitionId()
        store.create_dir(root, recursive=True)
        doc_ids, parts, held, number = [], [], 0, 0

        def save() -> pa.RecordBatch:
            name = f"{uuid4().hex}.tokens"
            with store.open_output_stream(f"{root}/{name}") as stream:
                stream.write(pack_file(doc_ids, [len(part) for part in parts], np.concatenate(parts)))
            return pa.RecordBatch.from_pydict({"task": pa.array([task], pa.int32()), "number": pa.array([number], pa.int32()), "file": [name], "ids": [held]})

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                doc_ids.append(doc_id)
                parts.append(np.append(encode(text), np.uint32(end_id)))
                held += len(parts[-1])
                if held >= file_ids:
                    yield save()
                    doc_ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield save()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "task int, number int, file string, ids long").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document; ``ids`` are 32-bit little-endian numbers.

    Each file is read by a task of its own.  Without ``ids`` the column is empty.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # one total for each task of the write, then the files of one task
    totals = manifest.groupBy("task").agg(F.sum("ids").alias("total"))
    before = totals.select("task", (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("before"))
    within = F.sum("ids").over(Window.partitionBy("task").orderBy("number")) - F.col("ids")
    files = manifest.withColumn("within", within).join(F.broadcast(before), "task").select("file", (F.col("before") + F.col("within")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(f"{folder}/files")
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_stream(f"{root}/{name}") as stream:
                    doc_ids, sizes, found = unpack_file(stream.read())
                ends = np.cumsum(sizes)
                for k in range(0, len(sizes), 10_000):
                    some = [found[end - size : end].tobytes() for size, end in zip(sizes[k : k + 10_000], ends[k : k + 10_000])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[k : k + 10_000], pa.int64()),
                            pa.array(start + ends[k : k + 10_000] - sizes[k : k + 10_000]),
                            pa.array(sizes[k : k + 10_000]),
                            pa.array(map(zlib.crc32, some), pa.int64()),
                            pa.array(some if ids else [None] * len(some), pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                    )

    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold of each."""
    folder = new_work_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, vocabulary_path())
    return read_token_files(spark, folder, ids=False).drop("ids")
