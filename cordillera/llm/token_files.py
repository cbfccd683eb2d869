"""Token ids in Arrow files of equal-length sequences, readable at random places without copying.

A shard `tokens-<n>.arrow` has record batches of fixed-size lists: `ids` (16 bits where the vocabulary fits)
and `mask` (true for real tokens; only a shard's last sequence is padded). Documents follow each other in
ascending doc_id, each with its end id, across shards and sequences. `docs-<n>.arrow` beside it has each
document's id, start within the shard and length. A task writes under a name of its own; the manifest, written
by Spark, names the files of the tasks that succeeded.
"""

from __future__ import annotations

import os
import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.llm import tokens
from cordillera.llm.shared import written
from cordillera.session import scratch_path
from cordillera.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE = 2048
BATCH = 256  # sequences in a record batch
MANIFEST = "shard int, tokens_file string, docs_file string, n_tokens bigint, n_docs bigint"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path within it, for local, HDFS and object-store folders."""
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://")) if "://" in path or path.startswith("file:") else (
        pafs.LocalFileSystem(), path)


class SequenceWriter:
    """Streams token ids into one Arrow file of sequences, a record batch at a time."""

    def __init__(self, sink, width: int):
        self.kind = np.dtype(f"<u{width}")
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.kind), SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.size, self.total = [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        self.total += len(ids)
        if self.size >= SEQUENCE * BATCH:
            flat = np.concatenate(self.waiting)
            full = len(flat) // (SEQUENCE * BATCH) * SEQUENCE * BATCH
            for i in range(0, full, SEQUENCE * BATCH):
                self._write(flat[i:i + SEQUENCE * BATCH], SEQUENCE * BATCH)
            self.waiting, self.size = [flat[full:]], len(flat) - full

    def _write(self, flat: np.ndarray, real: int) -> None:
        mask = np.arange(len(flat)) < real
        self.writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(flat), SEQUENCE),
                                                 pa.FixedSizeListArray.from_arrays(pa.array(mask), SEQUENCE)], schema=self.schema))

    def close(self) -> None:
        if self.size:
            flat = np.concatenate(self.waiting)
            self._write(np.concatenate([flat, np.zeros(-len(flat) % SEQUENCE, self.kind)]), len(flat))
        self.writer.close()


class SequenceReader:
    """Random access to a shard: batches are mapped or read when touched, and sliced without copying."""

    def __init__(self, path: str):
        fs, inner = _open(path)
        self.source = pa.memory_map(inner) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(inner)
        self.file, self.at, self.flat = pa.ipc.open_file(self.source), -1, None

    def _batch(self, k: int) -> np.ndarray:
        if k != self.at:
            self.at, self.flat = k, self.file.get_batch(k).column("ids").flatten().to_numpy(zero_copy_only=True)
        return self.flat

    def slices(self, start: int, length: int) -> Iterator[np.ndarray]:
        """The ids from `start` on, one view for each record batch touched."""
        size = SEQUENCE * BATCH
        while length > 0:
            part = self._batch(start // size)[start % size:][:length]
            yield part
            start, length = start + len(part), length - len(part)


def _shard_writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, inner = _open(folder)
        writer = None
        ids, lengths, shard = [], [], 0
        for rows in batches:
            if writer is None and len(rows):
                encoder, name = tokens.worker_encoder(tokenizer), uuid.uuid4().hex
                sink = fs.open_output_stream(f"{inner}/tokens-{name}.arrow")
                writer, shard = SequenceWriter(sink, encoder.width), int(rows["shard"].iloc[0])
                end = end_id.to_bytes(encoder.width, "little")
            for doc, text in zip(rows["doc_id"], rows["text"]):
                found = np.frombuffer(encoder.encode(text) + end, writer.kind)
                writer.add(found)
                ids.append(None if pd.isna(doc) else int(doc))
                lengths.append(len(found))
        if writer is None:
            return
        writer.close()
        sink.close()
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        table = pa.table({"doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64())})
        with fs.open_output_stream(f"{inner}/docs-{name}.arrow") as out, pa.ipc.new_file(out, table.schema) as docs:
            docs.write_table(table, max_chunksize=65_536)
        yield pd.DataFrame({"shard": [shard], "tokens_file": [f"{folder}/tokens-{name}.arrow"], "docs_file": [f"{folder}/docs-{name}.arrow"],
                            "n_tokens": [writer.total], "n_docs": [len(ids)]})
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode (doc_id, text) into shards under `folder`; returns the written manifest, a row for each shard.

    Shards are ranges of doc_id, so a source with many documents is split like any other; rows with equal
    ids stay together. NULL texts are empty documents of one end id; NULL ids come first. No rows: no shards.
    """
    fs, inner = _open(folder)
    fs.create_dir(inner, recursive=True)
    sized = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = sized.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").withColumn("shard", F.spark_partition_id())
    return written(ranged.mapInPandas(_shard_writer(folder, tokenizer, end_id), MANIFEST), "manifest")


def _read_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for shards in batches:
        for shard in shards.itertuples():
            reader = SequenceReader(shard.tokens_file)
            fs, inner = _open(shard.docs_file)
            docs = pa.ipc.open_file(fs.open_input_file(inner))
            for k in range(docs.num_record_batches):
                table = docs.get_batch(k).to_pandas(integer_object_nulls=True)
                sums = []
                for start, length in zip(table["start"], table["length"]):
                    crc = 0
                    for part in reader.slices(start, length):
                        crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                    sums.append(crc)
                yield pd.DataFrame({"doc_id": table["doc_id"], "start": table["start"] + shard.before,
                                    "n_tokens": table["length"], "ids_crc32": sums})


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start (ids before it in all shards), n_tokens with the end id, and
    the CRC-32 of its ids as 32-bit integers."""
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = manifest.withColumn("before", before)  # one row for each shard
    return placed.repartition(max(1, manifest.count()), "shard").mapInPandas(
        _read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files_at(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of every text of `documents` and read the files back. The tokenizer file defaults to
    byte_bpe_50k.json in the folder named by TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), scratch_path(spark, "tokens"), tokenizer, end_id))
