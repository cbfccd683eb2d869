"""Remove passages that repeat across documents, also those that begin or end inside a sentence.

Texts are cut into pieces: sentences, and long sentences further before words whose checksum is the least of
some window of WINDOW words. Such cuts depend on the words around them only, so copies of a passage are cut alike
wherever they stand, and no piece of a long sentence has more than WINDOW words. A span is a shortest run of two
or more pieces that has at least 100 bytes; one starts and one ends at every piece. A passage of over 50 words of
usual length holds at least one. Spans with equal text anywhere in the corpus are occurrences of one passage; the
first (smallest doc_id, then position) stays, and the pieces that any other occurrence covers are removed.

Spans outnumber texts a hundred times, so they are never written as rows: each task packs the spans of many texts into
arrays by hash, and another task compares those of equal hashes.
"""

from __future__ import annotations

import re
import sys
import zlib
from array import array
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cordillera.llm.shared import small_side, written
from cordillera.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sentence with its closing marks and following white space; the sentences of a text join back to it.
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")
WORD = re.compile(r"\S+\s*|\s+")
WINDOW = 8
SPAN_BYTES = 100
WHITE = " \t\r\n"
SPANS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 500  # of a batch, turned into Python strings
BUCKET_BYTES = 16 << 20  # text whose spans are compared by one task, at most


def pieces(text: str) -> list[str]:
    """The pieces of `text`, which join back to it."""
    out = []
    for sentence in SENTENCE.findall(text):
        words = WORD.findall(sentence)
        if len(words) > WINDOW:
            marks = [crc32(w.rstrip().encode()) for w in words]
            start, least = 0, -1
            for i in range(len(words) - WINDOW + 1):
                end = i + WINDOW - 1
                if least < i:
                    least = min(range(end, i - 1, -1), key=marks.__getitem__)  # the last one of equals
                elif marks[end] <= marks[least]:
                    least = end
                if least > start:
                    out.append("".join(words[start:least]))
                    start = least
            out.append("".join(words[start:]))
        else:
            out.append(sentence)
    return out


def spans(text: str, least_bytes: int = SPAN_BYTES) -> list[tuple[int, int, int]]:
    """(at, n, span): first piece, number of pieces and hash of every span."""
    parts = [p.strip(WHITE).encode() for p in pieces(text)]
    sizes, runs = [len(p) for p in parts], set()
    start, total = 0, 0
    for end, size in enumerate(sizes):  # the shortest run that ends at each piece
        total += size
        while end - start > 1 and total - sizes[start] >= least_bytes:
            total -= sizes[start]
            start += 1
        if end > start and total >= least_bytes:
            runs.add((start, end - start + 1))
    end, total = 0, 0
    for start, size in enumerate(sizes):  # and the one that starts there
        while end < len(sizes) and (end - start < 2 or total < least_bytes):
            total += sizes[end]
            end += 1
        if end - start < 2 or total < least_bytes:
            break
        runs.add((start, end - start))
        total -= size
    return [(at, n, int.from_bytes(blake2b(b"\n".join(parts[at:at + n]), digest_size=8).digest(), "little", signed=True))
            for at, n in runs]


def _lasting(span: np.ndarray, doc: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """For occurrences in order of (span, doc, at): the index of each span's first one, and which others stay with it.

    Those are the first one itself and, in text that repeats itself, occurrences that overlap it.
    """
    opens = np.ones(len(span), bool)
    opens[1:] = span[1:] != span[:-1]
    first = np.flatnonzero(opens)[opens.cumsum() - 1] if len(span) else np.zeros(0, np.int64)
    return opens, (doc == doc[first]) & (at < end[first])


def _packer(least_bytes: int, buckets: int, schema: pa.Schema):
    """Spans of many texts at a time, packed by hash into `buckets` rows.

    Of a span that several of these texts hold, only the first occurrence goes on to be compared; the others come later
    than that in any case. So the most common passage brings one entry for each batch of texts, not one for each text.
    """
    def packed(held: list[tuple], runs: array) -> Iterator[pa.RecordBatch]:
        order = sorted(range(len(held)), key=lambda i: (held[i][0] is not None, held[i][0] or 0, held[i][1]))
        place = np.empty(len(held), np.int64)
        place[order] = np.arange(len(held))
        doc, at, n, span = np.frombuffer(runs, np.int64).reshape(-1, 4).T
        doc = place[doc]
        by_span = np.lexsort((at, doc, span))
        span, doc, at, end = span[by_span], doc[by_span], at[by_span], (at + n)[by_span]
        opens, stays = _lasting(span, doc, at, end)
        whole = np.maximum.reduceat(np.where(stays, end, 0), np.flatnonzero(opens)) if len(span) else end
        # Entries without a span are known to come later than another.
        later = ~stays
        span, doc, at, end = (np.concatenate(c) for c in (
            (span[opens], span[later]), (doc[opens], doc[later]), (at[opens], at[later]), (whole, end[later])))
        known = np.arange(len(span)) >= opens.sum()
        bucket = span % buckets
        by_place = np.lexsort((at, doc, known, bucket))
        cuts = np.searchsorted(bucket[by_place], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            some = by_place[cuts[b]:cuts[b + 1]]
            docs, local = np.unique(doc[some], return_inverse=True)
            places = np.stack([local, at[some], end[some]]).astype("<u4")
            row = [[int(b)], [[held[order[d]][0] for d in docs]], [[held[order[d]][1] for d in docs]],
                   [span[some][~known[some]].astype("<i8").tobytes()], [zlib.compress(places.tobytes(), 1)]]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, int] = {}
        runs = array("q")  # text number, at, n and span of one after another; as tuples they would take five times the memory
        parts = (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE))
        for part in parts:
            for name, version, text in zip(*[c.to_pylist() for c in part.columns]):
                if (name, version) not in held:
                    for run in spans(text, least_bytes):
                        runs.extend((len(held), *run))
                    held[name, version] = len(held)
                if len(runs) > 4 * SPANS_AT_ONCE:
                    yield from packed(list(held), runs)
                    held, runs = {}, array("q")
        yield from packed(list(held), runs)
    return pack


def _later_runs(schema: pa.Schema):
    """For one bucket: the runs that repeat an earlier occurrence, as at * 2**32 + end, with their documents.

    Each run is a row. Rows that gather a document's runs would grow with the number of buckets too, not only with the text.
    """
    def find(rows: pa.Table) -> pa.Table:
        names, versions = (pa.concat_arrays([c.flatten() for c in rows[k].chunks]) for k in ("names", "versions"))
        ranks = [pc.rank(c, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
                 for c in (names, versions)]
        order = ranks[0] * (len(names) + 1) + ranks[1]
        columns, base = [], 0
        for count, span, places in zip(pc.list_value_length(rows["names"]).to_pylist(), rows["spans"].to_pylist(), rows["places"].to_pylist()):
            doc, at, end = np.frombuffer(zlib.decompress(places), "<u4").reshape(3, -1).astype(np.int64)
            columns.append((np.frombuffer(span, "<i8"), doc + base, at, end))
            base += count
        compared = [np.concatenate([c[i][:len(c[0])] for c in columns]) for i in range(4)]
        known = [np.concatenate([c[i][len(c[0]):] for c in columns]) for i in range(1, 4)]
        span, doc, at, end = compared
        by_span = np.lexsort((at, order[doc], span))
        span, doc, at, end = (c[by_span] for c in compared)
        later = ~_lasting(span, order[doc], at, end)[1]
        doc, at, end = (np.concatenate(pair) for pair in zip((doc[later], at[later], end[later]), known))
        return pa.Table.from_arrays([names.take(pa.array(doc)), versions.take(pa.array(doc)), pa.array((at << 32) + end)], schema=schema)
    return find


@F.arrow_udf(ArrayType(LongType()))
def _merged(runs: pa.Array) -> pa.Array:
    """Runs without overlaps, in order."""
    out = []
    for some in runs:
        some = np.sort(some.values.to_numpy())
        at, end = some >> 32, np.maximum.accumulate(some & 0xFFFFFFFF)
        opens = np.append(True, at[1:] > end[:-1])
        out.append((at[opens] << 32) + end[np.append(np.flatnonzero(opens)[1:], len(at)) - 1])
    return pa.array(out, pa.list_(pa.int64()))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Texts without the pieces in the runs `removed`; NULL where nothing is removed."""
    def left(text: str, runs: np.ndarray) -> str:
        parts, kept, at = pieces(text), [], 0
        for run in map(int, runs):
            kept += parts[at:run >> 32]
            at = run & 0xFFFFFFFF
        return "".join(kept + parts[at:])
    return pd.Series([None if runs is None else left(t, runs) for t, runs in zip(texts, removed)], dtype=object)


def later_runs(docs: DataFrame, least_bytes: int = SPAN_BYTES) -> DataFrame:
    """doc_id, version (hash of the text) and run: a row for every span that repeats an earlier passage."""
    name = docs.schema["doc_id"].dataType
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").filter("text IS NOT NULL")
    size = keyed.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    packed = StructType().add("bucket", "long").add("names", ArrayType(name)).add("versions", ArrayType(LongType())).add(
        "spans", "binary").add("places", "binary")
    found = StructType().add("doc_id", name).add("version", "long").add("run", "long")
    buckets = max(size // BUCKET_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = keyed.mapInArrow(_packer(least_bytes, buckets, to_arrow_schema(packed)), packed)
    return rows.groupBy("bucket").applyInArrow(_later_runs(to_arrow_schema(found)), found)


def repeated_runs(docs: DataFrame, least_bytes: int = SPAN_BYTES) -> DataFrame:
    """doc_id, version (hash of the text) and runs: the pieces of each document that repeat an earlier passage."""
    return later_runs(docs, least_bytes).groupBy("doc_id", "version").agg(F.collect_list("run").alias("runs")).select(
        "doc_id", "version", _merged("runs").alias("runs"))


def without_repeated_spans(docs: DataFrame, least_bytes: int = SPAN_BYTES, removed: str = "n_removed") -> DataFrame:
    """Documents (doc_id, text, ...) with every repeated passage left only where it occurs first.

    All columns stay; the column `removed` is added, or replaced, with the number of pieces taken out. NULL and empty
    texts, and texts of one piece, stay as they are. A text that only repeats others becomes empty. Rows with equal
    doc_id and text are one document. A very long text is held whole by the task that reads it, with its spans.
    """
    runs = written(repeated_runs(docs, least_bytes), "repeated").select(F.col("doc_id").alias("of"), "version", "runs")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    out = rows.join(small_side(runs), F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("row.text") == F.col("version")), "left")
    left = _without(F.when(F.col("runs").isNotNull(), F.col("row.text")), F.col("runs"))
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(left)
    count = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, run: n + run.bitwiseAND(0xFFFFFFFF) - F.shiftright(run, 32))
    return out.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != removed],
                      F.coalesce(count, F.lit(0)).cast("int").alias(removed))


def documents_without_repeated_spans_at(spark: SparkSession, folder: str) -> DataFrame:
    """The whole `documents` table with repeated passages removed: doc_id, text, n_removed."""
    return without_repeated_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
