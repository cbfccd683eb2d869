"""Fill-in-the-middle texts: documents are cut in three at random lines and the middle is put last.

A document becomes pieces of bounded length, keyed by document and output position. One repartition with a sort
within the partitions brings them into output order, so that a text is written or digested piece by piece and never
held whole. To restore the documents, the same partitions are sorted again by the places that the marks in the
output give; nothing moves between machines a second time.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cordillera.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # of the parts in the original text
PIECE_CHARS = 1 << 14
BATCH_CHARS = 4 << 20
ABOUT = "n bigint, form string, prefix_chars bigint, middle_chars bigint"


def ends_of_lines(text: str, counts: tuple[int, int]) -> tuple[int, list[int]]:
    """The number of lines, and where the first `counts % (lines + 1)` of them end, in ascending order."""
    n = text.count("\n") + (text != "" and text[-1] != "\n")
    ends, at, line = [], 0, 0
    for wanted in sorted(c % (n + 1) for c in counts):
        while line < wanted:
            at = text.find("\n", at) + 1 or len(text)
            line += 1
        ends.append(at)
    return n, ends


def arranged(text: str, name: str, seed: int, rate: int, suffix_first: int) -> tuple[tuple, list[tuple[str, str]]]:
    """(lines, form, prefix_chars, middle_chars) and the parts of the output, each with its mark."""
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n, (a, b) = ends_of_lines(text, (one, two))
    if not text or three % 100 >= rate or any(m in text for m in MARKS):
        return (n, "plain", None, None), [("", text)]
    parts = [(PREFIX, text[:a]), (SUFFIX, text[b:]), (MIDDLE, text[a:b])]
    form = "spm" if four % 100 < suffix_first else "psm"
    return (n, form, a, b - a), [parts[1], parts[0], parts[2]] if form == "spm" else parts


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _batches(rows: Iterable[tuple], schema: pa.Schema, piece: int) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size; `piece` is the column that holds the text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[piece] or "") + 100
        if chars > BATCH_CHARS:
            yield _batch(held, schema)
            held, chars = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _once(rows: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
    """(copies, row) for the rows of one document: those of repeated documents lie side by side."""
    for _, same in groupby(rows, key=lambda r: r[2]):
        same = iter(same)
        first = next(same)
        yield 1 + sum(1 for _ in same), first


def infilled_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100,
                    suffix_first: int = 50) -> DataFrame:
    """The output texts in pieces: doc_id, version (hash of the text), at (place in the output), piece.

    Rows are in order within their partition, and a document lies in one partition. Row -1 of a document has no
    piece but tells about it: n (lines), form, prefix_chars and middle_chars (NULL for plain texts). `rate` percent of
    the documents are rearranged, `suffix_first` percent of these as suffix, prefix, middle (spm), others as prefix,
    suffix, middle (psm). Empty and NULL texts and texts that hold a mark stay plain. The cuts depend on `seed` and
    the document's id only; a NULL id counts as an empty name. Other columns of `docs` play no part.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType([keyed.schema["doc_id"], keyed.schema["version"]]).add("at", "long").add("piece", "string")
    schema = StructType(schema.fields + StructType.fromDDL(ABOUT).fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for name, version, whole in _rows(batches):
                about, parts = arranged(whole, "" if name is None else str(name), seed, rate, suffix_first)
                yield name, version, -1, None, *about
                at = 0
                for mark, part in parts:
                    part = mark + part
                    for start in range(0, len(part), PIECE_CHARS):
                        yield name, version, at, part[start:start + PIECE_CHARS], None, None, None, None
                        at += 1
        return _batches(pieces(), to_arrow_schema(schema), 3)
    return keyed.mapInArrow(cut, schema).repartition("doc_id", "version").sortWithinPartitions("doc_id", "version", "at")


def infilled_texts(docs: DataFrame, **settings) -> DataFrame:
    """doc_id, form and text of every document's output, for texts that fit in memory; settings as for the pieces."""
    pieces = infilled_pieces(docs, **settings)
    schema = StructType([pieces.schema["doc_id"], pieces.schema["form"]]).add("text", "string")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            for (name, _), rows in groupby(_rows(batches), key=lambda r: r[:2]):
                rows = list(_once(rows))
                copies, about = rows[0]
                yield from [(name, about[5], "".join(r[3] for _, r in rows[1:]))] * copies
        return _batches(texts(), to_arrow_schema(schema), 2)
    return pieces.mapInArrow(joined, schema)


def infilled_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every output text of `infilled_pieces`, and of the text restored from that output alone.

    One row for each document, repeated ones as often as they came: doc_id, n, form, prefix_chars, middle_chars,
    output_sha256, restored_sha256.
    """
    moved = StructType(list(pieces.schema.fields)).add("output_sha256", "string").add("copies", "long")
    about = StructType.fromDDL(ABOUT).add("output_sha256", "string").add("restored_sha256", "string")
    result = StructType([pieces.schema["doc_id"]] + about.fields)

    def digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest the pieces in output order; hand each on with its place in the original text."""
        def places() -> Iterator[tuple]:
            nothing = (None,) * 6
            for (name, version), rows in groupby(_rows(batches), key=lambda r: r[:2]):
                rows, digest, place = _once(rows), hashlib.sha256(), 0
                copies, first = next(rows)
                for _, (_, _, at, piece, *_) in rows:
                    digest.update(piece.encode())
                    if first[5] != "plain" and piece[:3] in PLACES:
                        place, piece = PLACES[piece[:3]], piece[3:]
                    yield name, version, (place << 40) + at, piece, *nothing
                yield *first, digest.hexdigest(), copies
        return _batches(places(), to_arrow_schema(moved), 3)

    def digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            for (name, _), rows in groupby(_rows(batches), key=lambda r: r[:2]):
                first, digest = next(rows), hashlib.sha256()
                for row in rows:
                    digest.update(row[3].encode())
                yield from [(name, *first[4:9], digest.hexdigest())] * first[9]
        return _batches(documents(), to_arrow_schema(result), 5)

    again = pieces.mapInArrow(digest_output, moved).sortWithinPartitions("doc_id", "version", "at")
    return again.mapInArrow(digest_restored, result)


def infilled_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """The whole `documents` table rearranged, with digests of the output and of the restored texts."""
    return infilled_digests(infilled_pieces(read_table(spark, folder, "documents")))
