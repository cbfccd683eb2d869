"""Pack documents into training sequences of several permitted lengths: variable-capacity best fit.

Longest pieces first, each goes to the open sequence it fills best. If none has room, a sequence is opened
at the length that costs least for each token that the remaining pieces could put into it. Training cost grows
faster than length, as every position attends to those before it, so a long sequence is opened only where it
is filled clearly better. Each sequence is finally cut down to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import os
import sys
from bisect import bisect_left, insort

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.llm.shared import written
from cordillera.llm.tokens import with_token_counts
from cordillera.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTHS = (2048, 4096, 8192)
SEQUENCE_COST = 64  # what a sequence costs besides its positions
ATTENTION_LENGTH = 65_536  # length at which attention costs as much as all else
GROUP_PIECES = 50_000


def _could_fill(falling: list[int], at: int, room: int) -> int:
    """Tokens that fit in `room` if the longest piece that fits always comes next. `falling` holds the negated sizes
    of all pieces, longest first; those before `at` are placed."""
    filled = 0
    while (at := bisect_left(falling, filled - room, at)) < len(falling):
        filled -= falling[at]
        at += 1
    return filled


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, int]]:
    """(sequence, offset) for each size, given in descending order and none above the longest length."""
    falling, opened, free, used, placed = [-size for size in sizes], 0, [], {}, []

    def cost(length: int, at: int) -> float:
        return (SEQUENCE_COST + length + length * length / ATTENTION_LENGTH) / _could_fill(falling, at, length)

    for at, size in enumerate(sizes):
        fits = bisect_left(free, (size, -1))
        if fits < len(free):
            room, sequence = free.pop(fits)
        else:
            room = min((c for c in lengths if c >= size), key=lambda c: (cost(c, at), c))
            sequence, opened = opened, opened + 1
        placed.append((sequence, used.get(sequence, 0)))
        used[sequence] = used.get(sequence, 0) + size
        if room > size:
            insort(free, (room - size, sequence))
    return placed


def _pack_group(lengths: tuple[int, ...]):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True]).reset_index(drop=True)
        placed = best_fit(group["length"].tolist(), lengths)
        group["sequence_id"] = [(int(group["g"].iloc[0]) << 32) + s for s, _ in placed]
        group["offset"] = [o for _, o in placed]
        filled = group.groupby("sequence_id")["length"].transform("sum")
        group["capacity"] = [min(c for c in lengths if c >= n) for n in filled]
        return group[["doc_id", "start", "length", "sequence_id", "offset", "capacity"]]
    return pack


def pack_documents(docs: DataFrame, length: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place whole documents (doc_id and an integer column `length`) in sequences of `lengths`.

    One row per piece: doc_id, start and length of the piece within the document, sequence_id, its offset
    in the sequence, and the sequence's capacity. A document longer than the longest permitted length is
    cut into pieces of that length and a rest; no token is dropped. Documents of NULL or no length need no
    place and give no row. Rows are dealt by hash into groups of bounded size that are packed separately.
    """
    lengths = tuple(sorted(lengths))
    top = lengths[-1]
    sized = docs.select("doc_id", F.col(length).cast("bigint").alias("n")).filter("n > 0")
    pieces = sized.select("doc_id", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / top))).alias("p"))
    pieces = written(pieces.select("doc_id", (F.col("p") * top).alias("start"),
                                   F.least(F.lit(top).cast("bigint"), F.col("n") - F.col("p") * top).alias("length"),
                                   F.monotonically_increasing_id().alias("row")), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    dealt = pieces.withColumn("g", F.pmod(F.xxhash64("row"), F.lit(groups))).drop("row")
    return dealt.groupBy("g").applyInPandas(
        _pack_group(lengths), "doc_id bigint, start bigint, length bigint, sequence_id bigint, offset bigint, capacity int")


def packed_sequences(docs: DataFrame, file: str | None = None) -> DataFrame:
    """Pack documents by their exact number of tokens, plus one end id each. The tokenizer `file` defaults to
    byte_bpe_50k.json in the folder named by TOKENIZER_DIR, as for token files."""
    file = file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = with_token_counts(docs.select("doc_id", "text"), file).select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens"))
    return pack_documents(written(counted, "lengths"), "n_tokens")  # written, so that no text is encoded twice


def packed_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of the whole `documents` table."""
    return packed_sequences(read_table(spark, folder, "documents"))
