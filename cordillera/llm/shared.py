"""Helpers the text operators share: written intermediates, measured broadcasts, words, components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordillera.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A side of at most this many narrow rows (a few tens of megabytes) may be broadcast.
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared checkpoint folder and read it back.

    The written table cuts the lineage: work done so far survives the loss of executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows (`df` should be a written table of narrow rows)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; letters of other alphabets stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: Column, pattern: str) -> Column:
    """All matches of `pattern` in text order; NULL text has no words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def lower_words(words: Column) -> Column:
    """`lower_ascii` for each word of an array; only words with a capital pay for the translation."""
    return F.transform(words, lambda w: F.when(F.lower(w) == w, w).otherwise(lower_ascii(w)))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` reads it, also inside other lambdas."""
    return F.get(F.transform(F.array(value), use), 0)


def word_runs(words: Column, n: int) -> Column:
    """64-bit hashes of every run of `n` consecutive words; fewer words make one run of all of them."""
    def runs(ws: Column) -> Column:
        starts = F.slice(ws, F.lit(1), F.greatest(F.size(ws) - (n - 1), F.least(F.size(ws), F.lit(1))))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, n)]))
    return bound(words, runs)


def components(edges: DataFrame) -> DataFrame:
    """Connected components: (node, component) for every node of `edges` (a, b), longs.

    The component is its smallest node. Large-star and small-star steps alternate until the links no
    longer change; a step only aggregates minima and joins them back, so a node with very many links
    is never gathered in one place. Each step's links are written, so none is computed twice.
    """
    links = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # `links` now holds (node, smaller neighbour); the small star ties all of a node's to the smallest.
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").filter("a <> b").distinct())
        links = written(links, "links")
        seen = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint")),
                         F.sum(F.hash("b", "a").cast("bigint"))).first()
        if seen == state:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        state = seen
