"""Find benchmark passages in documents: a prefix-filtered join of word shingles, verified exactly.

Every run of 13 consecutive words of a benchmark item is a window; a shorter item is one window. For a
window to occur in a document, all of its three-word shingles must, so joining its rarest one is enough.
The corpus is read once for the shingles it shares with the benchmark. Their counts order them by rarity,
and the hits of each window's rarest shingle, shifted by its place in the window, are the only places
compared word by word. All steps are built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.llm.shared import bound, lower_words, small_side, word_runs, words_of, written
from cordillera.tables import read_table

# Letters, digits and everything beyond ASCII.
WORD = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 3


def _words(text: str) -> Column:
    return lower_words(words_of(F.col(text), WORD))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows: (window, words, items), `items` being the ids that contain it, as text."""
    words = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), _words(text).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(1)))
    each = words.filter(F.size("words") > 0).select(
        "item", F.explode(F.transform(starts, lambda s: F.slice("words", s, WINDOW_WORDS))).alias("words"))
    return each.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn(
        "window", F.monotonically_increasing_id())


def _hit_words(hits: Column) -> Column:
    """Words covered by intervals (start, end) in order of their start; overlaps count once."""
    return F.aggregate(
        hits, F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("n")),
        lambda a, h: F.struct(F.greatest(a["upto"], h["end"]).alias("upto"),
                              (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(a["upto"], h["start"]))).alias("n")),
        lambda a: a["n"])


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside any occurrence of a window), n_items and
    items_sha256 (of the ids of items with occurring windows, sorted as text and joined by commas), and
    contaminated (at least one word in twenty is hit).

    NULL or empty text has no words and is clean. Repeated rows get equal results. A NULL item id counts as
    an empty id. Without items, or without documents, nothing is hit.
    """
    return _judged(docs, items, doc_id, text).drop("version")


def _judged(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """As `contamination`, with `version`, a hash of the text that tells rows of equal ids apart."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    windows = written(item_windows(items), "windows")
    parts = written(windows.select("window", F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("of"),
                                   F.posexplode(word_runs(F.col("words"), SHINGLE_WORDS)).alias("at", "shingle")), "shingles")
    sizes = [r["of"] for r in parts.select("of").distinct().collect()]  # one to three values
    known = small_side(written(parts.select("shingle").distinct(), "known"))
    found = [rows.select("doc_id", "version", F.posexplode(word_runs(_words("text"), n)).alias("pos", "shingle"))
             .join(known, "shingle") for n in sizes or [SHINGLE_WORDS]]
    found = written(reduce(DataFrame.union, found), "found")

    rarity = found.groupBy("shingle").agg(F.count("*").alias("df"))
    rarest = parts.join(rarity, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "at", "shingle")).alias("least"))
    prefix = rarest.select("window", "least.at", "least.shingle").join(windows, "window")
    places = found.join(prefix, "shingle").withColumn("start", F.col("pos") - F.col("at")).filter("start >= 0")
    places = written(places.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "words", "items")).alias("places")), "places")

    ids = small_side(places.select(F.col("doc_id").alias("d"), F.col("version").alias("v")))
    texts = rows.join(ids, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left_semi")
    p = places.select(F.col("doc_id").alias("d"), F.col("version").alias("v"), "places")
    both = texts.dropDuplicates(["doc_id", "version"]).join(
        p, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")))
    exact = bound(_words("text"), lambda ws: F.filter(
        "places", lambda c: F.slice(ws, c["start"] + 1, F.size(c["words"])) == c["words"]))
    spans = F.sort_array(F.transform("exact", lambda c: F.struct(
        c["start"].alias("start"), (c["start"] + F.size(c["words"])).alias("end"))))
    ids_of = F.sort_array(F.array_distinct(F.flatten(F.transform("exact", lambda c: c["items"]))))
    hit = written(both.select("d", "v", exact.alias("exact")), "exact").select(
        "d", "v", _hit_words(spans).alias("n_hit"), ids_of.alias("ids"))

    counted = rows.select("doc_id", "version", F.size(words_of(F.col("text"), WORD)).cast("bigint").alias("n_words"))
    out = counted.join(hit, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return out.select("doc_id", "version", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("bigint").alias("n_items"),
                      F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                      ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated by any item; all columns stay as they are. Documents are
    told apart by id and text, so one without an id, or with a repeated one, takes no other along."""
    bad = _judged(docs, items).filter("contaminated").select(
        F.col("doc_id").alias("_bad_id"), F.col("version").alias("_bad_version")).distinct()
    bad = small_side(written(bad, "contaminated"))
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_bad_id")) & (F.xxhash64("text") == F.col("_bad_version")), "left_anti")


def contaminated_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole `documents` table."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
