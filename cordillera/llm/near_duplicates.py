"""Near-duplicate documents by bottom-k sketches of word shingles, confirmed on the full sets.

1. A document's set holds the 64-bit hashes of its distinct five-word shingles; fewer words make one
   shingle of all of them. Documents with equal sets form one class, and classes are compared, so
   thousands of exact copies cost as much as one document.
2. The sketch of a set is its k smallest hashes: one hash function serves as shingle identity and as
   random order. Inverted lists of the values that a short sketch retains count what classes have in common, and
   leave the classes that could have a partner at all.
3. Of those, inverted lists of their rarest shingles give candidates: two similar sets must share one of them.
   Frequent passages thus bring no candidates.
4. Lists are first tied to one central class each. Afterwards only pairs of different components are
   taken from a list, so a large group of copies never expands into all its pairs.
5. Sketches of the union estimate the similarity of each candidate; the full sets confirm it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.llm.shared import components, lower_words, small_side, word_runs, words_of, written
from cordillera.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
HEAD = 24
SKETCH = 256


def least_common(k: int, percent: int) -> int:
    """Retained values that two sketches of size k share at least, at a similarity of `percent`.

    The k smallest hashes of the union are a random sample of it; five standard deviations below the
    mean leaves out fewer than one true pair in a million.
    """
    share = percent / 100
    return max(1, math.floor(k * share - 5 * math.sqrt(k * share * (1 - share))))


def _needed(size: Column, k: int, percent: int) -> Column:
    """As `least_common`, for a set of `size`: small unions fit the sketch whole, so no margin is needed.

    A set just above that may have a partner inside it, with no more in common than the similarity asks for.
    """
    exact = F.ceil(size * percent / 100)
    return F.when(size * 100 <= k * percent, exact).otherwise(F.least(F.lit(least_common(k, percent)), exact)).cast("int")


def shingle_sets(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `shingles`: the sorted distinct shingle hashes of `text` (empty without words, or NULL text)."""
    runs = word_runs(lower_words(words_of(F.col(text), WORD)), words)
    return docs.withColumn("shingles", F.sort_array(F.array_distinct(runs)))


def _confirmed(pairs: DataFrame, sets: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
    x, y = F.slice("x", 1, k), F.slice("y", 1, k)
    union = F.slice(F.sort_array(F.array_union(x, y)), 1, k)
    seen = F.size(F.array_intersect(F.array_intersect(x, y), union))
    likely = both.withColumn("seen", seen).withColumn("of", F.least(F.size(F.array_union(x, y)), F.lit(k)))
    likely = likely.filter(F.col("seen") >= F.least(F.lit(least_common(k, percent)), F.ceil(F.col("of") * percent / 100)))
    common = likely.withColumn("common", F.size(F.array_intersect("x", "y")))
    return common.filter(F.col("common") * 100 >= (F.size("x") + F.size("y") - F.col("common")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets reach a similarity of `percent`, directly or through others.

    Returns one row per input row: doc_id, n_shingles (size of its set), component_id (the smallest
    doc_id of its group, itself included) and kept (doc_id is component_id). Documents without words
    or text are linked with nothing. Rows with equal ids count as documents of their own that happen to
    share a name; a NULL id is never the smallest, and is its own component when its group has no other.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = shingle_sets(rows).select(
        "doc_id", F.size("shingles").alias("n_shingles"), F.xxhash64("shingles").alias("k1"),
        F.xxhash64(F.lit(1), "shingles").alias("k2"), F.slice("shingles", 1, HEAD).alias("head"))
    sets = written(sets, "sketches")
    classes = written(
        sets.filter("n_shingles > 0").groupBy("k1", "k2").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("head").alias("head"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")

    # Classes whose head shares enough values with other heads.
    heads = classes.select("node", "n", F.explode("head").alias("v"))
    shared = heads.groupBy("v").agg(F.count("*").alias("c")).filter("c > 1").select("v")
    able = heads.join(shared, "v").groupBy("node").agg(F.count("*").alias("c"), F.first("n").alias("n"))
    able = written(able.filter(F.col("c") >= _needed(F.col("n"), HEAD, percent))
                   .join(classes.select("node", "first_id", "k1", "k2"), "node"), "candidates")

    # Their full sets, computed again from the text of the class's first document.
    ids = small_side(able.select("node", F.col("first_id").alias("doc_id"), "k1", "k2"))
    full = shingle_sets(rows.join(ids, rows.doc_id.eqNullSafe(ids.doc_id)).select("node", "k1", "k2", "text"))
    full = written(full.select("node", "shingles", (
        (F.xxhash64("shingles") == F.col("k1")) & (F.xxhash64(F.lit(1), "shingles") == F.col("k2"))).alias("own_text")), "sets")
    full = full.filter("own_text").select("node", "shingles")

    edges = _links(full, percent)
    groups = components(edges)
    first = classes.select("node", "k1", "k2", "first_id").join(groups, "node")
    smallest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    member = first.join(smallest, "component").select("k1", "k2", "component_id")
    return _assigned(sets, classes, member)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that tie together every group of similar sets (node, shingles).

    All sets order their shingles alike, rarest first. From the first one that two similar sets share, each has as many
    left as they must have in common. So a shingle is listed only for sets with that many left for some partner, and
    two sets are compared only over one that leaves enough for both. Values that no other set has count too: copies
    with many changes of their own drop out before any pair is made.
    """
    each = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("v"))
    frequency = each.groupBy("v").agg(F.count("*").alias("df")).filter("df > 1")
    shared = each.join(frequency, "v").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("df", "v"))).alias("shared"))
    own = F.col("n") - F.size("shared")
    listed = F.greatest(F.lit(0), F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - own).cast("int")
    lists = shared.select("node", "n", own.alias("own"), F.posexplode(F.slice("shared", F.lit(1), listed)).alias("i", "e"))
    lists = written(lists.select("node", "n", "own", (F.col("n") - F.col("own") - F.col("i")).alias("left"), F.col("e.v").alias("v")), "lists")

    # The class with the fewest values of its own is closest to the text that the others were made from.
    hubs = lists.groupBy("v").agg(F.min(F.struct("own", "node")).alias("hub"), F.count("*").alias("c")).filter("c > 1")
    star = lists.join(hubs, "v").select(F.col("node").alias("a"), F.col("hub.node").alias("b")).filter("a <> b")
    ties = written(_confirmed(star, sets, SKETCH, percent), "ties")

    labels = components(ties)
    labelled = (lists.join(labels, "node", "left")
                .withColumn("component", F.coalesce("component", "node")).select("node", "n", "left", "v", "component"))
    open_lists = labelled.groupBy("v").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo <> hi")
    rest = written(labelled.join(open_lists.select("v"), "v"), "open")
    a, b = rest.alias("a"), rest.alias("b")
    common = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent))
    pairs = a.join(b, (F.col("a.v") == F.col("b.v")) & (F.col("a.component") < F.col("b.component"))
                   & (F.least("a.left", "b.left") >= common))
    pairs = written(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(), "pairs")
    return ties.union(_confirmed(pairs, sets, SKETCH, percent))


def _assigned(sets: DataFrame, classes: DataFrame, member: DataFrame) -> DataFrame:
    """Each document with the smallest id of its class or, where linked, of its component."""
    best = classes.select("k1", "k2", "first_id").join(member, ["k1", "k2"], "left").select(
        "k1", "k2", F.coalesce("component_id", "first_id").alias("component_id"))
    found = sets.select("doc_id", "n_shingles", "k1", "k2").join(best, ["k1", "k2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents with one of each near-duplicate group left: the one with the smallest doc_id.

    Repeated rows (equal doc_id and text) count as copies, so one stays. Columns are kept as they are.
    """
    kept = near_duplicates(docs, percent=percent).filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table, at a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
