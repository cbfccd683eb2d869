"""Mix sources to target weights: certain whole copies first, then a Pareto order sample for the rest.

Every source gets a share of the mix by its weight, at most `most` times its own size; what it cannot use goes
to the others. Its documents are then due so many copies each, documents of a higher preference more. The whole
number of copies is certain. For the fraction left, p, documents are ranked by random odds divided by inclusion
odds, (u / (1 - u)) / (p / (1 - p)), and taken in that order until the source's target is reached. The sample
thus has a fixed size in words, whatever the chances are.

No source is ever sorted as a whole: sums over fine steps of the rank tell in which step a source reaches its
target, and only the documents of that step are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.llm.shared import small_side, words_of, written
from cordillera.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
STEPS = 1 << 16
FRAGMENT_WORDS = 20


def shared_out(rows: DataFrame, amount: str, weight: str, most: str, by: Sequence[str] = ()) -> DataFrame:
    """Add `share`: the column `amount` dealt to the rows of each group by `weight`, none above its `most`.

    What exceeds a limit goes to the others by weight, until no share is above. In order of most / weight the
    rows at their limit come first; each row's own offer, if all before it are at theirs, is greatest at the
    first row below its limit, and that offer per weight holds for everyone.
    """
    group = Window.partitionBy(*by)
    before = group.orderBy(F.try_divide(F.col(most), F.col(weight)), most).rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum(most).over(before), F.lit(0.0))
    left = F.sum(weight).over(group) - F.coalesce(F.sum(weight).over(before), F.lit(0))
    offers = rows.withColumn("offer", F.try_divide(F.col(amount) - used, left))
    share = F.least(F.col(most), F.col(weight) * F.max("offer").over(group))
    return offers.withColumn("share", F.coalesce(share, F.lit(0.0))).drop("offer")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """(source, source_size, target) from `sizes` (source, words), one narrow row for each source."""
    per_source = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = per_source.select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"),
        (F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))).alias("amount"),
        (F.col("source_size") * F.lit(float(most))).alias("most"))
    return shared_out(weighed, "amount", "weight", "most").select("source", "source_size", F.col("share").alias("target"))


def with_copies(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
                preference: Column | None = None, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                most: int = 2, seed: int = 1) -> DataFrame:
    """Add how often the mix takes each document: source_size, target (its source's), copies and taken (copies x size).

    Sources in code-point order, NULL last, weigh `weights`, repeating. The mix has `share` times the words of all
    documents. `preference` is a percentage from 1 to 100 (NULL: 100): documents of 50 are due half the copies of
    others in their source, up to `most`. A source's taken words miss its target by less than one document's size.

    `docs` is read several times, so `size` should be a stored column. NULL sizes count as 0; documents of size 0
    take no words. Rows equal in id, source and size are taken alike; the same rows and seed give the same mix.
    Columns of `docs` named like an added one are replaced. A column `size` of any integer type will do.
    """
    chance = F.lit(100) if preference is None else F.greatest(F.lit(1), F.least(F.lit(100), F.coalesce(preference, F.lit(100))))
    words = F.greatest(F.lit(0), F.coalesce(F.col(size), F.lit(0))).cast("bigint")
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(source), words), 11) + 0.5) / F.lit(float(1 << 53))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source).alias("source"),
                       words.alias("words"), chance.cast("int").alias("chance"), u.alias("u"))

    levels = written(rows.groupBy("source", "chance").agg(F.sum("words").alias("words")), "levels")
    targets = source_targets(levels, weights, share, most).withColumnRenamed("source", "s")
    due = levels.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumns({
        "weight": F.col("words") * F.col("chance"), "most": F.col("words") * F.lit(float(most))})
    due = shared_out(due, "target", "weight", "most", ["source"]).withColumn(
        "copies", F.coalesce(F.try_divide(F.col("share"), F.col("words")), F.lit(0.0)))
    certain = F.sum(F.floor("copies") * F.col("words")).over(Window.partitionBy("source"))
    due = written(due.select(F.col("source").alias("s"), F.col("chance").alias("c"), "source_size", "target", "copies",
                             (F.col("target") - certain).alias("open")), "due")

    p = F.col("copies") - F.floor("copies")
    odds = F.col("u") / (1 - F.col("u")) * (1 - p) / p
    ranked = rows.join(small_side(due), F.col("source").eqNullSafe(F.col("s")) & (F.col("chance") == F.col("c"))).withColumn(
        "rank", F.when((p > 0) & (F.col("words") > 0), odds / (1 + odds))).withColumn("step", F.floor(F.col("rank") * STEPS))
    edges = written(_edges(ranked), "edges")
    out = ranked.join(small_side(edges.withColumnRenamed("s", "edge_of")), F.col("s").eqNullSafe(F.col("edge_of")), "left")
    # A source without an edge takes all its candidates.
    drawn = F.col("rank").isNotNull() & (
        F.col("edge").isNull() | (F.col("step") < F.col("edge")) | (F.col("rank") <= F.coalesce("last", F.lit(-1.0))))
    copies = (F.floor("copies") + drawn.cast("int")).cast("int")
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "copies": copies, "taken": copies * F.col("words")}
    return out.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added], *[v.alias(k) for k, v in added.items()])


def _edges(ranked: DataFrame) -> DataFrame:
    """For each source s: the step of the rank in which it reaches its target (edge), and the last rank taken there."""
    steps = ranked.filter("rank IS NOT NULL").groupBy("s", "step").agg(F.sum("words").alias("n"), F.first("open").alias("open"))
    upto = F.sum("n").over(Window.partitionBy("s").orderBy("step"))
    edge = (steps.withColumn("upto", upto).filter("upto >= open").groupBy("s", "open")
            .agg(F.min(F.struct("step", (F.col("upto") - F.col("n")).alias("before"))).alias("at")))
    edge = written(edge.select(F.col("s").alias("edge_of"), "at", F.col("open").alias("wanted")), "edge")
    inside = ranked.join(small_side(edge), F.col("s").eqNullSafe(F.col("edge_of")) & (F.col("step") == F.col("at.step")))
    each = inside.groupBy("s", "rank").agg(F.sum("words").alias("n"), F.first("at").alias("at"), F.first("wanted").alias("wanted"))
    # A document is taken if that brings the sum nearer to the target.
    middle = F.col("at.before") + F.sum("n").over(Window.partitionBy("s").orderBy("rank")) - F.col("n") / 2
    return each.withColumn("middle", middle).groupBy("s").agg(
        F.first("at.step").alias("edge"), F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("rank"))).alias("last"))


def repeated(mix: DataFrame) -> DataFrame:
    """The mix itself: each row of `with_copies` as often as it is taken, with `copy` numbered from 1."""
    return mix.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "taken")


def mixed_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole `documents` table: 150% of its words, fragments at half the chance of whole texts."""
    docs = read_table(spark, folder, "documents")
    sized = written(docs.select("doc_id", "source", F.size(words_of(F.col("text"), WORD)).cast("bigint").alias("size")), "sizes")
    preference = F.when(F.col("size") < FRAGMENT_WORDS, 50).otherwise(100)
    return with_copies(sized, preference=preference).select("doc_id", "size", "source_size", "target", "taken", "copies")
