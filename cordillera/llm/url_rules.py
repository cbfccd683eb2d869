"""Judge pages by their URL: stated host rules first, then association rules mined from labelled pages.

FP-growth finds the combinations of URL tokens that often come with a bad label. A rule rests on a fixed number
of bad pages, whatever the size of the input, and its share of bad pages must be clearly above the overall one.
Tokens that always occur together, like the parts of one long path, are mined as one item: a page matches a rule if it
has a token of each of the rule's groups. Rules are indexed by the tokens of their rarest group; a page meets only
the rules listed under its own tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.llm.shared import lower_ascii, small_side, written
from cordillera.tables import read_table

# (verdict, host, path): a rule holds for the host and its subdomains where the path starts with the rule's.
HOST_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
BAD = "=bad"
BAD_PAGES = 10  # a rule rests on at least so many
CONFIDENCE = 0.5
DEVIATIONS = 3  # standard deviations between a rule's share of bad pages and the overall one


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A to Z lower-cased) and path; both are empty for NULL or a URL without `://`."""
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumn("host", lower_ascii(F.regexp_extract(text, found, 1))).withColumn(
        "path", F.regexp_extract(text, found, 2))


def _stated(rules: tuple, value: int | None) -> Column:
    """The longest rule that fits: its text, or the part at index `value`."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, host, path = rule
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        out = F.when(fits, F.lit(host + path if value is None else rule[value])).otherwise(out)
    return out


def tokens() -> Column:
    """Distinct tokens of host and path; numbers are left out, as they name single pages."""
    parts = F.regexp_extract_all(F.concat_ws("/", "host", "path"), F.lit(r"[^\x00-\x2C\x2E-\x2F:-@\[-`{-\x7F]+"), F.lit(0))
    return F.array_distinct(F.filter(parts, lambda t: ~t.rlike(r"^[0-9]+$")))


def mine_rules(labelled: DataFrame, bad_pages: int = BAD_PAGES, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules (groups, confidence) from pages with host, path and a boolean `bad`. A group holds tokens that occur on
    the same pages. None with fewer than `bad_pages` pages."""
    pages = written(labelled.select(F.monotonically_increasing_id().alias("page"), "bad", tokens().alias("tokens")), "labelled")
    total = pages.count()
    if total < bad_pages:
        return labelled.sparkSession.createDataFrame([], "groups array<array<string>>, confidence double")
    each = pages.select("page", "bad", F.explode_outer("tokens").alias("token"))
    places = each.filter("token IS NOT NULL").groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("page")).alias("x"), F.bit_xor(F.xxhash64("page", F.lit(1))).alias("y"))
    groups = written(places.filter(F.col("n") >= bad_pages).groupBy("n", "x", "y").agg(
        F.min("token").alias("item"), F.collect_set("token").alias("group")).select("item", "group"), "groups")
    named = each.join(small_side(groups.select(F.col("item").alias("token"), "item")), "token", "left")
    items = named.groupBy("page", "bad").agg(F.collect_list("item").alias("items"))
    baskets = written(items.select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")),
                      "baskets")
    support = (bad_pages - 0.5) / total  # half a page less, as the product is rounded up to whole pages
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    overall, matched = F.col("confidence") / F.col("lift"), F.col("support") * total / F.col("confidence")
    clear = F.col("confidence") - overall > DEVIATIONS * F.sqrt(overall * (1 - overall) / matched)
    kept = rules.filter((F.col("consequent")[0] == BAD) & clear).select("antecedent", "confidence")
    parts = kept.withColumn("item", F.explode("antecedent")).join(groups, "item")
    return written(parts.groupBy("antecedent", "confidence").agg(F.collect_list("group").alias("groups")).select("groups", "confidence"), "rules")


def judge(pages: DataFrame, labels: DataFrame, rules: tuple = HOST_RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule (the stated rule that fits, else NULL), verdict (`allow` or
    `block`: the stated rule's, else `block` where a mined rule matches) and confidence of the mined rule.

    `labels` (doc_id, quality, toxic) names pages by page_id; low quality and toxic pages are bad. Labels that
    are NULL do not count as bad. Repeated pages get equal verdicts; without labels no rule is mined.
    """
    parts = with_parts(pages.select("page_id", "url"))
    marks = labels.select(F.col("doc_id").alias("page_id"), F.coalesce((F.col("toxic") == 1) | (F.col("quality") == 0), F.lit(False)).alias("bad"))
    mined = mine_rules(parts.join(marks, "page_id"))
    urls = parts.select("host", "path", tokens().alias("tokens")).distinct()
    counts = urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    members = mined.withColumn("group", F.explode("groups")).withColumn("token", F.explode("group")).join(counts, "token")
    sizes = members.groupBy("groups", "confidence", "group").agg(F.sum("count").alias("count"))
    rarest = sizes.groupBy("groups", "confidence").agg(F.min_by("group", F.struct("count", "group")).alias("group"))
    index = small_side(written(rarest.select("groups", "confidence", F.explode("group").alias("token")), "index"))
    matched = (urls.withColumn("token", F.explode("tokens")).join(index, "token")
               .filter(F.forall("groups", lambda g: F.arrays_overlap(g, F.col("tokens"))))
               .groupBy("host", "path").agg(F.max("confidence").alias("confidence")))
    rule, verdict = _stated(rules, None), _stated(rules, 0)
    return parts.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"), "confidence")


def judged_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the whole `pages` table, with rules mined from the `labels` table."""
    return judge(read_table(spark, folder, "pages"), read_table(spark, folder, "labels"))
