"""From raw documents to training sequences: five stages, each written before the next one reads it.

`STAGES` lists (name, function); a function takes (spark, docs, folder) and returns a DataFrame. All but the
last return the columns of `documents`. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.llm.decontamination import without_contaminated
from cordillera.llm.language_id import fit, with_language
from cordillera.llm.near_duplicates import without_near_duplicates
from cordillera.llm.packing import packed_sequences
from cordillera.llm.repeated_spans import without_repeated_spans
from cordillera.llm.shared import written
from cordillera.tables import read_table


CERTAINTY = 0.7  # learned languages, mixed or not, lie above; other scripts far below


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose words belong to learned languages; texts that mix them stay, texts without letters go.

    Without labelled documents no language is learned, and every text with letters stays.
    """
    model = fit(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), "text")  # whatever the columns are called
    return with_language(rows, model).filter(F.col("certainty") >= CERTAINTY).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def passages_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep repeated passages only where they occur first; n_chars follows the text."""
    removed = "pieces_removed_" + "_".join(docs.columns)  # a name that no column has
    left = without_repeated_spans(docs, removed=removed)
    return left.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text").cast("bigint")).otherwise(
        F.col("n_chars"))).select(*docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", passages_once),
    ("benchmark decontamination", no_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    return docs
