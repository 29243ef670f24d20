"""From raw documents to packed training sequences: filter by quality, drop near-copies, tokenize and pack.

Each stage reads all that the one before it kept.  ``run`` writes every stage's result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import packing, quality_rules, simhash, unlabelled_learning
from farebox.llm.files import stored
from farebox.llm.jobs import vocabulary
from farebox.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the n-gram model."""
    model = quality_rules.fit(docs, read_table(spark, sf_dir, "labels"))
    # Columns travel under other names, so none can clash with those that the rules add.
    names = {c: c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)}
    kept = quality_rules.apply_rules(docs.toDF(*names.values()), model).where("kept")
    return kept.select(*(F.col(f"`{new}`").alias(old) for old, new in names.items()))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier learned from trusted and unlabelled text takes for good ones.

    It learns from all documents of the data folder: what earlier stages kept may hold too few bad ones to learn from.
    """
    _, weights = unlabelled_learning.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return unlabelled_learning.keep_good(docs, weights)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of fingerprints that are at most three bits apart.

    Rows are told apart by a number of their own, so repeated or null ids do no harm.  The numbers depend on how Spark
    splits the input, which can change between two reads, so they are stored once.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), words=3, bits=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every piece of text with its place in a sequence of at most 1,024 tokens."""
    pieces = stored(packing.cut_documents(docs, vocabulary(), 1024, end_id=2), "pieces")
    return packing.place_pieces(pieces, 1024).join(pieces.select("piece_id", "ids"), "piece_id").drop("piece_id")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
