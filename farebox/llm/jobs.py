"""Ready-to-run jobs over a folder of Parquet tables: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, ngram_trie, packing, pivot_index, quality_rules, simhash, token_files, unlabelled_learning, warc
from farebox.llm.files import stored
from farebox.session import new_work_dir
from farebox.tables import read_table


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read back where each one lies."""
    folder = new_work_dir(spark, "token-ids")
    index = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, vocabulary())
    return token_files.read_token_files(index).withColumnRenamed("key", "doc_id")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; the place of every piece with its ids' checksum."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    pieces = packing.cut_documents(documents, vocabulary(), 1024, end_id=2).withColumn("ids_crc32", F.crc32("ids"))
    return packing.place_pieces(stored(pieces, "pieces"), 1024).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of fingerprints at most three bits apart."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=3, bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded text."""
    coded = bpe.encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all documents, learned without the labels of a held-out quarter of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    found = unlabelled_learning.classify(read_table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and the calibrated n-gram model's verdict for all documents."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = quality_rules.fit(documents, read_table(spark, data_dir, "labels"))
    return quality_rules.apply_rules(documents, model).drop("text")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, normalise these and read every record back through its index."""
    marked = warc.mark_revisits(read_table(spark, data_dir, "pages"))
    whole = stored(warc.write_archives(marked, new_work_dir(spark, "archives")), "archives")
    return warc.read_pages(stored(warc.normalise(whole, new_work_dir(spark, "archives")), "archives"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of all documents under a model of those whose id is not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = ngram_trie.train(documents.where(~F.coalesce(held_out, F.lit(False))), new_work_dir(spark, "ngrams"))
    return ngram_trie.score(documents, *model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                      "train_tokens", "base_score", "score")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of all vectors whose cosine is at least 0.9."""
    return pivot_index.near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
