"""Apply the operators to the tables of a folder: each function takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitrating.llm.language_id import detect_languages, fit_languages
from pitrating.llm.lexical_search import search_documents
from pitrating.llm.line_dedup import delete_repeated_runs
from pitrating.llm.mixing import mix_sources
from pitrating.llm.multi_index import approximate_neighbours
from pitrating.llm.near_duplicates import near_duplicate_classes
from pitrating.llm.packing import pack_documents, read_ranks
from pitrating.llm.page_text import extract_text
from pitrating.llm.quality import fit_quality_if_labelled, in_fold, score_quality
from pitrating.llm.token_counts import count_tokens, read_pieces
from pitrating.llm.voronoi_knn import exact_neighbours, scaled_vectors
from pitrating.llm.warc import read_archives, write_archives
from pitrating.llm.whitening import whiten
from pitrating.session import new_output_dir

FOLDS, HELD_OUT = 3, 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read them back: size, digest and kind of each page's record."""
    path = new_output_dir(spark, "warc")
    write_archives(_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return delete_repeated_runs(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without the held-out third of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold("doc_id", HELD_OUT, FOLDS)
    model = fit_quality_if_labelled(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), read_ranks(tokenizer_file("byte_bpe_50k.json")))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found of every twentieth vector, by inner product."""
    return approximate_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under a unigram reading of a public vocabulary."""
    return count_tokens(_table(spark, folder, "documents"), read_pieces(tokenizer_file("piece_bpe_32k.model")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or left out so that large sources are damped, in random order."""
    return mix_sources(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest whole-number inner products of every fiftieth vector, found exactly."""
    return exact_neighbours(scaled_vectors(_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0, 5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt without the held-out third of them."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold("doc_id", HELD_OUT, FOLDS)
    return detect_languages(docs, fit_languages(docs.filter(~held_out)), ["doc_id", held_out.alias("held_out")])


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every vector, fitted to each distinct vector once."""
    rows = whiten(_table(spark, folder, "embeddings"), components=4)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    rows = rows.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error", parts)
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)
