"""Turn a table of documents into packed training sequences, stage by stage.

Reject junk, delete passages that stand in an earlier document, keep one of each
group of near-duplicates, mix the sources to their target weights, and pack the
result. Each stage is written to the shared folder and read back, so a job that
loses machines repeats only the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitrating.llm.line_dedup import delete_repeated_runs
from pitrating.llm.mixing import mix_sources
from pitrating.llm.near_duplicates import keep_one_per_class
from pitrating.llm.packing import pack_documents, read_ranks
from pitrating.llm.quality import fit_quality_if_labelled, score_quality
from pitrating.llm.queries import tokenizer_file
from pitrating.session import new_output_dir


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly good ones."""
    model = fit_quality_if_labelled(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, docs.columns).filter("predicted = 1").select(*docs.columns)


def delete_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones. Those that held nothing else go."""
    cleaned = delete_repeated_runs(docs).filter("deleted_lines = 0 or text != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return keep_one_per_class(docs)


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out towards the target weight of their source, in random order."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences."""
    return pack_documents(docs, read_ranks(tokenizer_file("byte_bpe_50k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", reject_junk),
    ("line dedup", delete_repeats),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", weigh_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
