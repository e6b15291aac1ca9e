"""Prepare a corpus for training: from raw documents to packed token sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import exact_copies, ngram_join, packing, quality
from reelhouse.llm.queries import read, tokenizer_file
from reelhouse.session import new_work_dir


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose quality score reaches the model's threshold, learned from the folder's labels."""
    model = quality.fit_quality(docs, read(spark, folder, "labels"))
    return quality.good_texts(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.without_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return ngram_join.one_of_each(docs, n=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack_pieces(packing.cut_pieces(docs, tokenizer_file("word_bpe_49k.json"), size=2048, end_id=0), size=2048)


STAGES = [("quality classifier", drop_poor), ("exact dedup", drop_copies), ("n-gram Jaccard join", drop_similar), ("best-fit packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next one reads it."""
    docs = read(spark, folder, "documents")
    work = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
