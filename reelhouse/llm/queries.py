"""Jobs over a folder of text tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import exact_copies as copies
from reelhouse.llm import decontamination, language_model, licenses, near_vectors, ngram_join, packing, quality, sampled_pieces, token_files, word_runs


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document belongs to the part that is never learned from."""
    return F.crc32(doc_id.cast("string")) % parts == 0


def sampled_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document, with whether they decode to its text."""
    found = sampled_pieces.encode_pieces(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "lossless", "ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = is_held_out(F.col("doc_id"), 5)
    model = quality.fit_quality(docs, labels.where(~held_out))
    found = quality.score_quality(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= model.share).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return ngram_join.similar_sets(read(spark, folder, "documents"), n=3, percent=90)


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, and list the documents as the files hold them."""
    path = token_files.write_token_files(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in as few sequences of 2048 as best-fit packing finds."""
    pieces = packing.cut_pieces(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), size=2048, end_id=0)
    return packing.pack_pieces(pieces, size=2048)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors.near_vectors(read(spark, folder, "embeddings"), least=0.93)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of nine tenths of the corpus."""
    docs = read(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"), 10)
    model = language_model.train_bigrams(docs.where(~held_out))
    found = language_model.score_texts(docs, model)
    return found.withColumns({"held_out": held_out, "train_tokens": F.lit(model.n_tokens).cast("long")})


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.find_licenses(read(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all that share its text: the last."""
    return copies.exact_copies(read(spark, folder, "documents"), keep="largest")


def word_run_digests(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs and its longest one, with digests of all runs and of the text without repeats."""
    found = word_runs.find_word_runs(docs)
    # The longest run; of several the first, then the one of the smallest period.
    order = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = found.withColumn("longest", F.array_max(order))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of the benchmark's items, and of which items."""
    found = decontamination.find_benchmarks(read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    found = found.withColumn("n_hit", n_hit)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
