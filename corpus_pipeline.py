"""Prepares a corpus of documents for language-model training.

Five stages run one after the other, each over all that the one before kept:
low quality goes, near copies are reduced to one, passages that repeat across
documents are cut, benchmark text is taken out, and the rest is encoded.
A stage takes the documents and returns them with the same columns; the last
adds the piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scadalake import storage
from scadalake.llm import chunk_dedup, jaccard_groups, phrase_index, quality_divergence, sentencepiece_codec
from scadalake.llm.key_filter import without
from scadalake.llm.pieces import Pieces
from scadalake.llm.queries import VOCABULARY

# Near copies share this much of their shingles of five words.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and read like prose, if their language is a supported one."""
    references = quality_divergence.language_references(docs)
    return docs.where(quality_divergence.quality(F.col("text"), references, language=F.col("lang"))["kept"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    with storage.scratch(spark) as scratch:
        groups = jaccard_groups.similar_groups(docs, scratch, size=NEAR_COPY_WORDS, percent=NEAR_COPY_PERCENT)
        copies = storage.materialize(groups.where("component <> key").select("key"), "near-copies")
    return without(docs, "doc_id", copies)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of nothing else go.

    The stored number of characters follows the text.
    """
    with storage.scratch(spark) as scratch:
        passages = storage.materialize(chunk_dedup.repeated_passages(docs, scratch), "passages")
    cut = chunk_dedup.remove_repeats(docs, passages)
    return cut.where(F.col("text") != "").withColumn("n_chars", F.char_length("text").cast("long"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark text makes up a twentieth or more."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    with storage.scratch(spark) as scratch:
        index = scratch.table(phrase_index.build_index(docs), "phrase-index")
        found = phrase_index.contamination(index, items)
        contaminated = storage.materialize(found.where("contaminated").select("key"), "contaminated")
    return without(docs, "doc_id", contaminated)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of each document, in the vocabulary file in the folder TOKENIZER_DIR."""
    pieces = Pieces.read(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")
    return sentencepiece_codec.encode(docs, pieces)


STAGES = [
    ("quality rules", keep_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
