"""The operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and covers the whole table it reads:
``documents``, ``pages``, ``benchmark`` or ``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scadalake import storage
from scadalake.llm import (
    chunk_dedup,
    html_wrappers,
    jaccard_groups,
    mixing,
    phrase_index,
    prefix_trie,
    quality_divergence,
    sentencepiece_codec,
    token_counts,
    warc,
)
from scadalake.llm.pieces import Pieces

# The vocabulary file of the token queries, in the folder that TOKENIZER_DIR names.
VOCABULARY = "piece_bpe_32k.model"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _vocabulary() -> Pieces:
    return Pieces.read(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text again."""
    pieces = _vocabulary()
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    # Written in between, so that no executor runs the workers of both directions at once.
    encoded = storage.materialize(sentencepiece_codec.encode(docs, pieces, keep=["doc_id", "digest"]), "piece-ids")
    decoded = sentencepiece_codec.decode(F.col("piece_ids"), pieces)
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (F.md5(decoded) == F.col("digest")).alias("round_trip"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, language distances and quality verdict of every document."""
    docs = _read(spark, data_dir, "documents")
    references = quality_divergence.language_references(docs)
    return docs.select("doc_id", quality_divergence.quality(F.col("text"), references, language=F.col("lang")).alias("quality")).select("doc_id", "quality.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items found.

    The digest is the SHA-256 of the comma-joined item ids in string order.
    """
    with storage.scratch(spark) as scratch:
        index = scratch.table(phrase_index.build_index(_read(spark, data_dir, "documents")), "phrase-index")
        found = storage.materialize(phrase_index.contamination(index, _read(spark, data_dir, "benchmark")), "contamination")
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of four-word shingles are at least 85 % alike, by connected group."""
    with storage.scratch(spark) as scratch:
        found = storage.materialize(jaccard_groups.similar_groups(_read(spark, data_dir, "documents"), scratch), "similar-groups")
    return found.select(F.col("key").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    with storage.scratch(spark) as scratch:
        passages = storage.materialize(chunk_dedup.repeated_passages(docs, scratch), "passages")
    return chunk_dedup.remove_repeats(docs, passages, removed="n_removed_words")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces every document has."""
    return _read(spark, data_dir, "documents").select("doc_id", token_counts.token_count(F.col("text"), _vocabulary()).alias("n_pieces"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url", "html")
    wrappers = storage.materialize(html_wrappers.infer_wrappers(pages), "wrappers")
    articles = html_wrappers.extract_articles(pages, wrappers)
    return articles.withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as read back from WARC archives, in which equal pages are stored once."""
    pages = warc.mark_revisits(_read(spark, data_dir, "pages").select("page_id", "url", "html"))
    with storage.scratch(spark) as scratch:
        streams = scratch.table(warc.write_archives(pages, scratch.location("warc-streams"), level=1), "warc-files")
        index = scratch.table(warc.normalise(streams, scratch.location("warc")), "warc-index")
        records = storage.materialize(warc.read_records(index), "warc-records")
    return records.withColumnRenamed("key", "page_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, which weigh 1, 2, 3, 1, ... by name."""
    with storage.scratch(spark) as scratch:
        mixed = storage.materialize(mixing.mix(_read(spark, data_dir, "documents"), scratch), "mix")
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def prefix_tree(paths: DataFrame, scratch: storage.Scratch) -> DataFrame:
    """Every node of the prefix tree of stored conversation paths, named after its smallest conversation.

    ``ends_sha256`` is the SHA-256 of the comma-joined ids, in ascending order, of
    the conversations that end at the node.
    """
    nodes = prefix_trie.prefix_nodes(paths, scratch).join(prefix_trie.key_list_digests(paths), "node", "left")
    return nodes.select(
        F.col("first_key").alias("conv_id"),
        "depth",
        F.col("parent_first_key").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
