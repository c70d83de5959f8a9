"""Jobs over the corpus tables: each applies one operator to a whole table.

Functions take a Spark session and the folder with the Parquet tables
``documents``, ``pages``, ``labels`` and ``embeddings``.  Results carry digests where the
full output (texts, files) is too large to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.config import run_folder
from scanlake.llm import (
    divergence,
    exact_duplicates,
    fingerprints,
    hard_negatives,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    repeated_passages,
    token_store,
    toxicity,
    web_text,
)
from scanlake.llm.common import read_table
from scanlake.llm.tokens import tokenizer_path


def _joined(spans, kinds: tuple[str, ...]):
    """Spans of some kinds as ``kind:start:end``, joined by commas in their order."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts, all spans, and a digest of the basic kinds."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("spans"), pii.BASE_KINDS), 256).alias("base_sha256"),
                        _joined(F.col("spans"), pii.KINDS).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return web_text.extract_main_text(read_table(spark, folder, "pages")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut and packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document has."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and quality verdict, with documents labelled good as trusted text."""
    trusted = read_table(spark, folder, "labels").filter("quality = 1 and doc_id is not null")
    return quality.judge_quality(read_table(spark, folder, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "score")


def _held_out():
    """Every fifth document by a checksum of its id: never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").filter(~_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a token store and report what it holds."""
    path = run_folder(spark, "token-store", stable=False)
    token_store.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return token_store.read_token_counts(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix of sources takes each document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    found = fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        "near_edited", "near_next", "edited_within")


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each language's sources lies apart, and by which terms."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    Every seventh vector takes the next label, as a stand-in for mistakes of labelling.
    """
    rows = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, folder, "documents"))
