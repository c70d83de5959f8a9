"""Quality rules from counts in the text and a likelihood ratio against trusted text.

Two word models are estimated over hashed n-grams: one from all documents,
one from all trusted ones.  A document's score is the mean, over its n-grams,
of the logarithm of the trusted model's probability over the corpus model's
(Xie et al. 2023, "Data selection via importance resampling"), so it does not
depend on length.  Instead of sampling, one threshold decides for every
document: the score that all but a small share of the trusted documents
reach, less a margin.

N-grams are single tokens and pairs, where a token is a run of letters and
digits or a run of other characters.  Everything is built from Spark's own
expressions.

A null or empty text has no words and fails the basic rules.  Other columns
are ignored; rows that repeat an id are judged one by one.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.common import SPACE_PATTERN, id_and_text, let, save, with_number_of_id

TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
SYMBOLS = "#*$%&|<>"
RUN = 8


def _positions(size: Column) -> Column:
    """0, 1, ... below ``size``; empty for 0 and less."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))


def covered_by_repeats(words: Column) -> Column:
    """How many words lie in ``RUN``-word windows that the text has twice or more."""
    def in_windows(starts: Column) -> Column:
        # Each start adds the words that the one before did not cover.
        state = F.struct(F.lit(0).alias("n"), F.lit(-RUN).alias("last"))
        return F.aggregate(starts, state, lambda s, at: F.struct(
            (s["n"] + F.least(F.lit(RUN), at - s["last"])).alias("n"), at.alias("last")))["n"]

    def repeated(found: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(found, a)["h"] == F.get(found, b)["h"], F.lit(False))
        at = F.filter(_positions(F.size(found)), lambda i: same(i, i - 1) | same(i, i + 1))
        return F.array_sort(F.transform(at, lambda i: F.get(found, i)["at"]))

    def count(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0) \
            .otherwise(in_windows(let(pairs, repeated)))

    def windows(hashes: Column) -> Column:
        return F.transform(_positions(F.size(hashes) - (RUN - 1)),
                           lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(RUN)]))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def text_counts(docs: DataFrame) -> DataFrame:
    """The basic counts of each text, with ``base_failed``; keeps ``text``."""
    text = F.col("text")
    words = F.filter(F.split(text, SPACE_PATTERN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "*",
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                      covered_by_repeats(w).cast("long").alias("n_repeat_words")))
        .alias("_w"),
        F.length(F.regexp_replace(text, SPACE_PATTERN, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select(*docs.columns, "_w.n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "_w.n_repeat_words").withColumn("base_failed", failed)


def ngram_buckets(text: Column, buckets: int) -> Column:
    """The hashed tokens and token pairs of a text."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))

    def both(h: Column) -> Column:
        pairs = F.transform(_positions(F.size(h) - 1), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1)))
        return F.transform(F.concat(h, pairs), lambda x: F.pmod(x, F.lit(buckets)).cast("int"))

    return let(F.transform(tokens, lambda t: F.xxhash64(t)), both)


def bounded_sample(ids: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the ids at most, the same on every run."""
    share = min(1.0, size / max(1, ids.count()))
    return ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)) \
        .distinct()


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> list[int]:
    """Hundredths of the log ratio of the trusted to the corpus model, per bucket.

    ``trusted`` has distinct ids.  They mark the documents without a shuffle of texts.
    """
    numbers = docs.select(F.col("doc_id").alias("id")).distinct().join(
        trusted.select(F.col("doc_id").alias("id"), F.lit(1).alias("number")), "id", "left").fillna(0, "number")
    marked = with_number_of_id(docs, save(numbers, "quality-trusted"), "doc_id", levels=2)
    trusted_text = F.when(F.col("_number") == 1, 1).alias("_trusted")
    counts = marked.select(F.explode(ngram_buckets(F.col("text"), buckets)).alias("b"), trusted_text) \
        .groupBy("b").agg(F.count(F.lit(1)).alias("all"), F.count("_trusted").alias("good")).collect()
    total, good = sum(r["all"] for r in counts), sum(r["good"] for r in counts)
    ratios = [0] * buckets
    if not good:
        return ratios
    for r in counts:
        # Five n-grams more in the proportion of the corpus keep the ratio
        # finite, and near 0 where trusted text says little.
        expected = good * r["all"] / total
        ratios[r["b"]] = round(100 * math.log((r["good"] + 5) / (expected + 5)))
    return ratios


def likelihood_score(text: Column, ratios: list[int]) -> Column:
    """Mean log ratio of a text's n-grams; 0 for a text without any."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<int>")

    def mean(grams: Column) -> Column:
        total = F.aggregate(grams, F.lit(0).cast("long"), lambda s, b: s + F.get(table, b))
        return F.when(F.size(grams) > 0, total / (100.0 * F.size(grams))).otherwise(0.0)

    return let(ngram_buckets(text, len(ratios)), mean)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, buckets: int = 16384,
                  reached_by: float = 0.99, margin: float = 0.1, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The basic counts, the ``score`` and the verdict ``kept`` of every document.

    ``trusted_ids`` (column ``doc_id``) names good documents.  Both models and
    the threshold come from all documents they stand for.  Without trusted
    documents only the basic rules decide.
    """
    texts = id_and_text(docs, id_col, text_col)
    trusted = trusted_ids.select(F.col("doc_id").cast("long")).filter("doc_id is not null").distinct()
    ratios = log_ratios(texts, trusted, buckets)
    scored = save(text_counts(texts).withColumn("score", likelihood_score(F.col("text"), ratios)).drop("text"),
                  "quality-scores")
    usual = scored.join(trusted, "doc_id", "left_semi") \
        .agg(F.percentile_approx("score", 1 - reached_by, 10_000)).first()[0]
    threshold = -math.inf if usual is None else usual - margin
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
