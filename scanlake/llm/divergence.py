"""How far the word use of a language's sources lies apart, and by which terms.

Terms are runs of letters, A to Z in lower case; everything outside ASCII
counts as a letter.  A language keeps the terms that enough of its documents
have.  A term's share in a source is its count plus one, over all counts plus
one each, in billionths and rounded down, so a term that a source lacks has a
small share too and all sums are whole numbers.  Two sources differ by the
sum of ``(p - q)^2 / q`` over all kept terms of their language.

Each source's counts are kept as arrays of (term id, count), sorted and cut
into shards of bounded length.  For every pair of sources a task merges two
such arrays: the shorter one's ids are searched in the longer one, and terms of
both, of one, and of neither are priced in both directions.

Null texts, languages and sources count as empty text.  Repeated rows count
each time.  A source without terms still takes part; in a language without
kept terms all differences are 0.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.llm.common import save, slices

UNIT = 1_000_000_000
#: Letters to lower case, other ASCII characters to spaces, the rest as it is.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
COUNTS = "lang string, source string, term string, n long, docs long"
PRICES = "lang string, a string, b string, ab long, ba long, priced long"


def term_counts(docs: DataFrame, most_terms: int = 400_000) -> DataFrame:
    """Occurrences and documents of each term per ``lang`` and ``source``, added up inside the tasks first.

    A task passes its counts on once it holds ``most_terms``.
    """
    def rows(found):
        for (lang, source), (all_, docs_) in found.items():
            size = len(all_)
            columns = [pa.repeat(lang, size), pa.repeat(source, size), pa.array(all_, pa.binary()).cast(pa.string()),
                       np.fromiter(all_.values(), np.int64, size),
                       np.fromiter(map(docs_.__getitem__, all_), np.int64, size)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                             names=["lang", "source", "term", "n", "docs"])

    def count(batches):
        found = defaultdict(lambda: (Counter(), Counter()))
        for batch in slices(batches, 100):
            texts = defaultdict(list)
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts[lang, source].append(text.encode().translate(LETTERS).split())
            for group, words in texts.items():
                all_, docs_ = found[group]
                all_.update(chain.from_iterable(words))
                docs_.update(chain.from_iterable(map(set, words)))
            if sum(len(all_) for all_, _ in found.values()) >= most_terms:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    # Tasks have added up their own rows, so sums are only worth while after the shuffle.
    return docs.mapInArrow(count, COUNTS).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n, total, terms):
    """A term's share in billionths, from its count, the sum of all counts and the number of terms."""
    above = (n.cast("decimal(20,0)") + 1) * UNIT
    return 1 + F.call_function("div", above, F.greatest(total + terms, F.lit(1)))


def shares(n: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The same for an array of counts: a division in steps of a thousand, so that no number grows too large."""
    whole = total + terms
    out, rest = np.divmod(n + 1, whole)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + step
    return out + 1


def difference(p, q):
    return (p - q) * (p - q) // q


def merge_counts(a: tuple, b: tuple, terms: int) -> tuple[int, int, int]:
    """Differences from ``a`` to ``b`` and back over the terms that either has, and their number.

    ``a`` and ``b`` are (sorted term ids, counts, sum of the source's counts).
    """
    (ids, n, total), (ids_, n_, total_) = a, b
    if len(ids) > len(ids_):
        back, there, priced = merge_counts(b, a, terms)
        return there, back, priced
    at = np.searchsorted(ids_, ids)
    both = np.zeros(len(ids), bool)
    inside = at < len(ids_)
    both[inside] = ids_[at[inside]] == ids[inside]
    p, q = shares(n, total, terms), np.repeat(shares(np.zeros(1, np.int64), total_, terms), len(ids))
    q[both] = shares(n_, total_, terms)[at[both]]
    alone = np.ones(len(ids_), bool)
    alone[at[both]] = False
    q_, p_ = shares(n_[alone], total_, terms), shares(np.zeros(1, np.int64), total, terms)
    there = difference(p, q).sum() + difference(p_, q_).sum()
    back = difference(q, p).sum() + difference(q_, p_).sum()
    return int(there), int(back), len(ids) + int(alone.sum())


def price_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the arrays of ``a`` and ``b`` for every pair and shard: rows of ``PRICES``."""
    def price(key, left_, right_):
        lang, a, b = (k.as_py() for k in key[:3])
        total, total_, terms = (k.as_py() for k in key[4:])
        arrays = []
        for table, whole in ((left_, total), (right_, total_)):
            found = table["counts"].combine_chunks().flatten() if table.num_rows else None
            ids, n = ([] if found is None else found.field(c) for c in ("term_id", "n"))
            arrays.append((np.asarray(ids, np.int64), np.asarray(n, np.int64), whole))
        values = [lang, a, b, *merge_counts(*arrays, terms)]
        return pa.table({c.split()[0]: [v] for c, v in zip(PRICES.split(", "), values)})

    keys = ["lang", "a", "b", "shard", "total", "total_", "terms"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(price, PRICES)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, terms_per_shard: int = 100_000,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has the difference of each source from every other one of its language; part ``term``
    the ``top_terms`` terms that a source has more of than its language and that differ most.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = save(term_counts(texts), "divergence-counts")
    kept = save(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                .filter(F.col("docs") >= min_docs).withColumn("term_id", F.monotonically_increasing_id()),
                "divergence-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = save(counts.select("lang", "source", "term", "n").join(kept.drop("docs"), ["lang", "term"]), "divergence-used")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = save(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                  .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]), "divergence-groups")

    shard = F.pmod(F.xxhash64("term_id"), F.ceil(F.col("terms") / terms_per_shard))
    arrays = used.join(groups.select("lang", "source", "terms"), ["lang", "source"]) \
        .groupBy("lang", "source", shard.alias("shard")) \
        .agg(F.array_sort(F.collect_list(F.struct("term_id", "n"))).alias("counts"))
    other = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_"))
    pairs = groups.withColumnRenamed("source", "a").join(other, "lang").filter("a < b") \
        .select("lang", "a", "b", "total", "total_", "terms")
    left, right = (pairs.join(arrays.withColumnRenamed("source", side), ["lang", side]) for side in ("a", "b"))
    priced = save(price_pairs(left, right.toDF(*right.columns)).groupBy("lang", "a", "b")
                  .agg(*[F.sum(c).alias(c) for c in ("ab", "ba", "priced")]), "divergence-pairs")
    # Terms that neither source has all differ alike.
    p, q = (share(F.lit(0), F.col(c), F.col("terms")) for c in ("total", "total_"))
    absent = F.when(F.col("terms") > 0, F.col("terms") - F.coalesce("priced", F.lit(0))).otherwise(0)

    def whole(value: str, p, q):
        rest = F.when(absent > 0, absent * F.call_function("div", (p - q) * (p - q), q)).otherwise(0)
        return (F.coalesce(F.col(value), F.lit(0)) + rest).alias("value")

    both = pairs.join(priced, ["lang", "a", "b"], "left")
    pair_rows = both.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"),
                            whole("ab", p, q)) \
        .union(both.select("lang", "b", F.lit("pair"), "a", whole("ba", q, p)))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(by_value)
    p, q = F.col("p"), F.col("q")
    term_rows = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")).filter("p > q").select(
        "lang", "source", "part", "item", F.call_function("div", (p - q) * (p - q), q).alias("value"))
    return pair_rows.withColumn("rank", rank).union(
        term_rows.withColumn("rank", rank).filter(F.col("rank") <= top_terms))
