"""Mix sources to target weights by systematic sampling of whole documents.

A source's share of all words follows its weight, but no source is repeated
more than ``max_repeats`` times: what a small source cannot give is shared
again among the others by weight.  Within a source, documents stand in order
of size; each adds its expected number of copies to a running sum that
starts at one random offset, drawn from the source's name so that reruns
agree, and is emitted once for each whole number the sum crosses.  Because
equal sizes stand together, the words taken miss the target by no more than
about one large document.  A few further copies of ever smaller documents, or
a few copies less, close that gap.

Documents without text have size 0 and are never needed; they are taken as
often as the running sum says.  A null source is a source of its own, last
in order.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.llm.common import SPACE_PATTERN, rank_in_class, save, with_number_of_id


def word_count(text: str = "text"):
    """Number of words in a text column, 0 for null."""
    trimmed = F.regexp_replace(F.col(text), rf"^{SPACE_PATTERN}|{SPACE_PATTERN}$", "")
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACE_PATTERN))) \
        .otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words to take per source, from one row per ``source`` with ``source_size``.

    Weights go to the sources in order of name (null last), repeating.  The
    capped sources are found by their ratio of cap to weight: with sources in
    that order, those at the front reach their cap while the share per unit
    of weight, left for the rest, is still above it.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    at = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (at + 1).cast("int"))
    caps = sizes.select("source", "source_size", weight.alias("weight"),
                        (F.col("source_size") * max_repeats).cast("double").alias("cap"))
    ordered = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = caps.withColumn("level", left / F.sum("weight").over(after))
    # The first source whose cap is not reached sets the level for all after
    # it; later sources would compute a lower one.
    free = F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))
    return level.withColumn("share", F.max(free).over(everything)).select(
        "source", "source_size",
        F.coalesce(F.least(F.col("cap"), F.col("share") * F.col("weight")), F.col("cap"))
        .alias("target"))


def closing_copies(classes: DataFrame, max_repeats: int) -> DataFrame:
    """``extra`` copies (or copies less) of some sizes that bring each source near its target.

    ``classes`` has a row per source and size with its number of documents
    ``n`` and of ``copies``.  From large to small, the most frequent size of
    each quarter of a doubling takes what it can of the remaining gap, so a
    source needs no more steps than that, however many documents it has.
    Where copies can hardly be taken away, or hardly added, it helps to end a
    step below the target, or not to pass it: the best of three roundings counts.
    """
    gaps = classes.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    steps = classes.filter("size > 0").groupBy("source", F.floor(4 * F.log2("size")).alias("step")).agg(
        F.max(F.struct("n", "size", "copies")).alias("c")) \
        .groupBy("source").agg(F.sort_array(F.collect_list(F.struct(
            F.col("c.size").alias("size"), F.col("c.copies").alias("copies"), F.col("c.n").alias("n"))), asc=False).alias("steps"))
    none = F.array().cast("array<struct<size:bigint,extra:bigint>>")

    def closed(rounding):
        def step(done, c):
            extra = F.greatest(-c.copies, F.least(rounding(done.gap / c.size).cast("long"), max_repeats * c.n - c.copies))
            move = F.struct(c.size.alias("size"), extra.alias("extra"))
            return F.struct((done.gap - extra * c.size).alias("gap"), F.concat(done.moves, F.array(move)).alias("moves"))

        return F.aggregate("steps", F.struct(F.col("gap").alias("gap"), none.alias("moves")), step,
                           lambda done: F.struct(F.abs(done.gap).alias("left"), done.moves.alias("moves")))

    best = F.array_min(F.array(closed(F.round), closed(F.floor), closed(lambda x: x)))
    return join_sources(steps, gaps).select("source", F.inline(best.moves)).filter("extra <> 0")


def join_sources(left: DataFrame, right: DataFrame, *more: str, how: str = "inner") -> DataFrame:
    """Join on ``source``, null being a source of its own, and on the columns ``more``."""
    keys = ("source", *more)
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    return left.join(right, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], how).drop(*[f"_{k}" for k in keys])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per document."""
    sized = save(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                             word_count(text_col).alias("size")), "mix-sizes")
    # Documents of one source and size are alike: a table of such classes says
    # how many copies each takes, and a document's place in its class the rest.
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    before = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))) \
        .otherwise(0.0)
    start = F.pmod(F.xxhash64(F.coalesce(F.col("source"), F.lit(""))), F.lit(1_000_003)) / F.lit(1_000_003.0)
    ahead = F.coalesce(F.sum("n").over(before), F.lit(0))
    crossed = F.floor((F.col("ahead") + F.col("n")) * rate + start) - F.floor(F.col("ahead") * rate + start)
    classes = join_sources(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).withColumn("ahead", ahead),
                           source_targets(sources, weights, max_repeats)).select(
        "source", "size", "n", "source_size", "target", F.least(crossed, max_repeats * F.col("n")).alias("copies"),
        F.floor(start * F.col("n")).alias("offset"))
    classes = join_sources(classes, closing_copies(classes, max_repeats), "size", how="left").withColumn(
        "taken", F.col("copies") + F.coalesce("extra", F.lit(0))).drop("copies", "extra")
    ranked = rank_in_class(sized, ["source", "size"], ["doc_id"])
    # The copies of a class go to its documents by the same rule, in whole numbers.
    copies = F.expr("((rank + 1) * taken + offset) div n - (rank * taken + offset) div n")
    return join_sources(ranked, classes, "size").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", max_repeats: int = 3, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    Copies are counted per ``doc_id``; rows that share an id are taken alike.
    """
    copies = save(mix_sources(docs, id_col=id_col, max_repeats=max_repeats, **options).filter("doc_id is not null")
                  .groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("number")), "mix-copies")
    taken = with_number_of_id(docs, copies, id_col, levels=max_repeats + 1).filter("_number > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_number"))) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])
