"""Helpers shared by the corpus operators: inputs, written tables, words and ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.config import delete_at_exit, run_folder

#: A word is a run of characters other than the ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator works on; a null text counts as empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    This cuts the lineage: what follows reads the written table, so a lost
    executor costs a re-read and never a second run of the steps before.
    The folder is removed when the Spark application ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name, stable=False)
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches, rows: int = 500):
    """Arrow batches in slices of a few rows, so that few texts are Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also when ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def rank_in_class(df: DataFrame, keys: list[str], order: list[str],
                  rows_per_part: int = 10_000) -> DataFrame:
    """Add ``rank``: each row's 0-based position within its class, in no task whole.

    A large class is split over parts by a hash of ``order``; rows are numbered
    within their part, and a small table of part sizes gives each part its
    first rank.  ``order`` must tell rows of a class apart for the ranks to
    be the same on every run.
    """
    def beside(table: DataFrame, names: list[str]) -> tuple[DataFrame, object]:
        renamed = table.withColumnsRenamed({k: f"_k{i}" for i, k in enumerate(names)})
        same = F.lit(True)
        for i, k in enumerate(names):
            same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
        return renamed, same

    classes, same = beside(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_class")), keys)
    parts = F.ceil(F.col("_class") / rows_per_part)
    dealt = df.join(classes, same).select(*df.columns, F.pmod(F.xxhash64(*order), parts).alias("_part"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    firsts, same = beside(sizes, [*keys, "_part"])
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))
    return dealt.withColumn("_row", within).join(firsts, same).select(
        *df.columns, (F.col("_first") + F.col("_row") - 1).cast("long").alias("rank"))


def with_number_of_id(docs: DataFrame, numbers: DataFrame, id_col: str, levels: int,
                      slots: int = 2 ** 25) -> DataFrame:
    """``docs`` with ``_number``, the number below ``levels`` that ``numbers`` has for their id.

    A join would shuffle whole texts to look up a few bits.  Instead ids hash to
    ``slots``, and for each number a bit mask tells which slots hold an id
    with it.  The masks have at most ``slots / 64`` rows, so they can be sent to
    every executor.  Where all ids of a slot have the same number, that
    is the answer; only the other documents are joined by their id.

    ``numbers`` is a written table with ``id`` and ``number``, one row for every id of ``docs``.
    Rows with a null id get null.
    """
    def place(key: str) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(slots))
        return F.shiftright(slot, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))

    word, bit = place("id")
    masks = numbers.filter("id is not null").groupBy(word.alias("_word")).agg(*[
        F.coalesce(F.bit_or(F.when(F.col("number") == n, bit)), F.lit(0)).alias(f"_mask{n}") for n in range(levels)])
    word, bit = place(id_col)
    found = docs.join(F.broadcast(masks), word == F.col("_word"), "left").withColumn(
        "_numbers", F.array_compact(F.array(*[
            F.when(F.col(f"_mask{n}").bitwiseAND(bit) != 0, n) for n in range(levels)])))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    settled = F.col(id_col).isNull() | (F.size("_numbers") == 1)
    number = F.when(F.col(id_col).isNotNull(), F.col("_numbers")[0])
    joined = found.filter(~settled).select(*columns).join(
        numbers.select(F.col("id").alias("_id"), F.col("number").cast("int").alias("_number")),
        F.col(id_col) == F.col("_id"))
    return found.filter(settled).select(*columns, number.alias("_number")).union(
        joined.select(*columns, "_number"))
