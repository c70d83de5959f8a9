"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The number of hashes kept grows with the text (Irber et al. 2022,
"FracMinHash"), so fingerprints of very unequal documents compare well, and
the fingerprint of a union is the union of fingerprints.  A text always keeps
its smallest hash, so only texts without words have an empty fingerprint.

Shingles are runs of ``words`` consecutive words; a shorter text is one
shingle.  Everything is built from Spark's own expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.llm.common import SPACE_PATTERN, id_and_text, let


def sketch(text: Column, words: int = 5, one_in: int = 4) -> Column:
    """Sorted distinct 32-bit shingle hashes below one ``one_in``-th of their range."""
    found = F.filter(F.split(text, SPACE_PATTERN), lambda w: w != "")

    def shingles(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - words),
                           lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(words)]))
        one = F.array(F.aggregate(h, F.lit(0).cast("long"), lambda s, x: F.xxhash64(s, x)))
        hashes = F.when(F.size(h) >= words, runs).when(F.size(h) > 0, one) \
            .otherwise(F.array().cast("array<long>"))
        return F.transform(hashes, lambda x: F.shiftrightunsigned(x, 32))

    def lowest(h: Column) -> Column:
        low = F.filter(h, lambda x: x < F.lit(2 ** 32 // one_in))
        return let(low, lambda x: F.when((F.size(x) > 0) | (F.size(h) == 0), F.array_sort(F.array_distinct(x)))
                   .otherwise(F.array(F.array_min(h))))

    return let(let(F.transform(found, lambda w: F.xxhash64(w)), shingles), lowest)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as eight hexadecimal digits per hash."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of two texts; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    return let(shared, lambda n: F.when(F.size(a) + F.size(b) == 0, 1.0)
               .otherwise(n / (F.size(a) + F.size(b) - n)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has; 1 for an empty ``part``."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def range_number(place: Column, cuts: list) -> Column:
    """How many of the sorted ``cuts`` are not above ``place``, by binary search."""
    if not cuts:
        return F.lit(0)
    table = F.from_json(F.lit(json.dumps(cuts)), "array<struct<known:int,id:long,text:long>>")
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(len(cuts).bit_length()))])
    return let(place, lambda p: F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= p, at + step).otherwise(at)))


def with_next_document(docs: DataFrame, rows_per_group: int = 2000,
                       most_groups: int = 10_000) -> tuple[DataFrame, Window]:
    """Documents with those that follow them in descending order of id, in groups.

    Documents in order are cut into ranges, and each range also gets a copy of
    the document that follows its last one (``follows`` is 1), after the last
    range the very first.  So ``lead`` over the returned window finds every
    document's next one and no window holds more than a range.  The cuts are
    quantiles of a sample of documents, so ranges are about equally full however
    ids are spread.  Rows that share an id, or have none, are cut by a hash of
    their text.
    """
    place = F.struct(F.col("doc_id").isNotNull().cast("int").alias("known"),
                     F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
                     F.bitwise_not(F.xxhash64("text")).alias("text"))
    rows = docs.count()
    groups = min(most_groups, -(-rows // rows_per_group))
    cuts = []
    if groups > 1:
        one_in = max(1, rows // (20 * groups))
        sample = sorted(tuple(r) for r in docs.filter(F.pmod(F.xxhash64("text", "doc_id"), F.lit(one_in)) == 0)
                        .select(place.alias("place")).select("place.*").collect())
        chosen = sorted({sample[len(sample) * i // groups] for i in range(1, groups)}) if sample else []
        cuts = [dict(zip(("known", "id", "text"), c)) for c in chosen]
    placed = docs.withColumn("range", range_number(place, cuts).cast("long"))
    down = Window.orderBy(F.desc("range"))
    firsts = placed.groupBy("range").agg(F.max(place).alias("top")).select(
        F.col("range").alias("own"), "top", F.coalesce(
            F.lag("range").over(down), F.min("range").over(Window.partitionBy())).alias("to"))
    copies = placed.join(firsts, (F.col("range") == F.col("own")) & (place == F.col("top"))) \
        .select(*docs.columns, F.col("to").alias("range"), F.lit(1).alias("follows"))
    both = placed.withColumn("follows", F.lit(0)).union(copies)
    order = Window.partitionBy("range").orderBy("follows", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    return both, order


def edited_fingerprints(docs: DataFrame, words: int = 5, one_in: int = 4, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """How a fingerprint reacts to an edit and to another document.

    Each text's last third is replaced by as much of the next document's
    beginning (descending id, the first follows the last).  Returns the sketches
    of the text, the edited text and the next document with their likeness.
    Null texts count as empty.  Rows that repeat an id stand in order of a hash
    of their text; a null id comes last.
    """
    placed, order = with_next_document(id_and_text(docs, id_col, text_col))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - third),
                      F.substring(F.lead("text").over(order), F.lit(1), third))
    own = placed.select("*", edited.alias("edited")).withColumn("sketch", sketch(F.col("text"), words, one_in))
    beside = own.withColumn("next_sketch", F.lead("sketch").over(order)).filter("follows = 0") \
        .withColumn("edited_sketch", sketch(F.col("edited"), words, one_in))
    return beside.select(
        "doc_id", "text", "edited", "sketch", "edited_sketch", "next_sketch",
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("edited_sketch"), F.col("sketch")).alias("edited_within"))
