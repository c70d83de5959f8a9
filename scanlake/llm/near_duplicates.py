"""Near-duplicate documents by circulant MinHash, confirmed on full word-shingle sets.

A document's set holds its distinct runs of ``words`` consecutive words in
lower case (A to Z); a shorter document is one shingle, one without words has
an empty set and no links.  Two permutations give the whole signature: the
first scatters the shingles, the second ranks them, shifted by one more place
for each coordinate (Li and Li 2022, "C-MinHash").  Bands of coordinates
propose documents that may be alike.

Documents with equal sets are joined at once and stand for each other from
then on.  In each band's group every member is first paired with one centre,
the member with the fewest rare shingles.  Copies that were
changed independently share nothing but what the original had, so whoever is
alike to any of them is alike to the centre too.  Once these links are
confirmed and followed, members of a group that are still apart are paired
with each other, so large groups need few pairs and no proposed link is lost.
In groups of more than ``crowd`` members, two that are apart are compared if
they have a shingle in common that at most ``rare_in`` members have.  Any others
can share only frequent shingles that the centre lacks, which are few, and what both
have in common with the centre.  Two members are compared only if that
allows ``similarity``.  A pair is linked if its sets,
compared in full, are alike enough.  With the default bands a pair at the
threshold is missed with a chance below 1 in 50,000.

A row's ``component_id`` is the smallest id it is linked with, over any
number of steps.  Rows that repeat an id are looked at one by one, each by its own text;
rows with a null id have no links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.llm.common import id_and_text, save, slices, with_number_of_id
from scanlake.llm.words import WordHashes, mix, sequence_hashes

SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_set(text: str, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of one text."""
    found = hashes.of(text.encode().lower().split())
    if not len(found):
        return found
    return np.unique(sequence_hashes(found, min(words, len(found))))


def circulant_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` minima under one permutation, shifted by one place each time.

    Places are numbers of 32 bits; both permutations are bijections of them.
    """
    scattered = _permute(mix(shingles).astype(np.uint32), 0x9E3779B1)
    lowest = np.full(size, 0xFFFFFFFF, np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    for at in range(0, len(scattered), 512):
        ranks = _permute(scattered[None, at:at + 512] - shifts, 0x85EBCA6B)
        np.minimum(lowest, ranks.min(axis=1), out=lowest)
    return lowest


def _permute(x: np.ndarray, odd: int) -> np.ndarray:
    """A bijection of 32-bit numbers: odd multiplications and xor-shifts."""
    x = x * np.uint32(odd)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(docs: DataFrame, words: int, bands: int, band_size: int) -> DataFrame:
    """Set size, set hash and band hashes per document."""
    def sign(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                s = shingle_set(text, words, hashes)
                if not len(s):
                    rows.append((0, 0, 0, []))
                    continue
                signature = circulant_signature(s, bands * band_size).astype(np.uint64)
                band = mix(np.arange(1, bands + 1, dtype=np.uint64))
                for column in signature.reshape(bands, band_size).T:
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + column)
                rows.append((len(s), int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64)),
                             band.view(np.int64)))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64()] * 3 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), t) for c, t in zip(columns, types))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sign, SIGNATURES)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The full shingle set of every document as an array of hashes."""
    def sets(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            found = [shingle_set(t, words, hashes).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles array<long>")


def rare_shingles(sets: DataFrame, most: int) -> DataFrame:
    """``doc_id`` and each of its shingles that at most ``most`` of the given sets have."""
    places = sets.select("doc_id", F.explode("shingles").alias("s"))
    few = places.groupBy("s").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") <= most).select("s")
    return places.join(few, "s")


def alike(shared, size, other_size, percent: int):
    """Whether sets of these sizes that share so much are alike enough."""
    return 100 * shared >= percent * (size + other_size - shared)


def meet_centres(members: DataFrame, sets: DataFrame, rare: DataFrame) -> DataFrame:
    """How each ``doc_id`` differs from its ``centre``, by their full sets.

    ``inside`` and ``beyond`` count its shingles that the centre has and lacks; ``frequent`` are
    those it lacks that are not rare.
    """
    own = rare.groupBy(F.col("doc_id").alias("_own")).agg(F.collect_list("s").alias("own"))
    both = (members.join(sets, "doc_id").join(own, F.col("doc_id") == F.col("_own"), "left")
            .join(sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("of_centre")), "centre"))
    return both.withColumn("more", F.array_except("shingles", "of_centre")).select(
        "doc_id", "centre", F.size("of_centre").alias("centre_size"), (F.size("shingles") - F.size("more")).alias("inside"),
        F.size("more").alias("beyond"), F.coalesce(F.array_except("more", "own"), "more").alias("frequent"))


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a < b) whose full sets are alike enough."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b"))
    return both.filter(alike(F.size(F.array_intersect("sa", "sb")), F.size("sa"), F.size("sb"), percent)).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, for nodes with links.

    Alternates two steps until nothing changes (Kiveris et al. 2014): every
    node points its larger neighbours, then itself and its smaller ones, at the
    smallest neighbour.  Links become stars around each component's smallest node.
    """
    links = save(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                 "near-links")
    seen = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = save(least.select("u", F.col("m").alias("v")).union(moved).distinct(), "near-links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, bands: int = 28,
                    band_size: int = 5, crowd: int = 20, rare_in: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row."""
    texts = id_and_text(docs, id_col, text_col)
    signed = save(signatures(texts, words, bands, band_size), "near-signatures")
    # One representative per distinct set: its smallest id.
    sets = ["n_shingles", "set_a", "set_b"]
    classes = save(signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*sets)
                   .agg(F.min("doc_id").alias("first_id")), "near-classes")
    standing = signed.join(classes.select(F.col("first_id").alias("doc_id"), *sets), ["doc_id", *sets],
                           "left_semi").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    counts = standing.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    groups = save(standing.join(counts, "band"), "near-groups")
    percent = round(similarity * 100)

    members = groups.select("doc_id").distinct()
    full = save(shingle_sets(texts.join(members, "doc_id", "left_semi"), words), "near-sets")
    crowded = groups.filter(F.col("members") > crowd).select("doc_id").distinct()
    rare = save(rare_shingles(full.join(crowded, "doc_id", "left_semi"), rare_in), "near-rare")
    own = rare.groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    centres = groups.join(own, "doc_id", "left").groupBy("band").agg(
        F.min(F.struct(F.coalesce("own", F.lit(0)), "doc_id"))["doc_id"].alias("centre"),
        F.min("n_shingles").alias("smallest"))
    near = groups.join(centres, "band")
    met = save(meet_centres(near.filter("doc_id <> centre").select("doc_id", "centre").distinct(), full, rare), "near-met")
    links = met.filter(alike(F.col("inside"), F.col("inside") + F.col("beyond"), F.col("centre_size"), percent)).select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
    found = connected(links)

    # Groups whose members are still in several components: pair those apart,
    # either by a rare shingle that both have or by what they can share besides.
    placed = near.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("z")) \
        .filter("a < z").select("band")
    # Rare shingles are told apart among the members of crowded groups only.
    size, is_crowded = F.col("n_shingles"), F.col("members") > crowd
    most = F.col("inside") + F.coalesce(F.size("frequent"), "beyond")
    apart = save(placed.join(split, "band").join(met, ["doc_id", "centre"], "left").select(
        "band", "doc_id", "n_shingles", "component", "smallest", F.coalesce("inside", "n_shingles").alias("inside"),
        F.coalesce("beyond", F.lit(0)).alias("beyond"),
        F.when(is_crowded, F.coalesce("frequent", F.array().cast("array<long>"))).alias("frequent")).withColumn(
        "reaches", alike(most, size, F.greatest("smallest", most), percent)).drop("smallest"), "near-apart")

    def across(rows: DataFrame, key: str, alike) -> DataFrame:
        other = rows.select(key, *[F.col(c).alias(f"{c}_2") for c in rows.columns if c != key])
        return rows.join(other, key).filter((F.col("component") < F.col("component_2")) & alike).select(
            F.least("doc_id", "doc_id_2").alias("a"), F.greatest("doc_id", "doc_id_2").alias("b"))

    shared = F.least("inside", "inside_2") + F.coalesce(
        F.size(F.array_intersect("frequent", "frequent_2")), F.least("beyond", "beyond_2"))
    by_band = across(apart.filter("reaches").drop("reaches"), "band", alike(shared, size, F.col("n_shingles_2"), percent))
    by_shingle = across(rare.join(apart.select("doc_id", "component").distinct(), "doc_id"), "s", F.lit(True))
    rest = by_band.union(by_shingle).distinct()
    more = save(confirmed_links(rest, full, percent), "near-confirmed")
    if not more.isEmpty():
        found = connected(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    of_set = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        *sets, F.coalesce("component", "first_id").alias("component_id"))
    out = signed.join(of_set, sets, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group; of rows that repeat an id, one stays.

    Rows without an id cannot be compared and all stay.
    """
    # 0: dropped, 1: stays, 2: stays once though several rows have the id.
    number = F.when(~F.min("kept"), 0).when(F.count(F.lit(1)) > 1, 2).otherwise(1)
    found = save(near_duplicates(docs, id_col=id_col, **options).filter("doc_id is not null")
                 .groupBy(F.col("doc_id").alias("id")).agg(number.alias("number")), "near-result")
    numbered = with_number_of_id(docs, found, id_col, levels=3)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    stay = numbered.filter("_number is null or _number = 1").select(*columns)
    if found.filter("number = 2").isEmpty():
        return stay
    once = Window.partitionBy(id_col).orderBy(*columns)
    first = numbered.filter("_number = 2").withColumn("_row", F.row_number().over(once)).filter("_row = 1")
    return stay.union(first.select(*columns))
