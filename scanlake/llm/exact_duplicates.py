"""Documents with identical texts, found through an extendible hash index on shared files.

A text's 64-bit hash is its key, and a bucket holds the keys that begin with
the same bits.  Buckets that hold too many bytes are halved by one more bit,
as in Fagin et al. 1979, "Extendible Hashing"; the directory that results
tells which bucket a key belongs to.  Each bucket has an owner task, which
reads its texts in order of their keys.  Texts of one key form a chain of
different texts, and every text is compared byte by byte with those of its
chain, so a collision of hashes never joins different texts.

A bucket that no further bit can split, because many copies share one key,
gets several owners.  The first text of each of their chains is then compared
once more across owners.  The index, one entry per row with its place in the
chain, is written to the shared folder and holds no texts besides those.

A null text counts as empty.  Rows without an id take part in the size of their
group, and stay only in a group without any id.  Rows that repeat an id are
looked at one by one; several that have the largest id of a group all stay.
An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.common import id_and_text, save, slices

#: Bits of a key that the directory can tell apart at most.
DEEPEST = 18


def split_buckets(sizes: np.ndarray, capacity: float) -> list[tuple[int, int]]:
    """(first cell, end) of each bucket, in order.

    ``sizes`` has the bytes of each cell, the finest division by the first bits
    of a key; their number is a power of two.  All cells start in one bucket, and overfull ones are halved.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    buckets, to_check = [], [(0, len(sizes))]
    while to_check:
        first, end = to_check.pop()
        if end - first > 1 and before[end] - before[first] > capacity:
            middle = (first + end) // 2
            to_check += [(middle, end), (first, middle)]
        else:
            buckets.append((first, end))
    return buckets


def directory(texts: DataFrame, capacity: int | None) -> tuple[DataFrame, int, int]:
    """The first owner and number of owners of each cell, the bits of a cell, and all owners.

    The table has at most 2 to the power of ``DEEPEST`` rows, whatever the size of ``texts``.
    """
    spark = texts.sparkSession
    cells = save(texts.groupBy(F.shiftrightunsigned("key", 64 - DEEPEST).alias("cell"))
                 .agg(F.sum(F.octet_length("text") + 16).alias("bytes")), "exact-cells")
    total = cells.agg(F.sum("bytes")).first()[0] or 0
    # By default a bucket holds about as much as a partition of the input.
    capacity = capacity or max(1, total // max(1, texts.rdd.getNumPartitions()))
    bits = min(DEEPEST, 4 + int(total / capacity).bit_length())
    found = cells.groupBy(F.shiftright("cell", DEEPEST - bits).alias("cell")).agg(F.sum("bytes").alias("bytes")).toArrow()
    sizes = np.zeros(1 << bits, np.int64)
    sizes[found["cell"].to_numpy()] = found["bytes"].to_numpy()
    rows, owners = [], 0
    for first, end in split_buckets(sizes, capacity):
        needed = max(1, -(-int(sizes[first:end].sum()) // capacity)) if end - first == 1 else 1
        rows += [(cell, owners, needed) for cell in range(first, end)]
        owners += needed
    return spark.createDataFrame(pa.table(dict(zip(("cell", "first", "owners"), map(list, zip(*rows)))))), bits, owners


def chain(texts: DataFrame) -> DataFrame:
    """Add ``place``: the position of each row's text among the different texts of its key.

    Rows come sorted by ``owner`` and ``key``.  ``text`` stays where ``several`` is true and the
    text is the first of its place; elsewhere it becomes null.
    """
    names = texts.columns

    def places(batches):
        last, known = None, []
        for batch in slices(batches, 5000):
            owner, several, key, text = (batch.column(names.index(c)) for c in ("owner", "several", "key", "text"))
            keys = list(zip(owner.to_pylist(), key.to_pylist()))
            out, first = np.zeros(len(keys), np.int32), np.ones(len(keys), bool)
            for i, k in enumerate(keys):
                new = text[i].as_buffer()
                if k != last:
                    last, known = k, [new]
                    continue
                found = next((n for n, old in enumerate(known) if old.equals(new)), None)
                if found is None:
                    found = len(known)
                    known.append(new)
                else:
                    first[i] = False
                out[i] = found
            # What is kept must not hold on to the whole batch.
            known = [pa.py_buffer(k.to_pybytes()) for k in known]
            shown = [None] * len(keys)
            for i in np.flatnonzero(first & np.asarray(several)):
                shown[i] = text[i].as_py()
            columns = [pa.array(shown, pa.string()) if c == "text" else batch.column(i) for i, c in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out)], names=[*names, "place"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema) + ", place int"
    return texts.mapInArrow(places, schema)


def exact_duplicates(docs: DataFrame, capacity: int | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Of equal texts the row with the largest id stays.  ``capacity`` is the bytes of text in a bucket.
    """
    keyed = id_and_text(docs, id_col, text_col).withColumn("key", F.xxhash64("text"))
    cells, bits, owners = directory(keyed, capacity)
    owned = keyed.withColumn("cell", F.shiftrightunsigned("key", 64 - bits)).join(F.broadcast(cells), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("owners"))).cast("int").alias("owner"),
        (F.col("owners") > 1).alias("several"), "key", "text", "doc_id", F.unhex(F.sha2("text", 256)).alias("text_sha256"))
    index = save(chain(owned.repartitionById(owners, "owner").sortWithinPartitions("owner", "key")), "exact-index")

    # Chains of one key that have several owners: the same texts get the same place.
    heads = index.filter("text is not null").select(
        F.lit(0).alias("owner"), F.lit(False).alias("several"), "key", "text",
        F.col("owner").alias("_owner"), F.col("place").alias("_place"))
    merged = chain(heads.repartition("key").sortWithinPartitions("key")).select(
        F.col("key").alias("_key"), "_owner", "_place", F.col("place").alias("common"))
    chained = ["owner", "key", "place"]
    parts = index.groupBy(*chained).agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
    parts = save(parts.join(merged, (F.col("owner") == F.col("_owner")) & (F.col("key") == F.col("_key"))
                            & (F.col("place") == F.col("_place")), "left")
                 .select(*chained, F.coalesce("common", "place").alias("common"), "n", "last"), "exact-parts")
    groups = parts.groupBy("key", "common").agg(F.sum("n").alias("group_size"), F.max("last").alias("keep_id"))
    found = parts.join(groups, ["key", "common"]).select(*chained, "group_size", "keep_id")
    return index.join(found, chained).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"))
