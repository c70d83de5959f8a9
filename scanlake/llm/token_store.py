"""Token ids of a corpus in files that give any token without decoding a block.

Ids are stored as directly addressable codes.  The lowest eight bits of every
id form the first level; a bitmap says which ids go on, and those have their
next eight bits in the second level, and so on.  A rank directory counts the
set bits before each 512th position, so the place of an id in the next level
is found with one look-up and a count over at most 512 bits.

A store is a folder of Parquet files.  Each row is a segment: documents in
ascending order of ``doc_id`` with their offsets and levels.  Parquet serves
as the container because Spark writes it to any shared storage and replaces
the output of lost tasks; the codes inside are this module's own.

A null or empty text is a document with the end id alone.  Rows that repeat
an id follow each other; a null id comes first.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.llm.common import id_and_text, slices
from scanlake.llm.tokens import token_ids

LEVEL = pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())])
SEGMENT = ("part int, segment int, doc_ids array<long>, offsets array<long>, "
           "levels array<struct<chunks:binary,goes_on:binary,ranks:binary>>")
RANK_BITS = 512


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        filled = np.pad(more, (0, -len(more) % RANK_BITS)).reshape(-1, RANK_BITS)
        ranks = np.concatenate([[0], np.cumsum(filled.sum(axis=1))]).astype("<u4")
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "goes_on": bits.tobytes(),
                       "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
        if not len(rest):
            return levels
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    out = np.frombuffer(levels[0]["chunks"], np.uint8).astype("<u4")
    places = np.arange(len(out))
    for depth, (level, below) in enumerate(zip(levels, levels[1:]), 1):
        more = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(places),
                             bitorder="little").astype(bool)
        places = places[more]
        out[places] |= np.frombuffer(below["chunks"], np.uint8).astype("<u4") << np.uint32(8 * depth)
    return out


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one place of a segment, found through the rank directories."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * depth)
        bits = level["goes_on"]
        if not bits[place // 8] >> (place % 8) & 1:
            return value
        block = place // RANK_BITS
        before = int.from_bytes(bits[block * RANK_BITS // 8:place // 8], "little").bit_count() \
            + (bits[place // 8] & ((1 << place % 8) - 1)).bit_count()
        place = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + before
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                 tokens_per_segment: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, append ``end_id`` and write the ids in order of ``doc_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches):
        encoder = token_ids(tokenizer)
        docs_, parts, total, number, part = [], [], 0, 0, 0

        def segment():
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])])
            row = [[part], [number], [docs_], [offsets],
                   [encode_levels(np.frombuffer(b"".join(parts), "<u4"))]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(LEVEL)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)],
                                              names=["part", "segment", "doc_ids", "offsets", "levels"])

        for batch in slices(batches):
            for doc, text, part in zip(*(c.to_pylist() for c in batch.columns)):
                parts.append(encoder.encode(text) + end)
                docs_.append(doc)
                total += len(parts[-1]) // 4
                if total >= tokens_per_segment:
                    yield segment()
                    docs_, parts, total, number = [], [], 0, number + 1
        if parts:
            yield segment()

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(segments, SEGMENT).write.mode("errorifexists").parquet(path)


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document."""
    stored = spark.read.schema(SEGMENT).parquet(path)
    # One row per segment, a million tokens each: small enough for one ordered sum.
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored.select("part", "segment", F.element_at("offsets", -1).alias("n")).select(
        F.col("part").alias("_part"), F.col("segment").alias("_segment"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def counts(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets = decode_levels(row["levels"]).tobytes(), row["offsets"]
                crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
                n = len(crcs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(offsets[:-1], pa.int64()),
                     pa.array(np.diff(offsets), pa.int64()), pa.array(crcs, pa.int64())],
                    names=["part", "segment", "doc_id", "place", "n_tokens", "ids_crc32"])

    read = stored.mapInArrow(counts, "part int, segment int, doc_id long, place long, n_tokens long, "
                                     "ids_crc32 long")
    return read.join(firsts, (F.col("part") == F.col("_part")) & (F.col("segment") == F.col("_segment"))) \
        .select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
