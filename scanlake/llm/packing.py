"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are cut into pieces of at most ``capacity`` tokens, and the pieces
are placed so that sequences are filled as far as possible.  The placement
works in bulk-synchronous steps over pieces and gaps sorted by size.  Pieces
of equal length, and gaps of equal width, are interchangeable, so a step
moves whole classes: the longest pieces left look up the narrowest gap that
takes them (the successor of their length among the gaps), as many pieces as
there are gaps go in, and the gaps move to the class of what they have left.
When pieces compete for gaps, their rank within the class decides.

The steps need only the number of pieces of each length, at most
``capacity`` numbers whatever the size of the corpus.  Their result is a
list of moves (length, first rank, first sequence, offset) that every piece
looks up by its rank; pieces are ranked in parallel and never gathered.

A null or empty text is a document of the end token alone.  Rows that repeat
an id are packed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.common import id_and_text, rank_in_class, save, slices
from scanlake.llm.tokens import token_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
MOVES = "length long, from_rank long, to_rank long, first_sequence long, offset long"


def cut_document(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, behind a shorter first one if needed."""
    first = n_tokens % capacity
    cuts = ([0] if first else []) + list(range(first, n_tokens, capacity))
    return [(a, b - a) for a, b in zip(cuts, cuts[1:] + [n_tokens])]


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                     with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece, with the CRC-32 of its ids and, on request, the ids."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        encoder = token_ids(tokenizer)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                for i, (start, length) in enumerate(cut_document(len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((doc, i, start, length, zlib.crc32(part))
                                + ((np.frombuffer(part, "<u4"),) if with_ids else ()))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] \
                + [pa.list_(pa.int32())] * with_ids
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                             names=names)

    schema = PIECES + (", ids array<int>" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    return id_and_text(docs, id_col, text_col).mapInArrow(pieces, schema)


def best_fit_moves(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where each class of equal lengths goes: rows of ``MOVES``.

    ``counts`` has the number of pieces of each length.  Gaps of one width are
    kept as ranges of sequence numbers.
    """
    gaps: dict[int, deque] = {}
    widths: list[int] = []
    moves, opened = [], 0

    def put(width: int, first: int, count: int) -> None:
        if width:
            if width not in gaps:
                gaps[width] = deque()
                insort(widths, width)
            gaps[width].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(widths, length)
            if at < len(widths):
                width = widths[at]
                first, count = gaps[width].popleft()
                taken = min(count, left)
                if taken < count:
                    gaps[width].appendleft((first + taken, count - taken))
                elif not gaps[width]:
                    del gaps[width], widths[at]
            else:
                # No gap is wide enough: open sequences for all that is left,
                # as many as are needed when each takes several such pieces.
                width, first, taken = capacity, opened, -(-left // (capacity // length))
                opened += taken
            moves.append((length, rank, rank + taken, first, capacity - width))
            put(width - length, first, taken)
            rank, left = rank + taken, left - taken
    return moves


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (a written table) with ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    moves = spark.createDataFrame(best_fit_moves(counts, capacity), MOVES)
    moves = moves.withColumnRenamed("length", "_length")
    ranked = rank_in_class(pieces, ["length"], ["doc_id", "piece", "ids_crc32"])
    return ranked.join(moves, (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("from_rank"))
                       & (F.col("rank") < F.col("to_rank"))).select(
        *pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"),
        "offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                   with_ids: bool = False, **columns) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece with its place.

    The ids stay in the written table while places are found, and join them by row.
    """
    pieces = save(tokenised_pieces(docs, tokenizer, end_id, capacity, with_ids, **columns)
                  .withColumn("row", F.monotonically_increasing_id()), "pack-pieces")
    placed = pack(pieces.drop("ids"), capacity)
    return (placed.join(pieces.select("row", "ids"), "row") if with_ids else placed).drop("row")
