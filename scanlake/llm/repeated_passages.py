"""Remove passages that an earlier document already has, with phrase automata.

A window is ``window`` consecutive words of one document.  Every word covered
by a window that also starts in a document with a smaller id is removed;
windows are judged on the input, not on what is left.

1. Each window chooses one short phrase of its words, the one with the least
   hash, so equal windows choose equal phrases.  Phrases chosen in several
   documents recur.
2. Documents are dealt into shards of bounded size.  Each shard compiles the
   recurring phrases of its documents into an Aho-Corasick automaton and
   streams its documents through it.  Automata and texts both grow with the
   shard, never with the corpus, and every text is read once.
3. Windows around the occurrences are confirmed by a 64-bit hash of all their
   words: the smallest document of each window is found with a partial
   aggregate, and the others lose the window's words.

In the automata a word is one character, taken from its hash; two words with
the same character only cost a needless comparison in the last step.

A null or empty text has no words.  Rows that repeat an id are one document
as far as "smaller id" goes; each row is cut by the windows found for its id.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.common import id_and_text, save, slices
from scanlake.llm.words import WordHashes, mix, sequence_hashes

PHRASE = 8


def as_characters(words: np.ndarray) -> str:
    """One character per word, outside the range of surrogates."""
    return ((words % np.uint64(0x100000)).astype("<u4") + np.uint32(0x10000)).tobytes().decode("utf-32-le")


def chosen_phrases(words: np.ndarray, window: int) -> np.ndarray:
    """For each window of the text, where its phrase starts (the leftmost least hash)."""
    ranks = mix(sequence_hashes(words % np.uint64(0x100000), PHRASE))
    span = window - PHRASE + 1
    if len(ranks) < span:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(ranks, span)
    return np.concatenate([views[i:i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(views)))
                           for i in range(0, len(views), 65536)])


def phrases_of(docs: DataFrame, window: int) -> DataFrame:
    """The distinct phrases that each document's windows choose."""
    def phrases(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            ids, shards, found = [], [], []
            for doc, text, shard in zip(*(c.to_pylist() for c in batch.columns)):
                words = hashes.of(text.encode().split())
                if len(words) < window:
                    continue
                line = as_characters(words)
                own = {line[p:p + PHRASE] for p in np.unique(chosen_phrases(words, window)).tolist()}
                found.extend(own)
                ids.extend([doc] * len(own))
                shards.extend([shard] * len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(shards, pa.int32()), pa.array(found, pa.string())],
                names=["doc_id", "shard", "phrase"])

    return docs.mapInArrow(phrases, "doc_id long, shard int, phrase string")


def _automaton(phrases: list[str]):
    found = ahocorasick.Automaton()
    for p in phrases:
        found.add_word(p, 0)
    found.make_automaton()
    return found


def _locate(window: int):
    """Windows of a shard's documents that hold a recurring phrase."""
    def locate(docs: pa.Table, recurring: pa.Table) -> pa.Table:
        ids, starts, found = [], [], []
        if len(recurring) and len(docs):
            automaton, hashes = _automaton(recurring.column("phrase").to_pylist()), WordHashes()
            for doc, text in zip(docs.column("doc_id").to_pylist(), docs.column("text").to_pylist()):
                words = hashes.of(text.encode().split())
                if len(words) < window:
                    continue
                seen = np.zeros(len(words), bool)
                seen[[end - PHRASE + 1 for end, _ in automaton.iter(as_characters(words))]] = True
                at = np.flatnonzero(seen[chosen_phrases(words, window)])
                if len(at):
                    ids.append(np.full(len(at), doc, np.int64))
                    starts.append(at.astype(np.int32))
                    found.append(sequence_hashes(words, window)[at].view(np.int64))
        columns = [np.concatenate(c) if c else [] for c in (ids, starts, found)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64()))],
                        names=["doc_id", "start", "words"])
    return locate


def repeated_windows(docs: DataFrame, window: int = 50, docs_per_shard: int = 1000,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the sorted ``starts`` of its windows that a smaller document has."""
    texts = id_and_text(docs, id_col, text_col).filter("doc_id is not null")
    shards = max(1, -(-texts.count() // docs_per_shard))
    dealt = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    recurring = phrases_of(dealt, window).groupBy("phrase").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("z"), F.collect_set("shard").alias("shards")) \
        .filter("a < z").select(F.explode("shards").alias("shard"), "phrase")
    found = save(dealt.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        _locate(window), "doc_id long, start int, words long"), "passage-windows")
    firsts = found.groupBy("words").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")) \
        .filter("a < z").select("words", "a")
    return found.join(firsts, "words").filter("doc_id > a").groupBy("doc_id") \
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))


def without_windows(words: list[bytes], starts: list[int] | None, window: int) -> list[bytes]:
    """The words that no window of ``starts`` covers."""
    if not starts:
        return words
    change = np.zeros(len(words) + 1, np.int32)
    for at, step in ((0, 1), (window, -1)):
        places = np.asarray(starts) + at
        np.add.at(change, places[places <= len(words)], step)
    return [w for w, n in zip(words, np.cumsum(change)) if not n]


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text", **options) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept_text`` of every row."""
    found = repeated_windows(docs, window, id_col=id_col, text_col=text_col, **options)
    texts = id_and_text(docs, id_col, text_col).join(found, "doc_id", "left")

    def cut(batches):
        for batch in slices(batches):
            counts, removed, kept_texts = [], [], []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = text.encode().split()
                kept = without_windows(words, starts, window)
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                kept_texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept_texts, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return texts.select("doc_id", "text", "starts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")
