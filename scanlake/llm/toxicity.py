"""Toxic documents by a learned lexicon, found despite misspellings and weighed by context.

The lexicon is learned from labelled documents: word beginnings that many
toxic documents have and clean ones hardly ever.  It is kept as a trie.  A
Levenshtein automaton runs along the trie, so each word is read once and
compared with all terms together, allowing one wrong, missing or extra letter
after the first in terms of five letters and more.  States reached are
remembered, which makes the pair one deterministic automaton that grows as
it reads.

Around each find, quotation marks and verbs of saying within a few words mark
a quotation, which weighs less than direct abuse.  A logistic model on these
sums gives the score.

A null or empty text has no finds.  Without labelled toxic documents nothing
can be learned and every score is 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.common import id_and_text, save, slices
from scanlake.llm.quality import bounded_sample

WORD = re.compile(r"[^\W_]+")
END = "$"
QUOTES = "\"“”„«»‹›"
SAYING = frozenset(["said", "says", "called", "wrote", "quote", "quoted", "sagte", "schrieb", "nannte",
                    "dit", "disait", "appelle", "dijo", "dice", "llama"])
CONTEXT, QUOTED_WEIGHT = 40, 0.3
LONGEST_STEM = 14


@dataclass
class Lexicon:
    """Terms as a trie, run together with a Levenshtein automaton of one edit.

    A term that ends in ``$`` is a whole word, any other a beginning of words.
    """

    terms: list[str]
    fuzzy_from: int = 5
    _next: list[dict] = field(default_factory=lambda: [{}], repr=False)
    _depth: list[int] = field(default_factory=lambda: [0], repr=False)
    _beginning: set = field(default_factory=set, repr=False)
    _fuzzy: set = field(default_factory=lambda: {0}, repr=False)
    _steps: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        for term in self.terms:
            at, fuzzy = 0, len(term.rstrip(END)) >= self.fuzzy_from
            for c in term:
                if c not in self._next[at]:
                    self._next[at][c] = len(self._next)
                    self._next.append({})
                    self._depth.append(self._depth[at] + 1)
                at = self._next[at][c]
                if fuzzy:
                    self._fuzzy.add(at)
            if not term.endswith(END):
                self._beginning.add(at)

    def _step(self, state: frozenset, c: str) -> frozenset | int:
        """States after one more letter; a number once a beginning is complete: its edits."""
        out = set()
        for at, edits in state:
            if c in self._next[at]:
                out.add((self._next[at][c], edits))
            if not edits and self._depth[at] and c != END:
                out.add((at, 1))  # an extra letter
                for known, child in self._next[at].items():
                    if known != END and child in self._fuzzy:
                        out.add((child, 1))  # a wrong letter
                        if c in self._next[child]:
                            out.add((self._next[child][c], 1))  # a missing letter
            elif c == END and not edits:
                for known, child in self._next[at].items():
                    if self._depth[at] and child in self._fuzzy and END in self._next[child]:
                        out.add((self._next[child][END], 1))  # the last letter is missing
        out = {(at, e) for at, e in out if not e or at in self._fuzzy}
        complete = [e for at, e in out if at in self._beginning]
        return min(complete) if complete else frozenset(out)

    def edits(self, word: str) -> int | None:
        """Edits between a lower-case word and its nearest term; None if none is near."""
        state = frozenset([(0, 0)])
        for c in word + END:
            key = (state, c)
            if key not in self._steps:
                if len(self._steps) > 200_000:
                    self._steps.clear()
                self._steps[key] = self._step(state, c)
            state = self._steps[key]
            if isinstance(state, int):
                return state
            if not state:
                return None
        return min(e for _, e in state)

    @property
    def first_letters(self) -> str:
        return "".join(sorted(self._next[0]))


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: list[float]


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a word stands between quotation marks or close behind a verb of saying."""
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    if any(q in before for q in QUOTES) and any(q in after for q in QUOTES):
        return True
    return not SAYING.isdisjoint(WORD.findall(before.lower())[-4:])


def text_features(text: str, lexicon: Lexicon, candidates: re.Pattern) -> tuple[float, float, float]:
    """Weight of exact finds, of misspelled finds, and of both per hundred characters."""
    exact = near = 0.0
    for m in candidates.finditer(text):
        edits = lexicon.edits(m.group().lower())
        if edits is not None:
            weight = QUOTED_WEIGHT if is_quoted(text, *m.span()) else 1.0
            exact, near = (exact, near + weight) if edits else (exact + weight, near)
    return min(exact, 5.0), min(near, 5.0), min(100 * (exact + near) / max(100, len(text)), 5.0)


def _candidates(lexicon: Lexicon) -> re.Pattern:
    letters = "".join(sorted({*lexicon.first_letters, *lexicon.first_letters.upper()}))
    return re.compile(rf"(?<![^\W_])[{re.escape(letters)}][^\W_]*" if letters else r"(?!)")


def find_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id`` and the three features of every text."""
    def find(batches):
        lexicon = Lexicon(terms)
        candidates = _candidates(lexicon)
        for batch in slices(batches):
            rows = np.array([text_features(t, lexicon, candidates) for t in batch.column(1).to_pylist()],
                            float).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T.copy())],
                                             names=["doc_id", "exact", "near", "density"])

    return docs.mapInArrow(find, "doc_id long, exact double, near double, density double")


def learn_terms(train: DataFrame, min_share: float = 0.01, min_docs: int = 5) -> list[str]:
    """Word beginnings typical of toxic texts, from ``text`` and ``toxic`` (0 or 1).

    A beginning counts if at least ``min_share`` of toxic texts have it and it
    is 20 times as frequent there as in clean ones; it is then lengthened for as
    long as one next letter keeps nearly all of its words.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    by_word = train.select("toxic", F.explode(words).alias("w")).groupBy("w").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    marked = F.concat("w", F.lit(END))
    starts = F.transform(F.sequence(F.lit(1), F.least(F.length(marked), F.lit(LONGEST_STEM))),
                         lambda n: F.substring(marked, F.lit(1), n))
    texts = train.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    toxic, clean = texts["t"] or 0, texts["c"] or 0
    least = max(min_docs, min_share * toxic)
    rows = by_word.select(F.explode(starts).alias("p"), "t", "c").groupBy("p") \
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c")) \
        .filter((F.col("t") >= least) & (F.length("p") >= 3)
                & (F.col("t") * max(clean, 1) >= 20 * F.col("c") * toxic)).collect()
    counts = {r["p"]: r["t"] for r in rows}
    terms = set()
    for p in counts:
        if not any(p[:n] in counts for n in range(3, len(p))):
            while True:
                longer = [q for q in counts if len(q) == len(p) + 1 and q.startswith(p)]
                best = max(longer, key=counts.get, default=None)
                if best is None or counts[best] < 0.95 * counts[p]:
                    break
                p = best
            terms.add(p)
    return sorted(terms)


def fit_weights(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> list[float]:
    """Logistic regression by Newton's method; the constant comes first."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[0, 0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000,
                   id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``); about ``sample`` labelled rows are used."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)") \
        .select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"))
    chosen = bounded_sample(known.select("doc_id"), sample)
    known = known.join(F.broadcast(chosen), "doc_id", "left_semi").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Copies of one text would make its every word look typical.
    train = id_and_text(docs, id_col, text_col).join(F.broadcast(known), "doc_id") \
        .withColumn("same", F.xxhash64("text")).dropDuplicates(["same"])
    train = save(train.select("doc_id", "text", "toxic"), "toxicity-train")
    terms = learn_terms(train)
    if not terms:
        return ToxicityModel([], [])
    rows = find_terms(train.select("doc_id", "text"), terms).join(train.select("doc_id", "toxic"), "doc_id") \
        .select("exact", "near", "density", "toxic").collect()
    values = np.array([tuple(r) for r in rows], float)
    return ToxicityModel(terms, fit_weights(values[:, :3], values[:, 3]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row."""
    found = find_terms(id_and_text(docs, id_col, text_col), model.terms)
    if not model.weights:
        return found.select("doc_id", F.lit(0.0).alias("score"))
    first, *rest = model.weights
    line = F.lit(first)
    for name, w in zip(("exact", "near", "density"), rest):
        line = line + F.lit(w) * F.col(name)
    return found.select("doc_id", (1 / (1 + F.exp(-line))).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5,
               text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    if not model.weights:
        return docs
    first, *weights = model.weights
    at = docs.columns.index(text_col)

    def clean(batches):
        lexicon = Lexicon(model.terms)
        candidates = _candidates(lexicon)
        for batch in slices(batches):
            found = np.array([text_features(t or "", lexicon, candidates) for t in batch.column(at).to_pylist()])
            score = 1 / (1 + np.exp(-(first + found.reshape(-1, 3) @ weights)))
            yield batch.filter(pa.array(score < threshold))

    return docs.mapInArrow(clean, docs.schema)
