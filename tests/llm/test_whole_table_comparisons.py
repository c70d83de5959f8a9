"""Exact duplicates, source divergence and hard negatives against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlake.llm import divergence, exact_duplicates, hard_negatives

DOCUMENTS = "doc_id long, text string, lang string, source string, n int, key string, kept string"


def documents(spark, rows):
    """Documents with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(*r, 1, "k", "x") for r in rows], DOCUMENTS)


# --------------------------------------------------------------------------
# Exact duplicates
# --------------------------------------------------------------------------

@pytest.mark.parametrize("capacity", [None, 500, 1_000_000])
def test_equal_texts_form_groups(spark, capacity):
    texts = ["same"] * 150 + [f"text {i % 40}" for i in range(100)] + [None, "", " ", "x " * 50_000, "x " * 50_000, "é", "é"]
    rows = [(i * 3 % 257, t, "en", "s") for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    found = exact_duplicates.exact_duplicates(documents(spark, rows).repartition(7), capacity).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_colliding_hashes_do_not_join_texts(spark):
    # All rows have one key, as if their hashes collided.
    rows = spark.createDataFrame([(0, True, 7, t) for t in ["a", "b", "a", "c", "b", "a"]],
                                 "owner int, several boolean, key long, text string").coalesce(1)
    found = exact_duplicates.chain(rows).collect()
    assert [r["place"] for r in found] == [0, 1, 0, 2, 1, 0]
    assert [r["text"] for r in found] == ["a", "b", None, "c", None, None]


def test_odd_ids_and_no_rows(spark):
    rows = [(None, "a"), (None, "a"), (4, "a"), (None, "b"), (5, "c"), (5, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"])
                    for r in exact_duplicates.exact_duplicates(docs).collect())
    assert found == Counter({(None, 4, 3, False): 2, (4, 4, 3, True): 1, (None, None, 1, True): 1, (5, 5, 2, True): 2})
    assert exact_duplicates.exact_duplicates(docs.limit(0)).collect() == []


def test_buckets_split_until_they_fit():
    assert exact_duplicates.split_buckets(np.array([1, 1, 1, 1]), 10) == [(0, 4)]
    assert exact_duplicates.split_buckets(np.array([9, 1, 1, 1]), 4) == [(0, 1), (1, 2), (2, 4)]


# --------------------------------------------------------------------------
# Source divergence
# --------------------------------------------------------------------------

def expected_divergence(rows, min_docs=3, top=200):
    counts, seen, docs = defaultdict(Counter), set(), defaultdict(Counter)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
        seen.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in seen}:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        sources = sorted(s for l, s in seen if l == lang)

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - whole[t]) ** 2 // whole[t], t) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found)
                        if part == "pair" or i < top}
    return out


def test_divergence_matches_brute_force(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("Alpha", "beta", "Été", "漢", "don't") for b in "abcdefgh"]
    rows = [(i, " ".join(rng.choices(words[(i % 5) * 3:], k=rng.randint(0, 80))), ["en", "fr", None][i % 3], f"s{i % 5}")
            for i in range(120)]
    rows += [(200, None, "en", None), (201, "", "xx", "a"), (202, "alone", "xx", "b"), (203, "alphaa " * 30_000, "en", "s1"),
             rows[0], rows[0]]
    found = divergence.source_divergence(documents(spark, rows), top_terms=5, terms_per_shard=7).collect()
    assert {tuple(r) for r in found} == expected_divergence(rows, top=5) and len(found) == len(set(found))
    assert divergence.source_divergence(documents(spark, []).limit(0)).collect() == []


def test_shares_of_large_counts_are_exact():
    n = np.array([0, 5, 10**12, 8 * 10**14])
    assert divergence.shares(n, 10**15, 1000).tolist() == [1 + 10**9 * (int(x) + 1) // (10**15 + 1000) for x in n]


# --------------------------------------------------------------------------
# Hard negatives
# --------------------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, label int, score string, rank string"


def expected_negatives(rows, every):
    usable = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v, label in rows
              if i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in usable.items():
        if a % every:
            continue
        scores = sorted((-int(v @ w), i, other == label) for i, (other, w) in usable.items() if i != a and len(w) == len(v))
        for s, positive, _ in [x for x in scores if x[2]][:5]:
            fit = [(n, i) for n, i, same in scores if not same and 30 * -s <= 100 * -n <= 90 * -s][:10]
            out |= {(a, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("spread", [0.02, 0.3, 3.0])
def test_negatives_match_brute_force(spark, spread):
    # Close clusters give few feasible rows, wide ones many.
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] * (1 + i % 3) + spread * rng.normal(size=8)], i % 4)
            for i in range(400)]
    rows += [(400 + i, rows[10][1], i % 4) for i in range(40)]
    rows += [(500, None, 1), (501, rows[0][1], None), (510, [1.0, None] * 4, 1), (520, [float("nan")] * 8, 1),
             (530, [0.0] * 8, 2), (540, [1.0, 2.0], 1), (541, [1.0, 1.5], 1), (542, [1.0, 1.0], 2), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, anchors_per_block=20).collect()
    assert {tuple(r) for r in found} == expected_negatives(rows, 10) and len(found) == len(set(found))
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
