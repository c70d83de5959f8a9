"""The jobs over whole corpus tables against plain restatements of their results."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scanlake.llm import jobs
from scanlake.llm.tokens import tokenizer_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up contact data.
CONTACTS = ["write to x.y@mail.example.org, or call +1 (784) 555-8120", "host 10.0.0.1 not 999.1.1.1 or 1.2.3",
            "card 4111 1111 1111 1111, no card 4111 1111 1111 1112", "a@b @c.d e@f.g. +12 3 +1234567890123456"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with made-up ``documents`` and ``labels``, and the texts by id."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=rng.choice([5, 40, 120]))) for _ in range(60)]
    texts += [*CONTACTS, "", None, "a b\n c\na b\n\n#$ x|y", "one", "one", "é 漢字   ü", "r s t u v w x y " * 6_000]
    texts = {3 * i: t for i, t in enumerate(texts)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", ["a", "b", None][i % 9 // 3], 1) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 2 == 0), 1) for i in texts], "doc_id long, toxic int, quality int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder, {i: t or "" for i, t in texts.items()}


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def luhn(digits: str) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(int(c) for d in even for c in str(2 * int(d)))) % 10 == 0


def basic_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data by the plain patterns, one kind after another."""
    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text)
            if valid(m)]


def test_personal_data(spark, corpus):
    folder, texts = corpus
    got = by_id(jobs.personal_data(spark, folder))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = basic_spans(text)
        counts = Counter(kind for kind, *_ in spans)
        assert [got[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == \
            [counts[k] for k in ("email", "ip", "card", "phone")]
        assert got[i]["base_sha256"] == digest(",".join(f"{k}:{a}:{b}" for k, a, b in spans))


def test_quality_counts(spark, corpus):
    folder, texts = corpus
    got = by_id(jobs.quality_verdicts(spark, folder))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words, lines = WORDS.findall(text), [line for line in text.split("\n") if WORDS.search(line)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) \
            == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), failed)
        assert not (failed and r["kept"])


def test_stored_and_packed_ids(spark, corpus):
    folder, texts = corpus
    stored, start = by_id(jobs.stored_token_ids(spark, folder)), 0
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    library.encode_special_tokens = True
    for i, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (stored[i]["start"], stored[i]["n_tokens"], stored[i]["ids_crc32"]) == \
            (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    ids = {i: np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    pieces = jobs.packed_sequences(spark, folder).collect()
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["start"] == ends[p["doc_id"]] and p["length"] <= 2048
        ends[p["doc_id"]] += p["length"]
        assert p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][p["start"]:ends[p["doc_id"]]].tobytes())
    assert ends == {i: len(x) for i, x in ids.items()}


def test_source_mix(spark, corpus):
    folder, texts = corpus
    got = by_id(jobs.source_mix(spark, folder))
    sizes, source = {i: len(WORDS.findall(t)) for i, t in texts.items()}, {i: i % 9 // 3 for i in texts}
    own = [sum(n for i, n in sizes.items() if source[i] == s) for s in range(3)]
    target, full = [0.0] * 3, set()
    while True:  # share what full sources leave among the others, by weight
        left = sum(own) - sum(3 * own[s] for s in full)
        weight = sum(s + 1 for s in range(3) if s not in full)
        target = [3 * own[s] if s in full else left * (s + 1) / weight for s in range(3)]
        above = {s for s in range(3) if target[s] > 3 * own[s]}
        if not above:
            break
        full |= above
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert (r["size"], r["source_size"]) == (sizes[i], own[source[i]])
        assert r["target"] == pytest.approx(target[source[i]])
        assert r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"])


def test_fingerprints(spark, corpus):
    folder, texts = corpus
    got, order = by_id(jobs.document_fingerprints(spark, folder)), sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, third = texts[i], len(texts[i]) // 3
        edited = text[:len(text) - third] + texts[following][:third]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), digest(edited))
        if edited == text and WORDS.search(text):
            assert got[i]["fingerprint"] == got[i]["edited_fingerprint"] and got[i]["near_edited"] == 1
    same = [i for i, t in texts.items() if t == "one"]
    assert len({got[i]["fingerprint"] for i in same}) == 1


def test_toxicity_scores(spark, corpus):
    folder, texts = corpus
    got = by_id(jobs.toxicity_scores(spark, folder))
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)


def test_documents_become_packed_sequences(spark, tmp_path):
    rng = random.Random(9)
    plain = {i: " ".join(f"w{rng.randrange(500)}" for _ in range(50)) for i in range(120)}
    texts = {i: t + (" you grobnik" if i % 4 == 0 else " you friend") for i, t in plain.items()}  # invented abuse
    texts |= {200: texts[1], 201: texts[2] + " more", 202: "", 203: texts[3] + " " + plain[5] + " " + CONTACTS[0]}
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(204, None, None, "s", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    got = {p["doc_id"]: library.decode(p["ids"][:-1], skip_special_tokens=False) for p in pieces}
    redacted = texts[203].replace("x.y@mail.example.org", "[EMAIL]").replace("+1 (784) 555-8120", "[PHONE]")
    expected = {i: texts[i] for i in range(120) if i % 4} | {203: redacted}
    assert {i: t for i, t in got.items() if t} == expected
    assert Counter(p["doc_id"] for p in pieces if p["doc_id"] in expected) == Counter(expected.keys())


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
