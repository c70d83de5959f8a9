"""Each corpus operator on small made-up rows, against brute force, round trips or known answers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlake.llm import (
    fingerprints,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    repeated_passages,
    token_store,
    toxicity,
    web_text,
)
from scanlake.llm.common import with_number_of_id
from scanlake.llm.tokens import TokenIds, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names clash with those of results."""
    rows = [(i, t, None, (sources or {}).get(i, "s"), None, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, changed copies, shared passages, odd and empty rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([60, 90, 200]))) for _ in range(25)]
    changed = []
    for t in base[:10]:
        words = t.split()
        words[rng.randrange(len(words))] = "CHANGED"
        changed.append(" ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=55))
    shared = [f"{b[:80]}\n{passage}\t{b[80:200]}" for b in base[10:15]]
    odd = [None, "", "  \n ", "one", "one two three", "one two three", "é ü 漢字 <|endoftext|>", "x" * 5000]
    return list(enumerate(base + changed + base[:3] + shared + odd))


def test_personal_data_spans_and_tags(spark):
    text = "Mail a.b@x.example.org or +1 (784) 555-8120, card 4111 1111 1111 1111, host 10.0.0.1; 999.1.1.1"
    rows = pii.find_personal_data(documents(spark, [(1, text), (2, None), (2, "")])).collect()
    found = [(s["kind"], text[s["start"]:s["end"]]) for s in rows[0]["spans"]]
    assert found == [("email", "a.b@x.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (784) 555-8120")]
    assert rows[1]["spans"] == rows[2]["spans"] == []
    clean = pii.redact_personal_data(documents(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert clean[0]["text"] == "Mail [EMAIL] or [PHONE], card [CARD], host [IP]; 999.1.1.1"
    assert clean[1]["text"] is None
    assert pii.mod97("GB82WEST12345698765432") and not pii.mod97("GB83WEST12345698765432")


def test_accounts_end_before_the_next_word():
    # Made-up sentences around published example accounts.
    spanish, british, norwegian = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"
    text = f"IBAN {spanish} BIC {norwegian} 2024 AB12 3456 7890 {british} {spanish} AND {british}1 {british}"
    found = [text[start:end] for kind, start, end, _ in pii.find_spans(text) if kind == "iban"]
    assert found == [spanish, norwegian, british, spanish, british]


def test_long_credentials_are_found_whole():
    # A made-up token.
    secret = "abcdefgh." * 100 + "1" + "xyz_" * 300
    text = f"token={secret} end"
    assert pii.redact(text, pii.find_spans(text)) == "token=[CREDENTIAL] end"


def test_near_duplicates_match_brute_force(spark, texts):
    sets, component = {}, {}
    for i, t in texts:
        w = WORDS.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
        component[i] = i
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(documents(spark, texts), words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == \
        {i: (len(sets[i]), component[i]) for i in sets}
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts + texts[:2]), words=4)
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(set(component.values()))


def test_page_text_is_the_article(spark):
    html = ("<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div>"
            "<article><h1>Head &amp; line</h1><p>First <b>bold\n text<p>Second.</p></article>"
            "<div id=comments><p>A long reader comment that is not part of it.</p></div><footer>End</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in web_text.extract_main_text(pages).collect()}
    assert got == {1: "Head & line\nFirst bold text\nSecond.", 2: "", 3: ""}


def test_page_text_has_all_running_text():
    # Made-up pages.
    first, second, third = ("Plain words of the %s part. " % n * 8 for n in ("first", "second", "third"))
    menu = "<ul>" + "<li><a href=x>Go</a>" * 9 + "</ul>"
    parts = [first.strip(), second.strip(), third.strip()]
    page = f"{menu}<div><h1>Title</h1><i>By me</i><div><p>{first}<p>{second}<p>{first}</div><div><p>{third}</div></div>"
    assert web_text.main_text(page).split("\n") == ["Title", "By me", *parts[:2], parts[0], parts[2]]
    page = f"{menu}<article><p>{first}</article><article><p>{second}</article><p>Apart</p>"
    assert web_text.main_text(page).split("\n") == parts[:2]


@pytest.mark.parametrize("layout", ["content no-sidebar", "has-sidebar", "search"])
def test_names_of_the_layout_hide_no_text(layout):
    # Made-up pages.
    text, comment = "Plain words of the page. " * 8, "A long comment of a reader. " * 20
    comments = f"<div id=comments><article class=comment><p>{comment}</article></div>"
    aside = "<div class=sidebar><p>Other things</div>"
    for page in (f"<div class='{layout}'><article><p>{text}</article>{aside}{comments}</div>",
                 f"<div class='{layout}'><article><p>{text}</article>{aside}</div>{comments}",
                 f"<div class='{layout}'><div><p>{text}</div>{aside}</div>",
                 f"<main><div class='{layout}'><p>{text}</div>{aside}</main>"):
        assert web_text.main_text(page) == text.strip()


def test_packing_fills_sequences_without_gaps(spark, texts):
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_path("byte_bpe_50k.json"),
                                    capacity=256, with_ids=True).collect()
    places, lengths = {}, Counter()
    for p in pieces:
        assert len(p["ids"]) == p["length"] <= 256
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        lengths[p["doc_id"]] += p["length"]
    encoder = TokenIds(tokenizer_path("byte_bpe_50k.json"))
    assert lengths == {i: len(encoder.encode(t or "")) // 4 + 1 for i, t in texts}
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    gaps = []  # best fit, longest piece first, one piece at a time
    for length in sorted((p["length"] for p in pieces), reverse=True):
        fitting = min((g for g in gaps if g >= length), default=None)
        if fitting is not None:
            gaps.remove(fitting)
        gaps.append((256 if fitting is None else fitting) - length)
    assert len(places) == len(gaps)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(texts, file):
    encoder = TokenIds(tokenizer_path(file))
    for t in [t or "" for _, t in texts] + ["a\n\n\nb  c\t d \x1ce", " \n", "İΣ é 4.5's don't", "AbC aBc. can't'S x_1 ª² ǅ e\u0301a ΑΣ"]:
        ids = encoder.tokenizer.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == ids


def test_words_are_remembered_once():
    encoder = TokenIds(tokenizer_path("byte_bpe_50k.json"), limit=2)
    encoder.encode("one two two")
    assert len(encoder.of_word) + len(encoder.of_piece) == 2
    for t in ["one  two,\n\tthree   four \n", "five (six) seven", "one two", "  ", "\n", "a \n b\n\nc\t"]:
        ids = encoder.tokenizer.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == ids


def test_repeated_passages_match_brute_force(spark, texts):
    seen, expected = {}, {}
    for i, t in texts:
        w = WORDS.findall(t or "")
        gone, new = set(), []
        for k in range(len(w) - 49):
            window = tuple(w[k:k + 50])
            if window in seen:
                gone.update(range(k, k + 50))
            new.append(window)
        seen.update(dict.fromkeys(new))
        expected[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    got = repeated_passages.remove_repeated_passages(documents(spark, texts), docs_per_shard=10).collect()
    assert {r["doc_id"]: r["kept_text"] for r in got} == expected
    assert sum(r["n_removed"] for r in got) > 0


def test_quality_counts_and_verdict(spark):
    rng = random.Random(3)
    good = [(i, " ".join(f"plain{rng.randrange(12)}" for _ in range(60))) for i in range(40)]
    junk = [(i, " ".join(f"plain{rng.randrange(12)}%%%" for _ in range(60))) for i in range(40, 60)]
    rows = [*good, *junk, (60, None), (61, "a b\nc\na b\n\n" + "r s t u v w x y " * 4)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id long")
    got = {r["doc_id"]: r for r in quality.judge_quality(documents(spark, rows), trusted).collect()}
    assert {i for i, r in got.items() if r["kept"]} == set(range(40))
    last = got[61]
    assert (last["n_words"], last["n_dup_lines"], last["n_repeat_words"], last["base_failed"]) == (37, 1, 32, True)
    assert got[60]["n_words"] == 0 and got[60]["base_failed"]


def test_quality_counts_all_trusted_documents(spark):
    rare = F.concat(F.lit("rare"), F.col("id") % 20)
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 100, rare)
                                      .otherwise("common").alias("text"))
    scores = quality.judge_quality(docs, docs.select("doc_id")).select("score").distinct().collect()
    assert [r["score"] for r in scores] == [0.0]


def test_lexicon_finds_misspellings():
    lexicon = toxicity.Lexicon(["idiot$", "scum$", "lowei"])
    assert [lexicon.edits(w) for w in ("idiot", "idiiot", "idot", "idiat", "idio", "loweiabc", "scum")] == \
        [0, 1, 1, 1, 1, 0, 0]
    assert [lexicon.edits(w) for w in ("scam", "id", "audit", "idiotic", "")] == [None] * 5
    assert toxicity.is_quoted('He wrote "idiot" there', 10, 15) and not toxicity.is_quoted("you idiot", 4, 9)


def test_toxicity_is_learned(spark):
    # Invented words stand for abuse.
    rows = [(i, f"some words number{i} " + ("you grobnik" if i % 4 == 0 else "you friend")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    docs = documents(spark, [*rows, (200, None), (201, "a grobbnik")])
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200)) and scores[200] < 0.5
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()} == \
        {i for i in scores if scores[i] < 0.5}
    nothing = toxicity.learn_toxicity(docs, labels.filter("toxic = 0"))
    assert toxicity.drop_toxic(docs, nothing).count() == 202


def test_stored_ids_read_back(spark, texts, tmp_path):
    ids = np.random.default_rng(1).integers(0, 70_000, 3000).astype("<u4")
    levels = token_store.encode_levels(ids)
    assert (token_store.decode_levels(levels) == ids).all()
    assert [token_store.token_at(levels, i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    path = str(tmp_path / "store")
    token_store.write_tokens(documents(spark, texts), path, tokenizer_path("word_bpe_49k.json"), tokens_per_segment=500)
    got = token_store.read_token_counts(spark, path).orderBy("doc_id").collect()
    encoder, start = TokenIds(tokenizer_path("word_bpe_49k.json")), 0
    for (i, t), r in zip(texts, got, strict=True):
        n = len(encoder.encode(t or "")) // 4 + 1
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (i, start, n)
        start += n


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    texts = [(i, "w " * rng.randint(5, 60)) for i in range(900)] + [(900, None)]
    sources = {i: ["a", "b", None, "tiny"][min(i % 3, 3) if i > 9 else 3] for i in range(900)}
    rows = mixing.mix_sources(documents(spark, texts, sources)).collect()
    taken, targets, sizes = Counter(), {}, Counter()
    for r in rows:
        assert r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert targets["tiny"] == 3 * sizes["tiny"] == taken["tiny"]
    assert all(abs(taken[s] - t) <= 0.02 * t + 60 for s, t in targets.items())


def test_long_documents_leave_no_gap_to_the_target(spark):
    rng = random.Random(4)
    sizes = {i: int(20 * rng.paretovariate(0.9)) for i in range(400)}
    docs = documents(spark, [(i, "w " * n) for i, n in sizes.items()], {i: "abcde"[i % 5] for i in sizes})
    rows = mixing.mix_sources(docs).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and all(0 <= r["copies"] <= 3 for r in rows)
    for source in "abcde":
        own = [r for r in rows if r["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)


@pytest.mark.parametrize("slots", [64, 2 ** 25])
def test_numbers_are_found_with_and_without_shared_slots(spark, slots):
    docs = documents(spark, [(i, str(i % 4)) for i in range(300)] + [(None, "none"), (7, "3")])
    numbers = spark.createDataFrame([(i, i % 4) for i in range(300)], "id long, number long")
    found = with_number_of_id(docs, numbers, "doc_id", levels=4, slots=slots).collect()
    assert len(found) == 302
    assert all(r["_number"] == (None if r["doc_id"] is None else int(r["text"])) for r in found)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = documents(spark, [(1, text), (2, text), (3, "other words"), (3, "other words"), (None, text), (4, None)])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 3, None, 4])


def test_mixed_rows_repeat_as_often_as_taken(spark, texts):
    docs = documents(spark, texts, {i: "abc"[i % 3] for i, _ in texts})
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs).collect()}
    taken = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert taken == Counter({i: n for i, n in copies.items() if n})


def test_fingerprints_follow_edits(spark, texts):
    rows = fingerprints.edited_fingerprints(documents(spark, texts)).collect()
    ordered = sorted(((i, t or "") for i, t in texts), reverse=True)
    got = {r["doc_id"]: r for r in rows}
    sketches = {}
    for (i, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        third = len(t) // 3
        assert got[i]["edited"] == t[:len(t) - third] + following[:third]
        assert sketches.setdefault(t, got[i]["sketch"]) == got[i]["sketch"]
        assert bool(got[i]["sketch"]) == bool(WORDS.search(t))
        assert 0 <= got[i]["near_edited"] <= 1


def test_next_documents_are_found_in_even_groups(spark):
    # Clustered ids, one far outlier, and rows without an id.
    ids = [*range(1500), 10 ** 15, *[None] * 500]
    docs = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id long, text string")
    placed, order = fingerprints.with_next_document(docs, rows_per_group=100)
    rows = placed.withColumn("next", F.lead("text").over(order)).filter("follows = 0").collect()
    assert max(Counter(r["range"] for r in rows).values()) < 400
    following = {r["text"]: r["next"] for r in rows}
    at, seen = "text 1500", []
    while at not in seen[:1]:
        seen.append(at)
        at = following[at]
    assert len(seen) == len(ids) and seen[1:1501] == [f"text {n}" for n in reversed(range(1500))]


def test_empty_tables_give_empty_results(spark):
    none, tokenizer = documents(spark, [(1, "a")]).limit(0), tokenizer_path("byte_bpe_50k.json")
    ids = none.select("doc_id")
    for result in (pii.find_personal_data(none), near_duplicates.near_duplicates(none),
                   packing.pack_documents(none, tokenizer), repeated_passages.remove_repeated_passages(none),
                   quality.judge_quality(none, ids), mixing.mix_sources(none), fingerprints.edited_fingerprints(none),
                   toxicity.score_toxicity(none, toxicity.learn_toxicity(none, ids.withColumn("toxic", F.lit(1))))):
        assert result.count() == 0
