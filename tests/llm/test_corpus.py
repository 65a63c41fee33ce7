"""Corpus operations on small rows made up for the test, odd ones included, against plain statements of the rules."""

import base64
import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from vantage.llm import byte_pairs, components, decontaminate, fixity, language, near_duplicates, neighbours, quality, repeated_text, toxicity, url_reputation
from vantage.llm.samples import labelled_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = [a + b for a, b in itertools.product(["ka", "lo", "mi", "tu", "re", "so"], ["ban", "den", "fil", "gor", "hus", "jam"])]


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


def documents(spark, texts):
    """Documents with an extra column; the last row repeats the first."""
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]] if rows else [], "doc_id long, text string, component string")


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def test_tokens_equal_the_tiktoken_library(spark, ranks):
    rng = random.Random(3)
    odd = ["".join(rng.choice(" '\n\tsStrevlmd.,19é½中🙂 ") for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts = ["", None, " ", "a" * 20_001, "ab" * 5_000 + "a" * 5_000, "  \n x", "it's we'll", prose(1), *odd]
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = documents(spark, texts).select("text", byte_pairs.token_ids(F.col("text"), ranks).alias("ids")).collect()
    assert all(r.ids == encoding.encode_ordinary(r.text or "") for r in rows)
    codec = byte_pairs.Codec(ranks)
    assert codec.decode([np.array(r.ids, np.int32) for r in rows]) == [(r.text or "").encode() for r in rows]
    assert base64.b64encode(b"a") and documents(spark, []).select(byte_pairs.token_ids(F.col("text"), ranks)).count() == 0


def test_words_that_share_a_hash_keep_their_own_tokens(ranks, monkeypatch):
    word = "x"
    for _ in range(9):
        word += word.translate(str.maketrans("xz", "zx"))
    other = word.translate(str.maketrans("xz", "zx"))
    hashes = [byte_pairs.Substrings(w.encode()).between(np.array([0]), np.array([512]))[0] for w in (word, other)]
    assert word != other and hashes[0] == hashes[1]
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_pairs.Codec(ranks)
    for texts in ([word, "a"], [other, word + "," + other], [prose(i) for i in range(5)] + [other]):
        assert [x.tolist() for x in codec.encode(texts)] == [encoding.encode_ordinary(t) for t in texts]
        monkeypatch.setattr(byte_pairs, "REMEMBERED", 10_000)


def plain_groups(texts, width=5, percent=75):
    """The smallest index reachable over links, for each text, comparing all pairs."""
    words = [[w.lower() for w in (text or "").split()] for text in texts]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("broadcast", [near_duplicates.BROADCAST, 0])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(near_duplicates, "BROADCAST", broadcast)
    rng, texts = random.Random(8), [None, "", "one", "ONE", "a b c d e", "a b c d e f"]
    for i in range(60):
        words = prose(rng.randint(0, 9), 60).split()
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
            words[rng.randrange(60)] = f"new{i}"
        texts.append(" ".join(words[rng.choice([0, 0, 4]) :]))
    found = near_duplicates.near_duplicates(spark, documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(texts)


def test_near_duplicates_link_edited_copies(spark):
    text = prose(2, 200).split()
    copy, far = list(text), list(text)
    copy[100] = "changed"
    far[::4] = ["changed"] * len(far[::4])
    texts = [" ".join(text), prose(3), " ".join(copy).upper(), " ".join(far), None, "", "one two", "one  two"]
    rows = near_duplicates.near_duplicates(spark, documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}
    assert {r.doc_id: r.n_shingles for r in rows}[6] == 1 and len(rows) == 9
    assert near_duplicates.near_duplicates(spark, documents(spark, [])).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 60: 50}


@pytest.mark.parametrize("part", [repeated_text.PART, 500])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(repeated_text, "PART", part)
    shared, width = prose(5, 40), 100
    texts = [prose(6) + shared + prose(7), shared + "é" + prose(8), None, "", "ab" * 200, prose(9), prose(10) + shared[20:180]]
    rows = documents(spark, texts)
    data = [(r.doc_id, (r.text or "").encode()) for r in rows.collect()]
    seen = pd.Series([d[i : i + width] for _, d in data for i in range(len(d) - width + 1)]).value_counts()
    want = []
    for doc, d in data:
        gone = {j for i in range(len(d) - width + 1) if seen[d[i : i + width]] > 1 for j in range(i, i + width)}
        want.append((doc, bytes(b for i, b in enumerate(d) if i not in gone)))
    got = [(r.doc_id, bytes(r["_cut"].kept)) for r in repeated_text.without_repeats(spark, rows, width).collect()]
    assert sorted(got) == sorted(want)


def test_edited_benchmark_items_are_found(spark):
    item = prose(11, 40).split()
    edited = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [prose(12) + " " + " ".join(item) + " " + prose(13), prose(14) + " " + " ".join(edited).upper() + "!", prose(15), None, ""]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontaminate.leaked_items(documents(spark, texts), bench).distinct().collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7)]
    assert {r.doc_id: (r.first_word, r.last_word) for r in found}[0] == (120, 159)


@pytest.mark.parametrize("every", [4, 5, 6])
@pytest.mark.parametrize("verbatim", [0, 3])
def test_often_edited_benchmark_items_are_found(spark, every, verbatim):
    item = prose(11, 40).split()
    edited = [w if i % every else "other" for i, w in enumerate(item, 1)]
    texts = [prose(14) + " " + " ".join(edited) + " " + prose(15), prose(16), *[" ".join(item)] * verbatim]
    found = decontaminate.leaked_items(documents(spark, texts), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {0, *range(2, 2 + verbatim)}


def test_leaks_equal_aligning_every_item_with_every_text(spark):
    rng = random.Random(6)

    def edited(text, kind):
        words = text.split()
        if kind == "thirds":
            return " ".join(w if i % 3 else f"new{i}" for i, w in enumerate(words, 1))
        if kind == "spread":
            return " ".join(f"{w} add{i}" for i, w in enumerate(words))
        return " ".join(w for w in words if rng.random() > kind)

    items = [(i if i else None, prose(800 + i, rng.randint(8, 45))) for i in range(12)]
    texts = [f"{prose(i, 40)} {edited(rng.choice(items)[1], rng.choice(['thirds', 'spread', 0, 0.2, 0.4, 0.6]))} {prose(i + 500, 40)}" for i in range(60)]
    texts += [" ".join([items[3][1]] * 3), None, ""]
    want = set()
    for doc, text in enumerate(texts):
        for item, own in items:
            words = [decontaminate.word_hashes(t, decontaminate.WORDS) for t in (text, own)]
            if decontaminate.align(*words)[0] >= 0.45 * 2 * len(words[1]):
                want.add((doc, item))
    found = decontaminate.leaked_items(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 40


def test_score_bound_loses_no_copy(monkeypatch):
    items = [(i, prose(i, 5 + i)) for i in range(40)] + [(90, "kaban lofil"), (91, "the " * 9)]
    rng = random.Random(4)
    cut = [" ".join(w for w in text.split()[rng.randint(0, 3) :] if rng.random() < 0.9) for _, text in items]
    texts = [" ".join(rng.sample(cut, 5) + [prose(i, 30)]) for i in range(60)] + ["", "the", "the " * 500]
    words = [decontaminate.word_hashes(text, decontaminate.WORDS) for text in texts]
    seeds = decontaminate.Seeds(items)
    got = [sorted(seeds.leaks(w, 0.45)) for w in words]
    monkeypatch.setattr(decontaminate, "HITS", 50)
    assert [sorted(seeds.leaks(w, 0.45)) for w in words] == got
    monkeypatch.setattr(decontaminate.Seeds, "_bound", lambda self, known, places, length, owner, begin, least: 2 * self.sizes[owner])
    assert [[i for i, *_ in sorted(seeds.leaks(w, 0.45))] for w in words] == [[i for i, *_ in g] for g in got] and sum(map(len, got)) > 200


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(300, 8))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900 + i, [1.0] * 8) for i in range(9)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(spark, vectors, vectors.filter("vec_id % 50 = 0")).toPandas()
    ids, table = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    hits = 0
    for query, part in found.groupby("query_id"):
        near = table @ table[list(ids).index(query)]
        near[list(ids).index(query)] = -2
        hits += len(set(part.vec_id) & set(ids[np.lexsort((ids, -near.round(12)))[:5]]))
    assert hits >= 0.9 * len(found) and len(found) == 35
    assert list(found[found.query_id == 900].sort_values("rank").vec_id) == [901, 902, 903, 904, 905]


def test_toxic_words_are_learnt_with_their_forms(spark):
    texts = [prose(i, 60) + (f" zorkl{'ing' if i % 3 else 'ed'} " + prose(i + 999, 20) if i % 2 else "") for i in range(400)]
    rows = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(1, None), (5000, 1)], "doc_id long, toxic int")
    assert len(labelled_texts(rows, labels, "toxic", 50)) == 100
    model = toxicity.fit_on(rows, labels)
    unseen = documents(spark, [prose(7001, 50) + " zorkler " + prose(7002, 50), prose(7003, 90), None, ""])
    scores = {r.doc_id: r.s for r in unseen.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert scores[0] > 0.5 and max(scores[i] for i in (1, 2, 3)) < 0.5


def test_quality_parts_prose_from_junk(spark):
    texts = [prose(i) if i % 2 else "$$$ ".join(prose(i).upper().split()) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    rows = documents(spark, texts)
    model = quality.fit_on(rows.filter("doc_id < 150"), labels)
    scored = documents(spark, [*texts, None, ""]).select("doc_id", quality.quality(F.col("text"), model).alias("s")).collect()
    assert all((r.s > 0.5) == (r.doc_id % 2 == 1) for r in scored if 150 <= r.doc_id < 200) and all(0 <= r.s <= 1 for r in scored)


def test_language_profiles(spark):
    def text(i):
        return " ".join(random.Random(i).choices(["der", "und", "nicht", "schein"] if i % 2 else ["the", "and", "thing", "other"], k=30))

    rows = documents(spark, [text(i) for i in range(60)]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "de").otherwise("en"))
    known = language.fit_on(rows.filter("doc_id < 40"))
    more = documents(spark, [*(text(i) for i in range(60)), None, "", "12 !"]).select("doc_id", language.language(F.col("text"), known).alias("l"))
    found = {r.doc_id: r.l.lang for r in more.collect()}
    assert found == {**{i: "de" if i % 2 else "en" for i in range(60)}, 60: "und", 61: "und", 62: "und"}
    assert language.fit_on(rows.limit(0)) == {}


def test_a_text_has_one_profile_in_any_company(monkeypatch):
    texts = ["the end", "der", None, "", "x", "12", "über die " * 30, "the\nend", "a"]
    alone = [language.profiles([text])[0] for text in texts]
    assert (language.profiles(texts) == alone).all() and (language.profiles(texts[::-1])[::-1] == alone).all()
    long = prose(1, 3_000)
    whole = language.profiles([long, "der"])
    monkeypatch.setattr(language, "BLOCK", 200_000)
    assert (whole == language.profiles(["der", long])[::-1]).all()


def test_urls_follow_rules_then_reputation(spark):
    outcomes = [(f"http://bad.spam.test/{i}", 1) for i in range(60)] + [(f"http://h{i % 20}.fine.test/", 0) for i in range(200)] + [(None, 1), ("x", None)]
    reputation = url_reputation.host_reputation(spark.createDataFrame(outcomes, "url string, bad int"))
    urls = ["http://BAD.spam.test/a?b", "https://h1.fine.test#x", "http://a.b.net/en/x", "http://a.net/q", "http://a.net", None, "no url", "http://xnet/"]
    rules = {"net/": "block", "b.net/en/": "allow"}
    judged = url_reputation.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), reputation, rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {
        0: ("bad.spam.test", "/a", None, "block"), 1: ("h1.fine.test", "", None, "allow"), 2: ("a.b.net", "/en/x", "b.net/en/", "allow"),
        3: ("a.net", "/q", "net/", "block"), 4: ("a.net", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("xnet", "/", None, "allow"),
    }


def test_fixity_audit_names_damaged_records(spark):
    rows = [(i // 50, i, bytearray(f"record {i}".encode() * 2000)) for i in range(100)] + [(2, 100, None)]
    placed = fixity.place_records(spark.createDataFrame(rows, "archive long, record_id long, content binary"))
    replica = placed.filter("record_id != 3").withColumn("content", F.when(F.col("record_id") == 70, F.lit(bytearray(b"damaged"))).otherwise(F.col("content")))
    assert {(r.record_id, r.fault) for r in fixity.audit(spark, placed, replica).collect()} == {(3, "missing"), (70, "altered")}
    assert fixity.audit(spark, placed, placed).count() == 0
    assert fixity.audit(spark, placed.limit(0), placed).count() == 101


def test_fixity_audit_covers_records_without_an_archive(spark):
    rows = [(None if i % 2 else 1, i, bytearray(f"record {i}".encode() * 20_000)) for i in range(20)]
    placed = fixity.place_records(spark.createDataFrame(rows, "archive long, record_id long, content binary"))
    damaged = F.when(F.col("record_id") == 7, F.lit(bytearray(b"damaged"))).otherwise(F.col("content"))
    found = fixity.audit(spark, placed.filter("record_id != 5"), placed.filter("record_id != 3").withColumn("content", damaged)).collect()
    assert {(r.archive, r.record_id, r.fault) for r in found} == {(None, 3, "missing"), (None, 5, "added"), (None, 7, "altered")}
    assert fixity.audit(spark, placed, placed).count() == 0
