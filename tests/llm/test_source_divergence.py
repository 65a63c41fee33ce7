"""Divergence of sources against a plain statement of the prices, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from vantage.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def plain_divergence(rows, least, top):
    groups, holders = {}, {}
    for _, *row, _ in rows:
        text, lang, source = (value or "" for value in row)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.setdefault((lang, source), Counter()).update(terms)
        holders.setdefault(lang, Counter()).update(set(terms))
    found = set()
    for lang, source in groups:
        kept = [term for term, count in holders[lang].items() if count >= least]
        sources = {s: counts for (own, s), counts in groups.items() if own == lang}

        def prices(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own, usual = prices(sources[source]), prices(sum(sources.values(), Counter()))
        pairs = [(-sum(abs(own[t] - theirs[t]) for t in kept), s) for s, counts in sources.items() if s != source for theirs in [prices(counts)]]
        terms = [(usual[t] - own[t], t) for t in kept if sources[source][t] and own[t] > usual[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
            found |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def test_divergence_equals_a_plain_statement(spark, monkeypatch):
    rng, words = random.Random(1), ["Ab", "ab", "été", "Été", "x1y", "中文", "zz-top", "it's", "w", "v", "u"]
    rows = [(i, " ".join(rng.choices(words, range(1, 12), k=rng.randint(0, 30))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None]), "") for i in range(90)]
    rows += [(90, None, "en", "silent", ""), (91, "alone", "de", "only", ""), (92, "1 2 3", "xx", "p", ""), (93, None, "xx", "q", ""), rows[0]]
    monkeypatch.setattr(source_divergence, "BLOCK", 3)
    found = source_divergence.source_divergence(spark, spark.createDataFrame(rows, SCHEMA), least_documents=9, top=4).collect()
    assert {tuple(r) for r in found} == plain_divergence(rows, 9, 4) and len(found) == len(set(found))
    assert source_divergence.source_divergence(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE", 7)
    text = "one Two,three " * 20 + "x" * 50
    assert [t for piece in source_divergence._pieces(text) for t in piece] == [w.encode() for w in text.lower().replace(",", " ").split()]


def test_prices_stay_exact_for_large_counts():
    times, total = np.array([0, 3, 2**52]), 2**53 - 1
    assert source_divergence.prices(times, total).tolist() == [1 + 10**9 * (int(t) + 5) // total for t in times]
