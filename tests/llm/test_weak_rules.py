"""Voting quality rules on texts made up for the test: prose, and junk of several kinds."""

import random
import re
from collections import Counter

from tests.llm.test_corpus import prose
from vantage.llm import weak_rules

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(runs)
    covered = {place + k for place, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_figures_equal_a_plain_statement(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a a", "a a a", "a b c a b c", "x\n x\nx\n\nx", "# | é\x0bé 🙂\r\n$%", "a b " * 5_000]
    texts += ["".join(rng.choices("ab \n#\t", k=rng.randint(1, 60))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r[name] for name in FIGURES) for r in weak_rules.text_figures(rows).collect()}
    assert found == {i: plain_figures(text) for i, text in enumerate(texts)}


def test_rules_outvote_junk(spark):
    def sentences(seed):
        return re.sub(r"((?:\w+ ){9}\w+) ", r"\1. ", prose(seed)) + "."

    good = [sentences(i) for i in range(60)]
    marked = [re.sub(r"(?= |$)", "%%%", sentences(i)) for i in range(60, 64)]
    shouted = [re.sub(r"\.?(?= |$)", "!!", sentences(i)).upper() for i in range(64, 68)]
    listed = [sentences(i).replace(" ", " | ") for i in range(68, 72)]
    other = ["same " * 80, "too short.", None]
    rows = [(i, text, 1) for i, text in enumerate(good + marked + shouted + listed + other)]
    found = weak_rules.judged_texts(spark, spark.createDataFrame(rows, "doc_id long, text string, kept int")).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(60)) and len(found) == len(rows)
    assert {r.doc_id for r in found if r.base_failed} == {72, 73, 74}


def test_no_documents(spark):
    assert weak_rules.judged_texts(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
