"""Stages of the corpus pipeline on small rows made up for the test."""

import corpus_pipeline
from tests.llm.test_corpus import prose
from vantage.llm import byte_pairs


def test_repeated_rows_and_rows_without_an_id_stay_once(spark):
    texts = {name: prose(seed) for seed, name in enumerate(["alone", "row twice", "no id twice", "with and without id", "two ids", "no id", "same id", "other text"])}
    rows = [(1, "alone"), (3, "with and without id"), (5, "two ids"), (4, "two ids"), (6, "same id"), (6, "other text")]
    rows += [(2, "row twice")] * 2 + [(None, "no id twice")] * 2 + [(None, "with and without id"), (None, "no id")]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    blank = [(7, "", "en", "web", 0), (7, "", "en", "web", 0), (8, None, "en", "web", None)]
    docs = spark.createDataFrame([(i, texts[t], "en", "web", len(texts[t])) for i, t in rows] + blank, columns)
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    left = corpus_pipeline.cut_repeated_passages(spark, one, "").collect()
    names = {text: name for name, text in texts.items()}
    want = [(1, "alone"), (2, "row twice"), (3, "with and without id"), (4, "two ids"), (6, "other text"), (6, "same id"), (7, ""), (8, None), (None, "no id"), (None, "no id twice")]
    assert sorted(((r.doc_id, names.get(r.text, r.text)) for r in left), key=str) == sorted(want, key=str)


def test_texts_that_do_not_survive_encoding_are_marked(spark, monkeypatch):
    # A vocabulary made up for the test: x and y share an id, so x comes back as y.
    letters = {bytes([b]): b for b in range(256)} | {b"y": ord("x")}
    monkeypatch.setenv("TOKENIZER_DIR", "")
    monkeypatch.setattr(byte_pairs, "read_ranks", lambda path: letters)
    rows = [(i, "en", "web", text) for i, text in enumerate(["a é 中", None, "", "a x", "a y"])]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    found = {r.doc_id: (r.n_tokens, r.exact) for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert found == {0: (8, True), 1: (0, True), 2: (0, True), 3: (3, False), 4: (3, True)}
