"""Quality of texts by rules that vote, weighted by how reliable each turns out to be.

Every rule looks at one figure of a text. It votes for keeping the text, against it,
or abstains where the figure says little. No labels are needed: expectation-maximisation
finds, from how the rules agree over the whole corpus, how often each of them is right.
The votes of a text, so weighted, give the probability that it is good.

Texts with the same votes are alike to the model, so it is fitted on a table with one row
for each combination of votes that occurs, at most ``3 ** len(RULES)``.

All steps are DataFrame functions. A null or blank text has no words, fails the base rules and is not kept.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.session import new_run_dir

_WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Fewest words of a text, and the largest percentage of them that may lie in repeated three-word runs.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Figure, from where a rule votes for a text (none: never), and from where against it. Most rules know one
#: kind of junk, so they abstain on texts that lack it and leave the votes for a text to the one that knows prose.
RULES = {
    "plain": ("n_plain / n_words", ">= 0.85", "<= 0.7"),
    "symbols": ("n_symbols / n_words", None, ">= 0.1"),
    "doubled": ("n_doubled / n_words", None, ">= 0.1"),
    "capitals": ("n_capitals / word_chars", None, ">= 0.3"),
    "repeats": ("n_repeat_words / n_words", None, ">= 0.3"),
    "lines": ("n_dup_lines / n_lines", None, ">= 0.3"),
}


def _pairs(items: Column, names: tuple[str, str] = ("here", "next")) -> Column:
    """Every element with the one after it (null after the last)."""
    return F.arrays_zip(items.alias(names[0]), F.slice(items, F.lit(2), F.greatest(F.size(items), F.lit(1))).alias(names[1]))


def text_figures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the words, lines and characters of every whole text.

    ``n_repeat_words`` counts the words that lie in a run of three words found more than
    once. The runs are sorted, so that equal ones meet, and the words that these cover are added up.
    """
    text, words = F.col("text"), F.col("words")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split(text, r"[ \t-\r]+"), ""))
    rows = rows.withColumn("lines", F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE)) != ""))
    size = F.greatest(F.size(words), F.lit(1))
    later = [F.slice(words, F.lit(k), size).alias(f"w{k}") for k in (2, 3)]
    rows = rows.withColumn("runs", F.sort_array(F.arrays_zip(words.alias("w1"), *later, F.sequence(F.lit(1), size).alias("place"))))
    rows = rows.withColumn("runs", _pairs(F.col("runs")))
    same = lambda pair: reduce(Column.__and__, [pair["here"][f"w{k}"] == pair["next"][f"w{k}"] for k in (3, 2, 1)])  # a run cut short by the end has a null
    found = F.transform(F.filter("runs", same), lambda pair: F.array(pair["here"]["place"], pair["next"]["place"]))
    rows = rows.withColumn("places", F.sort_array(F.array_distinct(F.flatten(found))))
    covered = F.aggregate(_pairs(F.col("places")), F.lit(0), lambda total, pair: total + F.least(F.coalesce(pair["next"] - pair["here"], F.lit(3)), F.lit(3)))
    figures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": covered,
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_plain": F.regexp_count(text, F.lit(r"\p{L}[.,;:?!]?(?![^ \t-\r])")),
        "n_doubled": F.regexp_count(text, F.lit(r"([!-/:-@\[-`{-~])\1+")),
    }
    return rows.select("doc_id", *[figure.cast("long").alias(name) for name, figure in figures.items()])


def votes(figures: DataFrame) -> DataFrame:
    """Add each rule's vote: 1 for the text, 0 against it, null where it abstains."""
    for name, (figure, good, bad) in RULES.items():
        says = f"CASE WHEN n_words = 0 THEN NULL WHEN {figure} {bad} THEN 0 " + (f"WHEN {figure} {good} THEN 1 END" if good else "END")
        figures = figures.withColumn(name, F.expr(says))
    return figures


def good_probability(share: float, accuracy: dict[str, float]) -> Column:
    """The probability that a text is good, given its votes, the share of good texts and how often each rule is right."""
    odds = [F.when(F.col(rule) == 1, right / (1 - right)).when(F.col(rule) == 0, (1 - right) / right).otherwise(1.0) for rule, right in accuracy.items()]
    total = reduce(mul, odds, F.lit(share / (1 - share)))
    return total / (1 + total)


def fit_accuracy(voted: DataFrame, rounds: int = 30, change: float = 1e-3) -> tuple[float, dict[str, float]]:
    """The share of good texts and each rule's accuracy, by expectation-maximisation.

    ``voted`` has one row for each combination of votes, ``texts`` being their number.
    Rules start out, and stay, more often right than wrong, which tells good from bad.
    """
    share, accuracy = 0.8, dict.fromkeys(RULES, 0.8)
    for _ in range(rounds):
        good = F.col("texts") * good_probability(share, accuracy)
        sums = [F.sum(good).alias("good"), F.sum("texts").alias("texts")]
        for rule in RULES:
            right = F.when(F.col(rule) == 1, good).when(F.col(rule) == 0, F.col("texts") - good)
            sums += [F.sum(right).alias(rule), F.sum(F.when(F.col(rule).isNotNull(), F.col("texts"))).alias(f"{rule}_votes")]
        seen = {name: value or 0 for name, value in voted.agg(*sums).first().asDict().items()}
        before, share = [share, *accuracy.values()], (seen["good"] + 4) / (seen["texts"] + 5)
        accuracy = {rule: min(0.99, max(0.55, (seen[rule] + 4) / (seen[f"{rule}_votes"] + 5))) for rule in RULES}
        if max(abs(a - b) for a, b in zip(before, [share, *accuracy.values()], strict=True)) < change:
            break
    return share, accuracy


def judged_texts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: its figures, votes, ``base_failed``, ``good`` (the probability) and ``kept``."""
    folder = new_run_dir(spark, "weak_rules")
    votes(text_figures(documents)).write.parquet(f"{folder}/votes")
    voted = spark.read.parquet(f"{folder}/votes")
    voted.groupBy(*RULES).agg(F.count("*").alias("texts")).coalesce(1).write.parquet(f"{folder}/patterns")
    good = good_probability(*fit_accuracy(spark.read.parquet(f"{folder}/patterns")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return voted.withColumn("base_failed", failed).withColumn("good", good).withColumn("kept", ~failed & (good >= 0.5))
