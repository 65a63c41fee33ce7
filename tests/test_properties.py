"""Property tests of the ledger text rules against a plain-Python statement."""

from hypothesis import given, settings
from hypothesis import strategies as st

from vantage.operators import ledger

TOKENS = st.sampled_from(["PENDING", "PROCESSING", " ", "", "x", "run_a", "run_b", "run_PENDINGx", " run_c", "r"])
STATUS = st.one_of(st.none(), st.lists(TOKENS, max_size=8).map(",".join))


def _typed(status):
    if not status:
        return False, False, []
    runs = []
    for t in status.split(","):
        if len(t) > 1 and "PENDING" not in t and "PROCESSING" not in t and t not in runs:
            runs.append(t)
    return "PENDING" in status, "PROCESSING" in status, runs


@settings(max_examples=25, deadline=None)
@given(st.lists(STATUS, min_size=1, max_size=12))
def test_typed_and_clean_ledger(spark, statuses):
    df = spark.createDataFrame([(f"i{n}", s) for n, s in enumerate(statuses)], "insight string, status string")
    got = {r.insight: (r.pending, r.processing, r.run_ids) for r in ledger.typed_ledger(df).collect()}
    assert got == {f"i{n}": _typed(s) for n, s in enumerate(statuses)}
    cleaned = ledger.clean_ledger_text(df)
    again = {r.insight: (r.pending, r.processing, r.run_ids) for r in ledger.typed_ledger(cleaned).collect()}
    assert again == got
    once = {r.insight: r.status for r in cleaned.collect()}
    twice = {r.insight: r.status for r in ledger.clean_ledger_text(cleaned).collect()}
    assert once == twice
