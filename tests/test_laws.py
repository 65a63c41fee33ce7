"""Laws the maintained queries promise, checked on the sf0.01 tables."""

from tests.compare import spark_rows
from vantage import session
from vantage.operators import ledger, tables
from vantage.plans import cycle, jobs


def test_second_change_pass_changes_nothing(spark, sf001):
    state = f"{session.new_run_dir(spark, 'test_pass')}/state"
    cycle._seed_state(spark, sf001, state)
    files = jobs.load_definition_files(spark, sf001)
    first = spark_rows(cycle.run_change_pass(spark, files, state))
    second = spark_rows(cycle.run_change_pass(spark, files, state))
    assert first == second
    newest = tables.committed_versions(spark, f"{state}/changes")[-1]
    assert spark.read.orc(newest).count() == 0


def test_unchanged_and_changed_partition_current(spark, sf001):
    current = {r.insight_name for r in jobs.definition_fingerprints(spark, sf001).collect()}
    changed = {r.insight_name for r in jobs.changed_definitions(spark, sf001).collect()}
    unchanged = {r.insight_name for r in jobs.unchanged_definitions(spark, sf001).collect()}
    assert changed | unchanged == current and not changed & unchanged


def test_clean_ledger_keeps_state_and_is_idempotent(spark, sf001):
    raw = jobs.load_ledger(spark, sf001)
    cleaned = jobs.clean_ledger_text(spark, sf001)
    assert spark_rows(ledger.typed_ledger(raw)) == spark_rows(ledger.typed_ledger(cleaned))
    assert spark_rows(ledger.clean_ledger_text(cleaned)) == spark_rows(cleaned)


def test_load_accounts_for_every_line(spark, sf001):
    for r in jobs.load_quality_summary(spark, sf001).collect():
        assert r.lines == r.short + r.malformed + r.rejected + r.superseded + r.stored


def test_append_keeps_old_rows(spark, sf001):
    appended = jobs.append_fingerprint_snapshot(spark, sf001)
    assert appended.count() == jobs.load_vault(spark, sf001).count() + jobs.current_fingerprints(spark, sf001).count()
