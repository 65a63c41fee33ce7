"""The run ledger: per-insight status, its transitions, and completion markers.

Transitions are ``changed`` (pending), ``started`` (not pending, processing,
run id recorded) and ``done`` (not processing), applied per insight in
``(event_time, event_id)`` order. Folding them in order is equivalent to a
closed form that Spark computes with ordinary aggregates:

* ``pending`` is set by the last ``changed``/``started`` event,
* ``processing`` by the last ``started``/``done`` event,
* run ids are appended in the order of their first ``started`` event.

Maxima and first occurrences do not change when an event is delivered twice,
so redelivered copies need no separate pass, and every aggregate combines
map-side, so an insight with a huge share of events never lands whole in one
task. The same summary drives the streaming ledger.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions.status import canonical_status, is_pending, is_processing, run_tokens

ACTIONS = ("changed", "started", "done")
MARKER_RE = r"^(.*/)notifications/([^/]+)/_SUCCESS$"


def _no_runs() -> Column:
    return F.array().cast("array<string>")


def typed_ledger(ledger: DataFrame, key: str = "insight", status: str = "status") -> DataFrame:
    """Comma-list ledger to ``insight, pending, processing, run_ids``."""
    s = F.col(status)
    return ledger.select(
        F.col(key).alias("insight"),
        is_pending(s).alias("pending"),
        is_processing(s).alias("processing"),
        run_tokens(s).alias("run_ids"),
    )


def pending_insights(ledger: DataFrame) -> DataFrame:
    return ledger.filter(is_pending(F.col("status"))).select("insight")


def superseded_runs(ledger: DataFrame) -> DataFrame:
    """One row per (insight, run id) recorded in a status text."""
    return ledger.select("insight", F.explode(run_tokens(F.col("status"))).alias("run_id"))


def clean_ledger_text(ledger: DataFrame) -> DataFrame:
    t = typed_ledger(ledger)
    return t.select("insight", canonical_status(F.col("pending"), F.col("processing"), F.col("run_ids")).alias("status"))


def _action(events: DataFrame) -> DataFrame:
    return events.withColumn("_act", F.lower(F.col("action"))).filter(F.col("_act").isin(*ACTIONS))


def event_summary(events: DataFrame) -> DataFrame:
    """Per insight: the last event deciding each flag and the last known event overall.

    An insight with only unknown actions keeps its row, with nulls.

    Columns ``insight, pending_last, processing_last, last_event`` where each
    ``*_last`` is a struct ``(event_time, event_id, value)``.
    """
    ev = events.withColumn("_act", F.lower(F.col("action")))
    act = F.col("_act")
    pos = [F.col("event_time"), F.col("event_id")]
    return ev.groupBy("insight").agg(
        F.max(F.when(act.isin("changed", "started"), F.struct(*pos, (act == "changed").alias("value")))).alias("pending_last"),
        F.max(F.when(act.isin("started", "done"), F.struct(*pos, (act == "started").alias("value")))).alias("processing_last"),
        F.max(F.when(act.isin(*ACTIONS), F.struct(*pos, act.alias("value"), F.col("run_id")))).alias("last_event"),
    )


def first_started_runs(events: DataFrame) -> DataFrame:
    """Per (insight, run id): the position of its first ``started`` event."""
    ev = _action(events).filter((F.col("_act") == "started") & F.col("run_id").isNotNull())
    return ev.groupBy("insight", "run_id").agg(F.min(F.struct("event_time", "event_id")).alias("first"))


def runs_in_order(first_runs: DataFrame) -> DataFrame:
    """Per insight: run ids ordered by their first ``started`` event."""
    ordered = F.sort_array(F.collect_list(F.struct("first", "run_id")))
    return first_runs.groupBy("insight").agg(F.transform(ordered, lambda x: x["run_id"]).alias("new_runs"))


def combine_state(start: DataFrame, summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply an event summary to a typed starting state (full outer join by insight)."""
    ev = summary.join(runs, "insight", "full_outer")
    joined = start.join(ev, "insight", "full_outer")
    return joined.select(
        "insight",
        F.coalesce(F.col("pending_last.value"), F.col("pending"), F.lit(False)).alias("pending"),
        F.coalesce(F.col("processing_last.value"), F.col("processing"), F.lit(False)).alias("processing"),
        F.array_distinct(
            F.concat(F.coalesce(F.col("run_ids"), _no_runs()), F.coalesce(F.col("new_runs"), _no_runs()))
        ).alias("run_ids"),
        F.col("last_event"),
    )


def apply_transitions(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Ledger state after the events: ``insight, pending, processing, run_ids``.

    ``ledger`` is the comma-list form; insights only in ``events`` start empty.
    """
    state = combine_state(typed_ledger(ledger), event_summary(events), runs_in_order(first_started_runs(events)))
    return state.drop("last_event")


def mark_pending(typed: DataFrame, names: DataFrame) -> DataFrame:
    """Set ``pending`` for the named insights (added if absent); others keep state."""
    marked = names.select(F.col(names.columns[0]).alias("insight")).distinct().withColumn("_mark", F.lit(True))
    j = typed.join(marked, "insight", "full_outer")
    return j.select(
        "insight",
        F.coalesce(F.col("_mark"), F.col("pending"), F.lit(False)).alias("pending"),
        F.coalesce(F.col("processing"), F.lit(False)).alias("processing"),
        F.coalesce(F.col("run_ids"), _no_runs()).alias("run_ids"),
    )


def marker_name(path: Column) -> Column:
    """Insight name of a completion marker path, null for any other object."""
    return F.when(path.rlike(MARKER_RE), F.regexp_extract(path, MARKER_RE, 2))


def marker_root(path: Column) -> Column:
    return F.when(path.rlike(MARKER_RE), F.regexp_extract(path, MARKER_RE, 1))


def completed_names(markers: DataFrame) -> DataFrame:
    """Names with a completion marker (``.../notifications/NAME/_SUCCESS``)."""
    return markers.select(marker_name(F.col("path")).alias("name")).filter(F.col("name").isNotNull()).distinct()


def clear_markers(markers: DataFrame, names: DataFrame) -> DataFrame:
    """The marker listing without the completion markers of ``names``.

    Other objects in those folders stay; names without a marker change nothing.
    """
    listed = names.select(F.col(names.columns[0]).alias("_name")).distinct()
    tagged = markers.withColumn("_name", marker_name(F.col("path")))
    return tagged.join(listed, "_name", "left_anti").drop("_name")


def regeneration_additions(ledger: DataFrame, configs: DataFrame) -> DataFrame:
    """Direct upstreams of pending definitions that regenerate all, when not
    already pending; one hop only."""
    pending = pending_insights(ledger)
    regen = configs.filter(F.col("regenerate_all")).join(pending.withColumnRenamed("insight", "name"), "name", "left_semi")
    ups = regen.select(F.explode("depends_on").alias("insight")).filter(F.col("insight").isNotNull()).distinct()
    return ups.join(pending, "insight", "left_anti")


def execution_list(ledger: DataFrame, configs: DataFrame, markers: DataFrame) -> DataFrame:
    """Names to run now: pending ones and regeneration upstreams, with
    ``reason`` and whether a completion marker existed."""
    pending = pending_insights(ledger).withColumn("reason", F.lit("pending"))
    added = regeneration_additions(ledger, configs).withColumn("reason", F.lit("regenerate"))
    listed = pending.unionByName(added)
    done = completed_names(markers).select(F.col("name").alias("insight"), F.lit(True).alias("had_marker"))
    return listed.join(done, "insight", "left").select(
        "insight", "reason", F.coalesce(F.col("had_marker"), F.lit(False)).alias("had_marker")
    )


def finished_runs(ledger: DataFrame, events: DataFrame, markers_root: str) -> DataFrame:
    """Insights whose last applied event is ``done``, with their completion
    marker path, finish time and final state."""
    summary = event_summary(events)
    state = combine_state(typed_ledger(ledger), summary, runs_in_order(first_started_runs(events)))
    done = state.filter(F.col("last_event.value") == "done")
    return done.select(
        "insight",
        F.concat(F.lit(markers_root), F.lit("notifications/"), F.col("insight"), F.lit("/_SUCCESS")).alias("marker"),
        F.col("last_event.event_time").alias("finished_at"),
        F.lit(False).alias("processing"),
        "run_ids",
    )


def stuck_runs(events: DataFrame, limit: _dt.timedelta = _dt.timedelta(hours=24),
               as_of: _dt.datetime | None = None) -> DataFrame:
    """Insights whose last ``started`` event has no later ``done`` event and
    lies more than ``limit`` before ``as_of`` (default: the latest event time)."""
    ev = _action(events)
    act = F.col("_act")
    per = ev.groupBy("insight").agg(
        F.max(F.when(act == "started", F.struct("event_time", "event_id", "run_id"))).alias("started"),
        F.max(F.when(act == "done", F.struct("event_time", "event_id"))).alias("done"),
    )
    if as_of is None:
        latest = events.agg(F.max("event_time").cast("string")).first()[0]
    else:
        latest = as_of.isoformat(sep=" ")
    if latest is None:
        return per.limit(0).select("insight", F.lit(None).cast("string").alias("run_id"),
                                   F.lit(None).cast("timestamp_ntz").alias("started_at"))
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.lit(limit)
    s_t, s_i = F.col("started.event_time"), F.col("started.event_id")
    d_t, d_i = F.col("done.event_time"), F.col("done.event_id")
    done_before = (d_t < s_t) | ((d_t == s_t) & (d_i < s_i))
    open_run = F.col("started").isNotNull() & (F.col("done").isNull() | done_before)
    return per.filter(open_run & (F.col("started.event_time") < cutoff)).select(
        "insight", F.col("started.run_id").alias("run_id"), F.col("started.event_time").alias("started_at")
    )


def _seconds(span: Column) -> Column:
    """A day-time interval in seconds; no time zone takes part."""
    parts = [F.extract(F.lit(unit), span) * size for unit, size in (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1))]
    return (parts[0] + parts[1] + parts[2] + parts[3]).cast("double")


def run_durations(events: DataFrame) -> DataFrame:
    """Per (insight, run id): the first ``started`` event, the first ``done``
    event of that run at or after it, and the seconds between them (null while
    the run is open). Redelivered events change no minimum."""
    ev = _action(events).filter(F.col("run_id").isNotNull())
    act = F.col("_act")
    starts = ev.filter(act == "started").groupBy("insight", "run_id").agg(
        F.min(F.struct("event_time", "event_id")).alias("_s")
    )
    dones = ev.filter(act == "done").select("insight", "run_id", F.struct("event_time", "event_id").alias("_d"))
    pairs = starts.join(dones, ["insight", "run_id"], "left").filter(F.col("_d").isNull() | (F.col("_d") >= F.col("_s")))
    first_done = pairs.groupBy("insight", "run_id", "_s").agg(F.min("_d").alias("_d"))
    started, finished = F.col("_s.event_time"), F.col("_d.event_time")
    return first_done.select(
        "insight",
        "run_id",
        started.alias("started_at"),
        finished.alias("finished_at"),
        _seconds(finished - started).alias("seconds"),
    )


def run_spans(events: DataFrame) -> DataFrame:
    """Per (insight, run id): ``begin``, its earliest start, and ``end``, its earliest finish at or after that (null: still open)."""
    known = _action(events).filter(F.col("run_id").isNotNull() & F.col("_act").isin("started", "done"))
    starts = known.filter("_act = 'started'").groupBy("insight", "run_id").agg(F.min("event_time").alias("begin"))
    ends = known.filter("_act = 'done'").select("insight", "run_id", F.col("event_time").alias("end")).distinct()
    late = F.when(F.col("end") >= F.col("begin"), F.col("end"))
    return starts.join(ends, ["insight", "run_id"], "left").groupBy("insight", "run_id", "begin").agg(F.min(late).alias("end"))
