"""Definition folders, configs, fingerprints and declared columns."""

import json
import re

import pandas as pd
import pytest

from tests.conftest import data_dirs
from vantage.operators import definitions
from vantage.plans import jobs
from vantage.sources import definitions as defsrc

ROOT = "s3a://defs/input/"


def listing(spark, files):
    """A definition listing from ``{relative path: bytes}``."""
    rows = [(ROOT + p, None, len(c), c) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary")


def bundle(name, config, query=b"SELECT 1 AS x", ddl=b"x int\n"):
    return {f"{name}/config.json": config, f"{name}/{name}.hql": query, f"{name}/{name}.ddl": ddl}


def test_bundles_skip_incomplete_hidden_and_deep(spark):
    files = {}
    files.update(bundle("a", b'{"run_code": "RUN", "version": "1"}'))
    files.update(bundle("_hidden", b'{"run_code": "RUN"}'))
    files.update({"b/config.json": b"{}", "b/b.hql": b"SELECT 1"})
    files.update({"c/config.json": b"{}", "c/c.hql": b"", "c/c.ddl": b"x int"})
    files.update({"a/archive/a.hql": b"old", "a/README": b"readme", "stray.txt": b"x"})
    got = {r.name: r for r in defsrc.definition_bundles(listing(spark, files)).collect()}
    assert set(got) == {"a"}
    assert bytes(got["a"].query) == b"SELECT 1 AS x"
    inc = {r.name: (r.missing, r.empty) for r in defsrc.incomplete_bundles(listing(spark, files)).collect()}
    assert inc == {"b": (["b.ddl"], []), "c": ([], ["c.hql"])}


def test_fingerprint_is_md5_of_concatenated_parts(spark):
    df = spark.createDataFrame([(b"a", b"b", b"c")], "x binary, y binary, z binary")
    got = df.select(definitions.fingerprint(df.x, df.y, df.z).alias("h")).first().h
    assert got == "900150983cd24fb0d6963f7d28e17f72"


def test_run_code_rules(spark):
    # Configs made up for the test: parked, lower-case park, JSON null, missing,
    # malformed and byte-order-marked texts.
    files = {}
    files.update(bundle("parked", b'{"run_code": "PARK", "version": "1"}'))
    files.update(bundle("lower", b'{"run_code": "park", "version": "1"}'))
    files.update(bundle("nullrc", b'{"run_code": null, "version": "1"}'))
    files.update(bundle("missing", b'{"version": "1"}'))
    files.update(bundle("broken", b'{"run_code": "RUN", '))
    files.update(bundle("tail", b'{"run_code":"a"}] junk'))
    files.update(bundle("second", b'{"run_code":"a","version":"1"}] {"b":1}'))
    files.update(bundle("bom", b'\xef\xbb\xbf{"run_code": "RUN", "version": "1"}'))
    files.update(bundle("numver", b'{"run_code": "RUN", "version": 2}'))
    b = defsrc.definition_bundles(listing(spark, files))
    active = {r.name: r.run_code for r in definitions.active_definitions(b).collect()}
    assert active == {"lower": "park", "nullrc": None, "numver": "RUN"}
    fps = {r.insight_name for r in definitions.definition_fingerprints(b).collect()}
    assert fps == {"lower", "nullrc"}
    report = {r.name: r.problems for r in definitions.config_fallback_report(b).collect()}
    assert report["broken"] == ["unreadable"]
    assert report["bom"] == report["tail"] == report["second"] == ["unreadable"]
    assert report["missing"][0] == "no_run_code"


def test_normalized_config_allow_lists(spark):
    cfg = {"run_code": "RUN", "version": "1", "type": "EMR", "frequency": "Daily", "storage": "other",
           "email": "someone@elsewhere.example", "depends_on": ["x", "x"], "regenerate": "ALL"}
    b = defsrc.definition_bundles(listing(spark, bundle("n", json.dumps(cfg).encode())))
    r = definitions.normalized_configs(b).first()
    assert (r.type, r.frequency, r.storage) == ("emr", "None", "s3")
    assert r.depends_on == ["x", "x"] and r.regenerate_all is True
    assert r.email != cfg["email"]


def test_ddl_columns_and_serving_types(spark):
    ddl = b"k string,\r\nn BIGINT, \r\n\r\nd decimal(18,2),\nxs array<int>,\nts timestamp\n"
    cfg = b'{"run_code": "RUN", "version": "1", "storage": "dynamo", "insight_key": "k"}'
    b = defsrc.definition_bundles(listing(spark, bundle("t", cfg, ddl=ddl)))
    cols = [(r.position, r.column_name, r.column_type) for r in definitions.ddl_columns(b).orderBy("position").collect()]
    assert cols == [(1, "k", "string"), (2, "n", "bigint"), (3, "d", "decimal(18,2)"), (4, "xs", "array<int>"),
                    (5, "ts", "timestamp")]
    served = [r.served_type for r in definitions.serving_type_map(b).orderBy("position").collect()]
    assert served == ["String!", "Int", "Float", "[Int]", None]
    errs = {(r.problem, r.detail) for r in definitions.serving_schema_errors(b).collect()}
    assert errs == {("unservable_type", "ts")}


# Plain-Python statement of the config and declared-column rules, applied to
# the real definition listings.

def _py_bundles(files: pd.DataFrame) -> dict[str, dict]:
    out: dict[str, dict] = {}
    for p, length, content in zip(files.path, files.length, files.content):
        m = re.match(r"^.*?/input/(.*)$", p)
        if not m or not m.group(1):
            continue
        parts = m.group(1).split("/")
        if len(parts) != 2 or parts[0].startswith("_"):
            continue
        name, file = parts
        kind = {"config.json": "config", f"{name}.hql": "query", f"{name}.ddl": "ddl"}.get(file)
        if kind and length > 0:
            out.setdefault(name, {})[kind] = bytes(content)
    return {n: b for n, b in out.items() if len(b) == 3}


def _py_config(raw: bytes):
    if raw.startswith(b"\xef\xbb\xbf"):
        return None
    try:
        v = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_normalized_configs_match_python(spark, tables_dir):
    files = pd.read_parquet(f"{tables_dir}/definition_files.parquet")
    want = set()
    for name, b in _py_bundles(files).items():
        c = _py_config(b["config"])
        if c is None:
            continue
        t = _text(c.get("type"))
        f = _text(c.get("frequency"))
        s = _text(c.get("storage"))
        e = _text(c.get("email"))
        deps = c.get("depends_on")
        want.add((
            name, _text(c.get("run_code")), _text(c.get("version")),
            t.lower() if t and t.lower() in ("athena", "emr") else "athena",
            f if f in ("None", "once", "hourly", "daily", "weekly") else "None",
            s if s in ("s3", "dynamo") else "s3",
            e if e and e.endswith("@corp.example") else "insights@corp.example",
            _text(c.get("insight_key")),
            tuple(deps) if isinstance(deps, list) else (),
            bool(_text(c.get("regenerate")) and _text(c.get("regenerate")).lower() == "all" and "depends_on" in c),
        ))
    got = {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in jobs.normalized_configs(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_ddl_columns_match_python(spark, tables_dir):
    files = pd.read_parquet(f"{tables_dir}/definition_files.parquet")
    want = set()
    for name, b in _py_bundles(files).items():
        pos = 0
        for raw in re.split(r"\r?\n", b["ddl"].decode("utf-8")):
            line = raw.strip()
            if not line:
                continue
            pos += 1
            parts = line.split(None, 1)
            rest = parts[1].strip() if len(parts) > 1 else ""
            if rest.endswith(","):
                rest = rest[:-1].strip()
            want.add((name, pos, parts[0], rest.lower()))
    got = {tuple(r) for r in jobs.ddl_columns(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_duplicate_queries_match_python(spark, tables_dir):
    files = pd.read_parquet(f"{tables_dir}/definition_files.parquet")
    active = {r.name for r in jobs.active_definitions(spark, tables_dir).collect()}
    groups: dict = {}
    for name, b in _py_bundles(files).items():
        if name in active:
            groups.setdefault((b["query"], b["ddl"]), []).append(name)
    want = {(tuple(sorted(v)), len(v)) for v in groups.values() if len(v) > 1}
    got = {(tuple(r.names), r.group_size) for r in jobs.duplicate_queries(spark, tables_dir).collect()}
    assert got == want


def test_read_definition_folders_from_files(spark, tmp_path):
    # Definitions made up for the test, written as real folders.
    root = tmp_path / "store" / "input"
    for name, cfg in (("a", b'{"run_code": "RUN", "version": "1"}'), ("b", b'{"run_code": "PARK", "version": "1"}')):
        folder = root / name
        folder.mkdir(parents=True)
        (folder / "config.json").write_bytes(cfg)
        (folder / f"{name}.hql").write_bytes(b"SELECT 1 AS x")
        (folder / f"{name}.ddl").write_bytes(b"x int\n")
    (root / "c").mkdir()
    (root / "c" / "config.json").write_bytes(b"{}")
    files = defsrc.read_definition_files(spark, str(tmp_path / "store"))
    bundles = defsrc.definition_bundles(files)
    assert sorted(r.name for r in bundles.collect()) == ["a", "b"]
    assert [r.name for r in definitions.active_definitions(bundles).collect()] == ["a"]
    assert {r.name: r.missing for r in defsrc.incomplete_bundles(files).collect()} == {"c": ["c.hql", "c.ddl"]}
