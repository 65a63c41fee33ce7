"""What saved SELECTs read, and whether they resolve, without running any of them.

Spark's own parser and analyzer judge each text on the driver, where every query is planned
anyway. Texts are fetched a batch at a time and judged in parallel; only names and numbers are kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

#: Texts that are judged at the same time, and those held on the driver at once.
THREADS, BATCH = 8, 2000

_PLAIN_RELATION = re.compile(r"'UnresolvedRelation \[(\w+(?:, \w+)*)\], \[\], false")
_READS = re.compile(r"\b(?:from|table|with)\b", re.IGNORECASE)


def _judged(spark: SparkSession, texts: DataFrame, judge: Callable[[Row], tuple]) -> Iterator[tuple]:
    """``judge`` of each row. Its threads parse under the settings of ``spark``, as this one does."""
    activate = spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession
    with ThreadPoolExecutor(THREADS, initializer=activate, initargs=(spark._jsparkSession,)) as pool:
        for rows in batched(texts.toLocalIterator(), BATCH):
            yield from pool.map(judge, rows)


def _unclosed(text: str) -> str:
    """``text`` without its last semicolon if only blanks and line comments follow, so that it cannot be quoted."""
    query, closed, rest = text.rpartition(";")
    plain = closed and not re.search("['\"`]", rest) and all(not line.strip() or line.lstrip().startswith("--") for line in re.split("[\r\n]", rest))
    return f"{query} {rest}" if plain else text


def _parsed(parser: JavaObject, text: str) -> tuple[str, JavaObject] | None:
    """The query that ``text`` holds, without its closing semicolon, and its plan; None unless it is one valid query."""
    def parsed(parse, candidate: str) -> JavaObject | None:
        try:
            return parse(candidate)
        except ParseException:
            return None

    for candidate in dict.fromkeys((_unclosed(text), text)):
        if plan := parsed(parser.parseQuery, candidate):
            return candidate, plan
    if ";" not in text or not parsed(parser.parsePlan, text):
        return None
    ends = (i for i in range(len(text) - 1, -1, -1) if text[i] == ";")
    return next(((bare, plan) for i in ends if (plan := parsed(parser.parseQuery, bare := f"{text[:i]} {text[i + 1:]}"))), None)


def single_select(spark: SparkSession, text: str) -> str | None:
    """``text`` without its closing semicolon, or None unless it is one valid query.

    Comments may follow the semicolon, so the parser decides which one closes the query.
    """
    found = _parsed(spark._jsparkSession.sessionState().sqlParser(), text)
    return found and found[0]


def _printed_names(leaves: JavaObject) -> list[list[str]] | None:
    """The names of all ``leaves``, read from their printed form in one call; None if there are other leaves than plain tables."""
    found = [_PLAIN_RELATION.fullmatch(line.strip()) for line in leaves.mkString("\n").splitlines() if line.strip()]
    return [name[1].split(", ") for name in found] if found and all(found) else None


def _relations(substitute: Callable[[JavaObject], JavaObject], query: str, parsed: JavaObject) -> list[str]:
    """Lower-cased names without a database that ``parsed``, the plan of ``query``, reads at any depth, sorted."""
    def items(found: JavaObject) -> list[JavaObject]:
        return [found.apply(i) for i in range(found.size())]

    def own(names: list[list[str]]) -> list[str]:
        return sorted({parts[0].lower() for parts in names if len(parts) == 1})

    unquoted = "`" not in query and '"' not in query
    # A table is read only after FROM or TABLE. With a single FROM, all tables stand in one place: if the
    # outermost plan has any, no subquery reads another.
    if unquoted and [word.lower() for word in _READS.findall(query)] == ["from"] and (names := _printed_names(parsed.collectLeaves())):
        return own(names)
    plan = substitute(parsed)
    below = plan.subqueriesAll()
    names = []
    for part in [plan] if below.isEmpty() else [plan, *items(below)]:
        leaves = part.collectLeaves()
        printed = _printed_names(leaves) if unquoted else None
        names += printed or [items(leaf.multipartIdentifier()) for leaf in items(leaves) if leaf.nodeName() == "UnresolvedRelation"]
    return own(names)


def table_names(spark: SparkSession, query: str) -> list[str]:
    """Lower-cased names of the tables that a valid query reads at any depth, sorted.

    Names of its own WITH parts are not tables where they are in scope. Names with a database
    in front are left out, as results and source tables have none.
    """
    parsed = spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    return _relations(spark._jvm.org.apache.spark.sql.catalyst.analysis.CTESubstitution.apply, query, parsed)


def tables_read(definitions: DataFrame) -> DataFrame:
    """``name, tables`` of each definition (``name, query``); ``tables`` is null where the text is not one valid SELECT."""
    spark = definitions.sparkSession
    parser = spark._jsparkSession.sessionState().sqlParser()
    substitute = spark._jvm.org.apache.spark.sql.catalyst.analysis.CTESubstitution.apply

    def read(row: Row) -> tuple[str, list[str] | None]:
        found = _parsed(parser, row.query)
        return row.name, found and _relations(substitute, *found)

    found = list(_judged(spark, definitions.select("name", F.col("query").cast("string").alias("query")), read))
    return spark.createDataFrame(found, "name string, tables array<string>")


def _type_sql(spark: SparkSession, declared: str) -> str:
    """A declared type as SQL spells it; VOID if there is no such type."""
    try:
        return spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(f"c {declared}").apply(0).dataType().sql()
    except ParseException:
        return "VOID"


def _declared_results(columns: DataFrame) -> DataFrame:
    """``table, typed, untyped``: each declared result as an empty WITH part, with its types and without any."""
    spark = columns.sparkSession
    types = [(declared, _type_sql(spark, declared)) for (declared,) in columns.select("column_type").distinct().toLocalIterator()]
    known = columns.join(spark.createDataFrame(types, "column_type string, type_sql string"), "column_type")

    def quoted(name: str) -> F.Column:
        return F.concat(F.lit("`"), F.replace(F.col(name), F.lit("`"), F.lit("``")), F.lit("`"))

    def part(kind: str) -> F.Column:
        return F.concat(quoted("table"), F.lit(" AS (SELECT "), F.array_join(f"columns.{kind}", ", "), F.lit(")")).alias(kind)

    cells = [F.concat(F.lit("CAST(NULL AS "), kind, F.lit(") AS "), quoted("column_name")).alias(name) for name, kind in (("typed", F.col("type_sql")), ("untyped", F.lit("VOID")))]
    listed = known.groupBy(F.lower("name").alias("table")).agg(F.sort_array(F.collect_list(F.struct("name", "position", *cells))).alias("columns"))
    return listed.select("table", part("typed"), part("untyped"))


def selected_columns(definitions: DataFrame, columns: DataFrame, sources: dict[str, StructType]) -> DataFrame:
    """``name, selected_columns`` of each definition (``name, query``): how many columns it returns, null if it does not resolve.

    A query may read ``sources`` and the results of other definitions, which have the declared
    ``columns`` (``name, position, column_name, column_type``). Where a source table and a definition share a
    name, the source table is read. A query that fails on its columns' types is judged once
    more with untyped columns, so that only names count. Each query brings the results that it
    reads as WITH parts; the views of the sources live in sessions of their own.
    """
    spark = definitions.sparkSession
    sessions = {"typed": spark.newSession(), "untyped": spark.newSession()}
    for table, schema in sources.items():
        for kind, session in sessions.items():
            columns_of = [F.lit(None).cast(field.dataType if kind == "typed" else NullType()).alias(field.name) for field in schema]
            session.range(0).select(*columns_of).createOrReplaceTempView(f"`{table}`")

    reads = tables_read(definitions).filter("tables IS NOT NULL")
    read = reads.select("name", F.explode("tables").alias("table")).filter(~F.col("table").isin(*sources))
    results = read.join(_declared_results(columns), "table", "left").groupBy("name").agg(
        F.bool_or(F.col("typed").isNull()).alias("missing"), *[F.array_join(F.collect_list(kind), ", ").alias(kind) for kind in sessions])
    texts = definitions.select("name", F.col("query").cast("string").alias("query")).join(reads.select("name", F.lit(True).alias("valid")), "name", "left")
    parser = spark._jsparkSession.sessionState().sqlParser()

    def width(row: Row) -> tuple[str, int | None]:
        if not row.valid or row.missing:
            return row.name, None
        query, _ = _parsed(parser, row.query)
        for kind, session in sessions.items():
            try:
                return row.name, len(session.sql(f"WITH {row[kind]} SELECT * FROM (\n{query}\n)" if row[kind] else query).columns)
            except AnalysisException:
                continue
        return row.name, None

    return spark.createDataFrame(list(_judged(spark, texts.join(results, "name", "left"), width)), "name string, selected_columns int")


def check(definitions: DataFrame, columns: DataFrame, sources: dict[str, StructType]) -> DataFrame:
    """``name, status, declared_columns, selected_columns``: ok, unresolved, or column_count where the two numbers differ."""
    declared = columns.groupBy("name").agg(F.count("*").cast("int").alias("declared_columns"))
    both = selected_columns(definitions, columns, sources).join(declared, "name", "left").fillna(0, ["declared_columns"])
    status = F.when(F.col("selected_columns").isNull(), "unresolved").when(F.expr("selected_columns != declared_columns"), "column_count")
    return both.select("name", status.otherwise("ok").alias("status"), "declared_columns", "selected_columns")


def upstream_differences(reads: DataFrame, edges: DataFrame) -> DataFrame:
    """``name, upstream, problem`` where declared upstreams and the results a SELECT reads disagree.

    ``reads`` is ``tables_read`` of all active definitions, ``edges`` their declared ``name, upstream``. A result read
    but not declared is undeclared, the reverse is unread. Names match whatever their case.
    """
    valid = reads.filter("tables IS NOT NULL")
    read = valid.select("name", F.explode("tables").alias("table"))
    declared = edges.select("name", "upstream", F.lower("upstream").alias("table"))
    results = reads.select(F.col("name").alias("upstream"), F.lower("name").alias("table"))
    undeclared = read.join(declared, ["name", "table"], "left_anti").join(results, "table")
    unread = declared.join(valid, "name", "left_semi").join(read, ["name", "table"], "left_anti")
    return undeclared.select("name", "upstream", F.lit("undeclared").alias("problem")).unionByName(unread.select("name", "upstream", F.lit("unread").alias("problem")))
