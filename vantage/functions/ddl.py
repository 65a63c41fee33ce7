"""Declared column lists (``.ddl`` files) and their serving types.

A declared column list is one ``name type`` per line, lines separated by LF or
CRLF, each usually ending in a comma. Blank lines are skipped; types are
compared lower-cased.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# White space as Python's str.strip() sees it: Unicode white space plus the
# four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space from both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(col, _STRIP_RE, "")


def ddl_lines(ddl_text: Column) -> Column:
    """Array of the non-blank lines of a column list, in order, each stripped."""
    lines = F.transform(F.split(ddl_text, r"\r?\n"), strip_ws)
    return F.filter(lines, lambda x: x != F.lit(""))


def line_column_name(line: Column) -> Column:
    return F.regexp_extract(line, r"(?U)^(\S+)", 1)


def line_column_type(line: Column) -> Column:
    rest = strip_ws(F.regexp_extract(line, r"(?U)^\S+(.*)$", 1))
    return F.lower(strip_ws(F.regexp_replace(rest, r",$", "")))


# Served type of each declared scalar type (the key-value serving layer's names).
SERVED_SCALARS = {
    "string": "String",
    "smallint": "Int",
    "int": "Int",
    "bigint": "Int",
    "float": "Float",
    "double": "Float",
    "decimal": "Float",
    "boolean": "Boolean",
}


def _scalar_served(t: Column) -> Column:
    expr = F.when(t.rlike(r"^decimal(\(\s*\d+\s*(,\s*\d+\s*)?\))?$"), F.lit("Float"))
    for name, served in SERVED_SCALARS.items():
        expr = expr.when(t == name, F.lit(served))
    return expr


def served_type(column_type: Column) -> Column:
    """Serving type of a lower-cased declared type; null when it cannot be served.

    Scalars map through ``SERVED_SCALARS``; ``array<T>`` of one such scalar maps
    to ``[T']``. Anything else (timestamp, date, map, struct, nested arrays) is null.
    """
    inner = F.regexp_extract(column_type, r"^array\s*<\s*(.+?)\s*>$", 1)
    inner_served = _scalar_served(inner)
    return F.when(
        column_type.startswith("array"),
        F.when(inner != "", F.concat(F.lit("["), inner_served, F.lit("]"))),
    ).otherwise(_scalar_served(column_type))


def parse_ddl_text(text: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of one column list, by the same rules as ``ddl_lines``."""
    strip_chars = "".join(chr(c) for c in range(0x1C, 0x20))
    out = []
    for raw in re.split(r"\r?\n", text):
        line = raw.strip().strip(strip_chars).strip()
        if not line:
            continue
        parts = line.split(None, 1)
        col_type = parts[1].strip() if len(parts) > 1 else ""
        if col_type.endswith(","):
            col_type = col_type[:-1].strip()
        out.append((parts[0], col_type.lower()))
    return out


def ddl_to_schema(text: str) -> StructType:
    """Spark schema of a declared column list."""
    cols = parse_ddl_text(text)
    if not cols:
        raise ValueError("declared column list is empty")
    return StructType.fromDDL(", ".join(f"`{n.replace('`', '``')}` {t}" for n, t in cols))
