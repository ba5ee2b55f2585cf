"""Field-level parsing of CSV export lines, as JVM column expressions.

A line loses a trailing carriage return, splits on commas, and each field loses
surrounding double quotes. Numbers are decimal or exponent literals, or NaN;
conversion to double is Java's exact decimal-to-double one. The per-field
expressions are written as SQL text so that a 31-field line costs one parse of
the expression, not hundreds of separate column calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnguard.layout import RECORD_FIELDS

#: Decimal or exponent literal, or NaN.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"
#: Numbers as inferred from text, which also admits infinities.
INFER_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$"
INTEGER_RE = r"^[+-]?[0-9]+$"

#: The header line of an export: the 31 quoted column names.
HEADER_LINE = ",".join(f'"{c}"' for c in RECORD_FIELDS)


def sql_str(s: str) -> str:
    """A SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def field_sql(i: int, arr: str = "_f") -> str:
    """SQL for the i-th (0-based) field, null when the line is shorter."""
    return f"get({arr}, {i})"


def is_number_sql(f: str) -> str:
    return f"coalesce({f} RLIKE {sql_str(NUMBER_RE)}, false)"


def is_integer_sql(f: str) -> str:
    return f"coalesce({f} RLIKE {sql_str(INTEGER_RE)}, false)"


def to_double_sql(f: str) -> str:
    return f"CASE WHEN {is_number_sql(f)} THEN CAST({f} AS DOUBLE) END"


def to_int_sql(f: str) -> str:
    return f"CASE WHEN {is_integer_sql(f)} THEN try_cast({f} AS INT) END"


def clean_line(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def fields(clean: Column) -> Column:
    """The line's fields with surrounding double quotes removed."""
    return F.transform(F.split(clean, ",", -1), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def is_header(field_array: Column) -> Column:
    """True when the fields are exactly the 31 column names."""
    return field_array == F.array(*[F.lit(c) for c in RECORD_FIELDS])
