"""Typed transactions from the raw lines of headered CSV export files.

Input is one row per line: file_name, line_no (1-based) and line. Each line is
handled on its own, so files of any size spread over all tasks; only type
inference aggregates, and it does so in a single pass of conditional maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.functions.csvline import (
    INFER_NUMBER_RE,
    INTEGER_RE,
    NUMBER_RE,
    clean_line,
    field_sql,
    fields,
    is_header,
    is_integer_sql,
    is_number_sql,
    sql_str,
    to_double_sql,
    to_int_sql,
)
from txnguard.functions.values import all_finite
from txnguard.layout import FEATURES, LABEL, RECORD_FIELDS

N_FIELDS = len(RECORD_FIELDS)
KEY = ["file_name", "line_no"]


def stage_lines(lines: DataFrame) -> DataFrame:
    """Lines with their cleaned text, field array, field count and header flag."""
    text = clean_line("line")
    staged = lines.select(*KEY, "line", text.alias("_text"))
    staged = staged.withColumn("_f", fields(F.col("_text")))
    return staged.withColumn("_n", F.size("_f")).withColumn("_header", is_header(F.col("_f")))


def typed_columns() -> list[Column]:
    """Time, V1..V28, Amount as doubles and Class as an integer, from the field array."""
    cols = [F.expr(to_double_sql(field_sql(i))).alias(c) for i, c in enumerate(FEATURES)]
    return cols + [F.expr(to_int_sql(field_sql(N_FIELDS - 1))).alias(LABEL)]


def _strict_checks_sql() -> str:
    feature_ok = [f"({is_number_sql(field_sql(i))} AND {field_sql(i)} != '')" for i in range(len(FEATURES))]
    label = field_sql(N_FIELDS - 1)
    label_ok = f"({is_integer_sql(label)} AND try_cast({label} AS INT) IS NOT NULL)"
    return "array(" + ", ".join([*feature_ok, label_ok]) + ")"


def check_lines(lines: DataFrame) -> DataFrame:
    """Every data line, typed, with its text and ``first_bad_field``: null where all its fields are valid.

    A valid line has exactly 31 fields, every feature a non-empty number and Class a non-empty integer literal;
    with another number of fields the bad field is 'field_count'. Write the result where several outputs are made
    of it, so that each line is parsed once.
    """
    staged = stage_lines(lines).where(~F.col("_header"))
    checks = F.expr(_strict_checks_sql())
    first_bad = F.array_position(checks, False)
    names = F.array(*[F.lit(c) for c in RECORD_FIELDS])
    bad_field = (
        F.when(F.col("_n") != N_FIELDS, F.lit("field_count"))
        .when(first_bad > 0, F.element_at(names, first_bad.cast("int")))
    )
    return staged.select(*KEY, F.col("_text").alias("line"), bad_field.alias("first_bad_field"), *typed_columns())


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows of valid lines, refused lines with their first bad field) of :func:`check_lines`."""
    valid = F.col("first_bad_field").isNull()
    return (checked.where(valid).select(*KEY, *RECORD_FIELDS), checked.where(~valid).select(*KEY, "first_bad_field", "line"))


def strict_cast(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, refused lines) of the data lines, under the rules of :func:`check_lines`."""
    return split_checked(check_lines(lines))


def lenient_cast(lines: DataFrame) -> DataFrame:
    """One row per non-header line; unreadable or missing fields become null."""
    return stage_lines(lines).where(~F.col("_header")).select(*KEY, *typed_columns())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line, typed, with its text and ``outcome``: accepted, header, field_count or not_a_number.

    A line is accepted with exactly 31 fields, each empty or a number; empty fields become null and Class is kept
    only as an integer literal. Write the result where several outputs are made of it.
    """
    all_numbers = F.expr(f"forall(_f, x -> x = '' OR x RLIKE {sql_str(NUMBER_RE)})")
    outcome = (
        F.when(F.col("_header"), F.lit("header"))
        .when(F.col("_n") != N_FIELDS, F.lit("field_count"))
        .when(~all_numbers, F.lit("not_a_number"))
        .otherwise(F.lit("accepted"))
    )
    return stage_lines(lines).select(*KEY, F.col("_text").alias("line"), outcome.alias("outcome"), *typed_columns())


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed table, quarantine, outcome counts) of :func:`classify_lines`, for loading exports into a table.

    Header lines are skipped and counted; every other line is accepted or quarantined with its text and reason.
    """
    outcome = F.col("outcome")
    typed = classified.where(outcome == "accepted").select(*KEY, *RECORD_FIELDS)
    quarantine = classified.where(~outcome.isin("accepted", "header")).select(*KEY, "line", outcome.alias("reason"))
    kind = F.when(outcome.isin("accepted", "header"), outcome).otherwise(F.lit("quarantined"))
    return typed, quarantine, classified.groupBy(kind.alias("outcome")).agg(F.count(F.lit(1)).alias("n_lines"))


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed table, quarantine, outcome counts) of the lines, under the rules of :func:`classify_lines`."""
    return split_classified(classify_lines(lines))


def scorable(lines: DataFrame) -> DataFrame:
    """Lines that can be scored: 31 fields whose 30 features are finite numbers; Class is ignored."""
    staged = stage_lines(lines).where(~F.col("_header") & (F.col("_n") == N_FIELDS))
    typed = staged.select(*KEY, *[F.expr(to_double_sql(field_sql(i))).alias(c) for i, c in enumerate(FEATURES)])
    return typed.where(all_finite(FEATURES))


_RANKS = {1: "int", 2: "bigint", 3: "double", 4: "string"}


def _type_rank_sql(f: str) -> str:
    """1 int, 2 bigint, 3 double, 4 string; null for an empty or absent value."""
    integer = f"{f} RLIKE {sql_str(INTEGER_RE)}"
    return (
        f"CASE WHEN {f} IS NULL OR {f} = '' THEN CAST(NULL AS INT) "
        f"WHEN {integer} AND try_cast({f} AS INT) IS NOT NULL THEN 1 "
        f"WHEN {integer} AND try_cast({f} AS BIGINT) IS NOT NULL THEN 2 "
        f"WHEN {f} RLIKE {sql_str(INFER_NUMBER_RE)} THEN 3 ELSE 4 END"
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Column types inferred over all files, one row per header column.

    Line 1 of each file is its header and names the columns; every other line
    is data, junk and repeated headers included. A column is 'int' when all its
    non-empty values are 32-bit integer literals, 'bigint' for 64-bit, 'double'
    when all are numbers, else 'string' (also when it has no value).
    """
    staged = stage_lines(lines)
    data = ~(F.col("line_no") == 1)
    aggs = [F.expr(f"max(CASE WHEN line_no != 1 THEN {_type_rank_sql(field_sql(i))} END)").alias(f"_r{i}")
            for i in range(N_FIELDS)]
    aggs.append(F.min(F.when(~data, F.struct("file_name", "_f"))).alias("_head"))
    wide = staged.agg(*aggs)
    rank_names = F.create_map(*[v for k, t in _RANKS.items() for v in (F.lit(k), F.lit(t))])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.get(F.col("_head._f"), i).alias("column_name"),
                F.coalesce(F.element_at(rank_names, F.col(f"_r{i}")), F.lit("string")).alias("data_type"),
            )
            for i in range(N_FIELDS)
        ]
    )
    return wide.select(F.inline(rows)).where(F.col("column_name").isNotNull())


def cast_fields(text_table: DataFrame, label: str = LABEL, strict: bool = True) -> DataFrame:
    """Type a table of text columns: the label to int, every other column to double, in one select.

    Strict casting fails the job on the first unreadable value (ANSI cast);
    lenient casting turns unreadable values into null.
    """
    def cast(c: str) -> Column:
        to = "int" if c == label else "double"
        col = F.col(c)
        return (col.cast(to) if strict else col.try_cast(to)).alias(c)

    return text_table.select(*[cast(c) for c in text_table.columns])
