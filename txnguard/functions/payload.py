"""Validation and decoding of JSON transaction payloads, inside the JVM.

Each payload is parsed once into typed fields; when Time, V1..V28 and Amount (exact, case-sensitive names) all come
out finite, it is accepted from that parse. Only the others are parsed as VARIANT, whose field types tell an absent
or null feature from a quoted string, a boolean or a nested value. Rejected records get the first reason that
applies, in this order: null_value, not_json, not_object, missing_field, bad_type, not_finite.

The decoder is three lists of SQL expressions (parse, per-field type and number,
outcome) applied as successive projections by
:func:`txnguard.operators.messages.validate_records`.
"""

from __future__ import annotations

from collections.abc import Sequence

from txnguard.layout import FEATURES, ID, LABEL

ACCEPTED = "accepted"
REASONS = ("null_value", "not_json", "not_object", "missing_field", "bad_type", "not_finite")

_NUMBER_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"
_INTEGER_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"


_OPTS = "map('allowNonNumericNumbers', 'true', 'allowSingleQuotes', 'false')"


def _alone(text_sql: str, kind: str) -> str:
    """The text parsed as ``kind`` if it is one JSON value and nothing else, otherwise null.

    The parser ignores what follows a value, so the text is read as the first of two elements of an array:
    text that ends its value early, or adds another value, doesn't give two. Only text with a bracket can close
    the array and supply the second element itself; it must also be the only element of an array of its own.
    """
    pair = f"from_json(concat('[', {text_sql}, ',{{}}]'), 'array<{kind}>', {_OPTS})"
    single = f"size(from_json(concat('[', {text_sql}, ']'), 'array<variant>', {_OPTS})) = 1"
    whole = f"size(p) = 2 AND (NOT contains({text_sql}, ']') OR {single})"
    return f"transform(array({pair}), p -> CASE WHEN {whole} THEN p[0] END)[0]"


def parse_sql(text_sql: str, features: Sequence[str] = FEATURES) -> str:
    """The payload parsed into a struct of only the fields a transaction needs, each a VARIANT.

    Large unknown fields (memos) are skipped rather than materialised.
    """
    struct_type = ", ".join(f"`{f}`: VARIANT" for f in [*features, LABEL, ID])
    return f"from_json({text_sql}, 'struct<{struct_type}>', {_OPTS})"


def shape_sql(text_sql: str) -> str:
    """'object', 'null_value', 'not_json' or 'not_object' for the payload text.

    Text that isn't valid UTF-8, or isn't exactly one JSON value, is not JSON. Only asked of records whose
    typed parse did not give all numbers.
    """
    kind = f"schema_of_variant({_alone(text_sql, 'variant')})"
    return (
        f"CASE WHEN ({text_sql}) IS NULL THEN 'null_value' WHEN NOT is_valid_utf8({text_sql}) THEN 'not_json' "
        f"ELSE transform(array({kind}), k -> CASE WHEN k IS NULL THEN 'not_json' WHEN startswith(k, 'OBJECT') "
        f"THEN 'object' ELSE 'not_object' END)[0] END"
    )


def typed_parse_sql(text_sql: str, features: Sequence[str] = FEATURES) -> str:
    """The payload parsed into typed fields: features as doubles, Class as int, txn_id as bigint.

    This is the fast path. A JSON number becomes its exact double; an integer
    literal outside the field's range, a quoted string, a boolean or a nested
    value gives null; a NaN or Infinity literal (or the quoted words) gives a
    non-finite double. So when every feature comes out non-null and finite, all
    of them were finite JSON numbers and the typed fields are the decoded record.
    """
    struct_type = ", ".join([f"`{f}`: DOUBLE" for f in features] + [f"`{LABEL}`: INT", f"`{ID}`: BIGINT"])
    return _alone(text_sql, f"struct<{struct_type}>")


def all_numbers_sql(typed: str, features: Sequence[str] = FEATURES) -> str:
    """True when every feature of the typed parse is a finite double."""
    return " AND ".join(f"coalesce(abs({typed}.`{f}`) < CAST('Infinity' AS DOUBLE), false)" for f in features)


def _null_fields(features: Sequence[str]) -> str:
    return ", ".join([f"'{ID}', CAST(NULL AS BIGINT)"] + [f"'{f}', CAST(NULL AS DOUBLE)" for f in features]
                     + [f"'{LABEL}', CAST(NULL AS INT)"])


def variant_decode_sql(text_sql: str, features: Sequence[str] = FEATURES) -> str:
    """struct(reason, txn_id, features..., Class) of a JSON object, read through VARIANT field types.

    The slow path, for objects whose typed parse did not give 30 finite numbers:
    the JSON type of each field tells an absent or null feature from a quoted
    string, a boolean or a nested value, and a NaN or Infinity number from a
    finite one. The parse is bound to a lambda variable so it happens once.
    """
    n = len(features)
    kinds = [f"schema_of_variant(s.`{f}`)" for f in features]
    numbers = [f"try_variant_get(s.`{f}`, '$', 'double')" for f in features]
    per_field = ", ".join(f"'k{i}', {k}, 'n{i}', {v}" for i, (k, v) in enumerate(zip(kinds, numbers)))
    per_field += f", 'kid', schema_of_variant(s.`{ID}`), 'kl', schema_of_variant(s.`{LABEL}`)"

    def any_of(parts: list[str]) -> str:
        return "(" + " OR ".join(parts) + ")"

    missing = any_of([f"(f.k{i} IS NULL OR f.k{i} = 'VOID')" for i in range(n)])
    bad_type = any_of([f"NOT (f.k{i} IN {_NUMBER_TYPES} OR startswith(f.k{i}, 'DECIMAL'))" for i in range(n)])
    not_finite = any_of([f"NOT coalesce(abs(f.n{i}) < CAST('Infinity' AS DOUBLE), false)" for i in range(n)])
    reason = (f"CASE WHEN {missing} THEN 'missing_field' WHEN {bad_type} THEN 'bad_type' "
              f"WHEN {not_finite} THEN 'not_finite' END")
    values = ", ".join(f"'{f}', f.n{i}" for i, f in enumerate(features))
    out = (f"named_struct('reason', {reason}, "
           f"'{ID}', CASE WHEN f.kid IN {_INTEGER_TYPES} THEN try_variant_get(s.`{ID}`, '$', 'bigint') END, "
           f"{values}, "
           f"'{LABEL}', CASE WHEN f.kl IN {_INTEGER_TYPES} THEN try_variant_get(s.`{LABEL}`, '$', 'int') END)")
    return (f"transform(array({parse_sql(text_sql, features)}), s -> "
            f"transform(array(named_struct({per_field})), f -> {out})[0])[0]")


def outcome_sql(text_sql: str, typed: str, shape: str, features: Sequence[str] = FEATURES) -> str:
    """struct(reason, txn_id, features..., Class) from the shape and the typed parse.

    Thirty finite numbers: accepted, with the typed values. Not an object: the shape is
    the reason. Otherwise the slow path decides.
    """
    fast = ", ".join([f"'{ID}', {typed}.`{ID}`"] + [f"'{f}', {typed}.`{f}`" for f in features]
                     + [f"'{LABEL}', {typed}.`{LABEL}`"])
    return (f"CASE WHEN {shape} = 'numbers' THEN named_struct('reason', CAST(NULL AS STRING), {fast}) "
            f"WHEN {shape} != 'object' THEN named_struct('reason', {shape}, {_null_fields(features)}) "
            f"ELSE {variant_decode_sql(text_sql, features)} END")
