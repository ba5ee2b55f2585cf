"""SQL pieces shared by the reference SQL of the jobs (DuckDB dialect).

The jobs do not run this SQL; tests run it in DuckDB over the same tables and
compare its answer with the job's. Pieces are built from the layout, so they
name every feature in order.
"""

from __future__ import annotations

from txnguard.layout import FEATURES

#: True when all 30 features are non-null and finite.
VALID_SQL = "coalesce(" + " AND ".join(f"isfinite({c})" for c in FEATURES) + ", false)"

#: 'train' or 'test' from the first 8 hex digits of MD5('42:' || txn_id).
SPLIT_SQL = ("CASE WHEN CAST('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 "
             "< 8000 THEN 'train' ELSE 'test' END")


def coef_columns_sql(model_filter: str) -> str:
    """One row per model: its intercept and one coefficient column per feature (0 when unlisted)."""
    cols = ", ".join(
        f"coalesce(max(coef) FILTER (WHERE term = '{c}'), 0) AS c_{c}" for c in FEATURES
    )
    return (f"SELECT model_id, coalesce(max(coef) FILTER (WHERE term = 'intercept'), 0) AS c_intercept, {cols} "
            f"FROM (SELECT DISTINCT model_id, term, coef FROM scorer_coefs) WHERE {model_filter} GROUP BY model_id")


#: The margin of a row t under the coefficient row w, in feature order.
MARGIN_SQL = "w.c_intercept" + "".join(f" + w.c_{c} * t.{c}" for c in FEATURES)


def scored_sql(model_filter: str = "model_id = 'linear_a'", where: str = "TRUE") -> str:
    """Valid card_txns rows with model_id and margin m, for every model matching ``model_filter``."""
    return (f"SELECT w.model_id, t.*, {MARGIN_SQL} AS m FROM card_txns t, ({coef_columns_sql(model_filter)}) w "
            f"WHERE {VALID_SQL.replace('isfinite(', 'isfinite(t.')} AND ({where})")


def auc_sql(scored: str, score: str = "m", label: str = "Class", group: str = "model_id") -> str:
    """Exact AUC per group by the rank formula with ties counted half: group, n_pos, n_neg, auc."""
    return f"""
WITH s AS (SELECT {group} AS g, {score} AS score, {label} AS y FROM ({scored}) WHERE {label} IN (0, 1)),
t AS (SELECT g, score, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM s GROUP BY g, score),
c AS (SELECT g, p, n, coalesce(sum(n) OVER (PARTITION BY g ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM t)
SELECT g, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM c GROUP BY g"""
