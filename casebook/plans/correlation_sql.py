"""DuckDB reference queries for the correlation and association jobs."""

from itertools import combinations

from casebook.models.features import MODEL_COLUMNS
from casebook.plans.correlation import CATEGORY_COLUMNS
from casebook.plans.encoding_sql import PREPARE_MODEL_TABLE
from casebook.plans.shared_sql import CLEAN_SUBQUERY, union_all
from casebook.plans.warehouse_reports_sql import FACTS_WITH_DIMENSIONS
from casebook.schema import EVENT_ID, MEASURES


def _pearson(a: str, b: str) -> str:
    finite_filter = f"FILTER (WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE))"
    has_variance = f"count(DISTINCT {a}) {finite_filter} > 1 AND count(DISTINCT {b}) {finite_filter} > 1"
    return f"""'{a}' AS col_a, '{b}' AS col_b, count(*) {finite_filter} AS n,
               CASE WHEN {has_variance} THEN corr({a}, {b}) {finite_filter} END AS r"""


_MODEL_PAIRS = union_all(
    f"SELECT {index} AS place, {_pearson(a, b)} FROM encoded"
    for index, (a, b) in enumerate(
        combinations([c for c in MODEL_COLUMNS if c != EVENT_ID], 2)
    )
)

CORRELATION_ANALYSIS = f"""
WITH encoded AS MATERIALIZED ({PREPARE_MODEL_TABLE}), pairs AS (
    SELECT *, coalesce(abs(r) >= 0.4, false) AS is_high FROM ({_MODEL_PAIRS})
)
SELECT col_a, col_b, n, r, is_high,
       if(is_high, row_number() OVER (ORDER BY is_high DESC, r DESC, place), NULL) AS high_rank
FROM pairs
"""

CORRELATION_BY_COUNTRY = union_all(
    f"SELECT country_txt, {_pearson(a, b)} FROM {FACTS_WITH_DIMENSIONS} GROUP BY country_txt"
    for a, b in combinations(MEASURES, 2)
)

_CONTINGENCY_CELLS = union_all(f"""
    SELECT '{a}' AS col_a, '{b}' AS col_b, {a}::VARCHAR AS x, {b}::VARCHAR AS y, count(*) AS seen
    FROM clean WHERE x <> '' AND y <> '' GROUP BY x, y
    """ for a, b in combinations(CATEGORY_COLUMNS, 2))

# Each empty cell contributes its expected count to chi-square, and all expected counts sum to n.
CATEGORY_ASSOCIATION = f"""
WITH clean AS MATERIALIZED {CLEAN_SUBQUERY}, cells AS (
    SELECT *, sum(seen) OVER (PARTITION BY col_a, col_b, x)
              * sum(seen) OVER (PARTITION BY col_a, col_b, y)
              / sum(seen) OVER (PARTITION BY col_a, col_b) AS expected
    FROM ({_CONTINGENCY_CELLS})
), pairs(col_a, col_b) AS (
    VALUES {", ".join(str(pair) for pair in combinations(CATEGORY_COLUMNS, 2))}
), figures AS (
    SELECT col_a, col_b, coalesce(sum(seen), 0)::BIGINT AS n,
           count(DISTINCT x) AS k_a, count(DISTINCT y) AS k_b,
           sum((seen - expected) ** 2 / expected) + sum(seen) - sum(expected) AS statistic
    FROM pairs LEFT JOIN cells USING (col_a, col_b) GROUP BY col_a, col_b
)
SELECT * EXCLUDE (statistic), if(least(k_a, k_b) > 1, greatest(statistic, 0), NULL) AS chi_square,
       sqrt(chi_square / (n * (least(k_a, k_b) - 1))) AS cramers_v
FROM figures
"""
