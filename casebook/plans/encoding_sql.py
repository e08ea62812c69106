"""DuckDB reference queries for the category dictionaries and encoded tables."""

from casebook.models.features import CODED_COLUMNS, MODEL_COLUMNS
from casebook.plans.encoding import DELIVERY_CATEGORIES
from casebook.plans.shared_sql import CLEAN_SUBQUERY, ACTIVE_UPDATES
from casebook.plans.warehouse_reports_sql import EXTRACT_ANALYTIC_TABLE
from casebook.schema import TEXT_COLUMNS


def _category_code(column: str) -> str:
    is_non_empty = f"{column}::VARCHAR <> ''"
    rank = f"dense_rank() OVER (PARTITION BY {is_non_empty} ORDER BY {column})"
    return f"if({is_non_empty}, {rank} - 1, NULL)"


def _values(source: str, columns: tuple[str, ...]) -> str:
    return f"""(
    SELECT DISTINCT column_name, category
    FROM {source} UNPIVOT (category FOR column_name IN ({", ".join(columns)}))
    WHERE category <> '')"""


def _lookup_saved_code(column: str) -> str:
    return f"(SELECT code FROM saved WHERE column_name = '{column}' AND category = delivered.{column})"


FIT_CATEGORY_DICTIONARIES = f"""
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
FROM {_values(CLEAN_SUBQUERY, TEXT_COLUMNS)}
"""

_UNSEEN_COUNT = " + ".join(
    f"if(delivered.{name} <> '' AND {_lookup_saved_code(name)} IS NULL, 1, 0)"
    for name in DELIVERY_CATEGORIES
)

ENCODE_WITH_SAVED_DICTIONARIES = f"""
WITH saved AS MATERIALIZED ({FIT_CATEGORY_DICTIONARIES})
SELECT update_id, {", ".join(f"{_lookup_saved_code(name)} AS {name}" for name in DELIVERY_CATEGORIES)},
       ({_UNSEEN_COUNT})::BIGINT AS n_unseen
FROM {ACTIVE_UPDATES} AS delivered
"""

EXTEND_CATEGORY_DICTIONARIES = f"""
WITH known AS {_values(CLEAN_SUBQUERY, DELIVERY_CATEGORIES)}, entries AS (
    SELECT *, false AS is_new FROM known
    UNION ALL
    SELECT *, true FROM ({_values(ACTIVE_UPDATES, DELIVERY_CATEGORIES)} EXCEPT SELECT * FROM known)
)
SELECT column_name, category,
       row_number() OVER (PARTITION BY column_name ORDER BY is_new, category) - 1 AS code, is_new
FROM entries
"""

DECODE_CATEGORIES = f"""
SELECT _id, {", ".join(f"coalesce(nullif({c}, ''), 'Unknown') AS {c}" for c in TEXT_COLUMNS)}
FROM {CLEAN_SUBQUERY}
"""

PREPARE_MODEL_TABLE = f"""
SELECT {", ".join(f"{_category_code(c)} AS {c}" if c in CODED_COLUMNS else c for c in MODEL_COLUMNS)}
FROM ({EXTRACT_ANALYTIC_TABLE})
"""

TARGET_TYPE_CODES = f"""
SELECT DISTINCT {_category_code("targtype1_txt")} AS code, targtype1_txt AS category
FROM ({EXTRACT_ANALYTIC_TABLE}) WHERE targtype1_txt <> ''
"""
