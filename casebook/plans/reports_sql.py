"""DuckDB reference queries for the descriptive reports."""

from casebook.plans.shared_sql import CLEAN_SUBQUERY, OUTCOME_EXPR, count_where, date


def _top_n_by_outcome_sql(key: str, predicate: str, top_n: int) -> str:
    return f"""
    WITH clean AS {CLEAN_SUBQUERY}, ranked AS (
        SELECT {key}, row_number() OVER (ORDER BY count(*) DESC, {key}) AS rank
        FROM clean WHERE {predicate} GROUP BY {key}
    )
    SELECT rank, {key}, success, {OUTCOME_EXPR}, count(*) AS n
    FROM clean JOIN ranked USING ({key}) WHERE rank <= {top_n} GROUP BY ALL
    """


TOP_COUNTRIES_BY_OUTCOME = _top_n_by_outcome_sql(
    "country_txt", "country_txt IS NOT NULL", 15
)

TOP_GROUPS_BY_OUTCOME = _top_n_by_outcome_sql("gname", "gname <> 'Unknown'", 10)

WEAPON_SHARES = f"""
SELECT weaptype1_txt, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM {CLEAN_SUBQUERY} GROUP BY weaptype1_txt
"""

WEAPON_SHARE_FOLDED = f"""
WITH shares AS ({WEAPON_SHARES}), slices AS (
    SELECT weaptype1_txt, false AS folded, n, percentage FROM shares WHERE percentage >= 5
    UNION ALL
    SELECT 'Otros', true, sum(n)::BIGINT, sum(percentage)
    FROM shares WHERE percentage < 5 HAVING count(*) > 0
)
SELECT row_number() OVER (ORDER BY folded, n DESC, weaptype1_txt NULLS LAST) AS rank, * FROM slices
"""

YEARLY_TREND_BY_OUTCOME = f"""
SELECT iyear, success, {OUTCOME_EXPR}, count(*) AS n FROM {CLEAN_SUBQUERY} GROUP BY ALL
"""

COUNTRY_YEAR_OVER_YEAR = f"""
WITH active AS (
    SELECT country_txt, iyear, count(*) AS n, {count_where("success = 1")} AS n_success
    FROM {CLEAN_SUBQUERY} WHERE country_txt IS NOT NULL AND iyear BETWEEN 1 AND 9999 GROUP BY ALL
), years AS (
    SELECT country_txt, unnest(generate_series(min(iyear), max(iyear))) AS iyear
    FROM active GROUP BY country_txt
), filled AS (
    SELECT country_txt, iyear, coalesce(n, 0) AS n, coalesce(n_success, 0) AS n_success
    FROM years LEFT JOIN active USING (country_txt, iyear)
)
SELECT *, n - lag(n) OVER by_year AS delta,
       100 * (n - lag(n) OVER by_year) / nullif(lag(n) OVER by_year, 0) AS delta_pct,
       (sum(n) OVER by_year)::BIGINT AS running_total
FROM filled WINDOW by_year AS (PARTITION BY country_txt ORDER BY iyear)
"""

GROUP_ACTIVITY_SPELLS = f"""
WITH dated AS (
    SELECT gname, success, country_txt, {date()} AS fecha
    FROM {CLEAN_SUBQUERY} WHERE gname NOT IN ('', 'Unknown')
), gaps AS (
    SELECT *, fecha - lag(fecha) OVER (PARTITION BY gname ORDER BY fecha) AS gap
    FROM dated WHERE fecha IS NOT NULL
), spells AS (
    SELECT *, {count_where("gap > 365")} OVER (PARTITION BY gname ORDER BY fecha) AS spell FROM gaps
)
SELECT gname, min(fecha) AS first_date, max(fecha) AS last_date, count(*) AS n,
       {count_where("success = 1")} AS n_success,
       count(DISTINCT nullif(country_txt, '')) AS n_countries
FROM spells GROUP BY gname, spell
"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE cells AS (
    SELECT floor(8 * latitude)::BIGINT AS cell_y, floor(8 * longitude)::BIGINT AS cell_x,
           count(*) AS n
    FROM {CLEAN_SUBQUERY}
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude <> 0 AND longitude <> 0
    GROUP BY ALL HAVING count(*) >= 3
), reached(cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM cells
    UNION
    SELECT r.cell_y, r.cell_x, c.cell_y, c.cell_x
    FROM reached r JOIN cells c
      ON c.cell_y BETWEEN r.y - 1 AND r.y + 1 AND c.cell_x BETWEEN r.x - 1 AND r.x + 1
), named AS (
    SELECT cell_y, cell_x, n, min([y, x])[1] AS hotspot_y, min([y, x])[2] AS hotspot_x
    FROM reached JOIN cells USING (cell_y, cell_x) GROUP BY cell_y, cell_x, n
)
SELECT *, count(*) OVER hotspot AS hotspot_cells, (sum(n) OVER hotspot)::BIGINT AS hotspot_rows
FROM named WINDOW hotspot AS (PARTITION BY hotspot_y, hotspot_x)
"""
