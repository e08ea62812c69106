"""DuckDB reference queries for the exact data quality checks."""

from casebook.plans.shared_sql import (
    CLEAN_SUBQUERY,
    count_where,
    integer,
    sorted_matching_names,
    union_all,
)
from casebook.schema import (
    ANALYSIS_COLUMNS,
    SOURCE_DATA_COLUMNS,
    NUMERIC_COLUMNS,
    ROW_ID,
    TEXT_COLUMNS,
)

_RAW_COLUMNS = (ROW_ID, *SOURCE_DATA_COLUMNS)

_MISSING_BY_YEAR = union_all(f"""
    SELECT coalesce({integer("iyear")}, 0) AS year, '{name}' AS variable, count(*) AS n_rows,
           {count_where(f"{name} IS NULL")} AS nulos, {count_where(f"{name} = ''")} AS vacios
    FROM incidents GROUP BY 1
    """ for name in _RAW_COLUMNS)

MISSING_VALUE_REPORT = f"""
WITH missing AS (
    SELECT variable, sum(nulos)::BIGINT AS nulos, sum(vacios)::BIGINT AS vacios,
           sum(nulos + vacios)::BIGINT AS total_missing,
           100 * sum(nulos + vacios) / sum(n_rows) AS percentage
    FROM ({_MISSING_BY_YEAR}) GROUP BY variable
), ranked AS (
    SELECT row_number() OVER (ORDER BY total_missing DESC, variable) AS rank, *
    FROM missing WHERE total_missing > 0
)
SELECT *, rank <= 10 AS charted FROM ranked
"""

MISSING_VALUES_BY_YEAR = f"""
SELECT year AS iyear, variable, n_rows, nulos, vacios, 100 * (nulos + vacios) / n_rows AS percentage
FROM ({_MISSING_BY_YEAR}) WHERE variable <> '_id'
"""

DUPLICATE_KEY_COUNT = """
SELECT coalesce(sum(n), 0)::BIGINT AS total_rows, count(*) AS distinct_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS duplicates
FROM (SELECT count(*) AS n FROM incidents GROUP BY eventid)
"""

CONFLICTING_DUPLICATES = f"""
SELECT eventid, count(*) AS n_rows,
       count(DISTINCT [{", ".join(SOURCE_DATA_COLUMNS)}]) AS n_versions,
       min(_id) AS first_id,
       {sorted_matching_names({c: f"count(DISTINCT [{c}]) > 1" for c in SOURCE_DATA_COLUMNS})}
           AS differing_columns
FROM incidents WHERE eventid <> '' GROUP BY eventid HAVING count(*) > 1
"""

DESCRIBE_RAW_COLUMNS = union_all(f"""
    SELECT '{name}' AS column_name, count({name}) AS n_present, count(*) - count({name}) AS n_null,
           min({name}) AS min_value, max({name}) AS max_value
    FROM incidents
    """ for name in _RAW_COLUMNS)

CLEAN_NULL_COUNTS = f"""
SELECT {", ".join(f"count(*) - count({name}) AS {name}" for name in ANALYSIS_COLUMNS)} FROM {CLEAN_SUBQUERY}
"""

DESCRIBE_CLEAN_NUMBERS = f"WITH clean AS {CLEAN_SUBQUERY} " + union_all(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM clean)
    """ for name in NUMERIC_COLUMNS)

CATEGORY_DOMAINS = f"WITH clean AS {CLEAN_SUBQUERY} " + union_all(f"""
    SELECT '{name}' AS column_name, len(known) AS n_distinct,
           if(len(known) <= 20, len(known), 15) AS n_shown, known[1:n_shown] AS preview
    FROM (
        SELECT coalesce(list(DISTINCT {name} ORDER BY {name}), []) AS known
        FROM clean WHERE {name} <> ''
    )
    """ for name in TEXT_COLUMNS)

MISPLACED_COORDINATES = f"""
WITH placed AS (
    SELECT _id, country_txt, provstate, city, latitude, longitude,
           abs(latitude) <= 90 AND abs(longitude) <= 180 AS possible,
           possible AND latitude <> 0 AND longitude <> 0 AS mapped
    FROM {CLEAN_SUBQUERY}
), usual AS (
    SELECT country_txt, provstate, city, latitude AS usual_latitude, longitude AS usual_longitude
    FROM placed WHERE mapped AND city NOT IN ('', 'Unknown')
    GROUP BY country_txt, provstate, city, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY country_txt, provstate, city ORDER BY count(*) DESC, latitude, longitude
    ) = 1
), measured AS (
    SELECT *, if(mapped AND usual_latitude IS NOT NULL, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(usual_latitude - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(usual_latitude))
          * sin(radians(usual_longitude - longitude) / 2) ** 2
    ))), NULL) AS distance_km
    FROM placed LEFT JOIN usual USING (country_txt, provstate, city)
)
SELECT * EXCLUDE (possible, mapped),
       CASE WHEN NOT possible THEN 'out_of_range'
            WHEN (latitude = 0) <> (longitude = 0) THEN 'half_missing'
            WHEN distance_km > 100 THEN 'far_from_city' END AS problem
FROM measured WHERE problem IS NOT NULL
"""
