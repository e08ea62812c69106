"""DuckDB reference queries for the warehouse extract, aggregates and integrity checks."""

from casebook.plans.shared_sql import count_where, union_all
from casebook.warehouse.star import BRIDGE, DIMENSIONS, FACTS, TABLES, WEAPON

FACTS_WITH_DIMENSIONS = """dw_fact_ataques
LEFT JOIN dw_tiempo USING (id_tiempo)
LEFT JOIN dw_ubicacion USING (id_ubicacion)
LEFT JOIN dw_grupo USING (id_grupo)
LEFT JOIN dw_metodo USING (id_metodo)
LEFT JOIN dw_objetivo USING (id_objetivo)"""

EXTRACT_ANALYTIC_TABLE = f"""
SELECT * EXCLUDE ({", ".join(dimension.id for dimension in DIMENSIONS)})
         RENAME (id_ataque AS eventid, subgname AS gsubname)
FROM (
    SELECT * FROM {FACTS_WITH_DIMENSIONS}
    LEFT JOIN dw_puente_usa USING (id_ataque) LEFT JOIN dw_arma USING (id_arma)
)
"""

CASUALTY_ROLLUP = f"""
SELECT (3 - grouping(region_txt) - grouping(country_txt) - grouping(iyear))::BIGINT AS depth,
       region_txt, country_txt, iyear, count(*) AS n_facts,
       {count_where("success = 1")} AS n_success,
       coalesce(sum(nkill), 0)::BIGINT AS killed, coalesce(sum(nwound), 0)::BIGINT AS wounded,
       coalesce(sum(propvalue) FILTER (WHERE isfinite(propvalue) AND propvalue > 0), 0) AS damage
FROM (SELECT *, year(fecha) AS iyear FROM {FACTS_WITH_DIMENSIONS})
GROUP BY ROLLUP (region_txt, country_txt, iyear) HAVING count(*) > 0
"""

WEAPON_TOTALS_THROUGH_BRIDGE = """
WITH deaths AS (
    SELECT id_ataque, coalesce(max(nkill), 0) AS deaths FROM dw_fact_ataques GROUP BY id_ataque
), types AS (
    SELECT DISTINCT id_ataque, weaptype1_txt
    FROM dw_puente_usa JOIN dw_arma USING (id_arma) WHERE weaptype1_txt IS NOT NULL
), shared AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY id_ataque) AS share
    FROM deaths LEFT JOIN types USING (id_ataque)
)
SELECT weaptype1_txt, count(*) AS n_incidents, sum(deaths)::BIGINT AS killed,
       sum(share) AS shared_incidents, sum(share * deaths) AS shared_killed
FROM shared GROUP BY weaptype1_txt
"""

TOP_GROUPS_PER_COUNTRY = f"""
SELECT country_txt,
       row_number() OVER (PARTITION BY country_txt ORDER BY count(*) DESC, gname) AS rank,
       gname, count(*) AS n,
       {count_where("success = 1")} AS n_success, {count_where("success = 0")} AS n_failed,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY country_txt) AS percentage
FROM {FACTS_WITH_DIMENSIONS}
WHERE country_txt IS NOT NULL AND gname <> 'Unknown'
GROUP BY country_txt, gname QUALIFY rank <= 10
"""

SEASONAL_TOTALS = f"""
SELECT month(fecha) AS month, count(*) AS n, {count_where("success = 1")} AS n_success,
       coalesce(sum(nkill), 0)::BIGINT AS killed, count(DISTINCT fecha) AS active_days
FROM {FACTS_WITH_DIMENSIONS} WHERE fecha IS NOT NULL GROUP BY 1
"""

PRIMARY_KEY_VIOLATIONS = union_all(f"""
    SELECT '{table.export_name}' AS table_name, {table.id} AS key_id,
           {"id_arma" if table is BRIDGE else "NULL::BIGINT"} AS second_id,
           count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions
    FROM {table.export_name} AS whole_row GROUP BY {", ".join(table.key)} HAVING count(*) > 1
    """ for table in TABLES)

FOREIGN_KEY_VIOLATIONS = union_all(f"""
    SELECT '{child.export_name}' AS child_table, '{parent.id}' AS key_column,
           {parent.id} AS missing_id, count(*) AS n_rows
    FROM {child.export_name} ANTI JOIN {parent.export_name} USING ({parent.id})
    WHERE {parent.id} IS NOT NULL GROUP BY {parent.id}
    """ for child in TABLES for parent in child.parents)

DIMENSION_MEMBER_USAGE = union_all(f"""
    SELECT '{dimension.export_name}' AS table_name, count(*) AS n_members,
           count(*) - count(n) AS n_unused,
           count(*) - count(DISTINCT row({", ".join(dimension.attributes)})) AS n_surplus,
           first({dimension.id} ORDER BY n DESC, {dimension.id}) FILTER (WHERE n > 0) AS busiest_id,
           coalesce(max(n), 0) AS busiest_rows
    FROM {dimension.export_name} LEFT JOIN (
        SELECT {dimension.id}, count(*) AS n
        FROM {(BRIDGE if dimension is WEAPON else FACTS).export_name} GROUP BY ALL
    ) USING ({dimension.id})
    """ for dimension in DIMENSIONS)
