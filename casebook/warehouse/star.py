"""Definitions of the eight star schema tables and their primary and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casebook.sources.tables import table_path


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its primary key is its first ``key_width`` columns."""

    name: str
    schema: str
    parents: tuple[Table, ...] = ()
    key_width: int = 1

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """All column names, starting with the primary key."""
        return list(self.types)

    @property
    def key(self) -> list[str]:
        """The primary key columns."""
        return self.columns[: self.key_width]

    @property
    def id(self) -> str:
        """The first column. Child tables reference it through a foreign key of the same name."""
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns. For a dimension, these form its natural key."""
        return self.columns[self.key_width :]

    @property
    def export_name(self) -> str:
        """The name of the exported table in a data directory."""
        return f"dw_{self.name.lower()}"


TIME = Table("TIEMPO", "id_tiempo bigint, fecha date")
LOCATION = Table(
    "UBICACION",
    "id_ubicacion bigint, country_txt string, region_txt string, provstate string, city string, "
    "latitude double, longitude double",
)
GROUP = Table("GRUPO", "id_grupo bigint, gname string, subgname string")
METHOD = Table("METODO", "id_metodo bigint, attacktype1_txt string, suicide bigint")
TARGET = Table(
    "OBJETIVO", "id_objetivo bigint, targtype1_txt string, corp1 string, target1 string"
)
WEAPON = Table("ARMA", "id_arma bigint, weaptype1_txt string, weapsubtype1_txt string")
FACTS = Table(
    "FACT_ATAQUES",
    "id_ataque bigint, nkill bigint, nwound bigint, success bigint, propvalue double, "
    "id_tiempo bigint, id_ubicacion bigint, id_grupo bigint, id_metodo bigint, id_objetivo bigint",
    parents=(TIME, LOCATION, GROUP, METHOD, TARGET),
)
BRIDGE = Table(
    "PUENTE_USA",
    "id_ataque bigint, id_arma bigint",
    parents=(FACTS, WEAPON),
    key_width=2,
)

DIMENSIONS = (TIME, LOCATION, GROUP, METHOD, TARGET, WEAPON)
TABLES = (*DIMENSIONS, FACTS, BRIDGE)
ATTRIBUTES = tuple(name for dimension in DIMENSIONS for name in dimension.attributes)

# Maps warehouse column names to incident column names where the two differ.
INCIDENT_COLUMN_MAP = {"id_ataque": "eventid", "subgname": "gsubname"}

StarSchema = Mapping[Table, DataFrame]


def read_exported_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> StarSchema:
    """Read the given ``dw_`` tables (all eight by default) with their declared schemas."""
    return {
        table: spark.read.schema(table.schema).parquet(
            table_path(data_dir, table.export_name)
        )
        for table in tables or TABLES
    }


def run_sql(star: StarSchema, query: str, **args: object) -> DataFrame:
    """Run Spark SQL on a star schema. Reference tables as ``{GRUPO}``, parameters as ``:year``."""
    tables = {table.name: df for table, df in star.items()}
    return star[FACTS].sparkSession.sql(query, args=args, **tables)
