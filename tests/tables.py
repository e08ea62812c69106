"""Builders for small input tables. All rows are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casebook.schema import (
    ANALYSIS_COLUMNS,
    SOURCE_DATA_COLUMNS,
    NUMERIC_COLUMNS,
    ROW_ID,
)
from casebook.sources.tables import SCHEMAS, build_string_schema
from casebook.warehouse.star import DIMENSIONS, FACTS, TABLES

Rows = list[dict]

BASE_TIMESTAMP = datetime(2023, 3, 1, 22)

EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "0",
    "-0.0",
    "07",
    "2.0",
    "2.9",
    "-1.5",
    ".5",
    "5.",
    "1e1",
    "1E-2",
    "+4",
    " 7 ",
    "7\t",
    "13",
    "-99",
    "NaN",
    "Infinity",
    "1e999",
    "3+",
    "12,500",
    "1d",
    "0x10",
    "٣",
    "1" * 22,
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "Unknown",
    "unknown",
    "Unknown ",
    "Otros",
    "NULL",
    "Peña",
    "PEÑA",
    "PeÃ±a",
    'say "x", y',
    "two\nlines",
    "back\\slash",
    "～",
    "\U0001f600",
)
EDGE_CASE_KEYS = (
    None,
    "",
    "pending",
    "200101010001-b",
    "0200101010001",
    " 200101010001",
    "9" * 19,
    "7",
)
EDGE_CASE_DOUBLES = (None, math.nan, math.inf, -99.0, 0.0, -0.0)

_SCHEMAS = {
    "incidents": build_string_schema([ROW_ID, *SOURCE_DATA_COLUMNS]),
    **SCHEMAS,
    **{table.export_name: table.schema for table in TABLES},
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FILES_PER_TABLE = 3


def _to_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    fields = (field.split() for field in _SCHEMAS[table_name].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(rows, schema)


def create_table_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), _SCHEMAS[table_name]
    )


def write_parquet_file(path: Path, table_name: str, rows: Rows) -> None:
    """Write ``rows`` to a Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write each input table to ``data_dir`` as several Parquet files. Omitted tables are empty."""
    for table_name in _SCHEMAS:
        for part in range(_FILES_PER_TABLE):
            rows = tables.get(table_name, [])[part::_FILES_PER_TABLE]
            write_parquet_file(
                data_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows,
            )
    return str(data_dir)


def make_event_id(index: int) -> str:
    """Build an event ID whose year prefix cycles through 2000-2003."""
    return f"{2000 + index % 4}0101{index:04d}"


def make_incident(index: int, **overrides: str | None) -> dict:
    """Build a valid raw incident record, then apply ``overrides``."""
    record = dict.fromkeys(SOURCE_DATA_COLUMNS, "x") | dict.fromkeys(
        NUMERIC_COLUMNS, "1"
    )
    event_id = make_event_id(index)
    defaults = {
        ROW_ID: f"{index:024x}",
        "eventid": event_id,
        "iyear": event_id[:4],
        "suicide": "0",
    }
    return record | defaults | overrides


def update(update_id: int, index: int, hour: int = 0, **overrides: object) -> dict:
    """Build an update to incident ``index``, changed and received ``hour`` hours after ``BASE_TIMESTAMP``."""
    timestamp = BASE_TIMESTAMP + timedelta(hours=hour)
    metadata = {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
    }
    return make_incident(index) | metadata | {"withdrawn": False} | overrides


def make_archive_row(file_id: int, suffix: str, content: bytes) -> dict:
    """Build a file archive row. File names are not unique, as in the real archive."""
    return {
        "file_id": file_id,
        "file_name": f"export {file_id % 2}{suffix}",
        "arrived_at": BASE_TIMESTAMP - timedelta(hours=file_id % 5),
        "file_bytes": content,
    }


def to_csv_bytes(rows: Iterable[Sequence], line_terminator: str = "\r\n") -> bytes:
    """Serialize rows as Latin-1 encoded CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode("latin-1", errors="replace")


def _maybe_edge_case(rng: Random, edge_cases: Sequence, default: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _random_skewed_int(rng: Random, n_values: int, dominant: int = 1) -> int:
    """Return ``dominant`` with probability 1/3, otherwise a random integer below ``n_values``."""
    return dominant if rng.random() < 1 / 3 else rng.randrange(n_values)


def _generate_edge_case_fields(rng: Random, n_incidents: int) -> dict:
    record = {
        name: f"{name} {_random_skewed_int(rng, 3)}" for name in SOURCE_DATA_COLUMNS
    }
    record |= {
        name: f"{name} {_random_skewed_int(rng, 18)}"
        for name in ("country_txt", "gname")
    }
    record = {
        name: _maybe_edge_case(rng, EDGE_CASE_TEXTS, text)
        for name, text in record.items()
    }
    numeric_fields = {name: rng.randrange(9) for name in NUMERIC_COLUMNS} | {
        "success": int(rng.random() < 0.7),
        "suicide": rng.randrange(2),
        "iyear": rng.choice((1999, 2000, 2001, 2004)),
        "imonth": rng.randint(1, 3),
        "iday": rng.randint(27, 31),
        "latitude": _random_skewed_int(rng, 12) / 8 - 0.7,
        "longitude": _random_skewed_int(rng, 12) / 8 + 179,
    }
    record |= {
        name: _maybe_edge_case(rng, EDGE_CASE_NUMBERS, str(n))
        for name, n in numeric_fields.items()
    }
    event_id = make_event_id(_random_skewed_int(rng, n_incidents))
    return record | {"eventid": _maybe_edge_case(rng, EDGE_CASE_KEYS, event_id)}


def _generate_edge_case_updates(rng: Random) -> Rows:
    rows = [
        update(n, 0, rng.randrange(60), **_generate_edge_case_fields(rng, 500))
        for n in range(240)
    ]
    for row in rows:
        row["received_at"] += timedelta(hours=rng.choice((0, 0, 24, 24.001, 400)))
        row["withdrawn"] = _maybe_edge_case(rng, (None, True, True), False)
        if row["withdrawn"]:
            row.update(dict.fromkeys(ANALYSIS_COLUMNS[1:]))
    return rows + rng.sample(rows, 30)


def _generate_edge_case_warehouse(rng: Random) -> dict[str, Rows]:
    def make_dimension_id(index: int) -> int:
        return (index - 2) * 2**31

    def generate_attribute(name: str, data_type: str) -> object:
        if data_type == "date":
            day = date(rng.choice((1999, 2000)), rng.randint(1, 3), 28)
            return _maybe_edge_case(rng, (None, date(9999, 12, 31)), day)
        if data_type == "string":
            return _maybe_edge_case(
                rng, EDGE_CASE_TEXTS, f"{name} {_random_skewed_int(rng, 3)}"
            )
        return _maybe_edge_case(rng, (None,), rng.randrange(2))

    def generate_fact_row() -> dict:
        measures = {"nkill": rng.randrange(4), "nwound": rng.randrange(9), "success": 1}
        foreign_keys = {
            parent.id: make_dimension_id(_random_skewed_int(rng, 23))
            for parent in FACTS.parents
        }
        return {
            FACTS.id: int(make_event_id(_random_skewed_int(rng, 300, dominant=700))),
            "propvalue": _maybe_edge_case(
                rng, EDGE_CASE_DOUBLES, rng.randrange(900) / 4
            ),
            **{
                name: _maybe_edge_case(rng, (None, 0, -9), n)
                for name, n in (measures | foreign_keys).items()
            },
        }

    def generate_bridge_row() -> dict:
        fact_id = int(make_event_id(_random_skewed_int(rng, 320, dominant=701)))
        return {
            FACTS.id: fact_id,
            "id_arma": make_dimension_id(_random_skewed_int(rng, 22)),
        }

    tables = {
        dimension.export_name: [
            {
                name: generate_attribute(name, data_type)
                for name, data_type in dimension.types.items()
            }
            | {dimension.id: make_dimension_id(index)}
            for index in range(20)
        ]
        for dimension in DIMENSIONS
    }
    fact_rows = [generate_fact_row() for _ in range(300)] + [
        generate_fact_row() | {FACTS.id: int(make_event_id(701))}
    ]
    bridge_rows = [generate_bridge_row() for _ in range(330)] + [
        generate_bridge_row() | {FACTS.id: int(make_event_id(700))}
    ] * 2
    return tables | {
        "dw_fact_ataques": fact_rows + fact_rows[-20:],
        "dw_puente_usa": bridge_rows,
    }


def _generate_edge_case_predictions(rng: Random) -> Rows:
    models = {
        "fine": lambda: (rng.randrange(2), rng.random()),
        "coarse": lambda: (rng.randrange(2), rng.randrange(11) / 10),
        "only ones": lambda: (1, rng.random()),
        "only zeros": lambda: (0, rng.random()),
        "constant": lambda: (rng.randrange(2), 0.3),
        "": lambda: (None, None),
    }
    rows = []
    for _ in range(900):
        model_name = rng.choice(list(models))
        actual, predicted = models[model_name]()
        rows.append(
            {
                FACTS.id: int(
                    make_event_id(_random_skewed_int(rng, 320, dominant=700))
                ),
                "model_name": model_name,
                "task": rng.choice(
                    ("classification", "classification", "regression", "other")
                ),
                "actual": _maybe_edge_case(rng, (None, math.nan, math.inf), actual),
                "predicted": _maybe_edge_case(
                    rng, (*EDGE_CASE_DOUBLES, 1.0, 1.5), predicted
                ),
                "scored_at": BASE_TIMESTAMP + timedelta(hours=rng.randrange(500)),
            }
        )
    return rows + rows[:30]


def _generate_edge_case_files(rng: Random) -> Rows:
    def generate_csv(columns: Sequence[str], line_terminator: str) -> bytes:
        records = (_generate_edge_case_fields(rng, 500) for _ in range(25))
        rows = [[record.get(name, name) for name in columns] for record in records]
        return to_csv_bytes(
            [columns, *rows, [], rows[0], rows[1][:-1], [*rows[2], ""]], line_terminator
        )

    def generate_jsonl() -> bytes:
        id_variants = (
            {ROW_ID: "plain"},
            {ROW_ID: {"$oid": "0a1b"}},
            {ROW_ID: 5},
            {ROW_ID: None},
            {},
        )
        extra_fields = (
            {},
            {},
            {"nkill": 3},
            {"note": [1, "a"]},
            {"suicide": False},
            {"rare": "x"},
        )
        documents = (
            _generate_edge_case_fields(rng, 500)
            | rng.choice(id_variants)
            | rng.choice(extra_fields)
            for _ in range(30)
        )
        lines = [json.dumps(d, ensure_ascii=rng.random() < 0.5) for d in documents]
        return "\n".join(
            [*lines, "", "  ", "{}", lines[0], lines[1][:-9], "[1]", "null"]
        ).encode()

    csv_files = [
        generate_csv(SOURCE_DATA_COLUMNS, "\n"),
        generate_csv(rng.sample(SOURCE_DATA_COLUMNS, len(SOURCE_DATA_COLUMNS)), "\r\n"),
        generate_csv(
            [*SOURCE_DATA_COLUMNS[:7], "City", " iday", "a.b", ROW_ID, "status"], "\n"
        ),
        b"\r\n\n" + generate_csv(SOURCE_DATA_COLUMNS[:-5], "\r\n").rstrip(),
        to_csv_bytes([SOURCE_DATA_COLUMNS]),
        b"",
        b"\n\n",
    ]
    files = [(".csv", content) for content in [*csv_files, csv_files[0]]]
    files += [
        (".jsonl", generate_jsonl()),
        (".jsonl", generate_jsonl()),
        (".jsonl", b""),
        (".txt", csv_files[0]),
    ]
    return [
        make_archive_row(n, suffix, content)
        for n, (suffix, content) in enumerate(files)
    ]


def generate_edge_case_tables() -> dict[str, Rows]:
    """Generate all tables with nulls, duplicates, malformed values and hot keys (a third of the rows)."""
    rng = Random(7)
    records = [_generate_edge_case_fields(rng, 400) for _ in range(600)]
    records += rng.sample(records, 40)
    shuffled_indices = rng.sample(range(len(records)), len(records))
    return {
        "incidents": [
            make_incident(index, **record)
            for index, record in zip(shuffled_indices, records)
        ],
        "incident_updates": _generate_edge_case_updates(rng),
        "incident_files": _generate_edge_case_files(rng),
        "prediction_log": _generate_edge_case_predictions(rng),
        **_generate_edge_case_warehouse(rng),
    }
