"""File ingestion tests, checked against Python's csv and json parsers. All files are synthetic."""

from __future__ import annotations

import csv
import io
import json
from random import Random

import pytest

from casebook.plans import ingest
from casebook.plans.backfills import stream_ingest_csv_files
from casebook.schema import ANALYSIS_COLUMNS, SOURCE_DATA_COLUMNS
from casebook.sources.csv_files import (
    MAX_WHOLE_FILE_BYTES,
    parse_csv_chunks,
    read_chunks,
)
from casebook.sources.outputs import JobOutputs
from tests.helpers import assert_rows_equal, run_duckdb_query, report
from tests.tables import to_csv_bytes, make_archive_row, write_tables


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def get_archived_files(data_dir, suffix):
    predicate = f"ends_with(file_name, '{suffix}')"
    return run_duckdb_query(
        data_dir, f"SELECT file_id, file_bytes FROM incident_files WHERE {predicate}"
    )


def parse_archived_csv_files(data_dir):
    """Yield the file ID, header, valid records and malformed record count of each CSV file."""
    for file_id, content in get_archived_files(data_dir, ".csv"):
        rows = csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
        header, *records = [row for row in rows if row] or [[]]
        valid_records = [
            dict(zip(header, record))
            for record in records
            if len(record) == len(header)
        ]
        yield file_id, header, valid_records, len(records) - len(valid_records)


def test_csv_files_are_loaded_or_quarantined(spark, data_dir, tmp_path):
    files = list(parse_archived_csv_files(data_dir))
    expected = [
        (file_id, *map(r.get, SOURCE_DATA_COLUMNS))
        for file_id, _, records, _ in files
        for r in records
    ]
    assert_rows_equal(ingest.ingest_csv_files(spark, data_dir, str(tmp_path)), expected)
    malformed_count = sum(n for *_, n in files)
    assert report(tmp_path, "ingest") == {
        "loaded": len(expected),
        "quarantined": malformed_count,
    }


def test_streaming_ingest_counts_match_python_csv_reader(spark, data_dir):
    expected = [
        (
            file_id,
            len(records),
            malformed_count,
            len({r.get("eventid") for r in records} - {None, ""}),
        )
        for file_id, _, records, malformed_count in parse_archived_csv_files(data_dir)
    ]
    assert_rows_equal(stream_ingest_csv_files(spark, data_dir), expected)


def test_json_lines_contain_exactly_the_source_file_fields(spark, data_dir):
    expected = [
        (
            file_id,
            sorted(record.items()),
            len(record),
            *map(record.get, ["eventid", "city", "note"]),
        )
        for file_id, _, valid_records, _ in parse_archived_csv_files(data_dir)
        for record in valid_records
    ]
    rows = ingest.convert_csv_to_json(spark, data_dir).collect()
    decoded = [
        (file_id, sorted(json.loads(line).items()), *rest)
        for file_id, line, *rest in rows
    ]
    assert_rows_equal(decoded, expected)


def test_headers_are_validated_by_exact_name(spark, data_dir):
    expected = []
    for file_id, header, *_ in parse_archived_csv_files(data_dir):
        missing = [name for name in ANALYSIS_COLUMNS if name not in header]
        extra = sorted(set(header) - set(ANALYSIS_COLUMNS))
        can_clean = {"imonth", "iday"} <= set(header)
        expected.append(
            (file_id, 23 - len(missing), missing, extra, can_clean, not missing)
        )
    assert_rows_equal(ingest.absent_column_report(spark, data_dir), expected)


def to_json_text(value):
    is_text = value is None or isinstance(value, str)
    return value if is_text else json.dumps(value, separators=(",", ":"))


def extract_id_string(value):
    raw_id = value.get("$oid") if isinstance(value, dict) else value
    return raw_id if isinstance(raw_id, str) else None


def parse_json_object(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_documents_are_flattened_or_quarantined(spark, data_dir, tmp_path):
    documents = [
        (file_id, parse_json_object(line))
        for file_id, content in get_archived_files(data_dir, ".jsonl")
        for line in content.split(b"\n")
        if line.strip()
    ]
    expected = [
        (
            file_id,
            extract_id_string(doc.get("_id")),
            *(to_json_text(doc.get(c)) for c in SOURCE_DATA_COLUMNS),
        )
        for file_id, doc in documents
        if doc is not None
    ]
    assert_rows_equal(
        ingest.read_document_dumps(spark, data_dir, str(tmp_path)), expected
    )
    assert report(tmp_path, "ingest")["quarantined"] == len(documents) - len(expected)


def test_json_keys_become_columns_and_concatenated_documents_are_quarantined(
    spark, landing, tmp_path
):
    malformed_lines = [
        '{"city": "a"}{"city": "b',
        '{"city": "a"},{}',
        '{"city": "a"},{}]',
        "{'city': 'a'}",
    ]
    valid_lines = [
        '{"city": "a", "city": "b"}',
        '{"City": "c", "a.b": 1.5, "status": null}\r',
    ]
    (landing / "dump.jsonl").write_text("\n".join(malformed_lines + valid_lines))
    result = ingest.load_dump_folder(str(landing), JobOutputs(spark, str(tmp_path)))
    loaded_df = result.loaded.select("city", "City_2", "`a.b`", "status_2")
    assert_rows_equal(loaded_df, [("b", None, None, None), (None, "c", "1.5", None)])
    assert_rows_equal(
        result.quarantined, [(None, "dump.jsonl", line) for line in malformed_lines]
    )


def test_reload_overwrites_raw_table_and_quarantine(spark, landing, tmp_path):
    outputs = JobOutputs(spark, str(tmp_path))
    (landing / "drop_4.csv").write_bytes(b'city,note\nBogot\xe1,c:\\d\n"one\nfield"\n')
    first_load = ingest.load_csv_folder(str(landing), outputs)
    assert_rows_equal(
        first_load.loaded.select("city", "note", "gname"), [("Bogotá", "c:\\d", None)]
    )
    assert_rows_equal(first_load.quarantined, [(4, "drop_4.csv", '"one\nfield"')])
    (landing / "drop_4.csv").write_bytes(b"note,city\n,Lima\n")
    second_load = ingest.load_csv_folder(str(landing), outputs)
    assert_rows_equal(second_load.loaded.select("city", "note"), [("Lima", "")])
    assert second_load.quarantined.isEmpty()


def test_long_fields_are_not_truncated(spark, landing, tmp_path):
    note = 'a "quote", a\r\nbreak and a \\ ' * 20_000
    (landing / "long.csv").write_bytes(to_csv_bytes([["note", "city"], [note, "Lima"]]))
    result = ingest.load_csv_folder(str(landing), JobOutputs(spark, str(tmp_path)))
    assert_rows_equal(result.loaded.select("note", "city"), [(note, "Lima")])


def read_in_small_chunks(spark, landing_dir, broadcast_threshold="10mb"):
    """Read a directory as chunks, lowering the large-file threshold to 100 bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    return read_chunks(session, str(landing_dir), max_whole_file_bytes=100)


def collect_ordered_records(chunks_df):
    records_df = (
        parse_csv_chunks(chunks_df, ["a", "b", "c"])
        .orderBy("_id")
        .select("a", "b", "c")
    )
    return [tuple(record) for record in records_df.collect()]


@pytest.mark.parametrize("broadcast_limit", ["10mb", "-1"])
def test_large_files_split_on_record_boundaries_and_preserve_order(
    spark, landing, broadcast_limit
):
    rng = Random(1)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", '",', ',"']
    rows = [
        (str(n), *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "bc"))
        for n in range(1500)
    ]
    (landing / "large.csv").write_bytes(
        b"\n" * 90 + to_csv_bytes([("a", "b", "c"), *rows])
    )
    (landing / "other.csv").write_bytes(
        to_csv_bytes([("c", "b", "a"), *rows[:99]], "\n").rstrip()
    )
    (landing / "small.csv").write_bytes(
        to_csv_bytes([("c", "b", "a"), ("3", "2", "1")])
    )
    chunks_df = read_in_small_chunks(spark, landing, broadcast_limit)
    assert max(len(chunk.text) for chunk in chunks_df.collect()) < 2000
    assert collect_ordered_records(chunks_df) == [
        *rows,
        *(row[::-1] for row in rows[:99]),
        ("1", "2", "3"),
    ]


def test_record_can_span_multiple_splits(spark, landing):
    rows = [
        ("1", "x", "y"),
        ("2", 'looks,like,a ""record""\n' * 600, "z"),
        ("3", "x", "y"),
    ]
    (landing / "large.csv").write_bytes(to_csv_bytes([("a", "b", "c"), *rows]))
    assert collect_ordered_records(read_in_small_chunks(spark, landing)) == rows


def test_unbalanced_quotes_do_not_consume_subsequent_records_in_large_file(
    spark, landing
):
    rows = [
        ("0", '5" pipe', "x"),
        ("1", '"open', "x"),
        *((str(n), "b", "c") for n in range(900)),
    ]
    (landing / "large.csv").write_text(
        "\n".join(map(",".join, [("a", "b", "c"), *rows]))
    )
    chunks_df = read_in_small_chunks(spark, landing)
    assert max(len(chunk.text) for chunk in chunks_df.collect()) < 2000
    assert collect_ordered_records(chunks_df) == rows


def test_chunked_and_whole_file_reads_match_on_random_input(spark, landing):
    rng = Random(3)
    tokens = ["a", ",", "\n", "\r\n", "\r", '""', '"', ',"', '",']
    for file_index in range(40):
        weights = [9, 6, 9, 2, 1, 1, *[rng.choice([0.01, 0.1, 2])] * 3]
        header = rng.choice(["", "\xef\xbb\xbf"]) + rng.choice(["a,b\n", '"a",b\n'])
        text = header + "".join(rng.choices(tokens, weights, k=2000))
        (landing / f"{file_index}.csv").write_bytes(text.encode("latin-1"))
    whole_file_rows, chunked_rows = (
        parse_csv_chunks(chunks_df, ["a", "b"]).orderBy("_id").drop("_id").collect()
        for chunks_df in (
            read_chunks(spark, str(landing)),
            read_in_small_chunks(spark, landing),
        )
    )
    assert whole_file_rows == chunked_rows and len(whole_file_rows) > 5000


def test_files_above_size_limit_match_python_csv_reader(spark, tmp_path):
    records = "".join(f'{n},{"x" * 200},"two\nlines"\n' for n in range(1, 85_001))
    first_records = [
        '0,5" pipe,"two\nlines"\n',
        '0,long,"' + "1,2,3\n" * 130_000 + '"\n',
        "0,mark,x\n",
    ]
    csv_texts = [
        f"eventid,city,note\n{first_record}{records}" for first_record in first_records
    ]
    contents = [
        text.encode(encoding)
        for text, encoding in zip(csv_texts, ["ascii", "ascii", "utf-8-sig"])
    ]
    assert min(map(len, contents)) > MAX_WHOLE_FILE_BYTES
    files = [make_archive_row(n, ".csv", content) for n, content in enumerate(contents)]
    data_dir = write_tables(tmp_path / "data", incident_files=files)
    loaded_df = ingest.ingest_csv_files(spark, data_dir, str(tmp_path))
    columns = (
        loaded_df.select("file_id", "eventid", "city", "note")
        .toArrow()
        .to_pydict()
        .values()
    )
    original_limit = csv.field_size_limit(10**7)
    parsed = [list(csv.reader(io.StringIO(text)))[1:] for text in csv_texts]
    csv.field_size_limit(original_limit)
    assert sorted(zip(*columns)) == sorted(
        (n, *row) for n, rows in enumerate(parsed) for row in rows
    )
    assert report(tmp_path, "ingest") == {"loaded": 3 * 85_001, "quarantined": 0}


def test_schema_includes_columns_from_all_headers(spark, landing, tmp_path):
    for name in ("first", "second"):
        (landing / f"{name}.csv").write_text(f"city,{name}\nLima,x\n")
    result = ingest.load_csv_folder(str(landing), JobOutputs(spark, str(tmp_path)))
    assert_rows_equal(
        result.loaded.select("first", "second"), [("x", None), (None, "x")]
    )


def test_json_partition_count_depends_on_size_not_file_count(spark, landing, tmp_path):
    for file_id in range(60):
        (landing / f"drop_{file_id}.csv").write_text("city\nLima\nLima\ntoo,long\n")
    outputs = JobOutputs(spark, str(tmp_path))
    for partition_bytes, n_partitions in [(10**6, 1), (1000, 2)]:
        json_df = ingest.convert_csv_folder(str(landing), outputs, partition_bytes)
        assert_rows_equal(
            json_df, [(file_id, '{"city":"Lima"}') for file_id in range(60)] * 2
        )
        assert len(list(tmp_path.glob("json/part-*"))) == n_partitions
    assert_rows_equal(
        outputs.read("quarantine"), [("too,long", f"drop_{n}.csv") for n in range(60)]
    )


def test_json_numbers_are_preserved_verbatim(spark, landing, tmp_path):
    values = ["12345678.90", "0.12345678901234567890123", "1e400", "-0.0", "9" * 30]
    values.append('[1.50,"2.50"]')
    valid_lines = [
        f'{{"note": "a \\": 1.50, b", "nkill": {value} }}' for value in values
    ]
    malformed_lines = [
        '{"nkill": 01.5}',
        '{"nkill": 1.}',
        '{"nkill": 1.5.5}',
        "{1.5: 2.5}",
    ]
    (landing / "dump.jsonl").write_text("\n".join(valid_lines + malformed_lines))
    result = ingest.load_dump_folder(str(landing), JobOutputs(spark, str(tmp_path)))
    assert_rows_equal(
        result.loaded.select("note", "nkill"), [('a ": 1.50, b', v) for v in values]
    )
    assert_rows_equal(result.quarantined.select("raw_record"), zip(malformed_lines))
