"""Tests for reading CSV files in splits. All files, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest

from citydesk import cli
from citydesk.errors import InputError
from citydesk.plans.ingest.csv_export import PERMIT_EXPORT_SCHEMA, land_csv_export
from citydesk.sources.datasets import PERMITS
from citydesk.sources.split_csv import read_csv_in_splits
from citydesk.sources.tables import InputTables
from tests.support import at, rows, settings

SCHEMA = {"id": "bigint", "note": "string"}
SNIPPETS = ['"', ",", "\n", "\r\n", "\r", "\\", " ", "é😀", "\0", "\uffff", "#"]
SNIPPETS += ["\nid,a,b\n", '\n7,"x",y\n']


def to_csv_text(records, line_end="\n"):
    """Serialize records to CSV bytes, writing only nulls as unquoted empty fields."""

    def format_field(value):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([value])
        return buffer.getvalue().removesuffix("\r\n")

    lines = (
        ",".join("" if value is None else format_field(value) for value in record)
        for record in records
    )
    return line_end.join(lines).encode()


@pytest.mark.parametrize(
    ("n_records", "piece_bytes", "line_end"),
    [(2, 3, "\r\n"), (20, 41, "\n"), (400, 30_000, "\r\n")],
)
def test_split_boundaries_do_not_drop_break_or_duplicate_records(
    spark, tmp_path, n_records, piece_bytes, line_end
):
    rng = random.Random(piece_bytes)

    def make_random_text():
        length = rng.choice([0, 1, 2, 3, n_records])
        return "".join(rng.choices(SNIPPETS, k=length)) if rng.random() < 0.9 else None

    records = sorted(
        (str(i), make_random_text(), make_random_text()) for i in range(n_records)
    )
    (path := tmp_path / "export.csv").write_bytes(
        to_csv_text([("id", "a", "b"), *records], line_end)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        parsed_df = read_csv_in_splits(spark, str(path), piece_bytes)
    assert rows(parsed_df, "id", "a", "b") == records


def test_single_permit_export_is_ingested_by_multiple_tasks(
    spark, sample_dir, tmp_path, output
):
    permits_df = (
        InputTables(spark, sample_dir)
        .read("permits")
        .select("*", *PERMITS.point.columns())
    )
    columns = sorted(PERMIT_EXPORT_SCHEMA)
    records = rows(permits_df, *columns)
    (path := tmp_path / "export.csv").write_bytes(to_csv_text([columns, *records]))
    split_bytes = str(path.stat().st_size // 12)
    arguments = ["--input", str(path), "--output", output, "--piece-bytes", split_bytes]
    assert cli.main(["land_permit_csv_export", *arguments]) == 0
    ingested_df = spark.read.parquet(f"{output}/land_permit_csv_export")
    assert (
        rows(ingested_df, *columns) == records and len(ingested_df.inputFiles()) >= 12
    )


def test_invalid_export_fails_and_preserves_existing_table(spark, tmp_path, output):
    def ingest(content):
        (path := tmp_path / f"{abs(hash(content))}.csv").write_text(content)
        return rows(land_csv_export(spark, str(path), SCHEMA, output))

    assert ingest("id,note\n") == []
    assert ingest('\ufeffextra,"note",id\r\n\r\nx,"",1\r\n') == [(1, "")]
    for content, expected_error in {
        "": "no header",
        "id\n1\n": "lacks required columns: note",
        'id,note\n1,"cut off': "ends inside a quoted field",
        'id,note\n1,a 5" pipe\n2,a 3" nail\n': "malformed record",
        "id,note\n1\n": "malformed record",
        "id,note\none,a\n": "id is not of type bigint",
    }.items():
        with pytest.raises(InputError, match=expected_error):
            ingest(content)
    assert rows(spark.read.parquet(output), *SCHEMA) == [(1, "")]


def test_multi_file_csv_table_requires_matching_headers(spark, tmp_path):
    header = ("description", "record_id", "issued_date")
    (table_dir := tmp_path / "permits.csv").mkdir()
    (table_dir / "1.csv").write_bytes(
        to_csv_text([header, ("two\nlines", 1, "2025-03-09T02:30:00")])
    )
    (table_dir / "2.csv.gz").write_bytes(
        gzip.compress(to_csv_text([header, (None, 2, "soon")]))
    )
    assert rows(InputTables(spark, str(tmp_path)).read("permits")) == [
        (1, "two\nlines", at("2025-03-09 02:30")),
        (2, None, None),
    ]
    (table_dir / "3.csv").write_bytes(to_csv_text([header[::-1]]))
    with pytest.raises(Exception, match="3.csv has another header"):
        InputTables(spark, str(tmp_path)).read("permits")
