"""Reading CSV. The damaged files here are made up for the tests."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faremart.errors import MissingFileError
from faremart.schemas import HEADER_TO_FIELD, FIELDS, REQUIRED_HEADERS
from faremart.sources.extracts import Delivery, read_lines
from faremart.sources.splits import mark_lines
from tests.builders import (
    HEADERS,
    csv_line,
    csv_record,
    distinct_raw_rows,
    raw_row,
    write_csv,
    write_unclosed_quote_files,
)


def parse_with_stdlib_csv(text):
    """Parse CSV text with the standard library and return numbered rows as the reference result."""
    records = csv.DictReader(io.StringIO(text, newline=""))
    return [
        (row_num, *[record.get(header) for header in HEADERS])
        for row_num, record in enumerate(records, 1)
    ]


def landed(spark, path, **options):
    records_df = Delivery.read(spark, str(path)).records(**options)
    return [
        tuple(row)
        for row in records_df.orderBy("extract", "raw_row_num")
        .drop("extract")
        .collect()
    ]


@pytest.mark.parametrize(
    ("terminator", "lines_per_batch"), [("\n", 7), ("\r\n", 10_000)]
)
def test_preserves_record_order_across_file_splits(
    spark, tmp_path, configure, terminator, lines_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", lines_per_batch)
    rng = random.Random(terminator)
    fragments = [
        "",
        " ",
        "a",
        "é😀",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\n\n",
        "\r\n",
        "#",
        "\t",
        "\uffff",
        "x" * 40 + "\n",
    ]

    def generate_record():
        values = [
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(rng.choice([1, 5, 17, 17, 20]))
        ]
        return rng.choice(["", "  "]) if rng.random() < 0.1 else csv_line(values)

    multi_split_record = csv_record(raw_row(source_name="line\n" * 900))
    text = terminator.join(
        [
            csv_line(rng.sample(HEADERS, 17)),
            multi_split_record,
            *[generate_record() for _ in range(400)],
        ]
    )
    (tmp_path / "fares.csv").write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", 1000)

    assert read_lines(spark.read, str(tmp_path)).select("start").distinct().count() > 30
    assert landed(spark, tmp_path) == parse_with_stdlib_csv(text)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text(alphabet='a,"', max_size=6), min_size=1, max_size=12),
    st.integers(1, 5),
)
def test_record_boundaries_match_stdlib_for_arbitrary_quoting(lines, lines_per_batch):
    rows = [
        {"line": line.encode(), "path": "f", "start": 0, "position": n}
        for n, line in enumerate(lines)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(lines_per_batch)
    *marked_rows, summary_row = pa.Table.from_batches(mark_lines(batches)).to_pylist()

    reader = csv.reader(f"{line}\n" for line in lines)
    record_end_lines = [reader.line_num for record in reader if record]
    assert (
        list(
            {
                row["record_0"]: row["position"] + 1
                for row in marked_rows
                if row["record_0"]
            }.values()
        )
        == record_end_lines
    )
    assert summary_row["summary"]["records_0"] == len(record_end_lines)


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path, configure):
    lines = [
        csv_line(HEADERS),
        'Alder Air,AAA,5" seats',
        *[csv_record(row) for row in distinct_raw_rows(50)],
    ]
    text = "\n".join([*lines, 'Birch Jet,5" seats,"two\nlines",BBB', 'Cedar,"BBB"'])
    (tmp_path / "fares.csv").write_text(text)
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert landed(spark, tmp_path) == parse_with_stdlib_csv(text)


def test_rejects_only_files_with_unclosed_quotes_regardless_of_size(
    spark, tmp_path, configure
):
    write_unclosed_quote_files(tmp_path)
    write_csv(tmp_path / "sound.csv", [raw_row()])
    configure("spark.sql.files.maxPartitionBytes", 1000)
    delivery = Delivery.read(spark, str(tmp_path))
    assert delivery.records(as_one_batch=True).select(
        "raw_row_num", "source_code"
    ).collect() == [(1, "AAA")]
    problems = sorted(
        (path.rpartition("/")[2], problem)
        for path, problem, _ in delivery.problems().collect()
    )
    assert problems == [
        (name, "unclosed_quote") for name in ("large.csv", "packed.csv.gz", "small.csv")
    ]


def test_parsing_is_independent_of_record_length(spark, tmp_path):
    lines = [
        f"{field},AAA,{'x' * length}"
        for field in ('"x"y', '"x" ', 'x"y', ' "x"')
        for length in (1, 30_000)
    ]
    text = "\n".join([csv_line(HEADERS), *lines])
    (tmp_path / "fares.csv").write_text(text)
    assert landed(spark, tmp_path) == parse_with_stdlib_csv(text)


def test_reads_paths_with_glob_characters_and_reports_hidden_files(spark, tmp_path):
    batch_dir = tmp_path / "batch {a,b}"
    assert len(landed(spark, write_csv(batch_dir / "fares [1].csv", [raw_row()]))) == 1
    write_csv(batch_dir / "more" / "_late.csv", [raw_row()])
    (batch_dir / "_SUCCESS").touch()
    [(path, problem, _)] = Delivery.read(spark, str(batch_dir)).problems().collect()
    assert path.endswith("/more/_late.csv") and problem == "hidden_name"


def test_drops_large_number_of_extra_fields(spark, tmp_path):
    text = (
        f"{csv_line(HEADERS)}\n{csv_record(raw_row(airline='A, B'))}{',x' * 30_000}\n"
    )
    (tmp_path / "fares.csv").write_text(text)
    assert landed(spark, tmp_path) == parse_with_stdlib_csv(text)


def test_maps_columns_by_file_header_and_numbers_rows_across_files(spark, tmp_path):
    write_csv(tmp_path / "1 north.csv", distinct_raw_rows(2), HEADERS[::-1])
    write_csv(tmp_path / "2 refused.csv", distinct_raw_rows(5), [*HEADERS, "Seats"])
    write_csv(tmp_path / "3 nested" / "few.csv", [raw_row()], REQUIRED_HEADERS)
    (tmp_path / "4.csv.gz").write_bytes(
        gzip.compress(f"{csv_line(HEADERS)}\n{csv_record(raw_row())}".encode())
    )

    required_fields = {HEADER_TO_FIELD[name] for name in REQUIRED_HEADERS}
    rows = [
        *distinct_raw_rows(2),
        {field: raw_row()[field] for field in required_fields},
        raw_row(),
    ]
    expected = [(row_num, *map(row.get, FIELDS)) for row_num, row in enumerate(rows, 1)]
    assert landed(spark, tmp_path, as_one_batch=True) == expected
    assert [row[0] for row in landed(spark, tmp_path)] == [1, 2, 1, 1]
    ranges_df = (
        Delivery.read(spark, str(tmp_path))
        .row_ranges()
        .orderBy("extract")
        .drop("extract")
    )
    assert ranges_df.collect() == [(1, 2), (3, 3), (4, 4)]


def test_reports_rejected_files_including_empty_ones(spark, tmp_path):
    write_csv(tmp_path / "sound file.csv", [raw_row()])
    write_csv(
        tmp_path / "respelled.csv", [raw_row()], ["airline", *HEADERS[1:], "Class"]
    )
    (tmp_path / "aborted.csv").touch()
    problems = Delivery.read(spark, str(tmp_path)).problems().collect()
    assert {
        (path.rpartition("/")[2], problem, name) for path, problem, name in problems
    } == {
        ("respelled.csv", "missing", "Airline"),
        ("respelled.csv", "unmapped", "airline"),
        ("respelled.csv", "repeated", "Class"),
        *[("aborted.csv", "missing", name) for name in REQUIRED_HEADERS],
    }


def test_missing_path_raises_error(spark, tmp_path):
    with pytest.raises(MissingFileError):
        Delivery.read(spark, str(tmp_path / "absent.csv"))
