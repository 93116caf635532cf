"""Small, sound rows to build test input from. All airlines, airports and fares are made up."""

import csv
import gzip
import io
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from faremart.schemas import HEADER_TO_FIELD
from faremart.sources.tables import INPUT_TABLES

HEADERS = list(HEADER_TO_FIELD)

AIRPORTS = [(code, f"{code} Field", "1", "1") for code in ("AAA", "BBB", "CCC", "DDD")]

ALLOWED_VALUES = [
    ("travel_class", "Saver", ""),
    ("travel_class", "Premier", ""),
    ("stopovers", "Nonstop", "0"),
    ("stopovers", "One Stop", "1"),
    ("stopovers", "Three Stops", "3"),
    ("stopovers", "Some Stops", ""),
    ("seasonality", "Regular", ""),
    ("seasonality", "Year End", ""),
]

_DEFAULT_FLIGHT = {
    "batch_id": "b1",
    "airline": "Alder Air",
    "source_code": "AAA",
    "source_name": "AAA Field",
    "destination_code": "BBB",
    "destination_name": "BBB Field",
    "stopovers": "Nonstop",
    "aircraft_type": "Kite 100",
    "travel_class": "Saver",
    "booking_source": "Web Shop",
    "seasonality": "Regular",
}


def raw_row(number=1, **changes):
    """A landed row that breaks no rule."""
    return {
        **_DEFAULT_FLIGHT,
        "raw_row_num": number,
        "ingested_at": datetime(2026, 1, 5, 4),
        "departure_datetime": "2026-02-01 08:00:00",
        "arrival_datetime": "2026-02-01 10:00:00",
        "duration_hrs": "2.0",
        "base_fare_bdt": "1000",
        "tax_surcharge_bdt": "150",
        "total_fare_bdt": "1150",
        "days_before_departure": "10",
        **changes,
    }


def distinct_raw_rows(count, **changes):
    """Sound rows, none of which is a copy of another."""
    return [
        raw_row(n, **{"days_before_departure": str(n), **changes})
        for n in range(1, count + 1)
    ]


def fare(number=1, total="1150", **changes):
    """A stored fare whose total adds up."""
    return {
        **_DEFAULT_FLIGHT,
        "raw_row_num": number,
        "departure_at": datetime(2025, 2, 1, 8),
        "arrival_at": datetime(2025, 2, 1, 10),
        "duration_hrs": Decimal(2),
        "base_fare_bdt": Decimal(total),
        "tax_surcharge_bdt": Decimal(0),
        "total_fare_reported_bdt": Decimal(total),
        "days_before_departure": 10,
        "loaded_at": datetime(2025, 1, 5, 6),
        **changes,
    }


def csv_line(values, **dialect):
    text = io.StringIO()
    csv.writer(text, **dialect).writerow(values)
    return text.getvalue().removesuffix("\r\n")


def csv_record(row, headers=HEADERS, **dialect):
    return csv_line([row.get(HEADER_TO_FIELD.get(name)) for name in headers], **dialect)


def write_csv(path, rows, headers=HEADERS):
    """Write raw rows as a delivered file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [csv_line(headers), *[csv_record(row, headers) for row in rows]]
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_unclosed_quote_files(folder):
    """Write a small, a large and a compressed file, each damaged on purpose by a quote that is never closed."""
    small = f'{csv_line(HEADERS)}\nAlder Air,"cut'
    large = "\n".join([small, *map(csv_record, distinct_raw_rows(50))])
    (folder / "small.csv").write_text(small)
    (folder / "large.csv").write_text(large)
    (folder / "packed.csv.gz").write_bytes(gzip.compress(large.encode()))


def _arrow_type(declared):
    if decimal := re.fullmatch(r"decimal\((\d+),(\d+)\)", declared):
        return pa.decimal128(*map(int, decimal.groups()))
    return {
        "string": pa.string(),
        "bigint": pa.int64(),
        "int": pa.int32(),
        "smallint": pa.int16(),
        "timestamp_ntz": pa.timestamp("us"),
    }[declared]


def to_arrow_table(name, rows):
    """Rows, as dictionaries or tuples, in the layout of the named input table."""
    layout = INPUT_TABLES[name]
    schema = pa.schema(
        [(column, _arrow_type(declared)) for column, declared in layout.items()]
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(layout, row)) for row in rows],
        schema,
    )


def write_tables(folder, **tables):
    """Write a data folder. The lookups default to the sound ones, and all other tables to no rows."""
    tables = {"ref_airports": AIRPORTS, "ref_allowed_values": ALLOWED_VALUES, **tables}
    for name in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)
