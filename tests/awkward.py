"""A small data folder full of ties, boundaries, nulls and repeats. Its damaged text is made up for the tests."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from faremart.schemas import FACT_SCHEMA, FIELDS
from tests.builders import (
    AIRPORTS,
    ALLOWED_VALUES,
    HEADERS,
    csv_line,
    csv_record,
    distinct_raw_rows,
    fare,
    raw_row,
)

# Clocks in New York skip from 02:00 to 03:00 on this day.
DST_START = datetime(2026, 3, 8)

_EDGE_CASE_NUMBERS = [
    *("+5", "-0.0", "0", "-1", "1e5", ".5", "5.", " 5", "5\n", "1,000", "N/A"),
    *("48", "48.00000000004", "48.00000000005"),
    *(
        "-0.00000000004",
        "-0.00000000005",
        "1.00499999999999",
        "10.0",
        "32767",
        "32768",
        "9999999999.994",
    ),
    *(
        "9999999999.995",
        "1150.01",
        "1150.0100000001",
        "1150.00575",
        "116149.99",
        "116150",
        "9" * 60,
        "-" + "9" * 60,
    ),
    "1." + "3" * 200,
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "2026-02-01 10:00:00",
        "2026-02-01 08:00:00",
        "2026-02-30 01:00:00",
        "2024-02-29 01:00:00",
        "soon",
    ),
    *(
        "2026-02-01T09:00:00",
        "2026-02-01 24:00:00",
        "2026-02-01 09:00:60",
        "2026-2-1 09:00:00",
        "2026-03-08 02:30:00",
    ),
    *("2026-02-01 09:00:00.5", "2026-02-01 09:00:00\n", "0000-00-00 00:00:00"),
]
_EDGE_CASE_CODES = [
    "aaa",
    " bbb ",
    "BBB",
    "AAB",
    "AA",
    "AAAA",
    "ÅAA",
    "\tCCC",
    "EEE",
    "FFF",
    "XYZ",
]
_EDGE_CASE_NAMES = [
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "\t",
    "é" * 129,
    "😀" * 64,
    "#x",
]
_EDGE_CASE_LABELS = [
    "saver",
    " PREMIER ",
    "Sáver",
    "Cargo",
    "regular",
    "year end",
    "one stop",
    "Three Stops",
    "Some Stops",
]


def _get_edge_case_values(field):
    if field.endswith(("_bdt", "_hrs", "_departure")):
        return _EDGE_CASE_NUMBERS
    if field.endswith("_datetime"):
        return _EDGE_CASE_TIMESTAMPS
    if field.endswith("_code"):
        return _EDGE_CASE_CODES
    return (
        _EDGE_CASE_LABELS
        if field in ("stopovers", "travel_class", "seasonality")
        else _EDGE_CASE_NAMES
    )


def _build_edge_case_rows():
    rows = [
        raw_row(**{field: value})
        for field in FIELDS
        for value in (None, "", "  ", *_get_edge_case_values(field))
    ]
    return rows + [
        raw_row(base_fare_bdt="0", tax_surcharge_bdt="0"),
        raw_row(
            base_fare_bdt="0.0000000001",
            tax_surcharge_bdt="0",
            total_fare_bdt="9999999999",
        ),
        raw_row(base_fare_bdt="9000000000", tax_surcharge_bdt="9000000000"),
        raw_row(base_fare_bdt="-1", tax_surcharge_bdt="N/A"),
        raw_row(source_code="XYZ", destination_code=" "),
        raw_row(source_code="XYZ", destination_code="xyz"),
        raw_row(source_name="\x1e"),
        raw_row(aircraft_type="a\x1fSaver", travel_class="Saver", booking_source="b"),
        raw_row(aircraft_type="a", travel_class="Saver", booking_source="Saver\x1fb"),
        raw_row(**dict.fromkeys(FIELDS)),
    ]


def _build_raw_fares(rng):
    edge_cases = _build_edge_case_rows()
    batches = {
        "a: at the threshold": distinct_raw_rows(19) + [raw_row(airline="")],
        "b/mixed %41": edge_cases
        + rng.sample(edge_cases, 40)
        + [raw_row()] * 30
        + distinct_raw_rows(200),
        "c unstorable": distinct_raw_rows(5) + [raw_row(days_before_departure="1.5")],
        "d free": distinct_raw_rows(5) + [raw_row(total_fare_bdt="0")],
        "e all bad": [raw_row(airline=None)] * 3,
        "007 é": rng.sample(edge_cases, 10),
    }
    rows = []
    for batch_id, batch_rows in batches.items():
        # Widely spaced row numbers spread each duplicate group across several blocks.
        for row_num, row in zip(
            rng.sample(range(-50_000, 900_000), len(batch_rows)), batch_rows
        ):
            offset = timedelta(
                minutes=30 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
            )
            rows.append(
                {
                    **row,
                    "batch_id": batch_id,
                    "raw_row_num": row_num,
                    "ingested_at": DST_START + offset,
                }
            )
    return rows


def _build_extracts():
    reversed_headers = HEADERS[::-1]
    partial_headers = [name for name in HEADERS if name != "Class"]
    extra_fields_line = csv_record(raw_row()) + ",more," + "x" * 3000
    malformed_lines = [
        "",
        "   ",
        ",,,",
        '""',
        "Alder Air,AAA",
        csv_line(HEADERS),
        extra_fields_line,
    ]
    special_name_lines = [
        csv_record(raw_row(source_name=name))
        for name in (*_EDGE_CASE_NAMES, 'a\n\n"b"\n,c')
    ]
    files = {
        -1: (
            csv_line(HEADERS),
            [csv_record(row) for row in distinct_raw_rows(30)]
            + special_name_lines
            + malformed_lines,
        ),
        2: (
            csv_line(reversed_headers, quoting=1),
            [csv_record(row, reversed_headers) for row in distinct_raw_rows(40)],
        ),
        10: (csv_line(partial_headers), [csv_record(raw_row(), partial_headers)]),
        11: (
            csv_line(HEADERS),
            [csv_record(row) for row in distinct_raw_rows(4, total_fare_bdt="1150.3")],
        ),
        12: (csv_line(HEADERS), []),
        13: (
            csv_line([*HEADERS, "Class", 'Say "hi"', "", ""]),
            [csv_record(raw_row())],
        ),
        14: ("\N{BYTE ORDER MARK}" + csv_line(HEADERS), [csv_record(raw_row())]),
        15: ("", [csv_line(HEADERS), csv_record(raw_row())]),
        16: (None, []),
        17: (csv_line([*HEADERS[:-1], f"{HEADERS[-1]}\n"]), [csv_record(raw_row())]),
    }
    return {
        "extract_files": [
            (n, f"in box/{n}.csv", DST_START, header)
            for n, (header, _) in files.items()
        ],
        "extract_lines": [
            (n, 3 * i - 4, line)
            for n, (_, lines) in files.items()
            for i, line in enumerate(lines)
        ]
        + [(99, 1, "a line without a file")],
    }


def _build_refresh_runs():
    requests = [(n, None, None) for n in (-1, 2, 10, 11, 12, 13, 14, 15, 16, 404)]
    requests += [
        (-1, None, "1"),
        (10, None, "1"),
        (11, "0.3", "0"),
        (11, "0.2999", None),
    ]
    requests += [(2, "-1", None), (2, None, "2")]
    runs = [
        (
            f"run {i:02d}",
            DST_START,
            f"in box/{n}.csv",
            *[value and Decimal(value) for value in values],
        )
        for i, (n, *values) in enumerate(requests)
    ]
    long_id_run = ("x" * 65, DST_START, "in box/2.csv", None, None)
    return [*runs, long_id_run, ("no path", DST_START, None, None, None)]


def _build_fare_history(rng):
    airlines = ["Alder Air"] * 6 + [
        "alder air",
        "AlderAir",
        "Alder Ai",
        "Aldér Ai",
        "Birch Jet",
        "Birch Jets",
    ]
    airlines += ["", "Ｚ", "😀"]
    routes = [("AAA", "BBB")] * 5 + [
        ("BBB", "AAA"),
        ("BBB", "CCC"),
        ("BBB", "DDD"),
        ("CCC", "CCC"),
        ("EEE", "FFF"),
    ] * 2
    totals = [
        "0",
        "-20.01",
        "0.01",
        "250",
        "999.99",
        "1000",
        "1000",
        "1000.01",
        "4000",
        "4000.01",
        "64000.25",
    ]
    rows = []
    for i in range(400):
        source, destination = rng.choice(routes)
        day = rng.choice([0, 0, 0, 1, 2, 27, 28, 31, 365])
        departure = DST_START + timedelta(days=day, hours=rng.randrange(14))
        total = rng.choice(totals)
        arrival_offset = timedelta(
            seconds=rng.choice([0, 0, 0, 0, 60, 60.5, -60.5, 3540, 3661, -3600])
        )
        rows.append(
            fare(
                7 * i,
                total,
                batch_id=rng.choice(["B", "a", "b10", "b2", "c", "é"]),
                airline=rng.choice(airlines),
                source_code=source,
                source_name=rng.choice([f"{source} Field", f"{source} field"]),
                destination_code=destination,
                departure_at=departure,
                arrival_at=departure + timedelta(hours=2) + arrival_offset,
                stopovers=rng.choice(["Nonstop", "\tONE STOP ", "Some Stops"]),
                travel_class=rng.choice(["Saver", "Saver", "SAVER", "Premier"]),
                booking_source=rng.choice(["Web Shop", "web shop", "Agent"]),
                base_fare_bdt=Decimal(total)
                - Decimal(rng.choice(["0", "0", "0.01", "0.02", "-0.02", "150"])),
                seasonality=rng.choice(["Regular", "regular", "Year End", "Fair"]),
                days_before_departure=rng.choice([-1, 0, 3, 90]),
                loaded_at=DST_START - timedelta(days=rng.randrange(2)),
            )
        )
    before_epoch = datetime(1969, 12, 31, 23)
    return [
        *rows,
        fare(
            1,
            batch_id="é",
            airline="Only Once",
            source_code="NEW",
            departure_at=before_epoch,
        ),
    ]


def _build_fare_corrections(rng, history):
    keys = [(row["batch_id"], row["raw_row_num"]) for row in history[:40]] + [
        ("a", -1),
        (None, 7),
        ("a", None),
    ]
    operations = ["update"] * 8 + ["delete", "Update", "insert", None]

    def build_correction(correction_id, key, operation):
        amounts = [
            rng.choice([None, Decimal(rng.randrange(200_000)) / 100]) for _ in range(3)
        ]
        return (
            correction_id,
            *key,
            DST_START + timedelta(hours=rng.randrange(4)),
            operation,
            *amounts,
        )

    rows = [
        build_correction(n, rng.choice(keys), rng.choice(operations))
        for n in range(120)
    ]
    rows += [
        build_correction(
            n, (history[50]["batch_id"], history[50]["raw_row_num"]), "update"
        )
        for n in range(120, 180)
    ]
    return rows + rng.sample(rows, 30) + [build_correction(999, ("é", 1), "delete")]


def _build_lookup_changes(rng):
    keys = [
        ("airport", "aaa"),
        (" Airport\t", "EEE\N{NO-BREAK SPACE}"),
        ("airport", "XYZ"),
        ("airport", "bbb"),
    ]
    keys += [
        ("travel_class", "cargo"),
        ("TRAVEL_CLASS", "Premier"),
        ("other", "x"),
        (None, "x"),
        ("airport", " "),
    ]
    operations = ["upsert", "upsert", " upsert ", "delete", "delete", "DELETE", None]
    rows = [
        (
            n,
            DST_START + timedelta(hours=rng.randrange(9)),
            rng.choice(operations),
            *rng.choice(keys),
        )
        + (rng.choice([None, "", " New Name ", "2"]),)
        for n in range(50)
    ]
    final_upserts = [
        (50 + n, DST_START + timedelta(hours=20), "upsert", "airport", code, None)
        for n, code in enumerate(["AAA", "BBB", "XYZ"])
    ]
    final_delete = (
        60,
        DST_START + timedelta(hours=20),
        "delete",
        "seasonality",
        "YEAR END",
        None,
    )
    return rows + rows[:5] + final_upserts + [final_delete]


def _build_live_columns():
    names = list(FACT_SCHEMA)
    columns_by_site = {
        "sound": names,
        "swapped": [names[1], names[0], *names[2:]],
        "repeated": [*names, "airline"],
        "changed": ["Airline", "extra", *names[3:], "extra"],
    }
    return [
        (site, 2 * i + 1, name, "text")
        for site, columns in columns_by_site.items()
        for i, name in enumerate(columns)
    ]


def tables(seed=1):
    rng = random.Random(seed)
    history = _build_fare_history(rng)
    rows_by_table = {
        "raw_fares": _build_raw_fares(rng),
        **_build_extracts(),
        "refresh_runs": _build_refresh_runs(),
        "ref_airports": AIRPORTS
        + [
            (" aaa\t", "AAA field", "0", "x"),
            ("\N{IDEOGRAPHIC SPACE}fff", None, "99999", "-0"),
            (None, "x", "", None),
        ],
        "ref_allowed_values": ALLOWED_VALUES
        + [(" STOPOVERS ", "one stop\n", "+2"), ("stopovers", "Regular", "1.5")]
        + [(None, "Cargo", None), ("other", "x", "")],
        "lookup_changes": _build_lookup_changes(rng),
        "fare_history": history,
        "fare_corrections": _build_fare_corrections(rng, history),
        "live_columns": _build_live_columns(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}
