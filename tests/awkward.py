"""Edge-case input tables: nulls, ties, hot keys, extreme prices, boundary dates and malformed text.

All data is synthetic, and the malformed values are intentional. Values are drawn from small
pools so that records often collide on ID, address, date or price.
"""

import csv
import json
import random
from datetime import date, timedelta
from pathlib import Path

from deedbook import schemas
from tests.support import make_area, csv_line, make_record, write_parquet

DISTRICTS = [
    "H1",
    "H1",
    "H1",
    "H1",
    "H2",
    "M1",
    "M2",
    "N1",
    "N2",
    "N3",
    "N4",
    "N5",
    "N6",
    "N7",
]
EDGE_CASE_POSTCODES = [
    None,
    "",
    " ",
    " h1 1aa ",
    "H11AA",
    "\tH1 1AA",
    "H1\xa01AA",
    "N1  1AA",
    "UNKNOWN",
    "Ñ1 1AA",
    "H1",
]
EDGE_CASE_PRICES = [None, 0, -5, 1, 2**31 - 1, 2**31 - 1, 32_767, 32_768]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " A ",
    'SAY "HI", THEN',
    "DÔL",
    "�",
    "\U0001f3e0",
    "back\\slash",
    "\tTAB",
    "null",
]
BOUNDARY_DATES = [
    "2016-12-31",
    "2017-01-01",
    "2020-06-30",
    "2020-07-01",
    "2021-01-30",
    "2021-01-31",
    "2021-07-19",
    "2021-07-20",
    "2022-12-31",
    "2023-01-01",
    "2024-02-29",
    "2031-06-15",
]
EDGE_CASE_DATES = [
    None,
    "",
    "not known",
    "2021-02-30 00:00",
    "2021-01-05",
    "2021-1-5 00:00",
    "2021-01-05 00:00:00",
    "2021-01-05 24:00",
    " 2021-01-05 00:00",
    "1500-01-01 00:00",
    *(f"{day} 23:59" for day in BOUNDARY_DATES),
]

AREAS = [
    make_area("high", "H1", "H2", notes="two districts"),
    make_area("high", "H1", county=None, town=None, latitude=None),
    make_area("medium", "M1", None, "H2", "M1", county="ELSEWHERE"),
    make_area("medium", "M2", "m1", "N1 ", "", "Z9"),
    make_area("medium", "M2", "m1", "N1 ", "", "Z9"),
    make_area("High", "N2"),
    make_area(None, "N3", "M2"),
    make_area("high"),
    {**make_area("medium"), "postcodes": None},
]

DOCUMENTS = {
    "in_force.json": json.dumps({"version": "1", "areas": AREAS}, indent=2),
    "everything.json": json.dumps(
        {"areas": [make_area("high", *DISTRICTS, latitude=91, longitude=2)], "extra": 1}
    ),
    "no_tiers.json": json.dumps(
        {"version": "é", "areas": [make_area("low", "H1"), {}]}
    ),
    "empty.json": '{"areas": []}',
    "null.json": '{"areas": null}',
    "cut_off.json": json.dumps({"areas": AREAS})[:-30],
    "trailing.json": json.dumps({"areas": AREAS}) + " and more",
    "array.json": json.dumps([{"areas": AREAS}]),
    "blank.json": "",
}

WINDOWS = [
    ("all", date(2010, 1, 1), None),
    ("whole_baseline", date(2017, 1, 1), date(2020, 6, 30)),
    ("across", date(2019, 11, 21), date(2021, 12, 26)),
    ("across_again", date(2019, 11, 21), date(2021, 12, 26)),
    ("one_day", date(2021, 7, 20), date(2021, 7, 20)),
    ("inverted", date(2022, 8, 15), date(2019, 5, 16)),
    ("before", date(2011, 2, 7), date(2013, 10, 4)),
    ("late_and_open", date(2025, 1, 1), None),
]


def write_awkward_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    history = [_make_random_record(rng) for _ in range(3000)]
    history += [history[0]] * 300 + rng.sample(history, 100)
    duplicates = rng.sample(history, 150) * 2
    updates = [
        {**row, "batch_date": date(2026, rng.choice([1, 2, 3, 9]), 1)}
        for row in [
            *duplicates,
            *(_make_random_record(rng, statuses="AAAACD") for _ in range(900)),
        ]
    ]
    lines = [_make_random_line(rng, line_id) for line_id in range(1500)]
    return _write_dataset(folder, history, updates, lines, AREAS, DOCUMENTS, WINDOWS)


def write_empty_tables(folder: Path) -> str:
    return _write_dataset(folder, [], [], [], [], {}, [])


def _make_random_record(rng: random.Random, statuses: str = "A" * 30 + "CD") -> dict:
    def sample_value(
        default: object, edge_cases: list, edge_case_rate: float = 0.06
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < edge_case_rate else default

    sale_date = date(2016, 11, 1) + timedelta(days=11 * rng.randrange(325))
    return make_record(
        sample_value(
            f"id-{rng.randrange(2500)}",
            [None, None, "", "hot", "hot", "ID-1", "id-1 "],
            0.15,
        ),
        sample_value(
            rng.randrange(8, 40) * 10_000 + rng.choice([0, 0, 1, 999]), EDGE_CASE_PRICES
        ),
        postcode=sample_value(
            f"{rng.choice(DISTRICTS)} 1A{rng.choice('AB')}", EDGE_CASE_POSTCODES
        ),
        transfer_date=sample_value(f"{sale_date} 00:00", EDGE_CASE_DATES, 0.12),
        property_type=sample_value(rng.choice("DSF"), EDGE_CASE_TEXTS),
        old_new=sample_value("N", ["Y", None]),
        duration=sample_value("F", ["L", None]),
        paon=sample_value(str(rng.randrange(4)), EDGE_CASE_TEXTS),
        saon=sample_value(None, EDGE_CASE_TEXTS, 0.2),
        street=sample_value("MILL ROAD", [*EDGE_CASE_TEXTS, "LONG " * 500]),
        district=sample_value(rng.choice(["VALE", "DALE"]), EDGE_CASE_TEXTS),
        county=sample_value("SHIRE", EDGE_CASE_TEXTS, 0.25),
        record_status=sample_value(rng.choice(statuses), [None, "a", "A ", "X"], 0.03),
    )


def _make_random_line(rng: random.Random, line_id: int) -> dict:
    month = f"2026-0{rng.randint(1, 3)}"
    paths = [f"historical/pp-{year}.csv" for year in (2015, 2017, 2021, 2025)]
    paths += [f"monthly/{month}/pp-{month}.csv"] * 2
    bad_paths = [
        "historical/extra part.csv",
        "historical/old/pp-2018.csv",
        f"monthly/{month}/notes.csv",
        "readme.txt",
    ]
    row = _make_random_record(rng, statuses="A" * 10 + "CD")
    if rng.random() < 0.05:
        row["price"] = rng.choice(
            ["POA", "1.5", "£1,000", "3000000000", "+250000", " 5", "007", "1e5"]
        )
    text = csv_line(row, rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
    bad_lines = [
        "",
        " \t",
        ",".join(schemas.RECORD.names),
        text + ',"x",y',
        text.rpartition(",")[0],
        '""',
        "," * 15,
    ]
    return {
        "line_id": line_id,
        "file_path": rng.choice(bad_paths if rng.random() < 0.05 else paths),
        "line_text": rng.choice(bad_lines) if rng.random() < 0.06 else text,
    }


def _write_dataset(
    folder: Path,
    history: list,
    updates: list,
    lines: list,
    areas: list,
    documents: dict,
    windows: list,
) -> str:
    tables = {
        "price_paid": (history, schemas.RECORD),
        "monthly_updates": (updates, schemas.BATCH_RECORD),
        "landed_lines": (lines, schemas.LANDED_LINE),
        "community_areas": (areas, schemas.AREA),
        "area_documents": (
            [{"file_name": name, "body": body} for name, body in documents.items()],
            schemas.TEXT_FILE,
        ),
        "study_windows": (
            [
                {"window_name": name, "start_date": start, "end_date": end}
                for name, start, end in windows
            ],
            schemas.STUDY_WINDOW,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, schema)
    return str(folder)
