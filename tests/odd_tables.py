"""Generate a small data folder of edge cases that still satisfies the tables' key constraints.

All data is synthetic, including the deliberately corrupted text. Values are sampled from small
pools, so nulls, ties, duplicates and boundary values are common.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as parquet

from carelake.schema import (
    ICU_BEDS,
    ICU_USED,
    MEASURES,
    QUALITY_FEED,
    WEEKLY_FEED,
    Feed,
)
from carelake.sources.data_folder import SCHEMAS, table_path
from tests.building import make_arrow_table, format_csv_line, friday, row

KEYS = [f"{number:06d}" for number in range(45)] + [
    "é😀0001",
    "01014F",
    "01014f",
    "     1",
]
EDGE_CASE_KEYS = ["1", "01", "0", "", "NA", "1.#IND", "0000001", "000001 "]
NAMES = [
    *(
        "Mercy",
        "MERCY.",
        "Mercy ",
        "Merci, Inc.",
        "Ｍercy",
        "😀 Care",
        "￮ Care",
        "Hôpital",
    ),
    *(
        "HÔPITAL",
        'The "Ark"',
        "back\\slash",
        "A",
        " ., ",
        "",
        "Nan",
        "NA",
        None,
        "Long" * 400,
    ),
]
STATES = ["AL", "AL", "al", "DE", "PA", None]
FIPS_CODES = [1069, 1095, 10001, 42049, 42003, 7, 0, -1069, None]
COORDINATES = [
    *(
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.05, 0.011),
        (0.13, 0.02),
        (0.3, -0.21),
        (179.99, 10.0),
    ),
    *((-179.97, 10.01), (180.0, 10.3), (12.0, 89.99), (-150.0, 89.97), (500.0, 500.0)),
    *((10.0, None), (None, None), (float("nan"), 1.0)),
]
MEASURE_VALUES = [
    None,
    None,
    0,
    0,
    1,
    4.5,
    5,
    9,
    10,
    10,
    20,
    30,
    30.000001,
    -2,
    123456.789012,
]
WEEKS = [
    *(friday(number) for number in range(-2, 6)),
    *(friday(1) + timedelta(days=2), friday(2) + timedelta(days=2), date(2021, 12, 31)),
]
RELEASE_DATES = [
    date(2021, 7, 1),
    friday(0),
    friday(3),
    date(2023, 6, 30),
    date(2023, 7, 1),
]

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_NUMBERS = [
    "0",
    "5",
    "5.0",
    " 5 ",
    "+10",
    "1e1",
    ".5",
    "7.",
    "-999999",
    "-9.99999e5",
    "-1",
    "NA",
]
_EDGE_CASE_NUMBERS = [
    *(
        "0.0000005",
        "-0.0000004",
        "999999999999.9999995",
        "1e12",
        "1e-30",
        "1,5",
        "5d",
        "0x10",
    ),
    *("\t5", "٥", "Infinity", " NA", "1 2", ".", "e5", "1_000", "", None),
]
_WEEK_FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%m/%d/%Y",
    " %Y-%m-%dT10:00 ",
    "%Y-%m-%d later",
]
_EDGE_CASE_WEEKS = [
    *(
        "2022-10-7",
        "2023-06-30",
        "2023-07-01",
        "2022-02-30",
        "2022-10",
        "20221007",
        "22-10-07",
    ),
    *("2022/10/07 10:00", "13/1/2022", "1969-12-26", "2022-10-07x", "None", None),
]
_POINTS = [
    *(
        "POINT (1.5 -2)",
        "POINT (1e2  2 3)",
        " 3\t4",
        "POINT(1 2)",
        "POINT (1)",
        "POINT (1 x)",
    ),
    *("POINT (1e999 2)", "POINT (nan 2)", "POINT (POINT (5) 6)", "x 1 2", "NA", None),
]
_RATINGS = [
    "1",
    "3",
    "03",
    "9",
    "3.5",
    "-1",
    " 3",
    "٣",
    "2147483648",
    "Not Available",
    "",
    None,
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    tables = {
        "hospitals": [_random_hospital(rng, key) for key in KEYS[8:] + EDGE_CASE_KEYS],
        "logistics": _generate_sparse_rows(rng, WEEKS, _random_logistics_record),
        "quality": _generate_sparse_rows(rng, RELEASE_DATES, _random_quality_snapshot),
        "weekly_feed": _add_ingestion_metadata(
            rng, [_random_weekly_row(rng) for _ in range(1200)]
        ),
        "quality_feed": _add_ingestion_metadata(
            rng, [_random_quality_row(rng) for _ in range(150)]
        ),
        "weekly_csv": _files(rng, WEEKLY_FEED, _random_weekly_row),
        "quality_csv": _files(rng, QUALITY_FEED, _random_quality_row),
    }
    return write_tables(folder, tables)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        parquet.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


def _choose_value(
    dice: random.Random,
    common_values: list,
    edge_cases: list,
    edge_case_rate: float = 0.05,
):
    return dice.choice(edge_cases if dice.random() < edge_case_rate else common_values)


def _generate_sparse_rows(
    dice: random.Random, dates: list[date], row_factory
) -> list[dict]:
    keys = dice.sample(KEYS + EDGE_CASE_KEYS, 50)
    return [
        row_factory(dice, key, day)
        for key in keys
        for day in dates
        if dice.random() < 0.7
    ]


def _random_hospital(dice: random.Random, key: str) -> dict:
    longitude, latitude = dice.choice(COORDINATES)
    return row(
        pk=key,
        state=_choose_value(dice, STATES, ["", "PAA"]),
        name=dice.choice(NAMES),
        address=dice.choice(["1 Main St", "1 MAIN ST.", "", None, key, key, key]),
        city=dice.choice(["Erie", "Erie", "erie", None]),
        zip=dice.choice(["02134", "02134", "2134", "", None, "123456"]),
        fips=dice.choice(FIPS_CODES),
        longitude=longitude,
        latitude=latitude,
    )


def _random_logistics_record(dice: random.Random, key: str, week: date) -> dict:
    return row(pk=key, week=week) | {
        name: dice.choice(MEASURE_VALUES) for name in MEASURES
    }


def _random_quality_snapshot(dice: random.Random, key: str, release: date) -> dict:
    return row(
        pk=key,
        release=release,
        rating=dice.choice([None, 3, 3, 3, 5, 0, 10]),
        ownership=_choose_value(dice, ["Public"], ["PUBLIC", "", None], 0.3),
        emergency=_choose_value(dice, [True], [False, None], 0.3),
    )


def _random_weekly_row(dice: random.Random) -> dict:
    week = dice.choice([*WEEKS, friday(6), friday(7)]).strftime(
        dice.choice(_WEEK_FORMATS)
    )
    return (
        {
            name: _choose_value(dice, _NUMBERS, _EDGE_CASE_NUMBERS, 0.02)
            for name in MEASURES
        }
        | {ICU_BEDS: _choose_value(dice, ["10"], _NUMBERS, 0.2)}
        | {ICU_USED: _choose_value(dice, ["9"], _NUMBERS, 0.5)}
        | row(
            pk=(
                KEYS[0]
                if dice.random() < 1 / 3
                else _choose_value(dice, KEYS, [*EDGE_CASE_KEYS, None])
            ),
            week=_choose_value(dice, [week], _EDGE_CASE_WEEKS, 0.1),
            state=_choose_value(dice, STATES, ["NA", "P1", "PAA", "É1", "NULL"], 0.2),
            name=dice.choice(NAMES),
            address=dice.choice(["1 Main St", "1, Main", "n/a"]),
            city=dice.choice(["Erie", "ERIE", "null"]),
            zip=_choose_value(
                dice, ["02134", "2134"], ["15213-1234", "#N/A N/A", "😀" * 5, None], 0.1
            ),
            fips=_choose_value(
                dice, ["01069", "1069.0", "4.2003e4", "NA"], ["1.5", "2147483648", "x"]
            ),
            point=dice.choice(_POINTS),
        )
    )


def _random_quality_row(dice: random.Random) -> dict:
    return row(
        release_date=dice.choice([*RELEASE_DATES, date(2020, 1, 1)]),
        facility_id=_choose_value(dice, KEYS[4:], [*EDGE_CASE_KEYS, None], 0.15),
        facility_name=_choose_value(dice, ["Mercy"], NAMES, 0.4),
        address=_choose_value(dice, ["1 Main St"], ["", None], 0.2),
        city=_choose_value(dice, ["Erie"], ["E. rie", "NaN"], 0.2),
        state=_choose_value(dice, ["AL"], ["P1", "PAA", "NULL", None], 0.2),
        zip_code=_choose_value(dice, ["02134"], ["123456", "-1.#IND", None], 0.2),
        ownership=dice.choice(["Public", "Co-op, member run", "N/A"]),
        emergency=dice.choice(["Yes", "yES", "yes ", "Y", "No", "yeſ", "nan", None]),
        rating=dice.choice(_RATINGS),
    )


def _add_ingestion_metadata(dice: random.Random, rows: list[dict]) -> list[dict]:
    """Add unique, unordered row IDs, plus load IDs and received dates uncorrelated with them."""
    received_dates = [
        date(2022, 11, 1) + timedelta(days=n)
        for n in (0, 14, 29, 30, 44, 60, 74, 75, 89)
    ]
    return [
        {
            "row_id": row_id,
            "load_id": dice.randint(-1, 4),
            "received_on": dice.choice(received_dates),
            **raw_row,
        }
        for row_id, raw_row in zip(dice.sample(range(-100, 1300), len(rows)), rows)
    ]


def _files(dice: random.Random, feed: Feed, row_factory) -> list[dict]:
    """Generate lines for 11 CSV files with shuffled columns, most with a distinct edge case."""
    release_dates = [
        "2022-1-5",
        "2022-10-28",
        "2021-07-01",
        " 2022-01-01",
        "2023-07-01",
    ]
    line_records = []
    for file_index in range(11):
        columns = dice.sample(
            [*feed.headers, "extra", "Zeta, é"], len(feed.headers) + 2
        )
        if file_index == 1:
            columns.append("city")
        if file_index == 6:
            columns.remove("city")
        quote_all = file_index == 2
        rows = [
            map(row_factory(dice).get, columns)
            for _ in range(0 if file_index == 7 else 60)
        ]
        csv_lines = [
            format_csv_line(
                [feed.headers.get(name, name) for name in columns], quote_all
            )
        ]
        csv_lines += [
            _maybe_corrupt_line(dice, format_csv_line(fields, quote_all), csv_lines[0])
            for fields in rows
        ]
        csv_lines[0] = {2: _BYTE_ORDER_MARK, 9: '"', 10: _BYTE_ORDER_MARK}.get(
            file_index, ""
        ) + csv_lines[0]
        line_records += (
            {
                "file_name": f"file-{file_index}.csv",
                "line_no": 2 * line_index + file_index % 3,
                "release_date": (
                    release_dates[file_index % 5] if line_index == 0 else "ignored"
                ),
                "line_text": text + "\r" * (file_index % 2),
            }
            for line_index, text in enumerate(csv_lines)
        )
    return dice.sample(line_records, len(line_records))


def _maybe_corrupt_line(dice: random.Random, line: str, header: str) -> str:
    truncated = line[: dice.randrange(len(line))]
    corrupted_lines = [
        "",
        " ",
        truncated,
        f"{line},",
        f'{truncated}"',
        f'"a"b{line}',
        _BYTE_ORDER_MARK + line,
        header,
    ]
    return _choose_value(dice, [line], corrupted_lines, 0.2)
