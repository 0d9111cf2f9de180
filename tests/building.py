"""Builders for small test tables. All hospitals and figures in the tests are synthetic."""

from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.schema import (
    HOSPITALS,
    LOGISTICS,
    MEASURES,
    POINT,
    QUALITY,
    QUALITY_FEED,
    WEEKLY_FEED,
    Feed,
)

MEASURE_ALIASES = dict(
    zip(
        (
            "beds",
            "ped_beds",
            "used",
            "ped_used",
            "icu_beds",
            "icu_used",
            "covid",
            "covid_icu",
        ),
        MEASURES,
    ),
    pk="hospital_pk",
    week="collection_week",
    name="hospital_name",
    fips="fips_code",
    point=POINT,
    release="last_updated",
    rating="hospital_overall_rating",
    ownership="hospital_ownership",
    emergency="emergency_services",
)


def friday(week_offset: int = 0) -> date:
    return date(2022, 10, 7) + timedelta(weeks=week_offset)


def row(**values: object) -> dict:
    """Build a row dict, expanding column aliases to their full names."""
    return {MEASURE_ALIASES.get(name, name): value for name, value in values.items()}


def weekly_row(**overrides: object) -> dict:
    """Build a valid raw weekly row, with optional field overrides."""
    return (
        dict(zip(MEASURES, ("100.5", "10", "80", "5", "12", "9", "7.5", "2")))
        | row(
            pk="010001",
            week="2022-10-07",
            state="AL",
            name="Alpha",
            address="1 Main St",
        )
        | row(city="Dothan", zip="36301", fips="01069", point="POINT (-85.36 31.21)")
        | row(**overrides)
    )


def quality_row(**overrides: object) -> dict:
    """Build a valid raw quality row, with optional field overrides."""
    return (
        row(
            facility_id="010001",
            facility_name="Alpha",
            address="1 Main St",
            city="Dothan",
        )
        | row(
            state="AL",
            zip_code="36301",
            ownership="Public",
            emergency="Yes",
            rating="3",
        )
        | row(release_date=date(2022, 1, 1))
        | row(**overrides)
    )


def make_arrow_table(
    rows: Iterable[dict | tuple], schema: StructType | str
) -> pa.Table:
    """Build an Arrow table, filling missing columns with null and casting decimal columns."""
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    decimal_columns = {
        column.name for column in schema if pa.types.is_decimal(column.type)
    }

    def coerce_row(values: dict | tuple) -> dict:
        items = (
            values.items() if isinstance(values, dict) else zip(schema.names, values)
        )
        return {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in items
        }

    return pa.Table.from_pylist([coerce_row(values) for values in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def hospitals(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, HOSPITALS.schema)


def logistics(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, LOGISTICS.schema)


def quality(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, QUALITY.schema)


def make_landed_df(
    spark: SparkSession, feed: Feed, rows: Iterable[dict], first_id: int = 1
) -> DataFrame:
    """Build a landed DataFrame, assigning a sequential `row_id` to rows that do not set one."""
    load_metadata = {"load_id": 1, "received_on": friday(1)}
    landed_rows = (
        {"row_id": n, **load_metadata, **values}
        for n, values in enumerate(rows, first_id)
    )
    return make_df(spark, landed_rows, feed.landed_schema)


def weekly_feed(
    spark: SparkSession, rows: Iterable[dict], first_id: int = 1
) -> DataFrame:
    return make_landed_df(spark, WEEKLY_FEED, rows, first_id)


def quality_feed(
    spark: SparkSession, rows: Iterable[dict], first_id: int = 1
) -> DataFrame:
    return make_landed_df(spark, QUALITY_FEED, rows, first_id)


def format_csv_line(fields: Iterable[str | None], quote_all: bool = False) -> str:
    def format_field(text: str) -> str:
        needs_quotes = quote_all or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(text or "") for text in fields)


def make_csv_lines(
    feed: Feed, rows: Iterable[dict | str], columns: Iterable[str] = ()
) -> list[str]:
    """Return a CSV header followed by one line per row. String rows are emitted verbatim."""
    columns = list(columns or feed.headers)
    header = format_csv_line(feed.headers.get(name, name) for name in columns)
    return [
        header,
        *(
            r if isinstance(r, str) else format_csv_line(map(r.get, columns))
            for r in rows
        ),
    ]


def write_csv(
    path: Path, feed: Feed, rows: Iterable[dict | str], columns: Iterable[str] = ()
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\n" for line in make_csv_lines(feed, rows, columns)).encode()
    )
    return str(path)
