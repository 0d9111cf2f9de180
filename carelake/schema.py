"""Column names and schemas for the three stored tables and the two raw feeds."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

HOSPITAL_PK = "hospital_pk"
WEEK = "collection_week"
RELEASE_DATE = "last_updated"
RATING = "hospital_overall_rating"
OWNERSHIP = "hospital_ownership"
EMERGENCY = "emergency_services"
POINT = "geocoded_hospital_address"
RECEIVED_ON = "received_on"
ARRIVAL = "arrival"

# Source column names of the eight weekly measures. Each is a seven-day average.
ADULT_BEDS = "all_adult_hospital_beds_7_day_avg"
PEDIATRIC_BEDS = "all_pediatric_inpatient_beds_7_day_avg"
ADULT_USED = "all_adult_hospital_inpatient_bed_occupied_7_day_avg"
PEDIATRIC_USED = "all_pediatric_inpatient_bed_occupied_7_day_avg"
ICU_BEDS = "total_icu_beds_7_day_avg"
ICU_USED = "icu_beds_used_7_day_avg"
COVID_BEDS = "inpatient_beds_used_covid_7_day_avg"
COVID_ICU = "staffed_icu_adult_patients_confirmed_covid_7_day_avg"
MEASURES = (
    ADULT_BEDS,
    PEDIATRIC_BEDS,
    ADULT_USED,
    PEDIATRIC_USED,
    ICU_BEDS,
    ICU_USED,
    COVID_BEDS,
    COVID_ICU,
)

# Measures are decimals so that sums are deterministic regardless of partitioning.
MEASURE_TYPE = DecimalType(18, 6)
STATE_WIDTH = 2
ZIP_WIDTH = 5

# Both feeds have the description columns; only the weekly feed has the geography columns.
DESCRIPTION_COLUMNS = ("state", "hospital_name", "address", "city", "zip")
GEOGRAPHY_COLUMNS = ("fips_code", "longitude", "latitude")
SNAPSHOT_COLUMNS = (RATING, OWNERSHIP, EMERGENCY)


def build_schema(columns: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Sort key for rows within a load. Landed rows have no file and use their row ID as the line number.
ARRIVAL_TYPE = build_schema(
    {
        "file_name": StringType(),
        "feed": IntegerType(),
        "file_no": IntegerType(),
        "line_no": LongType(),
    }
)


def hash_bucket(column: str) -> str:
    return f"pmod(hash({column}), 16)"


@dataclass(frozen=True)
class Layout:
    """The schema, primary key and partitioning of a stored table.

    A large table is either `partitioned` by its date column or split by the SQL expression `bucket`.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    date_column: str | None = None
    partitioned: bool = False
    bucket: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def narrowed(self, name: str, *columns: str) -> "Layout":
        """Return a copy of this layout named `name`, with only the key and the given columns."""
        schema = StructType([self.schema[column] for column in (*self.key, *columns)])
        return replace(self, name=name, schema=schema)


HOSPITALS = Layout(
    "hospitals",
    build_schema(
        {
            HOSPITAL_PK: StringType(),
            **dict.fromkeys(DESCRIPTION_COLUMNS, StringType()),
            "fips_code": IntegerType(),
            "longitude": DoubleType(),
            "latitude": DoubleType(),
        }
    ),
    key=(HOSPITAL_PK,),
    bucket=hash_bucket(HOSPITAL_PK),
)

LOGISTICS = Layout(
    "logistics",
    build_schema(
        {
            HOSPITAL_PK: StringType(),
            WEEK: DateType(),
            **dict.fromkeys(MEASURES, MEASURE_TYPE),
        }
    ),
    key=(HOSPITAL_PK, WEEK),
    date_column=WEEK,
    partitioned=True,
)

QUALITY = Layout(
    "quality",
    build_schema(
        {
            HOSPITAL_PK: StringType(),
            RELEASE_DATE: DateType(),
            RATING: IntegerType(),
            OWNERSHIP: StringType(),
            EMERGENCY: BooleanType(),
        }
    ),
    key=(HOSPITAL_PK, RELEASE_DATE),
    date_column=RELEASE_DATE,
    partitioned=True,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A raw feed: its string columns mapped to their CSV headers, and its target fact table.

    The files of a `dated` feed contain no date, so the caller supplies a `release_date` at load time.
    """

    name: str
    headers: dict[str, str]
    key_column: str
    facts: Layout
    dated: bool = False

    @property
    def raw_types(self) -> dict[str, DataType]:
        date_types = {"release_date": DateType()} if self.dated else {}
        return {**date_types, **dict.fromkeys(self.headers, StringType())}

    @property
    def landed_schema(self) -> StructType:
        """The schema of landed rows. Ascending `row_id` gives the arrival order across both feeds."""
        metadata_types = {
            "row_id": LongType(),
            "load_id": LongType(),
            RECEIVED_ON: DateType(),
        }
        return build_schema({**metadata_types, **self.raw_types})


WEEKLY_FEED = Feed(
    "weekly",
    {
        name: name
        for name in (
            HOSPITAL_PK,
            WEEK,
            *MEASURES,
            *DESCRIPTION_COLUMNS,
            "fips_code",
            POINT,
        )
    },
    key_column=HOSPITAL_PK,
    facts=LOGISTICS,
)

# Maps each quality column to its header in the source CSV.
QUALITY_FEED = Feed(
    "quality",
    {
        "facility_id": "Facility ID",
        "facility_name": "Facility Name",
        "address": "Address",
        "city": "City",
        "state": "State",
        "zip_code": "ZIP Code",
        OWNERSHIP: "Hospital Ownership",
        EMERGENCY: "Emergency Services",
        RATING: "Hospital overall rating",
    },
    key_column="facility_id",
    facts=QUALITY,
    dated=True,
)

FEEDS = (WEEKLY_FEED, QUALITY_FEED)
