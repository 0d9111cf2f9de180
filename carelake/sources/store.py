"""Table store for hospitals, their fact and snapshot tables, and load audit tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType

from carelake.schema import (
    ARRIVAL,
    ARRIVAL_TYPE,
    DESCRIPTION_COLUMNS,
    FEEDS,
    GEOGRAPHY_COLUMNS,
    HOSPITALS,
    LOGISTICS,
    QUALITY,
    RECEIVED_ON,
    WEEKLY_FEED,
    Feed,
    Layout,
    hash_bucket,
    build_schema,
)
from carelake.sources.data_folder import table_path
from carelake.sources.scratch import new_scratch_path
from carelake.sources.table import Table


def quarantine_layout(feed: Feed) -> Layout:
    """Return the layout for rejected rows, which keep their raw fields for correction and resending.

    `delivery` is a file name or load ID, and `place` is a line number or row ID. `detail` holds the
    text of a malformed line or the reason a file was rejected. A file may be resent with the same
    name and `path` but different content, so the key includes all of these plus the raw fields.
    The received date and `arrival` come from the row's first occurrence.
    """
    metadata_types = {
        "delivery": StringType(),
        "path": StringType(),
        "place": LongType(),
        "reject_reason": StringType(),
        "detail": StringType(),
    }
    schema = build_schema(
        {
            **metadata_types,
            **feed.raw_types,
            RECEIVED_ON: DateType(),
            ARRIVAL: ARRIVAL_TYPE,
        }
    )
    key = (*metadata_types, *feed.raw_types)
    return Layout(
        f"{feed.name}_quarantine", schema, key, bucket=hash_bucket("delivery")
    )


def history_layout(feed: Feed) -> Layout:
    """Return the layout for per-batch load history. `digest` hashes row positions and outcomes."""
    count_columns = (
        "rows_read",
        "rows_rejected",
        "rows_skipped",
        "rows_inserted",
        "files_refused",
    )
    column_types = {
        "load_no": LongType(),
        "loaded_on": DateType(),
        **dict.fromkeys(("first_delivery", "last_delivery"), StringType()),
        **dict.fromkeys((*count_columns, "digest"), LongType()),
    }
    key = ("digest", "rows_read")
    return Layout(
        f"{feed.name}_loads",
        build_schema(column_types),
        key,
        bucket=hash_bucket("digest"),
    )


def ledger_layout(feed: Feed) -> Layout:
    """Return the layout for all cleaned, accepted rows, including those that changed no table."""
    attributes = (
        (*DESCRIPTION_COLUMNS, *GEOGRAPHY_COLUMNS)
        if feed is WEEKLY_FEED
        else DESCRIPTION_COLUMNS
    )
    cleaned_fields = [
        *feed.facts.schema,
        *(HOSPITALS.schema[name] for name in attributes),
    ]
    column_types = {RECEIVED_ON: DateType(), ARRIVAL: ARRIVAL_TYPE} | {
        c.name: c.dataType for c in cleaned_fields
    }
    schema = build_schema({**column_types, "load_no": LongType()})
    return Layout(
        f"{feed.name}_ledger",
        schema,
        tuple(column_types),
        RECEIVED_ON,
        partitioned=True,
    )


def opening_layout(layout: Layout) -> Layout:
    """Return the layout for a table's baseline snapshot, taken when the ledger is initialized.

    The snapshot holds full rows for hospitals, but only the keys for fact tables.
    """
    attributes = (
        (*DESCRIPTION_COLUMNS, *GEOGRAPHY_COLUMNS) if layout is HOSPITALS else ()
    )
    return layout.narrowed(f"opening_{layout.name}", *attributes)


_FILE_ENTRY_FIELDS = {
    **dict.fromkeys(("feed", "file_name", "path", "status"), StringType()),
    **dict.fromkeys(("rows_read", "rows_malformed", "rows_rejected"), LongType()),
    **dict.fromkeys(("rows_skipped", "rows_inserted"), LongType()),
    **dict.fromkeys(("hospitals_inserted", "hospitals_updated", "digest"), LongType()),
}
_ATTEMPT_FIELDS = dict.fromkeys(
    ("attempt", "hospitals_version", "facts_version"), LongType()
)

# Load results per delivered file. `digest` hashes the file's content and its row outcomes.
JOURNAL = Layout(
    "journal", build_schema(_FILE_ENTRY_FIELDS), ("feed", "file_name", "path", "digest")
)
# Write-ahead log for incomplete loads: each file's planned changes and their base table versions.
JOURNAL_INTENTS = Layout(
    "journal_intents",
    build_schema(_FILE_ENTRY_FIELDS | _ATTEMPT_FIELDS),
    (*JOURNAL.key, "attempt"),
)

# Target tables for delivered rows, hospitals first.
LOADED_LAYOUTS = (HOSPITALS, LOGISTICS, QUALITY, *map(quarantine_layout, FEEDS))
STORE_LAYOUTS = (*LOADED_LAYOUTS, *map(history_layout, FEEDS), JOURNAL, JOURNAL_INTENTS)
# These tables exist only in stores that support rolling back deliveries.
LEDGER_LAYOUTS = (
    *map(opening_layout, (HOSPITALS, LOGISTICS, QUALITY)),
    *map(ledger_layout, FEEDS),
)


class Store:
    """A collection of tables under the `root` directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}
        self.hospitals = self.table(HOSPITALS)
        self.logistics = self.table(LOGISTICS)
        self.quality = self.table(QUALITY)
        self.journal = self.table(JOURNAL)

    def table(self, layout: Layout) -> Table:
        if layout.name not in self._tables:
            self._tables[layout.name] = Table(
                self.spark, f"{self.root}/{layout.name}", layout
            )
        return self._tables[layout.name]

    def create(self, layout: Layout) -> Table:
        """Return the table, creating it empty if it does not exist."""
        table = self.table(layout)
        if not table.exists():
            table.clear()
        return table

    def quarantine(self, feed: Feed) -> Table:
        return self.table(quarantine_layout(feed))

    def history(self, feed: Feed) -> Table:
        return self.table(history_layout(feed))

    def ledger(self, feed: Feed) -> Table:
        return self.table(ledger_layout(feed))

    def has_ledger(self) -> bool:
        return all(self.ledger(feed).exists() for feed in FEEDS)

    def tables(self) -> list[Table]:
        """Return all tables maintained by loads, hospitals first."""
        layouts = STORE_LAYOUTS + LEDGER_LAYOUTS if self.has_ledger() else STORE_LAYOUTS
        return [self.table(layout) for layout in layouts]

    def snapshot(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of the three core tables by name, isolated from later loads.

        A hospital is written before its facts and deleted after them, so referential integrity
        holds if the hospitals version did not change while the fact versions were being read.
        """
        tables = (self.hospitals, self.logistics, self.quality)
        while True:
            versions = [table.version() for table in tables]
            if self.hospitals.version() == versions[0]:
                return {
                    t.layout.name: t.read(version)
                    for t, version in zip(tables, versions)
                }


def create_tables(spark: SparkSession, root: str, reset: bool = False) -> Store:
    """Create any missing tables, hospitals first. Truncate existing ones only if `reset` is set.

    A reset truncates the fact tables first, so readers never see a fact without its hospital.
    """
    store = Store(spark, root)
    for layout in STORE_LAYOUTS:
        store.create(layout)
    if reset:
        for table in reversed(store.tables()):
            table.clear()
    return store


def create_scratch_store(spark: SparkSession, data_dir: str, *layouts: Layout) -> Store:
    """Create a store in the shared scratch directory, seeding the given tables from `data_dir`.

    Use it to test a job on real data: no files are copied, and `data_dir` is never modified.
    """
    store = create_tables(spark, new_scratch_path(spark, "store"))
    for layout in layouts:
        store.table(layout).start_from(table_path(data_dir, layout.name))
    return store
