"""Store inspection helpers, a synthetic backlog and a row-by-row reference loader."""

import random
from datetime import date

from carelake.plans.loading import Batch
from carelake.schema import HOSPITAL_PK, QUALITY_FEED, WEEK, WEEKLY_FEED
from carelake.sources.store import LOADED_LAYOUTS
from tests.building import friday, make_landed_df, quality_row, weekly_row
from tests.comparing import collect_rows


def stored(table, *columns: str) -> list[tuple]:
    return sorted(collect_rows(table.read(), *columns), key=repr)


def collect_loaded_tables(store) -> list[list[tuple]]:
    return [stored(store.table(layout)) for layout in LOADED_LAYOUTS]


def get_table_versions(store) -> list:
    return [table.version() for table in store.tables()]


def generate_backlog(seed: int) -> list[tuple]:
    """Generate rows for both feeds in arrival order, using few keys so that most rows conflict."""
    rng, rows = random.Random(seed), []
    for row_id in range(1, 81):
        key = f"{rng.randrange(14):06d}"
        value = str(row_id)
        day = friday(rng.randrange(2))
        zip_code = rng.choice(["36301"] * 5 + ["too wide"])
        if rng.random() < 0.7:
            raw_row = weekly_row(
                pk=key, week=str(day), name=value, fips=value, beds=value, zip=zip_code
            )
            rows.append((WEEKLY_FEED, raw_row | {"row_id": row_id}))
        else:
            raw_row = quality_row(
                facility_id=key, release_date=day, facility_name=value, rating=value
            )
            rows.append(
                (QUALITY_FEED, raw_row | {"row_id": row_id, "zip_code": zip_code})
            )
    return rows


def make_batches(spark, rows: list[tuple]) -> list[Batch]:
    def make_batch(feed) -> Batch:
        reversed_rows = [
            raw_row for row_feed, raw_row in reversed(rows) if row_feed is feed
        ]
        return Batch.of_landed_rows(feed, make_landed_df(spark, feed, reversed_rows))

    return [make_batch(WEEKLY_FEED), make_batch(QUALITY_FEED)]


def reference_load(rows: list[tuple]) -> list[list[tuple]]:
    hospitals, records, snapshots = {}, {}, {}
    for feed, raw_row in rows:
        row_id = raw_row["row_id"]
        if "too wide" in raw_row.values():
            continue
        if feed is WEEKLY_FEED:
            hospitals.setdefault((raw_row[HOSPITAL_PK],), (str(row_id), row_id))
            records.setdefault(
                (raw_row[HOSPITAL_PK], date.fromisoformat(raw_row[WEEK])), (row_id,)
            )
        else:
            key = (raw_row["facility_id"],)
            hospitals[key] = (str(row_id), hospitals.get(key, (None, None))[1])
            snapshots.setdefault((*key, raw_row["release_date"]), (row_id,))
    tables = (hospitals, records, snapshots)
    return [
        sorted((key + values for key, values in table.items()), key=repr)
        for table in tables
    ]
