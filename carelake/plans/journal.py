"""The journal: a lasting record of what each delivered file did to the store.

Once the tables are written, a file's rows look as if they had always been there. So a load works
out its counts first and stores them as intents, and copies them to the journal when it is done. A
load that stopped in between finds its true counts there when it is run again.

A file gets one entry. It gets another only if it comes again with other content or other outcomes.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from carelake.ingest.cleaning import accepted
from carelake.operators.keyed import (
    first_per_key,
    last_per_key,
    null_safe_anti_join,
    anti_join,
)
from carelake.schema import (
    ARRIVAL,
    DESCRIPTION_COLUMNS,
    FEEDS,
    HOSPITAL_PK,
    RECEIVED_ON,
    WEEKLY_FEED,
    Feed,
)
from carelake.sources.csv_files import MALFORMED_LINE, FILE_REJECT_REASONS
from carelake.sources.store import JOURNAL_INTENTS, JOURNAL, Store

_FILE_KEY = ("feed", "file_name", "path")
_union_all = partial(
    reduce, lambda some, more: some.unionByName(more, allowMissingColumns=True)
)


class FeedLoad(NamedTuple):
    """One feed's part of a load."""

    feed: Feed
    # Each file's `file_name`, `path` and `status`, whether or not it has rows.
    files: DataFrame
    screened: DataFrame
    # The facts before the load; those of the delivered dates are enough.
    stored_facts: DataFrame

    def rows(self) -> DataFrame:
        named = self.screened.withColumnRenamed("delivery", "file_name")
        return named.withColumn("feed", lit(self.feed.name))


class LoadAttempt(NamedTuple):
    """One run of a load whose intents are stored."""

    number: int
    # Whether an earlier run, of this load or another, left intents behind.
    follows_a_stop: bool


def build_journal_entries(
    deliveries: Sequence[FeedLoad], hospitals: DataFrame
) -> DataFrame:
    """The journal entry of every file, as if the files were loaded one by one in order of arrival.

    All files are counted together, so many small files cost no more jobs than one.
    """
    findings = [_compute_hospital_changes(deliveries, hospitals)]
    for delivery in deliveries:
        files = delivery.files.withColumn("feed", lit(delivery.feed.name))
        findings += [files, _classify_lines(delivery), _find_new_facts(delivery)]
    totals = (
        "max(status) AS status",
        "count_if(finding IN ('malformed', 'rejected', 'accepted')) AS rows_read",
        "count_if(finding = 'malformed') AS rows_malformed",
        "count_if(finding = 'rejected') AS rows_rejected",
        "count_if(finding = 'accepted') - count_if(finding = 'new_fact') AS rows_skipped",
        "count_if(finding = 'new_fact') AS rows_inserted",
        "count_if(finding = 'new_hospital') AS hospitals_inserted",
        "count_if(finding = 'changed_hospital') AS hospitals_updated",
        "zeroifnull(bit_xor(digest)) AS digest",
    )
    return _union_all(findings).groupBy(*_FILE_KEY).agg(*map(expr, totals))


def write_intents(store: Store, entries: DataFrame) -> LoadAttempt | None:
    """Store the entries that the journal lacks as intents. Call it before any table is written."""
    table = store.table(JOURNAL_INTENTS)
    before = table.version()
    facts = (
        f"'{feed.name}', {store.table(feed.facts).version().number}L" for feed in FEEDS
    )
    intents = null_safe_anti_join(
        entries, store.journal.read(), JOURNAL.key
    ).selectExpr(
        "*",
        f"{before.number}L AS attempt",
        f"{store.hospitals.version().number}L AS hospitals_version",
        f"map({', '.join(facts)})[feed] AS facts_version",
    )
    return (
        LoadAttempt(before.number, bool(before.folders))
        if table.append(intents)
        else None
    )


def confirm(store: Store, attempt: LoadAttempt) -> None:
    """Enter the attempt's files in the journal. Call it after all tables are written."""
    table = store.table(JOURNAL_INTENTS)
    intents = table.read()
    store.journal.append(
        _resolve_intents(intents, attempt) if attempt.follows_a_stop else intents
    )
    if (
        not attempt.follows_a_stop
        or null_safe_anti_join(intents, store.journal.read(), JOURNAL.key).isEmpty()
    ):
        table.clear()


def _resolve_intents(intents: DataFrame, attempt: LoadAttempt) -> DataFrame:
    """The attempt's files, with each table's counts from the first run that got to write it.

    Of all runs that found a table at the same version, only the last can have written it.
    """

    def if_last(*same: str) -> Column:
        last = F.max("attempt").over(Window.partitionBy(*same))
        return when(col("attempt") == last, last)

    run_of = dict.fromkeys(("rows_skipped", "rows_inserted"), "facts_run")
    run_of |= dict.fromkeys(
        ("hospitals_inserted", "hospitals_updated"), "hospitals_run"
    )
    values = (name for name in JOURNAL.columns if name not in JOURNAL.key)
    return (
        intents.withColumn("facts_run", if_last("feed", "facts_version"))
        .withColumn("hospitals_run", if_last("hospitals_version"))
        .groupBy(*JOURNAL.key)
        .agg(
            F.max("attempt").alias("last_attempt"),
            *(min_by(name, run_of.get(name, "attempt")).alias(name) for name in values),
        )
        .filter(col("last_attempt") == attempt.number)
    )


def _classify_lines(delivery: FeedLoad) -> DataFrame:
    rows = delivery.rows()
    content = rows.drop(*_FILE_KEY, ARRIVAL, RECEIVED_ON).columns
    return rows.selectExpr(
        *_FILE_KEY,
        f"""CASE
            WHEN reject_reason IS NULL THEN 'accepted'
            WHEN reject_reason = '{MALFORMED_LINE}' THEN 'malformed'
            WHEN reject_reason NOT IN {FILE_REJECT_REASONS} THEN 'rejected'
        END AS finding""",
        f"xxhash64({', '.join(content)}) AS digest",
    )


def _find_new_facts(delivery: FeedLoad) -> DataFrame:
    key = delivery.feed.facts.key
    firsts = first_per_key(
        accepted(delivery.rows()).select(*_FILE_KEY, ARRIVAL, *key), key, ARRIVAL
    )
    return anti_join(firsts, delivery.stored_facts, key).selectExpr(
        *_FILE_KEY, "'new_fact' AS finding"
    )


def _compute_hospital_changes(
    deliveries: Sequence[FeedLoad], hospitals: DataFrame
) -> DataFrame:
    """Follow each hospital from its stored row through at most one row of each file.

    A weekly row counts only as a hospital's very first mention, and of a quality file the last row.
    """
    now = struct(*DESCRIPTION_COLUMNS).alias("now")
    mentions = [hospitals.select(HOSPITAL_PK, now)]
    for delivery in deliveries:
        rows = accepted(delivery.rows()).select(HOSPITAL_PK, now, ARRIVAL, *_FILE_KEY)
        if delivery.feed is WEEKLY_FEED:
            mentions.append(first_per_key(rows, [HOSPITAL_PK], ARRIVAL))
        else:
            mentions.append(
                last_per_key(rows, [HOSPITAL_PK, "file_name", "path"], ARRIVAL)
            )
    in_order = Window.partitionBy(HOSPITAL_PK).orderBy(asc_nulls_first(ARRIVAL))
    return (
        _union_all(mentions)
        .withColumn("mention", row_number().over(in_order))
        .filter(f"mention = 1 OR feed != '{WEEKLY_FEED.name}'")
        .withColumn("before", lag("now").over(in_order))
        .filter("feed IS NOT NULL AND now IS DISTINCT FROM before")
        .selectExpr(
            *_FILE_KEY,
            "IF(before IS NULL, 'new_hospital', 'changed_hospital') AS finding",
        )
    )
