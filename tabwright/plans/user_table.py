"""A table with one merged row per user, updated incrementally from each delivery.

The table stores each user's latest record from each source. Users missing from any source are
retained but hidden from readers until the missing records arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.plans.samples import cast_source
from tabwright.runtime import union_all
from tabwright.schema import KEY, LABEL, SOURCE_TABLES, USER_ROLES
from tabwright.sources.batch_table import UpsertTable
from tabwright.sources.inbox import Inbox


def _read_changes(inbox: Inbox, *deliveries: str) -> DataFrame:
    """Read delivered rows with non-null keys, nesting their values in one struct per source."""
    change_dfs = []
    for source, table in SOURCE_TABLES.items():
        source_df = inbox.read(table, *deliveries).filter(F.isnotnull(KEY))
        value_cols = source_df.drop(KEY, "loaded_at").columns
        change_dfs.append(
            source_df.select(KEY, F.struct("loaded_at", *value_cols).alias(source))
        )
    return union_all(change_dfs)


def _latest_per_source(changes: DataFrame) -> DataFrame:
    """Return each user's latest record from each source.

    Structs compare by load time and then by value, so tie-breaking is independent of arrival order.
    """
    return changes.groupBy(KEY).agg(
        *(F.max(source).alias(source) for source in SOURCE_TABLES)
    )


def user_table(inbox: Inbox, path: str) -> UpsertTable:
    """Return the underlying upsert table, including users with incomplete records."""
    return UpsertTable(
        inbox.spark, path, _read_changes(inbox).schema, _latest_per_source
    )


def apply_delivery(table: UpsertTable, inbox: Inbox, delivery: str) -> None:
    """Upsert one delivery. This is idempotent, even when replayed after later deliveries."""
    table.upsert(delivery, _read_changes(inbox, delivery))


def read_current_users(table: UpsertTable) -> DataFrame:
    """Return the typed record and last update date of each user present in all sources."""
    updated_at = F.greatest(*(f"{source}.loaded_at" for source in SOURCE_TABLES))
    users = table.read().dropna(subset=list(SOURCE_TABLES))
    users = users.select(
        KEY,
        *(f"{source}.*" for source in SOURCE_TABLES),
        F.to_date(updated_at).alias("updated_day"),
    )
    return cast_source(users.select(KEY, LABEL, *USER_ROLES.features, "updated_day"))


def refresh_users(inbox: Inbox, path: str) -> DataFrame:
    """Apply pending deliveries to the table at ``path`` in name order and return current users."""
    table = user_table(inbox, path)
    finished_batches = table.finished_batches()
    for delivery in inbox.deliveries():
        if delivery not in finished_batches:
            apply_delivery(table, inbox, delivery)
    return read_current_users(table)
