"""Maintain and query the SCD Type 2 history tables for players and valuations.

Jobs that modify the player history store it in ``work_dir``, initialised from the dataset's ``player_history``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.conversions import as_day, as_id, as_is, as_number
from touchline.jobs import job
from touchline.operators.cleaning import project
from touchline.operators.history import (
    VERSION_COLUMNS,
    HistoryPolicy,
    as_history,
    backfill,
    classify_keys,
    close_removed,
    current_versions,
    is_past,
    find_new_or_changed_keys,
    merge,
    roll_back,
    apply_key_changes,
)
from touchline.operators.keys import semi_join, union_all
from touchline.operators.summaries import summarise
from touchline.operators.temporal import (
    audit_history,
    repair_history,
    build_timeline,
    versions_as_of,
)
from touchline.session import run_concurrently
from touchline.sources.dataset import (
    FIRST_LOAD,
    NEXT_LOAD,
    first_snapshot,
    next_snapshot,
    read_table,
    read_tables,
)
from touchline.sources.deliveries import INITIAL_LOAD_TAG, delivery_tag
from touchline.sources.records import appearances_with_state, dated_valuations
from touchline.sources.tables import Layer, Table
from touchline.sources.workspace import scratch_tables

log = logging.getLogger(__name__)

PLAYER_COLUMNS = (
    "player_id",
    "name",
    "current_club_id",
    "position",
    "market_value_in_eur",
)
PLAYER_POLICY = HistoryPolicy(
    keys=("player_id",), tracked=("current_club_id", "position", "market_value_in_eur")
)
VALUATION_POLICY = HistoryPolicy(
    keys=("player_id",), tracked=("market_value_in_eur", "current_club_id")
)
# With the date in the key, only corrections count as changes; without it, every later valuation would.
DAILY_VALUATION_POLICY = replace(
    VALUATION_POLICY,
    keys=("player_id", "date"),
    order_by=VALUATION_POLICY.tracked,
    sparse=True,
)
SOURCE_POLICIES = {"players": PLAYER_POLICY, "player_valuations": VALUATION_POLICY}

# Tie-breakers for overlapping versions with the same start date; the highest values take precedence.
VERSION_PRIORITY = ("current_club_id", "market_value_in_eur", "position")
REPORTING_DAYS = (date(2022, 1, 1), date(2024, 1, 1), FIRST_LOAD)
LAST_YEAR_END = date(2025, 12, 31)

DELIVERY_SCHEMA = (
    "table_name string, total_rows bigint, current_rows bigint, closed_rows bigint, "
    "new_keys bigint, changed_keys bigint"
)


class MergeCounts(NamedTuple):
    """Counts of the new and changed keys in a merge."""

    new_keys: int
    changed_keys: int


def _update_history(
    table: Table, batch: DataFrame, policy: HistoryPolicy, as_of: date, tag: str | None
) -> MergeCounts:
    existing = table.read_unsettled()
    history = as_history(existing, as_of, policy.columns)
    is_sparse = policy.sparse and history is existing
    with scratch_tables(table.spark) as stage:
        key_changes = stage(
            find_new_or_changed_keys(
                semi_join(history, batch, policy.keys) if is_sparse else history,
                batch,
                policy,
            )
        )
        affected_files = (
            table.unsettled_files_of(key_changes, policy.keys) if is_sparse else None
        )
        updated = apply_key_changes(
            table.read_files(affected_files) if is_sparse else history,
            batch,
            key_changes,
            policy,
            as_of,
        )
        table.revise(updated, is_past(policy.columns), tag, affected_files)
        counts = dict(key_changes.groupBy("change_type").count().collect())
    return MergeCounts(counts.get("new", 0), counts.get("changed", 0))


def merge_into_history(
    table: Table,
    batch: DataFrame,
    policy: HistoryPolicy,
    as_of: date,
    tag: str | None = None,
) -> MergeCounts:
    """Merge a batch into an SCD2 table, which may be missing, empty or not yet versioned.

    Only current versions are read and written, and a ``sparse`` policy rewrites only files containing a changed key.
    The small set of new and changed keys is materialized first. This provides the counts and gives Spark the size
    statistics it needs to avoid a shuffle in most cases. The merge is skipped if ``tag`` has already been applied.
    """
    if tag and table.versions.has(tag):
        return MergeCounts(0, 0)
    if table.exists():
        counts = _update_history(table, batch, policy, as_of, tag)
    else:
        table.revise(merge(None, batch, policy, as_of), is_past(policy.columns), tag)
        keys = table.read().select(*policy.keys)
        counts = MergeCounts((keys if policy.order_by else keys.distinct()).count(), 0)
    log.info(
        "Merged into %s as of %s: %d new and %d changed keys",
        table.path,
        as_of,
        *counts
    )
    return counts


def apply_policies(
    layer: Layer,
    batches: Mapping[str, DataFrame],
    policies: Mapping[str, HistoryPolicy],
    as_of: date,
    tag: str | None = None,
) -> dict[str, MergeCounts | None]:
    """Merge each batch into its history table. Tables with no policy or no tracked columns are overwritten."""

    def load_table(name: str) -> MergeCounts | None:
        if name in policies and policies[name].tracked:
            return merge_into_history(
                layer.table(name), batches[name], policies[name], as_of, tag
            )
        layer.table(name).replace(batches[name], tag)
        return None

    return run_concurrently(layer.spark, load_table, batches)


def describe_delivery(
    layer: Layer,
    merge_counts: Mapping[str, MergeCounts | None],
    policies: Mapping[str, HistoryPolicy],
) -> DataFrame:
    """Return row counts for the tables written by ``apply_policies``, plus version and key counts for SCD2 tables."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        row_count = F.count("*")
        history_counts = [None] * 4
        if merge_counts[name]:
            current_count = F.count_if(policies[name].columns.current)
            history_counts = [
                current_count,
                row_count - current_count,
                *merge_counts[name],
            ]
        return summarise(df, DELIVERY_SCHEMA, [(name, row_count, *history_counts)])

    return union_all(
        summarise_table(name, df) for name, df in layer.read(merge_counts).items()
    )


def attach_versions(appearances: DataFrame, history: DataFrame) -> DataFrame:
    """Join each distinct appearance to the player version valid on its date, with nulls where none matches."""
    timeline = build_timeline(history, PLAYER_POLICY.keys, VERSION_PRIORITY)
    versions = timeline.select(
        "player_id", "valid_from", "effective_date", *PLAYER_POLICY.tracked
    )
    return appearances_with_state(appearances, versions, since="valid_from").drop(
        "valid_from"
    )


def get_or_create_player_history(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Table:
    """Return the player history table in ``work_dir``, initialising it from the dataset if it does not exist."""
    table = Layer(spark, work_dir).table("player_history")
    if not table.exists():
        table.revise(read_table(spark, data_dir, "player_history"), is_past())
    return table


def _merge_tag(
    table: Table, delivery: str | None, as_of: date, *batches: DataFrame
) -> str:
    """Build an idempotency tag using ``as_of``: the same rows on another date may revert intervening changes."""
    return delivery_tag(
        table,
        delivery,
        *(batch.withColumn("_as_of", F.lit(as_of)) for batch in batches)
    )


def _read_player_batch(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).select(*PLAYER_COLUMNS)


@job
def scd2_first_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = FIRST_LOAD,
) -> DataFrame:
    """Initialise the player history from the first snapshot, opening a version for every row."""
    table = Layer(spark, work_dir).table("player_history")
    merge_into_history(
        table, _read_player_batch(spark, data_dir, "players"), PLAYER_POLICY, as_of
    )
    return table.read()


@job
def scd2_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = NEXT_LOAD,
) -> DataFrame:
    """Merge the next player snapshot into the history, versioning changes to club, position or market value."""
    table = get_or_create_player_history(spark, data_dir, work_dir)
    merge_into_history(
        table, _read_player_batch(spark, data_dir, "players_day2"), PLAYER_POLICY, as_of
    )
    return table.read()


@job
def scd2_bootstrap(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = NEXT_LOAD,
) -> DataFrame:
    """Convert an unversioned player table to SCD2 and merge in the next snapshot."""
    table = Layer(spark, work_dir).table("players")
    table.initialise(_read_player_batch(spark, data_dir, "players"))
    merge_into_history(
        table, _read_player_batch(spark, data_dir, "players_day2"), PLAYER_POLICY, as_of
    )
    return table.read()


@job
def scd2_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the SCD2 merge: classify incoming players as new, changed or unchanged, and flag changed columns."""
    history, batch = read_tables(spark, data_dir, "player_history", "players_day2")
    return classify_keys(history, batch, PLAYER_POLICY).withColumnsRenamed(
        {
            "current_club_id_changed": "club_changed",
            "market_value_in_eur_changed": "value_changed",
        }
    )


@job
def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions from the player history."""
    return current_versions(read_table(spark, data_dir, "player_history"))


@job
def scd2_policy(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = NEXT_LOAD,
    delivery: str | None = None,
    policies: Mapping[str, HistoryPolicy] = SOURCE_POLICIES,
    tables: Sequence[str] = ("players", "player_valuations", "games"),
) -> DataFrame:
    """Load both snapshots, versioning or overwriting each table according to its policy; return per-table counts."""
    layer = Layer(spark, work_dir)
    apply_policies(
        layer,
        first_snapshot(spark, data_dir, tables),
        policies,
        FIRST_LOAD,
        INITIAL_LOAD_TAG,
    )
    batches = next_snapshot(spark, data_dir, tables)
    tag = _merge_tag(layer.table(tables[0]), delivery, as_of, *batches.values())
    return describe_delivery(
        layer, apply_policies(layer, batches, policies, as_of, tag), policies
    )


@job
def scd2_valuations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = NEXT_LOAD,
    delivery: str | None = None,
) -> DataFrame:
    """Version the valuations from both loads by player and date to keep an audit trail of corrections."""
    initial, incoming = (
        project(
            df,
            player_id=as_id,
            date=as_day,
            market_value_in_eur=as_number,
            current_club_id=as_is,
        )
        for df in read_tables(spark, data_dir, "player_valuations", "new_valuations")
    )
    table = Layer(spark, work_dir).table("valuation_history")
    merge_into_history(
        table, initial, DAILY_VALUATION_POLICY, FIRST_LOAD, INITIAL_LOAD_TAG
    )
    merge_into_history(
        table,
        incoming,
        DAILY_VALUATION_POLICY,
        as_of,
        _merge_tag(table, delivery, as_of, incoming),
    )
    return table.read()


@job
def scd2_deletes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = NEXT_LOAD,
) -> DataFrame:
    """Close the current versions of players that are missing or flagged as deleted in the next snapshot."""
    table = get_or_create_player_history(spark, data_dir, work_dir)
    snapshot = read_table(spark, data_dir, "players_day2")
    table.revise(
        close_removed(table.read_unsettled(), snapshot, PLAYER_POLICY, as_of), is_past()
    )
    return table.read()


@job
def scd2_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill each player's full market value and club history from dated valuations in a single pass."""
    valuations = dated_valuations(read_table(spark, data_dir, "player_valuations"))
    table = Layer(spark, work_dir).table("value_history")
    table.replace(backfill(valuations, "date", VALUATION_POLICY))
    return table.read()


@job
def history_rollback(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = LAST_YEAR_END,
) -> DataFrame:
    """Roll back the player history to its state at the end of ``as_of``, reverting later loads."""
    table = get_or_create_player_history(spark, data_dir, work_dir)
    table.replace(roll_back(table.read(), as_of))
    return table.read()


@job
def players_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = REPORTING_DAYS
) -> DataFrame:
    """Return every player's club, position and market value as of each given date."""
    history = read_table(spark, data_dir, "player_history").dropna(subset=["player_id"])
    versions = versions_as_of(history, PLAYER_POLICY.keys, VERSION_PRIORITY, days)
    return versions.select(
        "as_of", "player_id", *PLAYER_POLICY.tracked, "effective_date"
    )


@job
def appearances_with_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each appearance with the player's club, position and market value as of the match date."""
    return attach_versions(
        *read_tables(spark, data_dir, "appearances", "player_history")
    )


@job
def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose history has gaps, overlaps, inverted date ranges or incorrect current flags."""
    return audit_history(
        read_table(spark, data_dir, "player_history"), PLAYER_POLICY.keys
    )


@job
def history_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the player history to remove gaps and overlaps between each player's versions.

    Versions with a null ``player_id`` cannot be sequenced and are left unchanged.
    """
    table = get_or_create_player_history(spark, data_dir, work_dir)
    history = table.read()
    other_columns = history.drop(
        *PLAYER_POLICY.keys, *VERSION_PRIORITY, *VERSION_COLUMNS
    ).columns
    repaired = repair_history(
        history, PLAYER_POLICY.keys, [*VERSION_PRIORITY, *other_columns]
    )
    table.replace(history.filter(F.isnull("player_id")).unionByName(repaired))
    return table.read()
