"""Apply partial updates to the player table from feed files that each contain a subset of the columns.

Each value is stored with its source record, so files can be applied in any order or batching: the latest delivery
wins per column. A run stages its parsed files before applying them and uses the same tag for all its writes.
If it is interrupted at any point, the next run completes it without losing or double-counting records.
"""

import logging
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import null_if_missing, parse_integer
from touchline.jobs import job
from touchline.operators.keys import greatest_per_key, lookup, semi_join, union_all
from touchline.sources.dataset import read_tables
from touchline.sources.deliveries import DeliveryConflict, delivery_tag
from touchline.sources.landing import field, read_records, rejected_records
from touchline.sources.tables import KeyedTable, Layer
from touchline.sources.workspace import scratch_tables

log = logging.getLogger(__name__)

PATCHED_COLUMNS = ("current_club_id", "position", "market_value_in_eur")
LEDGER_TABLE = "player_feed_ledger"
REJECTED_TABLE = "player_feed_rejected"
LAST_RUN_TABLE = "player_feed_last_run"

_ORIGIN_FIELDS = ("arrived_at", "file_path", "number")
_ORIGIN_TYPE = "struct<arrived_at: timestamp_ntz, file_path: string, number: int>"


class FeedCounts(NamedTuple):
    """Counts of the files a run applied and those it skipped as already applied."""

    applied: int
    replayed: int


def fed_players(layer: Layer) -> KeyedTable:
    """Return the player table, where ``<column>_origin`` identifies the record that last set each patched column."""
    return layer.keyed_table("fed_players", ["player_id"])


def seed_players(layer: Layer, snapshot: DataFrame) -> None:
    """Initialise the player table, if needed, with the highest-ranked snapshot row for each player id."""
    players = snapshot.select("player_id", *PATCHED_COLUMNS).dropna(
        subset=["player_id"]
    )
    metadata_defaults = {
        f"{name}_origin": F.lit(None).cast(_ORIGIN_TYPE) for name in PATCHED_COLUMNS
    }
    metadata_defaults |= {
        "records": F.lit(0).cast("bigint"),
        "last_arrival": F.lit(None).cast("timestamp_ntz"),
    }
    deduplicated = greatest_per_key(
        players, ["player_id"], ["market_value_in_eur", "current_club_id", "position"]
    )
    fed_players(layer).initialise(deduplicated.withColumns(metadata_defaults))


def _parse_integer_field(name: str) -> Column:
    return parse_integer(field(name), max_digits=18)


def _build_patches(records: DataFrame) -> DataFrame:
    """Convert accepted records to the player table schema. Absent, missing or malformed values get a null origin."""
    values = {
        name: (
            null_if_missing(field(name))
            if name == "position"
            else _parse_integer_field(name)
        )
        for name in PATCHED_COLUMNS
    }
    origins = (
        F.when(F.isnotnull(name), F.struct(*_ORIGIN_FIELDS)).alias(f"{name}_origin")
        for name in PATCHED_COLUMNS
    )
    return records.withColumns(values).select(
        "player_id",
        *PATCHED_COLUMNS,
        *origins,
        F.lit(1).alias("records"),
        F.col("arrived_at").alias("last_arrival"),
    )


def _merge_patches(patches: DataFrame) -> DataFrame:
    """Merge into one row per player, preferring the latest feed value, then a value with no origin, then null."""
    latest_values = (
        F.max(F.struct(f"{name}_origin", name)).alias(f"_{name}")
        for name in PATCHED_COLUMNS
    )
    return (
        patches.groupBy("player_id")
        .agg(
            *latest_values,
            F.sum("records").alias("records"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .select(
            "player_id",
            *(f"_{name}.*" for name in PATCHED_COLUMNS),
            "records",
            "last_arrival",
        )
    )


def _finish_last_run(layer: Layer) -> None:
    """Complete any pending writes for the staged run. The ledger is written last to mark the run as committed."""
    staging_table = layer.table(LAST_RUN_TABLE)
    players = fed_players(layer)
    ledger = layer.table(LEDGER_TABLE)
    if (tag := next(staging_table.versions.tags(), None)) and not ledger.versions.has(
        tag
    ):
        staged = staging_table.read()
        patches = _build_patches(staged.filter(~F.col("is_rejected")))
        layer.table(REJECTED_TABLE).append(rejected_records(staged), tag)
        players.upsert(
            _merge_patches(union_all([patches, players.rows_of(patches)])), tag
        )
        ledger.append(staged.select("file_path", "digest").dropna(), tag)


def apply_files(layer: Layer, deliveries: DataFrame) -> FeedCounts:
    """Apply feed files not yet recorded in the ledger to the seeded player table.

    Records with extra fields or no player id are quarantined. If a recorded ``file_path`` arrives with different
    content, ``DeliveryConflict`` is raised and none of the files are applied.
    """
    _finish_last_run(layer)
    staging_table = layer.table(LAST_RUN_TABLE)
    ledger = layer.table(LEDGER_TABLE)
    incoming_files = deliveries.select(
        "file_path", F.sha2("content", 256).alias("digest")
    )
    processed_files = (
        semi_join(ledger.read(), incoming_files, ["file_path"])
        if ledger.exists()
        else incoming_files.limit(0)
    )
    with scratch_tables(layer.spark) as stage:
        incoming_files = stage(
            lookup(
                incoming_files,
                processed_files.withColumnRenamed("digest", "known"),
                ["file_path"],
            )
        )
        first_conflict = F.min(
            F.when(F.col("digest") != F.col("known"), F.col("file_path"))
        )
        conflict_path, applied, replayed = incoming_files.agg(
            first_conflict, F.count_if(F.isnull("known")), F.count("known")
        ).first()
        if conflict_path is not None:
            raise DeliveryConflict(
                f"{conflict_path} is listed in {ledger.path} with other content"
            )
        if replayed:
            log.warning(
                "%d files were already applied, as %s lists, and are not applied again",
                replayed,
                ledger.path,
            )
        if applied:
            new_files = incoming_files.filter(F.isnull("known")).drop("known")
            records = read_records(semi_join(deliveries, new_files, ["file_path"]))
            records = records.withColumn("player_id", _parse_integer_field("player_id"))
            records = records.withColumn(
                "is_rejected", F.col("is_rejected") | F.isnull("player_id")
            )
            staging_table.replace(
                union_all([records, new_files]),
                delivery_tag(staging_table, None, new_files),
            )
    _finish_last_run(layer)
    return FeedCounts(applied, replayed)


@job
def apply_player_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Update the player table from the feed files so that each column holds its latest value.

    Files are processed in arrival order in ``runs`` batches of similar size, so a failure affects only one batch.
    """
    snapshot, landing_files = read_tables(
        spark, data_dir, "players_day2", "landing_files"
    )
    layer = Layer(spark, work_dir)
    deliveries = landing_files.filter(F.col("table_name") == "players")
    seed_players(layer, snapshot)
    arrival_micros = F.unix_micros(F.col("arrived_at").cast("timestamp"))
    (upper_bounds,) = deliveries.agg(
        F.percentile_approx(arrival_micros, [run / runs for run in range(1, runs + 1)])
    ).first()
    for lower_bound, upper_bound in pairwise(
        [-(2**63), *sorted(set(upper_bounds or ()))]
    ):
        apply_files(
            layer,
            deliveries.filter(
                (arrival_micros > lower_bound) & (arrival_micros <= upper_bound)
            ),
        )
    return (
        fed_players(layer)
        .read()
        .select("player_id", *PATCHED_COLUMNS, "records", "last_arrival")
    )
