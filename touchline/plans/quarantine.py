"""Quarantine invalid appearances with their failure reasons, and release them once those are resolved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import concat_matching_names
from touchline.jobs import job
from touchline.operators.cleaning import deduplicate
from touchline.operators.keys import flag_matching_rows
from touchline.operators.repeats import split_by_membership, split_repeats
from touchline.sources.dataset import next_snapshot, read_tables
from touchline.sources.deliveries import delivery_tag
from touchline.sources.tables import Layer
from touchline.sources.workspace import cached, materialize

ACCEPTED_TABLE = "accepted"
QUARANTINE_TABLE = "quarantine"
RECHECK_TABLE = "last_recheck"


def _find_orphan_player_ids(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Materialize and return the player ids in ``appearances`` that are missing from ``players``."""
    player_ids = flag_matching_rows(
        appearances.select("player_id").distinct(), players, ["player_id"], "_known"
    )
    return materialize(
        player_ids.filter(F.isnotnull("player_id") & ~F.col("_known")).select(
            "player_id"
        )
    )


def validate_appearances(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Deduplicate appearances and add ``reasons``: the quality rules each row fails, or null if it is valid.

    Full rows are shuffled only if they may have a duplicate appearance id or an orphaned player id.
    """
    orphan_ids = _find_orphan_player_ids(appearances, players)
    unique_rows, duplicate_candidates = split_repeats(appearances, ["appearance_id"])
    non_orphans, orphan_candidates = split_by_membership(
        unique_rows, orphan_ids, ["player_id"], appearances.count()
    )
    distinct_candidates = duplicate_candidates.distinct()
    duplicate_ids = (
        distinct_candidates.groupBy("appearance_id").count().filter(F.col("count") > 1)
    )
    flagged = flag_matching_rows(
        distinct_candidates,
        duplicate_ids,
        ["appearance_id"],
        "_shared_id",
        nulls_match=True,
    )
    flagged = orphan_candidates.withColumn("_shared_id", F.lit(False)).unionByName(
        flagged
    )
    flagged = flag_matching_rows(
        flagged, orphan_ids, ["player_id"], "_orphan", nulls_match=True
    )
    flagged = non_orphans.withColumns(
        {"_shared_id": F.lit(False), "_orphan": F.lit(False)}
    ).unionByName(flagged)
    reasons = concat_matching_names(
        {
            "null_player_id": F.isnull("player_id"),
            "null_game_id": F.isnull("game_id"),
            "negative_minutes": F.col("minutes_played") < 0,
            "negative_goals": F.col("goals") < 0,
            "orphan_player": F.col("_orphan"),
            "duplicate_id": F.col("_shared_id"),
        }
    )
    return flagged.select(
        *appearances.columns, F.nullif(reasons, F.lit("")).alias("reasons")
    )


def flag_missing_parents(
    appearances: DataFrame, players: DataFrame, games: DataFrame, name: str
) -> DataFrame:
    """Add a column ``name`` identifying the missing parent record (player, game or both), or null if none."""
    flagged = flag_matching_rows(appearances, players, ["player_id"], "_known_player")
    flagged = flag_matching_rows(flagged, games, ["game_id"], "_known_game")
    is_player_missing = F.isnotnull("player_id") & ~F.col("_known_player")
    is_game_missing = F.isnotnull("game_id") & ~F.col("_known_game")
    missing_parent = (
        F.when(is_player_missing & is_game_missing, "both")
        .when(is_player_missing, "player")
        .when(is_game_missing, "game")
    )
    return flagged.select(*appearances.columns, missing_parent.alias(name))


def write_accepted_and_quarantined(
    layer: Layer, flagged: DataFrame, reason_column: str
) -> None:
    """Write full rows with a non-null ``reason_column`` to quarantine and the rest to the accepted table."""
    with cached(flagged):
        is_quarantined = F.isnotnull(reason_column)
        layer.table(ACCEPTED_TABLE).replace(
            flagged.filter(~is_quarantined).drop(reason_column)
        )
        layer.table(QUARANTINE_TABLE).replace(flagged.filter(is_quarantined))


def release_from_quarantine(
    layer: Layer, players: DataFrame, games: DataFrame, tag: str
) -> DataFrame:
    """Move quarantined rows whose player and game now exist to the accepted table; return all rechecked rows.

    Recheck results are persisted before they are applied, and every write uses ``tag`` as an idempotency key.
    A retry therefore completes an interrupted run without losing or duplicating rows.
    """
    quarantine_table = layer.table(QUARANTINE_TABLE)
    recheck_table = layer.table(RECHECK_TABLE)
    recheck_table.replace(
        flag_missing_parents(quarantine_table.read(), players, games, "still_missing"),
        tag,
    )
    recheck_results = recheck_table.read()
    is_released = F.isnull("still_missing")
    layer.table(ACCEPTED_TABLE).append(
        recheck_results.filter(is_released).drop("held_for", "still_missing"), tag
    )
    quarantine_table.replace(
        recheck_results.filter(~is_released).drop("still_missing"), tag
    )
    return recheck_results.withColumn("released", is_released)


@job
def quarantine_appearances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid appearances to separate tables, and list the invalid rows with their failed rules."""
    layer = Layer(spark, work_dir)
    write_accepted_and_quarantined(
        layer,
        validate_appearances(*read_tables(spark, data_dir, "appearances", "players")),
        "reasons",
    )
    quarantined = layer.table(QUARANTINE_TABLE).read()
    return quarantined.select(
        "appearance_id",
        "game_id",
        "player_id",
        "date",
        "goals",
        "minutes_played",
        "reasons",
    )


@job
def quarantine_release(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Quarantine orphaned appearances, then release those whose player and game exist in the next snapshot."""
    layer = Layer(spark, work_dir)
    if not layer.table(QUARANTINE_TABLE).exists():
        appearances, players, games = read_tables(
            spark, data_dir, "appearances", "players", "games"
        )
        write_accepted_and_quarantined(
            layer,
            flag_missing_parents(deduplicate(appearances), players, games, "held_for"),
            "held_for",
        )
    parent_tables = next_snapshot(spark, data_dir, ["players", "games"])
    parent_keys = parent_tables["players"].select("player_id"), parent_tables[
        "games"
    ].select("game_id")
    recheck_results = release_from_quarantine(
        layer,
        *parent_keys,
        delivery_tag(layer.table(RECHECK_TABLE), delivery, *parent_keys)
    )
    return recheck_results.select(
        "appearance_id", "game_id", "player_id", "held_for", "still_missing", "released"
    )
