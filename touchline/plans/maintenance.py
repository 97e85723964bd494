"""Table maintenance between full loads: append, update, soft delete, upsert and reload.

Jobs that modify a table store it in ``work_dir``, initialising it from the dataset's first snapshot on the first run.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.functions.conversions import as_day, as_id
from touchline.functions.dates import season_year
from touchline.functions.football import UNKNOWN
from touchline.functions.parsing import parse_day
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.operators.changes import (
    classify_delivery,
    classify_upserts,
    diff_snapshots,
    mark_deleted,
    update_rows,
)
from touchline.operators.cleaning import convert_columns, deduplicate
from touchline.operators.keys import greatest_per_key, semi_join, union_all, anti_join
from touchline.plans.silver import dim_players
from touchline.sources.dataset import (
    FIRST_LOAD,
    FIRST_LOAD_TIME,
    NEXT_LOAD,
    read_tables,
)
from touchline.sources.deliveries import delivery_tag
from touchline.sources.records import GAME_PRIORITY, SCORELINE_COLUMNS
from touchline.sources.schemas import INGESTED_AT
from touchline.sources.tables import KeyedTable, Layer, Table
from touchline.sources.workspace import cached, materialize

# Maps each incrementally loaded table to its delivery table and the business key parsers used by the merges.
DELIVERIES = {
    "games": ("new_games", {"game_id": F.col}),
    "appearances": ("new_appearances", {"appearance_id": strip}),
    "player_valuations": ("new_valuations", {"player_id": F.col, "date": parse_day}),
}


def one_row_per_game(games: DataFrame) -> DataFrame:
    """Return the date, clubs and score for each game id, resolving duplicates by ``GAME_PRIORITY``."""
    games_with_id = convert_columns(
        games.select("game_id", "date", *SCORELINE_COLUMNS).dropna(subset=["game_id"]),
        date=as_day,
    )
    return greatest_per_key(games_with_id, ["game_id"], GAME_PRIORITY)


def upsert_changes(table: KeyedTable, incoming: DataFrame) -> None:
    """Upsert only new or changed rows, each labelled with its ``action``."""
    with cached(incoming):
        classified = classify_upserts(table.rows_of(incoming), incoming, table.keys)
        table.upsert(classified.filter(F.col("action") != "unchanged"))


def build_seasonal_facts(appearances: DataFrame) -> DataFrame:
    """Deduplicate raw appearances and add ``season_year``, which is null for undated rows."""
    return (
        deduplicate(appearances)
        .select("*", season_year(parse_day("date")))
        .hint("rebalance", "season_year")
    )


def compare_seasons(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return per-season row counts before and after a change, and total goals after it."""
    is_after = F.col("is_after")
    combined = union_all(
        facts.select("season_year", "goals", F.lit(flag).alias("is_after"))
        for facts, flag in ((before, False), (after, True))
    )
    return combined.groupBy("season_year").agg(
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(is_after).alias("rows_after"),
        total(F.when(is_after, F.col("goals"))).alias("total_goals"),
    )


def infer_players(
    players: DataFrame, appearances: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Build a placeholder for each player id in the facts that has no profile, using its most frequent name.

    Orphan ids are found using only the id columns, so full-row deduplication runs on just their few rows.
    """
    join_keys = ["player_id"]
    referenced_ids = (
        union_all([appearances.select(*join_keys), valuations.select(*join_keys)])
        .dropna()
        .distinct()
    )
    orphan_ids = materialize(anti_join(referenced_ids, players, join_keys))
    orphan_appearances = semi_join(appearances, orphan_ids, join_keys).distinct()
    orphan_valuations = semi_join(valuations, orphan_ids, join_keys).distinct()
    name = F.nullif(strip("player_name"), F.lit(""))
    orphan_facts = union_all(
        [
            orphan_appearances.select(
                *join_keys, "date", F.lit(True).alias("played"), name.alias("name")
            ),
            orphan_valuations.select(*join_keys, "date", F.lit(False).alias("played")),
        ]
    )
    name_stats = orphan_facts.groupBy(*join_keys, "name").agg(
        F.min(parse_day("date")).alias("first_seen"),
        F.count_if("played").alias("appearance_rows"),
        F.count_if(~F.col("played")).alias("valuation_rows"),
    )
    name_sort_key = F.when(
        F.isnotnull("name"), F.struct(-F.col("appearance_rows"), "name")
    )
    placeholders = name_stats.groupBy(*join_keys).agg(
        F.min(name_sort_key)["name"].alias("name"),
        F.lit(UNKNOWN).alias("position"),
        F.min("first_seen").alias("first_seen"),
        F.sum("appearance_rows").alias("appearance_rows"),
        F.sum("valuation_rows").alias("valuation_rows"),
    )
    return convert_columns(placeholders, player_id=as_id)


def add_placeholders(
    dimension: Table, placeholders: DataFrame, loaded_at: datetime
) -> None:
    """Append placeholders missing from the player dimension, flagged as ``is_inferred``."""
    missing = anti_join(
        placeholders.select("player_id", "name", "position"),
        dimension.read(),
        ["player_id"],
    )
    dimension.append(
        missing.withColumns({INGESTED_AT: F.lit(loaded_at), "is_inferred": F.lit(True)})
    )


@job
def append_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Append new games, filling missing columns with nulls. Replayed deliveries are skipped."""
    games, new_games = read_tables(spark, data_dir, "games", "new_games")
    table = Layer(spark, work_dir).table("games")
    table.initialise(games)
    table.append(new_games, delivery_tag(table, delivery, new_games))
    return table.read()


@job
def update_by_key(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each player's club and market value from their latest incoming valuation, without inserting rows."""
    players, valuations = read_tables(spark, data_dir, "players", "new_valuations")
    columns = ["market_value_in_eur", "current_club_id"]
    updates = convert_columns(valuations, date=as_day).dropna(subset=["date"])
    table = Layer(spark, work_dir).table("players")
    table.initialise(
        players.select(
            "player_id", "name", "position", "current_club_id", "market_value_in_eur"
        )
    )
    table.replace(
        update_rows(
            table.read(), updates, ["player_id"], columns, order=["date", *columns]
        )
    )
    return table.read()


@job
def soft_delete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Soft-delete the valuations of players flagged as deleted in the next snapshot."""
    valuations, players = read_tables(
        spark, data_dir, "player_valuations", "players_day2"
    )
    table = Layer(spark, work_dir).table("player_valuations")
    table.initialise(
        valuations.select("player_id", "date", "market_value_in_eur", "current_club_id")
    )
    table.replace(
        mark_deleted(table.read(), players.filter("is_deleted"), ["player_id"])
    )
    return table.read()


@job
def upsert_games(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert games by ``game_id``: insert new and late-arriving games, and update corrected ones."""
    games, new_games = map(
        one_row_per_game, read_tables(spark, data_dir, "games", "new_games")
    )
    table = Layer(spark, work_dir).keyed_table("game_results", ["game_id"])
    table.initialise(games.withColumn("action", F.lit("unchanged")))
    upsert_changes(table, new_games)
    return table.read()


@job
def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two player snapshots and return inserts, deletes and column-level updates."""
    return diff_snapshots(
        *read_tables(spark, data_dir, "players", "players_day2"), ["player_id"]
    )


@job
def delivery_breakdown(
    spark: SparkSession, data_dir: str, previous_load: date = FIRST_LOAD
) -> DataFrame:
    """Return counts and date ranges for the next delivery's new, late, corrected, resent and unkeyed rows."""
    event_date = parse_day("date")
    kind = F.col("kind")
    category = (
        F.when((kind == "new") & (event_date < previous_load), "late")
        .otherwise(kind)
        .alias("kind")
    )

    def summarise_delivery(name: str) -> DataFrame:
        delivery, key_parsers = DELIVERIES[name]
        keys = {
            f"_key_{column}": parse(column) for column, parse in key_parsers.items()
        }
        existing, incoming = (
            df.withColumns(keys) for df in read_tables(spark, data_dir, name, delivery)
        )
        return (
            classify_delivery(existing, incoming, list(keys))
            .groupBy(F.lit(name).alias("table_name"), category)
            .agg(
                F.count("*").alias("row_count"),
                F.min(event_date).alias("first_date"),
                F.max(event_date).alias("last_date"),
            )
        )

    return union_all(map(summarise_delivery, DELIVERIES))


@job
def season_partition_reload(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    season: int = NEXT_LOAD.year,
) -> DataFrame:
    """Overwrite one season partition of the appearances from the next snapshot, and return counts for all seasons."""
    appearances, new_appearances = read_tables(
        spark, data_dir, "appearances", "new_appearances"
    )
    table = Layer(spark, work_dir).partitioned_table(
        "appearances_by_season", "season_year"
    )
    table.initialise(build_seasonal_facts(appearances))
    before = table.read()
    table.replace_partition(
        build_seasonal_facts(union_all([appearances, new_appearances])), season
    )
    return compare_seasons(before, table.read()).withColumn(
        "reloaded", F.col("season_year").eqNullSafe(season)
    )


@job
def inferred_players(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = FIRST_LOAD_TIME,
) -> DataFrame:
    """Add inferred members to the player dimension for ids found only in the fact tables, and return them."""
    tables = read_tables(spark, data_dir, "players", "appearances", "player_valuations")
    dimension = Layer(spark, work_dir).table("dim_players")
    dimension.initialise(
        dim_players(spark, data_dir, loaded_at).withColumn("is_inferred", F.lit(False))
    )
    placeholders = materialize(infer_players(*tables))
    add_placeholders(dimension, placeholders, loaded_at)
    return placeholders
