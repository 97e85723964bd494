"""Permanent erasure of players from every warehouse layer.

Player IDs are first added to a suppression list, so later loads exclude their rows and any later erasure run completes
an interrupted one. Each table then rewrites only the files that contain a suppressed player.
"""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.conversions import as_id
from touchline.jobs import job
from touchline.operators.cleaning import project
from touchline.operators.repeats import split_by_membership
from touchline.plans.gold import refresh_gold
from touchline.plans.silver import build_silver
from touchline.session import run_concurrently
from touchline.sources import files
from touchline.sources.dataset import next_snapshot, read_table, with_lineage
from touchline.sources.erased import ERASED_PLAYERS, match_players, withhold_erased
from touchline.sources.tables import Table
from touchline.sources.versions import written_in_this_run
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ERASURE_SCHEMA = "layer string, table_name string, rows_erased bigint, players_erased bigint, rows_left bigint"
PLAYER_SOURCE_TABLES = ("players", "appearances", "player_valuations")
PLAYER_GOLD_TABLES = ("player_performance", "player_valuation_trend")


class ErasureResult(NamedTuple):
    """Erasure counts for a single table."""

    rows_erased: int
    players_erased: int
    rows_left: int


def _remove_earlier_versions(table: Table) -> None:
    """Delete obsolete files written by this run. Files owned by other runs are kept and trigger a warning."""
    owned_folders = tuple(
        f"{folder}/"
        for folder in written_in_this_run.copy()
        if folder.startswith(table.path)
    )
    obsolete_paths = table.versions.obsolete_files()
    owned_paths = [path for path in obsolete_paths if path.startswith(owned_folders)]
    for path in owned_paths:
        files.remove_owned_path(table.spark, path)
    if unowned_count := len(obsolete_paths) - len(owned_paths):
        log.warning(
            "Expire the %d obsolete files of %s: they may hold erased rows",
            unowned_count,
            table.path,
        )


def _split_erasure_candidates(
    rows: DataFrame, players: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches, which skip the join's shuffle and sort, and erasure candidates."""
    keyed = rows.withColumn(
        "_listed_id", as_id(F.col("player_id"), rows.schema["player_id"].dataType)
    )
    unmatched, candidates = split_by_membership(
        keyed, players.select(F.col("player_id").alias("_listed_id")), ["_listed_id"]
    )
    return unmatched.drop("_listed_id"), candidates.drop("_listed_id")


def erase_from(table: Table, players: DataFrame) -> ErasureResult:
    """Delete the given players' rows from a table, rewriting only the files that contain them."""
    _, candidates = _split_erasure_candidates(
        table.read().withColumn("_file", F.col("_metadata.file_name")), players
    )
    matched = match_players(candidates, players, "left_semi")
    num_rows, num_players, file_names = matched.agg(
        F.count("*"), F.count_distinct("player_id"), F.collect_set("_file")
    ).first()
    if file_names := set(file_names):
        paths = table.file_sizes().keys()
        affected_paths = [
            path for path in paths if path.rpartition("/")[2] in file_names
        ]
        unmatched, candidates = _split_erasure_candidates(
            table.read_files(affected_paths), players
        )
        table.rewrite(
            unmatched.union(match_players(candidates, players, "left_anti")),
            sorted(paths - affected_paths),
        )
    _remove_earlier_versions(table)
    return ErasureResult(num_rows, num_players, table.read().count())


def erase_players(warehouse: Warehouse, players: DataFrame) -> DataFrame:
    """Erase the players from every table with a ``player_id`` column, and return erased and remaining counts per table.

    Obsolete files written by earlier runs are reported but not deleted; ``touchline obsolete`` lists them for
    removal. Quarantined raw text that was never parsed is not searched.
    """
    spark = warehouse.spark
    layers = warehouse.layers
    suppression_table = warehouse.bronze.table(ERASED_PLAYERS)
    suppression_table.append(
        withhold_erased(
            project(players, player_id=as_id).dropna().distinct(), warehouse.bronze
        )
    )
    suppressed_players = suppression_table.read()

    def erase_rows(table_key: tuple[str, str]) -> ErasureResult | None:
        table = layers[table_key[0]].table(table_key[1])
        has_player_data = (
            table.path != suppression_table.path and "player_id" in table.read().columns
        )
        return erase_from(table, suppressed_players) if has_player_data else None

    results = run_concurrently(
        spark,
        erase_rows,
        [(layer, name) for layer in layers for name in layers[layer].names()],
    )
    report = [(*table_key, *result) for table_key, result in results.items() if result]
    columns = {
        name: [row[i] for row in report]
        for i, name in enumerate(["layer", "table_name", *ErasureResult._fields])
    }
    return spark.createDataFrame(pa.table(columns), ERASURE_SCHEMA)


def _populate_warehouse(warehouse: Warehouse, data_dir: str) -> None:
    """Write every table that contains player data, as of the dataset's next snapshot."""
    spark = warehouse.spark
    bronze = warehouse.bronze
    loaded_at = datetime.now(UTC)
    sources = next_snapshot(spark, data_dir, PLAYER_SOURCE_TABLES)
    bronze.replace(
        {
            name: with_lineage(withhold_erased(sources[name], bronze), name, loaded_at)
            for name in sources
        }
    )
    history = withhold_erased(read_table(spark, data_dir, "player_history"), bronze)
    warehouse.silver.replace(
        build_silver(spark, bronze.read(PLAYER_SOURCE_TABLES))
        | {"player_history": history}
    )
    refresh_gold(warehouse.silver, warehouse.gold, PLAYER_GOLD_TABLES)


@job
def purge_players(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Erase players marked as deleted in the next snapshot from every layer, and exclude them from later loads."""
    warehouse = Warehouse.under(spark, work_dir)
    if not all(warehouse.gold.table(name).exists() for name in PLAYER_GOLD_TABLES):
        _populate_warehouse(warehouse, data_dir)
    return erase_players(
        warehouse, read_table(spark, data_dir, "players_day2").filter("is_deleted")
    )
