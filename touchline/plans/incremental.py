"""Incrementally update Gold tables from a delivery, writing only the changed rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.conversions import as_count, as_day, as_id, as_is, as_number
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.operators.cleaning import deduplicate, project
from touchline.operators.keys import union_all
from touchline.operators.totals import CONTRIBUTORS
from touchline.plans.gold import PLAYER_PERFORMANCE, TREND_WINDOW_SIZE
from touchline.sources.dataset import read_table, read_tables
from touchline.sources.deliveries import INITIAL_LOAD_TAG, delivery_tag
from touchline.sources.records import VALUE_COLUMN, daily_values
from touchline.sources.tables import KeyedTable, Layer
from touchline.sources.workspace import materialize

PLAYER_DAY_KEY = ["player_id", "date"]


def build_keyed_facts(appearances: DataFrame) -> DataFrame:
    """Deduplicate appearances and add the ``fact_key`` used to upsert later deliveries.

    The key is the trimmed id. Rows without an id fall back to a content hash, so they can be resent but not corrected.
    """
    id_key = F.concat(F.lit("id:"), strip("appearance_id"))
    hash_key = F.concat(
        F.lit("row:"), F.sha2(F.to_json(F.struct(*sorted(appearances.columns))), 256)
    )
    return project(
        deduplicate(appearances).withColumn("fact_key", F.coalesce(id_key, hash_key)),
        fact_key=as_is,
        appearance_id=as_is,
        player_id=as_id,
        date=as_day,
        goals=as_count,
        assists=as_count,
        minutes_played=as_count,
    )


def _fact_table(layer: Layer) -> KeyedTable:
    return layer.keyed_table("appearance_facts", ["fact_key"])


def _totals_table(layer: Layer) -> KeyedTable:
    return layer.keyed_table("player_performance", PLAYER_PERFORMANCE.keys)


def merge_appearances(layer: Layer, appearances: DataFrame, tag: str) -> None:
    """Merge new, late-arriving and corrected appearances into the facts and player totals, once per ``tag``."""
    PLAYER_PERFORMANCE.apply_delivery(
        _fact_table(layer), _totals_table(layer), build_keyed_facts(appearances), tag
    )


def read_player_performance(layer: Layer) -> DataFrame:
    """Read the player totals maintained by ``merge_appearances``."""
    return _totals_table(layer).read().drop(CONTRIBUTORS)


def compute_daily_trend(valuations: DataFrame) -> DataFrame:
    """Add ``rolling_average`` to daily valuations, along with the window's exact sum and row count."""
    window = (
        Window.partitionBy("player_id")
        .orderBy("date")
        .rowsBetween(1 - TREND_WINDOW_SIZE, 0)
    )
    aggregates = {
        "window_total": F.sum(F.col(VALUE_COLUMN).cast("decimal(20,0)")),
        "window_size": F.count("*"),
    }
    windowed = valuations.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    return windowed.withColumn(
        "rolling_average", F.col("window_total").cast("double") / F.col("window_size")
    )


def compute_trend_changes(trend: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Return the trend rows to insert or update for incoming daily valuations, with their ``previous_average``.

    Only the series of incoming players are read and recomputed. Means are compared as fractions, since
    two doubles can be equal even when the exact means differ.
    """
    stored_struct = F.struct(
        VALUE_COLUMN, "window_total", "window_size", "rolling_average"
    ).alias("stored")
    affected = trend.rows_of(incoming, ["player_id"]).select(
        *PLAYER_DAY_KEY, stored_struct
    )
    previous = F.col("stored")
    series = (
        union_all([affected, incoming])
        .groupBy(*PLAYER_DAY_KEY)
        .agg(F.max("stored").alias("stored"), F.max(VALUE_COLUMN).alias(VALUE_COLUMN))
        .withColumn(VALUE_COLUMN, F.coalesce(VALUE_COLUMN, previous[VALUE_COLUMN]))
    )
    same_mean = F.col("window_total") * previous["window_size"] == previous[
        "window_total"
    ] * F.col("window_size")
    action = F.when(previous.isNull(), "inserted").when(
        (previous[VALUE_COLUMN] != F.col(VALUE_COLUMN)) | ~same_mean, "updated"
    )
    return (
        compute_daily_trend(series)
        .withColumns(
            {"previous_average": previous["rolling_average"], "action": action}
        )
        .dropna(subset=["action"])
        .drop("stored")
    )


@job
def player_performance_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Initialise the player totals, then update only those affected by new, late-arriving or corrected appearances."""
    layer = Layer(spark, work_dir)
    if (
        not _fact_table(layer).versions.has(INITIAL_LOAD_TAG)
        or not _totals_table(layer).exists()
    ):
        merge_appearances(
            layer, read_table(spark, data_dir, "appearances"), INITIAL_LOAD_TAG
        )
    incoming = read_table(spark, data_dir, "new_appearances")
    merge_appearances(
        layer, incoming, delivery_tag(_totals_table(layer), delivery, incoming)
    )
    return read_player_performance(layer)


@job
def valuation_trend_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected valuations into the trend table, and return the changed rows."""
    initial, incoming = map(
        daily_values,
        read_tables(spark, data_dir, "player_valuations", "new_valuations"),
    )
    table = Layer(spark, work_dir).keyed_table("daily_valuation_trend", PLAYER_DAY_KEY)
    table.initialise(compute_daily_trend(initial))
    changes = materialize(compute_trend_changes(table, incoming))
    table.upsert(changes.drop("previous_average", "action"))
    return project(
        changes,
        player_id=as_id,
        date=as_is,
        market_value_in_eur=as_number,
        rolling_average=as_is,
        previous_average=as_is,
        action=as_is,
    )
