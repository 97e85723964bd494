"""Point-in-time operators for SCD Type 2 histories, including those with gaps, overlaps and duplicate versions.

Every operator aggregates the history by day before sorting it, so a key's rows in a window or join are bounded by
the number of days rather than the number of versions. Events for hot keys are salted across multiple tasks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import sum_columns
from touchline.operators.history import VERSION_COLUMNS, VersionColumns
from touchline.operators.keys import greatest_per_key, union_all
from touchline.operators.sizing import in_bounded_tasks, key_hash, pieces_per_key

_OPEN_END_DAY = 2**31 - 1


def end_day_number(columns: VersionColumns = VERSION_COLUMNS) -> Column:
    """Return a version's end date in days since the Unix epoch, or a sentinel beyond any date if it is open-ended."""
    return F.coalesce(F.unix_date(columns.end), F.lit(_OPEN_END_DAY))


def has_positive_duration(columns: VersionColumns = VERSION_COLUMNS) -> Column:
    """Return whether a version is valid for at least one day."""
    return F.isnull(columns.end) | (F.col(columns.end) > F.col(columns.start))


def versions_as_of(
    history: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    days: Sequence[date],
    columns: VersionColumns = VERSION_COLUMNS,
) -> DataFrame:
    """Return each key's ``values`` for every ``as_of`` date in ``days`` on which it has a valid version.

    If versions overlap, the latest start takes precedence, with ties broken by the greatest ``values``.
    """
    valid_days = F.filter(
        F.array(*map(F.lit, days)),
        lambda day: (day >= F.col(columns.start))
        & (F.unix_date(day) < end_day_number(columns)),
    )
    valid_versions = history.select(
        F.explode(valid_days).alias("as_of"), *keys, *values, columns.start
    )
    return greatest_per_key(valid_versions, ["as_of", *keys], [columns.start])


def _find_latest_valid_starts(
    versions: DataFrame, keys: Sequence[str], columns: VersionColumns
) -> DataFrame:
    """For each ``valid_from`` date on which a version starts or ends, find the latest start among valid versions.

    This is usually the most recent start. If all versions with that start have ended, the only fallbacks are starts
    whose versions end after those of the next start. A consistent history has no such fallbacks to search.
    """
    # _reach is the maximum end day of the versions that start on a given day.
    day = F.col("valid_from")
    max_end = F.col("_reach")
    boundaries = F.arrays_zip(
        F.array(columns.start, columns.end), F.array(end_day_number(columns))
    )
    last_interval = F.last(
        F.when(max_end.isNotNull(), F.struct(day, max_end)), ignorenulls=True
    )
    day_window = Window.partitionBy(*keys).orderBy(day)
    boundary_days = (
        versions.select(*keys, F.inline(boundaries).alias("valid_from", "_reach"))
        .filter(day.isNotNull())
        .groupBy(*keys, day)
        .agg(F.max(max_end).alias("_reach"))
        .withColumn("_latest", last_interval.over(day_window))
        .withColumn(
            "_older",
            last_interval.over(day_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    fallbacks = boundary_days.filter(F.col("_older._reach") > max_end).select(
        F.struct(*keys).alias("_key"), "_older"
    )

    def get_start_if_valid(name: str) -> Column:
        start = F.col(f"{name}.valid_from")
        return F.when(
            (start <= day) & (F.unix_date(day) < F.col(f"{name}._reach")), start
        )

    latest_start = get_start_if_valid("_latest")
    older_start = get_start_if_valid("_older")
    join_on = [
        *(F.col(key) == F.col("_key")[key] for key in keys),
        latest_start.isNull(),
        older_start.isNotNull(),
    ]
    return (
        boundary_days.drop("_older")
        .join(fallbacks, join_on, "left")
        .groupBy(*keys, day)
        .agg(F.max(F.coalesce(latest_start, older_start)).alias(columns.start))
    )


def build_timeline(
    history: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    columns: VersionColumns = VERSION_COLUMNS,
) -> DataFrame:
    """Flatten a history to one row per key and ``valid_from`` date on which a version starts or ends.

    Each row has the start and ``values`` of the version effective from that date, chosen as in ``versions_as_of``,
    or nulls where a gap begins. The effective start is resolved first, then the greatest ``values`` among the
    versions with that start that have not yet ended.
    """
    valid_history = history.filter(has_positive_duration(columns)).dropna(
        subset=[*keys, columns.start]
    )
    version_keys = [*keys, columns.start]
    versions = valid_history.groupBy(
        *version_keys, end_day_number(columns).alias("_day")
    ).agg(F.max(F.struct(*values)).alias("_values"))
    boundaries = _find_latest_valid_starts(valid_history, keys, columns).withColumn(
        "_day", F.unix_date("valid_from")
    )
    unexpired_window = Window.partitionBy(*version_keys).orderBy(
        F.desc("_day"), F.isnull("valid_from")
    )
    return (
        union_all([boundaries, versions])
        .withColumn("_winner", F.max("_values").over(unexpired_window))
        .dropna(subset=["valid_from"])
        .select(*keys, "valid_from", columns.start, "_winner.*")
    )


def repair_history(
    history: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    columns: VersionColumns = VERSION_COLUMNS,
) -> DataFrame:
    """Rebuild a history without overlaps, gaps, zero-length versions, duplicates or incorrect current flags.

    Every date that had a valid version keeps the values ``versions_as_of`` returns for it. Gaps are filled by extending
    the previous version, and consecutive versions with equal values are merged. Rows with a null key identify no
    entity and are dropped.
    """
    day_window = Window.partitionBy(*keys).orderBy("valid_from")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(*values)
    is_gap = F.isnull(columns.start)
    changes = (
        build_timeline(history, keys, values, columns)
        .withColumn(
            "_final_end", F.last(F.when(is_gap, F.col("valid_from"))).over(full_window)
        )
        .filter(~is_gap)
        .withColumn("_opens", ~state.eqNullSafe(F.lag(state).over(day_window)))
        .filter("_opens")
    )
    end = F.coalesce(F.lead("valid_from").over(day_window), "_final_end")
    return changes.select(*keys, *values, "valid_from", end, end.isNull()).toDF(
        *keys, *values, *columns
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    days: DataFrame | None = None,
) -> DataFrame:
    """Join each event to its key's latest state whose ``start_col`` is on or before the event's ``date_col``.

    ``states`` must have one row per key and date. Every event is returned exactly once, with nulls if no state matches.
    Events and states are shuffled together once, and states are forward-filled in date order. Events for hot keys are
    salted, and their states are replicated to each salt bucket. If ``events`` is expensive to count, pass a cheaper
    DataFrame with a similar key distribution as ``days``.
    """
    state_columns = [name for name in states.columns if name not in keys]
    updates = states.select(
        *keys,
        F.col(start_col).alias(date_col),
        F.struct(*state_columns).alias("_state"),
    )
    rows = union_all(
        [
            events.select(*keys, date_col, F.struct("*").alias("_event")),
            updates.dropna(subset=[*keys, date_col]),
        ]
    )

    event_keys = (events if days is None else days).select(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    event_count = event_keys.count()
    is_event = F.isnull("_state")
    num_salts = pieces_per_key(event_keys, keys, event_count)
    event_salt = F.pmod(key_hash(rows, [date_col, "_event"]), num_salts)
    salts = F.when(is_event, F.array(event_salt)).otherwise(
        F.sequence(F.lit(0), num_salts - 1)
    )
    salted = in_bounded_tasks(
        rows.withColumn("_piece", F.explode(salts)), [*keys, "_piece"], event_count
    )

    window = (
        Window.partitionBy(*keys, "_piece")
        .orderBy(date_col, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = salted.withColumn(
        "_latest", F.last("_state", ignorenulls=True).over(window)
    )
    return filled.filter(is_event).select("_event.*", "_latest.*")


def audit_history(
    history: DataFrame, keys: Sequence[str], columns: VersionColumns = VERSION_COLUMNS
) -> DataFrame:
    """Return the keys with an invalid history, with a count for each type of violation.

    A valid history has exactly one current row, current flags that match the end dates, no version that ends before
    it starts, and no gaps or overlaps between versions.
    """
    is_current = F.col(columns.current)
    row_counts = {
        "versions": F.count("*"),
        "current_rows": F.count_if(is_current),
        "flag_errors": F.count_if(is_current != F.isnull(columns.end)),
        "inverted": F.count_if(F.col(columns.end) < F.col(columns.start)),
    }
    daily_stats = history.groupBy(
        *keys, F.unix_date(columns.start).alias("_start")
    ).agg(
        *(count.alias(name) for name, count in row_counts.items()),
        F.count_if(has_positive_duration(columns)).alias("_starting"),
        F.max(F.when(has_positive_duration(columns), end_day_number(columns))).alias(
            "_end"
        ),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("_start")
    start_count = F.col("_starting")
    covered_until = F.col("_covered_until")
    # When several versions start on the same day, all but the first count as overlaps.
    same_day_overlaps = F.sum(F.greatest(start_count - 1, F.lit(0)))
    key_stats = (
        daily_stats.withColumn(
            "_covered_until",
            F.when(start_count > 0, F.max("_end").over(preceding_window)),
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in row_counts),
            F.count_if(start > covered_until).alias("gap_count"),
            (F.count_if(start < covered_until) + same_day_overlaps).alias(
                "overlap_count"
            ),
        )
    )
    violation_count = sum_columns(
        map(F.col, ("flag_errors", "inverted", "gap_count", "overlap_count"))
    )
    return key_stats.filter((F.col("current_rows") != 1) | (violation_count > 0))
