"""Tests for SCD Type 2 history: merges, deletes, rollbacks, backfills and point-in-time lookups."""

import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import bag, with_failing_task, create_df, write_dataset
from touchline.operators.history import (
    HistoryPolicy,
    VersionColumns,
    backfill,
    classify_keys,
    close_removed,
    merge,
    roll_back,
)
from touchline.operators.temporal import (
    as_of_join,
    audit_history,
    repair_history,
    build_timeline,
    versions_as_of,
)
from touchline.plans.history import apply_policies, history_repair, merge_into_history
from touchline.sources.tables import Table

POLICY = HistoryPolicy(keys=("id",), tracked=("club",))
EARLIER = date(2024, 1, 1)
TODAY = date(2026, 5, 23)
LATER = date(2026, 6, 1)
BATCH_SCHEMA = "id bigint, name string, club bigint"
HISTORY_SCHEMA = (
    f"{BATCH_SCHEMA}, effective_date date, end_date date, is_current boolean"
)


def current(key, club, since=EARLIER, name="A"):
    return key, name, club, since, None, True


def closed_version(key, club, since=EARLIER, until=TODAY, name="A"):
    return key, name, club, since, until, False


def create_batch_df(spark, *key_club_pairs, name="A"):
    return create_df(
        spark, [(key, name, club) for key, club in key_club_pairs], BATCH_SCHEMA
    )


def create_history_df(spark, *versions):
    return create_df(spark, list(versions), HISTORY_SCHEMA)


def day(number):
    return EARLIER + timedelta(days=number)


MERGE_CASES = {
    "empty history": (
        [],
        [(1, 131), (2, 418)],
        [current(1, 131, TODAY), current(2, 418, TODAY)],
    ),
    "changed key": (
        [current(1, 131), current(2, 418)],
        [(1, 583), (2, 418)],
        [closed_version(1, 131), current(1, 583, TODAY), current(2, 418)],
    ),
    "new key": (
        [current(1, 131)],
        [(1, 131), (3, 631)],
        [current(1, 131), current(3, 631, TODAY)],
    ),
    "unchanged key": ([current(1, 131)], [(1, 131)], [current(1, 131)]),
    "absent key": ([current(1, 131)], [], [current(1, 131)]),
    "null equals null": ([current(None, None)], [(None, None)], [current(None, None)]),
    "null against a value": (
        [current(None, 5)],
        [(None, None)],
        [closed_version(None, 5), current(None, None, TODAY)],
    ),
    "key that had left": (
        [closed_version(1, 5, until=day(9))],
        [(1, 5)],
        [closed_version(1, 5, until=day(9)), current(1, 5, TODAY)],
    ),
    "batch rows that disagree": (
        [current(1, 5), current(1, 5)],
        [(1, 5), (1, 6)],
        [
            closed_version(1, 5),
            closed_version(1, 5),
            current(1, 5, TODAY),
            current(1, 6, TODAY),
        ],
    ),
    "second change in a day": (
        [current(1, 5, TODAY)],
        [(1, 6)],
        [closed_version(1, 5, TODAY), current(1, 6, TODAY)],
    ),
}


@pytest.mark.parametrize(
    ("stored", "incoming", "expected"), MERGE_CASES.values(), ids=MERGE_CASES
)
def test_merge(spark, stored, incoming, expected):
    assert bag(
        merge(
            create_history_df(spark, *stored),
            create_batch_df(spark, *incoming),
            POLICY,
            TODAY,
        )
    ) == bag(expected)


def test_merge_ignores_changes_to_untracked_columns(spark):
    merged = merge(
        create_history_df(spark, current(1, 5)),
        create_batch_df(spark, (1, 5), name="B"),
        POLICY,
        TODAY,
    )
    assert bag(merged) == bag([current(1, 5)])


def test_merge_converts_unversioned_table_to_scd2(spark):
    merged = merge(
        create_batch_df(spark, (1, 5), (2, 5)),
        create_batch_df(spark, (1, 6)),
        POLICY,
        TODAY,
    )
    assert bag(merged) == bag(
        [closed_version(1, 5, TODAY), current(1, 6, TODAY), current(2, 5, TODAY)]
    )


def test_null_is_change_classifies_null_to_null_as_changed(spark):
    policy = replace(POLICY, null_is_change=True)
    history = create_history_df(spark, current(1, None), current(2, 5))
    classified = classify_keys(
        history, create_batch_df(spark, (1, None), (2, 5)), policy
    )
    assert bag(classified) == bag(
        [(1, "changed", True, 1, 1), (2, "unchanged", False, 1, 1)]
    )


def test_policy_supports_deduplication_and_custom_version_columns(spark):
    policy = replace(
        POLICY, order_by=("club",), columns=VersionColumns("since", "until", "live")
    )
    history = merge(
        None, create_batch_df(spark, (1, 5), (1, None), (1, 7)), policy, EARLIER
    )
    merged = merge(history, create_batch_df(spark, (1, 8), (1, 2)), policy, TODAY)
    assert merged.columns[-3:] == ["since", "until", "live"]
    assert bag(merged) == bag([closed_version(1, 7), current(1, 8, TODAY)])


def test_merge_avoids_join_explosion_on_duplicate_keys(spark):
    df = spark.range(200_000).selectExpr("1L AS id", "'A' AS name", "id AS club")
    assert merge(df, df, POLICY, TODAY).count() == 400_000


def test_merge_into_history_reports_key_counts_and_is_atomic_and_idempotent(
    spark, layer
):
    table = layer.table("history")
    assert merge_into_history(
        table, create_batch_df(spark, (1, 5), (1, 5), (2, 5)), POLICY, EARLIER
    ) == (2, 0)
    rows_before = bag(table.read())
    incoming = create_batch_df(spark, (1, 6), (2, 5), (3, 5))
    with pytest.raises(PySparkException):
        merge_into_history(table, with_failing_task(incoming), POLICY, TODAY)
    assert bag(table.read()) == rows_before

    assert merge_into_history(table, incoming, POLICY, TODAY) == (1, 1)
    rows_after = bag(table.read())
    assert merge_into_history(table, incoming, POLICY, LATER) == (0, 0)
    assert bag(table.read()) == rows_after


def test_merge_does_not_read_or_rewrite_previously_closed_versions(spark, layer):
    table = layer.table("history")
    for i in range(3):
        merge_into_history(
            table, create_batch_df(spark, (1, i), (2, 5)), POLICY, day(i)
        )
    closed_version_files = {
        Path(path): Path(path).read_bytes()
        for path in table.file_sizes()
        if "_settled=true" in path
    }
    for path in closed_version_files:
        # Temporarily corrupt the file so the next merge fails if it reads it.
        path.write_text("not Parquet")
    merge_into_history(table, create_batch_df(spark, (1, 3)), POLICY, day(3))
    for path, content in closed_version_files.items():
        path.write_bytes(content)
    versions = [closed_version(1, i, day(i), day(i + 1)) for i in range(3)]
    assert len(closed_version_files) == 2 and bag(table.read()) == bag(
        [*versions, current(1, 3, day(3)), current(2, 5)]
    )


def test_sparse_merge_rewrites_only_files_with_changed_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), compact_after=3)
    policy = replace(POLICY, sparse=True)
    merge_into_history(
        table,
        spark.range(100, numPartitions=10).selectExpr(
            "id", "'A' AS name", "5L AS club"
        ),
        policy,
        EARLIER,
    )
    files_before = table.file_sizes().keys()
    assert merge_into_history(
        table, create_batch_df(spark, (7, 6), (50, 5), (None, 5)), policy, TODAY
    ) == (1, 1)
    assert (
        len(files_before) == 10 and len(files_before - table.file_sizes().keys()) == 1
    )
    for key in (100, 101):
        merge_into_history(table, create_batch_df(spark, (key, 5)), policy, LATER)
    assert (
        len(table.file_sizes()) <= 2
        and table.read().count() == 104
        and audit_history(table.read(), ["id"]).isEmpty()
    )
    assert bag(table.read().filter("id = 7")) == bag(
        [closed_version(7, 5), current(7, 6, TODAY)]
    )


def test_history_table_compacts_and_supports_type_widening(spark, tmp_path):
    table = Table(spark, str(tmp_path), compact_after=2)
    clubs = [0, 1, 2, 3, 4, 5, 5.5]
    for i, club in enumerate(clubs):
        merge_into_history(
            table,
            create_batch_df(spark, (1, 0)).withColumn("club", F.col("club") + club),
            POLICY,
            day(i),
        )
        assert len(table.versions.paths()) <= 2
    assert [
        row.club for row in table.read().orderBy("effective_date").collect()
    ] == clubs
    assert audit_history(table.read(), ["id"]).isEmpty()


def test_repair_job_overwrites_history_and_preserves_null_key_versions(
    spark, tmp_path, layer
):
    invalid_df = create_history_df(
        spark,
        current(1, 5, day(0)),
        current(1, 6, day(2)),
        current(None, 7),
        current(None, 8),
    )
    invalid_df = invalid_df.withColumnsRenamed(
        {"id": "player_id", "club": "current_club_id"}
    )
    invalid_df = invalid_df.withColumns(
        {"position": F.lit("Attack"), "market_value_in_eur": F.lit(1)}
    )
    history_repair(
        spark, write_dataset(tmp_path, player_history=invalid_df), layer.path
    )
    stored = (
        layer.table("player_history").read().drop("position", "market_value_in_eur")
    )
    assert bag(stored) == bag(
        [
            closed_version(1, 5, day(0), day(2)),
            current(1, 6, day(2)),
            current(None, 7),
            current(None, 8),
        ]
    )


def test_tables_without_policy_or_tracked_columns_are_written_unchanged(spark, layer):
    batch = create_batch_df(spark, (1, 5))
    policies = {"versioned": POLICY, "untracked": replace(POLICY, tracked=())}
    merge_counts = apply_policies(
        layer,
        dict.fromkeys(["versioned", "untracked", "unlisted"], batch),
        policies,
        TODAY,
    )
    assert merge_counts == {"versioned": (1, 0), "untracked": None, "unlisted": None}
    versioned, untracked, unlisted = map(bag, layer.read(merge_counts).values())
    assert versioned == bag([current(1, 5, TODAY)])
    assert untracked == unlisted == bag(batch)


def test_close_removed_closes_current_versions_and_is_idempotent(spark):
    history = create_history_df(
        spark,
        current(1, 5),
        closed_version(1, 4),
        current(2, 5),
        current(3, 5),
        current(None, 5),
    )
    snapshot = create_df(
        spark,
        [(1, True), (1, False), (2, None), (None, False)],
        "id bigint, is_deleted boolean",
    )
    result = close_removed(history, snapshot, POLICY, TODAY)
    expected = [(*closed_version(1, 5), "deleted"), (*closed_version(3, 5), "absent")]
    assert bag(result) == bag(
        [
            *expected,
            *(
                (*row, None)
                for row in (closed_version(1, 4), current(2, 5), current(None, 5))
            ),
        ]
    )
    assert bag(close_removed(result, snapshot, POLICY, LATER)) == bag(result)


def test_roll_back_reverts_merge(spark):
    history = create_history_df(
        spark, closed_version(1, 4, until=day(5)), current(1, 5, day(5))
    )
    merged = merge(history, create_batch_df(spark, (1, 6), (2, 6)), POLICY, TODAY)
    restored = roll_back(merged, TODAY - timedelta(days=1))
    assert bag(restored.drop("reopened")) == bag(history)
    assert bag(restored.filter("reopened").select("club")) == bag([(5,)])
    assert bag(roll_back(merged, TODAY).drop("reopened")) == bag(merged)


def test_backfill_matches_incremental_daily_merges(spark, layer):
    choose = random.Random(1).choice
    rows = [
        (choose(range(12)), choose([1, 2, None]), day(choose(range(4))))
        for _ in range(60)
    ]
    observations = create_df(spark, rows, "id bigint, club bigint, seen date")
    policy = replace(POLICY, order_by=("club",))
    table = layer.table("history")
    for batch_date in map(day, range(4)):
        merge_into_history(
            table,
            observations.filter(observations.seen == batch_date).drop("seen"),
            policy,
            batch_date,
        )
    backfilled = backfill(observations, "seen", policy)
    assert bag(backfilled.drop("version")) == bag(table.read())
    assert audit_history(backfilled, ["id"]).isEmpty()


def test_audit_history_counts_violations_by_type(spark):
    history = create_history_df(
        spark,
        *(
            closed_version(1, 5, day(0), day(5)),
            closed_version(1, 5, day(5), day(5)),
            current(1, 5, day(5)),
        ),
        *(
            closed_version(2, 5, day(0), day(9)),
            closed_version(2, 5, day(1), day(2)),
            closed_version(2, 5, day(3), day(4)),
        ),
        *(current(2, 5, day(10)), current(None, 5), current(None, 5)),
        *(closed_version(3, 5, day(5), day(1)), (3, "A", 5, day(7), None, False)),
    )
    expected = [(2, 4, 1, 0, 0, 1, 2), (None, 2, 2, 0, 0, 0, 1), (3, 2, 0, 1, 1, 0, 0)]
    assert bag(audit_history(history, ["id"])) == bag(expected)


def test_as_of_lookups_match_brute_force_on_inconsistent_history(spark):
    choose = random.Random(2).choice
    end_dates = [None, *map(day, range(30)), *map(day, range(30))]
    versions = [
        (
            choose([0, 0, 0, 1, 2, 3, 4, 5, None]),
            "A",
            choose([1, 2, None]),
            day(choose(range(30))),
            choose(end_dates),
            True,
        )
        for _ in range(90)
    ]
    lookups = [(key, day(offset)) for key in range(7) for offset in range(-1, 32)]

    def find_expected_version(key, as_of):
        valid = [
            (v[3], v[2])
            for v in versions
            if v[0] == key and v[3] <= as_of and (v[4] is None or as_of < v[4])
        ]
        return max(
            valid,
            key=lambda version: (version[0], version[1] or 0),
            default=(None, None),
        )

    history = create_history_df(spark, *versions)
    events = create_df(
        spark,
        [*lookups, *lookups[:9], (None, day(5)), (0, None)],
        "id bigint, asked date",
    )
    joined = as_of_join(
        events, build_timeline(history, ["id"], ["club"]), ["id"], "asked", "valid_from"
    ).drop("valid_from")
    expected = [(*lookup, *find_expected_version(*lookup)) for lookup in lookups]
    assert bag(joined) == bag(
        [*expected, *expected[:9], (None, day(5), None, None), (0, None, None, None)]
    )

    snapshot_dates = [day(0), day(15), day(31)]
    snapshots = versions_as_of(
        history.dropna(subset=["id"]), ["id"], ["club"], snapshot_dates
    )
    assert bag(snapshots.select("id", "as_of", "effective_date", "club")) == bag(
        row for row in expected if row[1] in snapshot_dates and row[2]
    )


def test_repair_history_resolves_overlaps_and_fills_gaps(spark):
    history = create_history_df(
        spark,
        *(
            current(1, 5, day(0)),
            closed_version(1, 6, day(2), day(4)),
            closed_version(1, 7, day(6), day(6)),
            current(None, 5),
        ),
        *(
            closed_version(2, 5, day(0), day(1)),
            closed_version(2, 5, day(2), day(3)),
            (2, "A", 6, day(5), day(9), True),
        ),
    )
    repaired = repair_history(history, ["id"], ["name", "club"])
    first_key_versions = [
        closed_version(1, 5, day(0), day(2)),
        closed_version(1, 6, day(2), day(4)),
        current(1, 5, day(4)),
    ]
    assert bag(repaired) == bag(
        [
            *first_key_versions,
            closed_version(2, 5, day(0), day(5)),
            closed_version(2, 6, day(5), day(9)),
        ]
    )
    assert bag(repair_history(repaired, ["id"], ["name", "club"])) == bag(repaired)
