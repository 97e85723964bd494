"""Exact edit-distance similarity join that avoids comparing all pairs.

A string split into ``k + 1`` segments keeps one intact under ``k`` edits, at nearly the same position (Pass-Join; Li,
Deng, Wang and Feng, 2011). Only strings that share such a segment are compared. If a bucket is oversized, as with a
common first name, the shared segment is removed and the remainder of each string is split again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.keys import lookup, semi_join, union_all, anti_join
from touchline.sources.workspace import materialize

BUCKET_SPLIT_THRESHOLD = 100


def find_fuzzy_links(
    df: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    split_threshold: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting ``id`` values with equal blocking keys and ``text`` within ``max_edits``.

    Ids with identical text are linked through their minimum id rather than pairwise, so the edges are
    intended as input to ``connected_components``.
    """
    text_keys = [*blocking_keys, "text"]
    distinct_texts = materialize(df.groupBy(*text_keys).agg(F.min("id").alias("b")))
    links = [
        lookup(df, distinct_texts, text_keys, "inner").select(
            F.col("id").alias("a"), "b"
        )
    ]

    entries = _split_buckets(
        _build_index_entries(distinct_texts, blocking_keys, max_edits), max_edits
    )
    while not (
        oversized_buckets := _find_oversized_buckets(
            entries, max_edits, split_threshold
        )
    ).isEmpty():
        oversized_buckets = materialize(oversized_buckets)
        links.append(
            _match_within_buckets(
                anti_join(entries, oversized_buckets, ["bucket"]), max_edits
            )
        )
        entries = _split_buckets(
            materialize(semi_join(entries, oversized_buckets, ["bucket"]).distinct()),
            max_edits,
        )
    links.append(_match_within_buckets(entries, max_edits))
    return union_all(links).filter(F.col("a") != F.col("b"))


def _build_index_entries(
    distinct_texts: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Index each string as a target at its own length, and as a probe at each length 0 to ``max_edits`` longer."""
    roles = [(False, 0), *((True, growth) for growth in range(max_edits + 1))]
    role = F.inline(
        F.array(
            *(F.struct(F.lit(is_probe), F.lit(growth)) for is_probe, growth in roles)
        )
    )
    size = F.length("text") + F.col("growth")
    return distinct_texts.select("*", role.alias("is_probe", "growth")).select(
        F.struct(
            F.struct(*blocking_keys).alias("block"), "text", F.col("b").alias("id")
        ).alias("owner"),
        "is_probe",
        F.xxhash64(*blocking_keys, size).alias("bucket"),
        F.col("text").alias("rest"),
        size.alias("size"),
    )


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a sub-bucket for each segment it could share, and remove that segment from ``rest``.

    Some segment ``p`` is unchanged, with at most ``p`` edits before it and ``max_edits - p`` after it, which
    bounds how far it can have shifted in a probe.
    """
    num_segments = max_edits + 1
    segment_shifts = [
        F.struct(F.lit(i), F.lit(shift))
        for i in range(num_segments)
        for shift in range(-i, i + 1)
    ]
    segment, shift, size, rest = map(F.col, ("part", "shift", "size", "rest"))
    start, end = (
        F.floor(size * boundary / num_segments).cast("int")
        for boundary in (segment, segment + 1)
    )
    is_valid = F.when(
        F.col("is_probe"), F.abs(F.length(rest) - size - shift) <= max_edits - segment
    ).otherwise(shift == 0)
    return (
        entries.select("*", F.inline(F.array(*segment_shifts)).alias("part", "shift"))
        .filter(is_valid & (start + shift >= 0) & (end + shift <= F.length(rest)))
        .select(
            "owner",
            "is_probe",
            F.xxhash64(
                "bucket", segment, F.substr(rest, start + shift + 1, end - start)
            ).alias("bucket"),
            F.concat(
                F.left(rest, start + shift), F.substr(rest, end + shift + 1)
            ).alias("rest"),
            (size - (end - start)).alias("size"),
        )
    )


def _find_oversized_buckets(
    entries: DataFrame, max_edits: int, threshold: int
) -> DataFrame:
    """Find buckets whose probe and target counts both exceed ``threshold`` and whose text is long enough to split."""
    min_side_count = F.least(F.count_if("is_probe"), F.count_if(~F.col("is_probe")))
    sizes_df = (
        entries.filter(F.col("size") > max_edits)
        .groupBy("bucket")
        .agg(min_side_count.alias("partners"))
    )
    return sizes_df.filter(F.col("partners") > threshold)


def _match_within_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    probes = entries.filter("is_probe").select("bucket", F.col("owner").alias("probe"))
    targets = entries.filter(~F.col("is_probe")).select(
        "bucket", F.col("owner").alias("target")
    )
    probe, target = F.col("probe"), F.col("target")
    return (
        probes.join(targets, "bucket")
        .filter((probe["id"] != target["id"]) & (probe["block"] == target["block"]))
        .filter(F.levenshtein(probe["text"], target["text"], max_edits) >= 0)
        .select(probe["id"].alias("a"), target["id"].alias("b"))
    )
