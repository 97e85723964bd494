"""An exact Jaccard self-join of distinct shingle sets by prefix filtering (PPJoin+; Xiao et al., 2011).

Sets are joined on their rarest shingles (the *prefix*), subject to the length and positional filters. Two
optimizations keep large groups of near-duplicates from exploding into one row per pair:

- Sets that share a hot prefix shingle are bucketed into *cells* of bounded size, and every other set gets its own
  cell. The join produces cell pairs. A task applies the filters, plus the suffix filter, to the members of a cell pair
  and verifies the remaining candidates. Each pair of sets belongs to one cell pair, so it is verified at most once.
- When very many sets share a prefix shingle, each is compared with the most typical one, the *centre*. Sets close to
  it form a cluster (a *family*) whose links need no further comparison. Cells of the same family are never paired.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import parent_indices, concat_ranges
from touchline.llm.documents import hash_bucket
from touchline.llm.frequencies import BLOCK_BYTES, HASH_BITS
from touchline.llm.set_filters import PrefixIndex, ShingleSet
from touchline.llm.tasks import Columns, map_partitions
from touchline.operators.keys import lookup
from touchline.sources.workspace import Materializer

# Added to each set's size when sizing cells, to bound the number of tiny sets per cell.
_PER_SET_OVERHEAD = 100
_NO_FAMILY = b""


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    The other settings only affect performance. ``block_bytes`` is the amount of text a task profiles at a time.
    ``crowd`` and ``family`` are the number of sets that must share a prefix shingle to be bucketed into cells and
    to be considered for a family, respectively. ``cell_shingles`` is the target number of shingles per cell.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    crowd: int = 4
    family: int = 500
    cell_shingles: int = 32_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)


def _unpack_sets(batch: pa.RecordBatch, column_prefix: str = "") -> list[ShingleSet]:
    return list(
        map(
            ShingleSet.unpack,
            batch[f"{column_prefix}size"].to_pylist(),
            batch[f"{column_prefix}tokens"].to_pylist(),
        )
    )


def _list_prefixes(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[Columns]:
    for batch in batches:
        sets = _unpack_sets(batch)
        prefixes = [shingle_set.prefix(ratio) for shingle_set in sets]
        lengths = np.array([len(shingle_set.tokens) for shingle_set in sets])
        prefix_lengths = np.fromiter(map(len, prefixes), np.int64)
        typicality = np.array(
            [
                (shingle_set.tokens >> HASH_BITS).sum() / shingle_set.size
                for shingle_set in sets
            ]
        )
        row_idx = parent_indices(prefix_lengths)
        set_columns = batch.select(["fingerprint", "size"]).take(row_idx).columns
        remaining = lengths[row_idx] - concat_ranges(0, prefix_lengths)
        suffix_lengths = (lengths - prefix_lengths)[row_idx]
        yield [
            np.concatenate(prefixes),
            *set_columns,
            remaining,
            suffix_lengths,
            typicality[row_idx],
        ]


def _meets_threshold(overlap: Column, total_size: Column, ratio: Fraction) -> Column:
    """Check whether two sets with combined size ``total_size`` and ``overlap`` shared shingles meet the threshold."""
    numerator, denominator = ratio.as_integer_ratio()
    return overlap * (numerator + denominator) >= total_size * numerator


def _build_prefix_entries(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per set and prefix ``token``, for tokens in more than one prefix (counted in ``sharers``).

    ``remaining`` counts the set's tokens from that position on, and ``suffix`` those after the prefix. ``typicality``
    is the set's mean frequency class. ``viable`` is true if enough tokens remain to match the smallest set that
    shares the token.
    """
    schema = "token bigint, fingerprint binary, size bigint, remaining bigint, suffix bigint, typicality double"
    entries = map_partitions(sets, partial(_list_prefixes, ratio=ratio), schema)
    token_stats = entries.groupBy("token").agg(
        F.count("*").alias("sharers"), F.min("size").alias("smallest")
    )
    is_viable = _meets_threshold(
        F.col("remaining"), F.col("size") + F.col("smallest"), ratio
    )
    return lookup(
        entries, token_stats.filter(F.col("sharers") > 1), ["token"], "inner"
    ).withColumn("viable", is_viable)


def _filter_near_centre(
    batches: Iterator[pa.RecordBatch], closeness: Fraction
) -> Iterator[Columns]:
    for batch in batches:
        is_close = [
            candidate.reaches(centre, closeness)
            for candidate, centre in zip(
                _unpack_sets(batch), _unpack_sets(batch, "centre_")
            )
        ]
        yield batch.select(["fingerprint", "family", "copies"]).filter(
            pa.array(is_close)
        ).columns


def _assign_families(
    sets: DataFrame, hot_entries: DataFrame, closeness: Fraction, store: Materializer
) -> DataFrame:
    """Assign each set to the ``family`` of its hottest token's centre if their similarity is at least ``closeness``."""
    schema = "fingerprint binary, family binary, copies bigint"
    if hot_entries.isEmpty():
        return sets.sparkSession.createDataFrame([], schema).limit(0)
    centres = hot_entries.groupBy("token").agg(
        F.max(F.struct("typicality", "fingerprint"))["fingerprint"].alias("family")
    )
    family = F.max(F.struct("sharers", "family"))["family"].alias("family")
    candidates = store(
        lookup(hot_entries, centres, ["token"]).groupBy("fingerprint").agg(family)
    )
    centre_sets = sets.select("fingerprint", "size", "tokens").toDF(
        "family", "centre_size", "centre_tokens"
    )
    centre_sets = centre_sets.join(candidates, "family", "left_semi")
    pairs = lookup(
        sets.join(candidates, "fingerprint"), centre_sets, ["family"], "inner"
    )
    return store(
        map_partitions(pairs, partial(_filter_near_centre, closeness=closeness), schema)
    )


def _assign_cells(
    entries: DataFrame, families: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each set's ``family`` and ``cell``, hash-bucketing within the family or else within its hottest token.

    Sets without a viable token cannot match and get no cell, which avoids pairing pages that only share a template.
    """
    hottest_token = F.max(F.struct("sharers", "token"))
    hot_key = F.when(
        hottest_token["sharers"] >= config.crowd, F.hex(hottest_token["token"])
    ).alias("crowd")
    viable_sets = (
        entries.groupBy("fingerprint", "size")
        .agg(hot_key, F.bool_or("viable").alias("viable"))
        .filter("viable")
    )
    keyed_sets = viable_sets.join(families, "fingerprint", "left").withColumn(
        "home", F.coalesce(F.hex("family"), "crowd")
    )
    num_cells = F.ceil(
        F.sum(F.col("size") + _PER_SET_OVERHEAD) / config.cell_shingles
    ).alias("cells")
    shared_cell = F.concat_ws(
        "/", "home", hash_bucket(F.col("cells"), "fingerprint")
    ).cast("binary")
    return lookup(
        keyed_sets, keyed_sets.groupBy("home").agg(num_cells), ["home"]
    ).select(
        "fingerprint",
        F.coalesce("family", F.lit(_NO_FAMILY)).alias("family"),
        F.when(F.isnull("home"), F.col("fingerprint"))
        .otherwise(shared_cell)
        .alias("cell"),
    )


def _find_candidate_cell_pairs(
    entries: DataFrame, ratio: Fraction, store: Materializer
) -> DataFrame:
    """Return the cell pairs that share a prefix token and whose min/max statistics pass the filters.

    For each token, a cell is joined to the other families first and then to their cells, so the join never
    generates pairs within a family.
    """
    postings = store(
        entries.groupBy("token", "family", "cell").agg(
            F.count("*").alias("sets"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("remaining").alias("remaining"),
            F.max("suffix").alias("suffix"),
        )
    )
    token_families = postings.select(
        "token", F.col("family").alias("partner")
    ).distinct()
    should_probe = (F.col("family") == _NO_FAMILY) | (
        F.col("family") < F.col("partner")
    )
    probes = lookup(postings, token_families, ["token"], "inner").filter(should_probe)

    numerator, denominator = ratio.as_integer_ratio()
    left, right = F.col("l.cell"), F.col("r.cell")
    keys_match = (F.col("l.token") == F.col("r.token")) & (
        F.col("l.partner") == F.col("r.family")
    )
    is_canonical_pair = (
        (F.col("l.family") < F.col("r.family"))
        | (left < right)
        | (left == right) & (F.col("l.sets") > 1)
    )
    length_filter = (
        F.least("l.largest", "r.largest") * denominator
        >= F.greatest("l.smallest", "r.smallest") * numerator
    )
    positional_bound = F.max(F.least("l.remaining", "r.remaining"))
    prefix_suffix_bound = F.count("*") + F.max(F.greatest("l.suffix", "r.suffix"))
    min_total_size = F.min(F.col("l.smallest") + F.col("r.smallest"))
    return (
        probes.alias("l")
        .join(postings.alias("r"), keys_match & is_canonical_pair & length_filter)
        .groupBy(left.alias("left_cell"), right.alias("right_cell"))
        .agg(
            _meets_threshold(
                F.least(positional_bound, prefix_suffix_bound), min_total_size, ratio
            ).alias("positions_fit")
        )
        .filter("positions_fit")
        .drop("positions_fit")
    )


def _plan_join(
    sets: DataFrame,
    config: SimilarityConfig,
    closeness: Fraction | None,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the family assignments (empty without ``closeness``) and the candidate cell pairs with their members."""
    sets = sets.filter(F.col("tokens").isNotNull())
    entries = store(_build_prefix_entries(sets, config.ratio))
    hot_entries = (
        entries.filter(F.col("sharers") >= config.family)
        if closeness
        else entries.limit(0)
    )
    families = _assign_families(sets, hot_entries, closeness, store)
    cell_assignments = store(_assign_cells(entries, families, config))
    cells = (
        sets.join(cell_assignments, "fingerprint")
        .groupBy("cell")
        .agg(F.collect_list(F.struct(*sets.columns)))
    )
    cell_pairs = _find_candidate_cell_pairs(
        entries.join(cell_assignments, "fingerprint"), config.ratio, store
    )
    for side in ("left", "right"):
        cell_pairs = lookup(
            cell_pairs, cells.toDF(f"{side}_cell", side), [f"{side}_cell"], "inner"
        )
    return families, cell_pairs


def _verify_candidates(
    batch: pa.RecordBatch, ratio: Fraction
) -> Iterator[tuple[list[dict], dict]]:
    """Yield each cell pair's members and a mapping from probe index to matching member indices and similarities."""
    for cell_pair in (row.as_py() for row in batch.to_struct_array()):
        num_indexed = len(cell_pair["right"])
        is_self_pair = cell_pair["left_cell"] == cell_pair["right_cell"]
        members = (
            cell_pair["right"]
            if is_self_pair
            else cell_pair["right"] + cell_pair["left"]
        )
        sets = [
            ShingleSet.unpack(member["size"], member["tokens"]) for member in members
        ]
        index = PrefixIndex(sets[:num_indexed], ratio)
        probe_indices = range(1 if is_self_pair else num_indexed, len(sets))
        yield members, {
            probe_idx: index.links(sets[probe_idx], probe_idx)
            for probe_idx in probe_indices
        }


def _summarise_links(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[Columns]:
    """Reduce each cell pair's links to one row per linked set, with its component root and linked document count."""
    for batch in batches:
        rows = []
        for members, links in _verify_candidates(batch, ratio):
            fingerprints = [member["fingerprint"] for member in members]
            copies = np.array([member["copies"] for member in members])
            roots, degrees = np.arange(len(members)), np.zeros(len(members), np.int64)
            for probe_idx, (matches, _) in links.items():
                degrees[probe_idx] += copies[matches].sum()
                degrees[matches] += copies[probe_idx]
                merged_roots = list({roots[probe_idx], *roots[matches].tolist()})
                roots[np.isin(roots, merged_roots)] = min(
                    merged_roots, key=fingerprints.__getitem__
                )
            rows += [
                (fingerprints[idx], fingerprints[roots[idx]], degrees[idx])
                for idx in np.flatnonzero(degrees)
            ]
        if rows:
            yield list(map(list, zip(*rows)))


def _list_links(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[Columns]:
    for members, links in (
        verified for batch in batches for verified in _verify_candidates(batch, ratio)
    ):
        ids = pa.array([member["representative"] for member in members], pa.int64())
        matches, scores = zip(*links.values())
        probe_indices = np.repeat(list(links), list(map(len, matches)))
        yield [
            ids.take(probe_indices),
            ids.take(np.concatenate(matches)),
            np.concatenate(scores),
        ]


def build_connectivity_edges(
    sets: DataFrame, config: SimilarityConfig, count_links: bool, store: Materializer
) -> DataFrame:
    """Return edges between fingerprints ``a`` and ``b`` with the same connected components as the similarity graph.

    With ``count_links``, summing ``n`` by ``a`` gives the total ``copies`` of the sets linked to ``a``. The family
    radius is then half the maximum Jaccard distance, so all members of a family link by the triangle inequality.
    """
    ratio = config.ratio
    families, cell_pairs = _plan_join(
        sets, config, (1 + ratio) / 2 if count_links else ratio, store
    )
    families_with_totals = lookup(
        families,
        families.groupBy("family").agg(F.sum("copies").alias("documents")),
        ["family"],
    )
    verified_edges = map_partitions(
        cell_pairs,
        partial(_summarise_links, ratio=ratio),
        "a binary, b binary, n bigint",
    )
    return verified_edges.union(
        families_with_totals.select(
            "fingerprint", "family", F.col("documents") - F.col("copies")
        )
    )


def find_similar_pairs(
    sets: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return each similar pair once: the ``representative`` ids as ``a`` and ``b``, and their ``jaccard`` similarity."""
    _, cell_pairs = _plan_join(sets, config, None, store)
    return map_partitions(
        cell_pairs,
        partial(_list_links, ratio=config.ratio),
        "a bigint, b bigint, jaccard double",
    )
