"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated first, so each distinct set enters the join only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import null_to_zero
from touchline.llm.documents import document_key, select_keyed_texts
from touchline.llm.set_join import (
    SimilarityConfig,
    build_connectivity_edges,
    find_similar_pairs,
)
from touchline.llm.shingles import build_shingle_profiles
from touchline.operators.graphs import connected_components
from touchline.operators.keys import lookup
from touchline.sources.workspace import Materializer, materialize, scratch_tables


def _deduplicate_sets(
    docs: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle profile of every document, and one row per distinct non-empty shingle set."""
    texts = select_keyed_texts(docs)
    profiles = store(
        build_shingle_profiles(
            texts, similarity.shingle_words, similarity.ratio, similarity.block_bytes
        )
    )
    sets = (
        profiles.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(
            F.min("key.doc_id").alias("representative"),
            F.count("*").alias("copies"),
            F.min("tokens").alias("tokens"),
        )
    )
    return profiles.drop("tokens"), store(sets)


def jaccard_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Group documents into connected components of the similarity graph and count each document's links.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component),
    ``n_links`` (the number of other rows linked to it), ``representative_id`` (the smallest id with the same shingle
    set) and ``key``. Text is split on ASCII whitespace, with A-Z lowercased; shingles are compared by a 56-bit hash.

    In a large near-duplicate cluster, documents within half the distance threshold of the most typical member take
    linear time; the rest are compared pairwise. If ``count_links`` is False, ``n_links`` is omitted and the
    linear-time path covers the full distance threshold.

    Texts are not truncated. A text shorter than the shingle size forms one shingle; null, empty or blank texts have no
    links. The threshold is inclusive. Rows with null or duplicate ids are processed normally; a component with only
    null ids has a null ``component_id``. Other columns are ignored, and an empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as store:
        profiles, sets = _deduplicate_sets(docs, similarity, store)
        edges = store(build_connectivity_edges(sets, similarity, count_links, store))
        components = connected_components(edges).select(
            F.col("node").alias("fingerprint"), "component"
        )
        degrees = edges.groupBy(F.col("a").alias("fingerprint")).agg(
            F.sum("n").alias("linked")
        )
        sets = sets.drop("size", "tokens").join(
            components.join(degrees, "fingerprint", "left"), "fingerprint", "left"
        )
        sets = store(
            sets.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        min_ids = sets.groupBy("component").agg(
            F.min("representative").alias("smallest")
        )
        result = lookup(
            profiles, lookup(sets, min_ids, ["component"]), ["fingerprint"]
        ).select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("smallest", "key.doc_id").alias("component_id"),
            (null_to_zero(F.col("copies") - 1) + null_to_zero("linked")).alias(
                "n_links"
            ),
            F.coalesce("representative", "key.doc_id").alias("representative_id"),
            "key",
        )
        return materialize(result if count_links else result.drop("n_links"))


def jaccard_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every similar pair of distinct shingle sets as ``left_id``, ``right_id`` and ``jaccard``.

    Each set is identified by its ``representative_id``. Edge cases are handled as in ``jaccard_groups``. A cluster of
    mutually similar documents produces one row for every pair.
    """
    with scratch_tables(docs.sparkSession) as store:
        pairs = find_similar_pairs(
            _deduplicate_sets(docs, similarity, store)[1], similarity, store
        )
        sorted_ids = F.sort_array(F.array("a", "b"))
        return materialize(
            pairs.select(
                sorted_ids[0].alias("left_id"),
                sorted_ids[1].alias("right_id"),
                "jaccard",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_groups`` component, preserving all columns.

    Rows with the same id and text are deduplicated. Distinct texts are all kept if they tie on the smallest id or if
    every id in their component is null.
    """
    groups = jaccard_groups(docs, similarity, count_links=False)
    canonical_keys = groups.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select("key")
    keyed_docs = docs.select(
        document_key(docs).alias("key"), F.struct("*").alias("document")
    )
    return (
        keyed_docs.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )
