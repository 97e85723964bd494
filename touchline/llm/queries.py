"""Queries that run each operator on a dataset's full ``documents``, ``pages`` or ``embeddings`` table.

Results that would reproduce the corpus are reduced to counts and hashes, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import null_to_zero
from touchline.llm.decontamination import find_contamination
from touchline.llm.jaccard import jaccard_groups
from touchline.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
    train_language_model,
)
from touchline.llm.licenses import find_licenses
from touchline.llm.neighbours import nearest_neighbours
from touchline.llm.packing import pack_documents
from touchline.llm.secrets import BASE_PATTERNS, find_secrets
from touchline.llm.set_join import SimilarityConfig
from touchline.llm.sharding import read_shards, reshard
from touchline.llm.substrings import SubstringDedupConfig, remove_duplicate_spans
from touchline.llm.token_matrices import list_segments, write_token_matrices
from touchline.llm.tokens import Vocabulary
from touchline.sources.dataset import read_table, read_tables
from touchline.sources.workspace import resolve_work_dir

# The token id that ends a document in packing plans, and the default vocabulary's end-of-text token id.
SEPARATOR_ID = 2
END_OF_TEXT_ID = 50256


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least half of a benchmark item, regardless of passage order."""
    matches = find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )
    tile_cols = {
        "n_tiles": F.size("tiles"),
        "longest_tile": F.array_max("tiles.length"),
        "tiles": F.to_json("tiles"),
    }
    return matches.withColumns(tile_cols)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a hash of the base-pattern findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    base_secrets = filter_by_kind(*BASE_PATTERNS)
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(base_secrets)).cast("bigint").alias("n_confirmed"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels, with the count and positions of its MIT, Apache and GPL mentions."""
    base_detections = F.filter("detections", lambda detection: detection["base"])
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_detections["start"]).cast("bigint").alias("last_word"),
        F.array_join(
            F.array_sort(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_token_matrices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token id matrices and return the location of each document piece."""
    path = f"{resolve_work_dir(spark, work_dir)}/token_matrices"
    docs = read_table(spark, data_dir, "documents")
    return list_segments(
        write_token_matrices(docs, path, Vocabulary.load(END_OF_TEXT_ID))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a previously seen 20-word span, and hash the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), SubstringDedupConfig(min_words=20)
    )
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the document labels and predict the language of each page (``page_id``) and document (``doc_id``)."""
    docs, pages = read_tables(spark, data_dir, "documents", "pages")
    page_evidence = extract_page_evidence(pages).withColumnRenamed("key", "page_id")
    doc_evidence = (
        extract_document_evidence(docs)
        .withColumn("doc_id", F.col("key.doc_id"))
        .drop("key")
    )
    evidence = page_evidence.unionByName(
        doc_evidence, allowMissingColumns=True
    ).withColumn("key", F.struct("doc_id", "page_id"))
    return (
        identify_languages(evidence, train_language_model(docs))
        .select("key.*", "*")
        .drop("key")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and edge count (Jaccard similarity >= 0.9 on three-word shingles)."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.9)
    ).drop("key")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100; ``score`` is the distance."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0)
    ).withColumnRenamed("distance", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token training sequences and return the location of each piece."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load(SEPARATOR_ID)
    )


def resharded_documents(
    spark: SparkSession,
    input_path: str,
    num_shards: int = 16,
    work_dir: str | None = None,
) -> DataFrame:
    """Reshard a dataset into shards of equal byte size and return each stored document's location and checksum."""
    output_path = f"{resolve_work_dir(spark, work_dir)}/shards"
    reshard(spark, input_path, output_path, num_shards)
    return read_shards(spark, output_path).select(
        "document.doc_id",
        "size",
        null_to_zero(F.crc32(F.col("document.text").cast("binary"))).alias(
            "text_crc32"
        ),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "rewritten",
    )
