"""Shared helpers for document keys, corpus size estimation and hash partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.sources.workspace import materialize

KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"

# Per-row memory overhead on top of the text, so that a block of empty texts is also bounded.
_ROW_BYTES = 64


def normalise_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key(docs: DataFrame) -> Column:
    """Build a non-null composite key of id and text hash, which distinguishes texts with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("variant"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text``, so that other input columns cannot collide with an operator's own."""
    return docs.select(document_key(docs).alias("key"), normalise_text().alias("text"))


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the documents whose ``key`` appears in ``excluded``.

    The keys are materialized first so that Spark knows their size and, if they are small enough to broadcast, avoids
    shuffling the text.
    """
    keys = materialize(excluded.select("key").distinct())
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")


def estimate_corpus_bytes(texts: DataFrame) -> int:
    """Estimate the size of the texts in bytes when loaded as task batches."""
    return texts.agg(total(F.octet_length("text").cast("bigint") + _ROW_BYTES)).first()[
        0
    ]


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket id below ``num_buckets``. The assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))
