"""Five-stage pipeline that turns raw documents into packed training sequences, persisting each stage's output.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. All stages except the last
preserve the input columns, including extra columns of any name. Texts are never truncated, rows with a null id are
processed like any other row, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import decontaminate
from touchline.llm.jaccard import drop_near_duplicates
from touchline.llm.language import filter_by_language, train_language_model
from touchline.llm.packing import pack_documents
from touchline.llm.queries import SEPARATOR_ID
from touchline.llm.secrets import redact_secrets
from touchline.llm.tokens import Vocabulary
from touchline.sources.dataset import read_table
from touchline.sources.tables import Layer


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in the dataset's documents table.

    Drops null, empty and letterless texts, as well as ties between languages. A null ``source`` contributes no evidence,
    and a row's own ``lang`` is not used as a feature. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Keeps the document with the smallest id in each group. Distinct texts sharing that id are all kept, and duplicate
    rows are kept once. Null and empty texts never match other documents.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the dataset's benchmark.

    Null or empty texts and items never match. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped; ``n_chars`` is null for null text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each piece to a 1,024-token training sequence.

    Null or empty text yields only the end token, duplicate rows are packed separately, and length ties are broken by id.
    """
    return pack_documents(docs, Vocabulary.load(SEPARATOR_ID))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output to a Parquet table named after its stage.

    Tables are written to ``work_dir``, which defaults to a new subdirectory of the shared directory. Rerunning with the
    same ``work_dir`` resumes from the first incomplete stage.
    """
    layer = Layer(spark, work_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (table := layer.table(name)).exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs
