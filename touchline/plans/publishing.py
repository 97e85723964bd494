"""Publish Silver and Gold for downstream tools as plain Parquet at ``<target>/<layer>/<table>.parquet``."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs import job
from touchline.operators.keys import union_all
from touchline.operators.summaries import summarise
from touchline.plans.gold import GOLD_TABLES
from touchline.plans.silver import SILVER_TABLES, build_silver
from touchline.session import run_concurrently
from touchline.sources.dataset import first_snapshot, next_snapshot, with_lineage
from touchline.sources.publishing import publish_parquet
from touchline.sources.warehouse import Warehouse
from touchline.sources.workspace import resolve_work_dir

PUBLISHED = [
    *(("silver", name) for name in SILVER_TABLES),
    *(("gold", name) for name in GOLD_TABLES),
]
PUBLICATION_SCHEMA = "layer string, table_name string, row_count bigint, last_date date"


def publish_warehouse(warehouse: Warehouse, target: str) -> None:
    """Publish the warehouse's Silver and Gold tables. If any is missing, fail before overwriting anything."""
    spark, layers = warehouse.spark, warehouse.layers
    tables = run_concurrently(
        spark, lambda table_id: layers[table_id[0]].table(table_id[1]).read(), PUBLISHED
    )
    run_concurrently(
        spark,
        lambda table_id: publish_parquet(
            tables[table_id], f"{target}/{table_id[0]}", table_id[1]
        ),
        tables,
    )


def publish_snapshot(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    target: str,
    loaded_at: datetime,
) -> None:
    """Build and publish Silver directly from the six source tables, then Gold from the published Silver tables."""
    silver = build_silver(
        spark, {name: with_lineage(df, name, loaded_at) for name, df in sources.items()}
    )

    def publish_silver_and_gold(name: str) -> None:
        published = publish_parquet(silver[name], f"{target}/silver", name)
        for gold_name, (source, build) in GOLD_TABLES.items():
            if source == name:
                publish_parquet(build(published), f"{target}/gold", gold_name)

    run_concurrently(spark, publish_silver_and_gold, silver)


def describe_publication(spark: SparkSession, target: str) -> DataFrame:
    """Read each published table as plain Parquet and return its row count and latest ``date``, if it has one."""

    def summarise_table(table_id: tuple[str, str]) -> DataFrame:
        df = spark.read.parquet(f"{target}/{table_id[0]}/{table_id[1]}.parquet")
        last_date = F.max("date") if "date" in df.columns else None
        return summarise(df, PUBLICATION_SCHEMA, [(*table_id, F.count("*"), last_date)])

    return union_all(run_concurrently(spark, summarise_table, PUBLISHED).values())


@job
def publish_layers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish Silver and Gold for both loads in order as plain Parquet in ``work_dir``, and summarise the output."""
    target = resolve_work_dir(spark, work_dir)
    for read_snapshot in (first_snapshot, next_snapshot):
        publish_snapshot(
            spark, read_snapshot(spark, data_dir), target, datetime.now(UTC)
        )
    return describe_publication(spark, target)
