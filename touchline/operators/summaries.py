"""Small summary reports aggregated from large tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.keys import union_all

# One report row: aggregate expressions and literals, in schema order.
ReportRow = Sequence[Column | str | int | None]


def summarise(
    table: DataFrame, schema: str, report_rows: Iterable[ReportRow]
) -> DataFrame:
    """Compute any number of report rows in a single pass. Every row is returned even if the table is empty."""
    row_type = StructType.fromDDL(schema)
    report = table.agg(
        F.array(
            *(F.struct(*map(F.lit, row)).cast(row_type) for row in report_rows)
        ).alias("rows")
    )
    return report.select(F.inline_outer("rows"))


def union_reports(reports: Iterable[DataFrame], schema: str) -> DataFrame:
    """Union the reports, or return an empty DataFrame with ``schema`` if there are none."""
    reports = list(reports)
    return (
        union_all(reports)
        if reports
        else SparkSession.active().createDataFrame([], schema)
    )
