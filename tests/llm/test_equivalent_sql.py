"""Tests that corpus reports fully expressible in SQL match their equivalent queries."""

import pytest

from tests.support import assert_matches_sql, sample_data_dir, connect_duckdb
from touchline.equivalent_sql import equivalent_sql
from touchline.llm.queries import repeated_passages, similar_documents


@pytest.mark.parametrize("report", [repeated_passages, similar_documents])
def test_report_matches_equivalent_sql(spark, report):
    sf_dir = sample_data_dir("sf0.01")
    assert_matches_sql(
        report(spark, sf_dir), connect_duckdb(sf_dir), equivalent_sql(report.__name__)
    )
