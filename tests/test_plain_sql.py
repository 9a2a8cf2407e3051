"""Compare each plan that has reference SQL with the result of running that SQL in DuckDB."""

from datetime import UTC, datetime
from importlib import resources

import duckdb
import pytest

from tests.compare import assert_rows_equal
from tests.payloads import SCHEMAS
from tillstream.plans.catalogue import discover_plans, load_reference_sql

SQL_PLAN_NAMES = sorted(
    file.stem for file in resources.files("tillstream.plans").glob("*.sql")
)


@pytest.mark.parametrize("name", SQL_PLAN_NAMES)
def test_plan_matches_reference_sql(spark, data_dir, name):
    archive_path = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{archive_path}/{table}.parquet").create_view(
                table
            )
        reference = connection.sql(load_reference_sql(name))
        expected_rows = [
            [v.astimezone(UTC) if isinstance(v, datetime) else v for v in row]
            for row in reference.fetchall()
        ]
        actual_df = discover_plans()[name](spark, str(archive_path))
        assert actual_df.columns == reference.columns
    assert expected_rows
    assert_rows_equal(actual_df, expected_rows)
