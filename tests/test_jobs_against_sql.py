"""Jobs that can be expressed in SQL match the result of the equivalent DuckDB query."""

import duckdb
import pytest

from stubatlas.plans.sql_statements import sql_statements
from stubatlas.sources.tables import SCHEMAS, table_location
from tests.support import assert_rows_equal, collect_rows

STATEMENTS = sql_statements()


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_job_matches_sql(job_results, request, tables, job):
    dataset = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_location(dataset.folder, name)).create_view(
                name
            )
        expected = connection.sql(STATEMENTS[job]).to_arrow_table()
    result = job_results(tables, job)
    assert result.column_names == expected.column_names
    assert_rows_equal(result, collect_rows(expected))
