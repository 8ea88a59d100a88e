"""Each query with reference SQL returns the same rows as that SQL in DuckDB.

Run over the smallest tables and over the odd tables, which hold NULLs,
repeated rows and repeated keys.
"""

import pytest

from clinic_warehouse.plans import queries
from clinic_warehouse.reference_sql import reference_sql
from compare import diff, duckdb_rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    df = getattr(queries, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
