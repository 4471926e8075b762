import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def given_rows(given_tables):
    """Return a function that reads a provided table as a list of dicts, without Spark."""
    return lambda table_name: pq.read_table(
        f"{given_tables}/{table_name}.parquet"
    ).to_pylist()
