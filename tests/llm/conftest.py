import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table as a list of rows."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
