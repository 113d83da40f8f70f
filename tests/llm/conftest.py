import pyarrow as pa
import pytest

from starloom.llm.documents import read_table


@pytest.fixture(scope="session", autouse=True)
def loaded_arrow() -> None:
    """Trigger Arrow's lazy pandas import so it does not count against a Hypothesis deadline."""
    pa.array([""])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> list:
    """Return the rows of the sample dataset's `documents` table."""
    return read_table(spark, sample_dir, "documents").collect()
