from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[2]


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    """Python workers import the package from here, wherever the tests are started."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(ROOT))
