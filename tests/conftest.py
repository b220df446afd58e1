from __future__ import annotations

import os
from pathlib import Path

import pytest

from docktally import RateCard, get_session
from tests import awkward, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = get_session(os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def year_dir(data_root) -> str:
    """Dataset covering one year, with about 30,000 shipments and their invoices."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Dataset with the same tables but more nulls, duplicate rows and duplicate keys."""
    if not (data_root / "odd").is_dir():
        pytest.skip("the test data has no odd tables")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Synthetic dataset with many ties, edge-case values and heavily skewed keys."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset with a rate card but no shipments or invoices."""
    return samples.write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def card(spark, empty_dir) -> RateCard:
    return RateCard.read(spark, empty_dir)
