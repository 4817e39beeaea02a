"""Fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.made_up import (
    generate_edge_case_estate,
    generate_edge_case_ledger,
    write_extracts,
)
from tierhouse.session import build_session

# Allocating new memory is slow on virtual machines, so pre-touch the heap at JVM startup.
JAVA_OPTIONS = "-XX:InitialRAMPercentage=10 -XX:+AlwaysPreTouch -XX:+UseParallelGC"


def sample_dir(name: str) -> str:
    """Return the path to a sample dataset, or skip the test if it is unavailable."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    dataset_dir = Path(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not dataset_dir.exists():
        pytest.skip("no copy of the extracts with odd rows")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "odd", "awkward", "empty"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "awkward":
        return write_extracts(
            tmp_path_factory.mktemp("awkward"),
            **generate_edge_case_estate(),
            **generate_edge_case_ledger(),
        )
    if request.param == "empty":
        return write_extracts(tmp_path_factory.mktemp("empty"))
    return sample_dir(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
