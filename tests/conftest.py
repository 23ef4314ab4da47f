"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_archive
from tierflow.runtime.scratch import Workspace
from tierflow.runtime.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since tasks can also be retried on a cluster.
    session = build_session("tierflow tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the archives sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small archive of mostly edge-case values and return its path."""
    return str(write_edge_case_archive(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture(params=["table", "folder"])
def place(request, workspace, tmp_path):
    """Return a factory for new write targets, parametrized over catalog tables and directories."""
    if request.param == "table":
        return workspace.table
    return lambda name: str(tmp_path / "with space" / name)
