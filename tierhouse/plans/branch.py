"""Validate a migration branch in an isolated schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tierhouse.errors import ConfigurationError
from tierhouse.plans.model import Project
from tierhouse.plans.runner import Runner, Sources
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.scratch import pinned, temporary_folder

BRANCH_PREFIX = "migrate/"


def parse_branch_entity(branch: str) -> str:
    """Extract the entity tag from a branch name such as ``migrate/dim_contract``."""
    if not branch.startswith(BRANCH_PREFIX):
        raise ConfigurationError(f"{branch} is not named {BRANCH_PREFIX}<entity>")
    return branch.removeprefix(BRANCH_PREFIX)


def validate_branch(
    spark: SparkSession, project: Project, sources: Sources, branch: str
) -> DataFrame:
    """Compile, build and test the branch's entity, and return the test results.

    Sources are never modified. All output goes to a temporary schema, which is dropped
    afterwards even if the build fails.
    """
    entity_project = project.tagged(parse_branch_entity(branch))
    environment = "ci_" + re.sub(r"\W", "_", branch, flags=re.ASCII)
    with temporary_folder(spark, environment) as root:
        runner = Runner(entity_project, sources, Warehouse(spark, root, environment))
        try:
            runner.compile()
            return pinned(runner.test(runner.run()))
        finally:
            runner.warehouse.withdraw()
