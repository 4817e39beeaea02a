"""Run a project: check its sources, publish models in dependency order, then run data tests."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tierhouse.errors import ConfigurationError, MissingTableError
from tierhouse.functions.naming import VIEW_ROW_LIMIT
from tierhouse.operators.checks import parent_tables, validate_suite, run_suite, verdict
from tierhouse.plans.context import RunContext
from tierhouse.plans.model import Model, Project
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources import files

log = logging.getLogger(__name__)


class Sources(Protocol):
    """Declared source tables, such as a folder of extracts or a bronze layer."""

    def exists(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class RunResult:
    """A run's published models, and each skipped model's distance from a missing source."""

    published: dict[str, DataFrame]
    skipped: dict[str, int]


@dataclass(frozen=True)
class Runner:
    """Builds a project into a warehouse.

    ``row_counts`` holds source sizes, used to materialize staging models over large sources as
    tables. Up to ``threads`` independent models are submitted to Spark concurrently.
    """

    project: Project
    sources: Sources
    warehouse: Warehouse
    context: RunContext = field(default_factory=RunContext)
    row_counts: Mapping[str, int] = field(default_factory=dict)
    view_row_limit: int = VIEW_ROW_LIMIT
    threads: int = 4

    def compile(self) -> None:
        """Raise if any table or column referenced by a model or test cannot be resolved.

        Models are built against empty sources, and nothing is written to the warehouse.
        """
        self._missing_sources(tolerate=False)
        tables = {
            name: self.sources.read(name).limit(0) for name in self.project.sources
        }
        for model in self.project.models:
            tables[model.name] = model.build(tables, self.context, None)
        validate_suite({**self._parent_sources(), **tables}, self.project.checks)

    def build(self) -> RunResult:
        """Publish all models, then test them."""
        run_result = self.run()
        self.test(run_result)
        return run_result

    def run(
        self,
        skip_missing: bool = False,
        keep: Collection[str] = (),
        stop_after: str | None = None,
    ) -> RunResult:
        """Publish each model once.

        A missing source fails the run before anything is built, unless ``skip_missing`` is set,
        in which case its downstream models are skipped. ``stop_after`` stops the run once that
        model is published. Tables in ``keep`` are reused instead of rebuilt, so passing
        ``finished_models()`` resumes a stopped run.
        """
        skipped = self.project.downstream_of(
            self._missing_sources(tolerate=skip_missing)
        )
        models = [model for model in self.project.models if model.name not in skipped]
        if not models:
            raise MissingTableError(
                "every model needs a source that has not been landed"
            )
        if stop_after is not None:
            names = [model.name for model in models]
            if stop_after not in names:
                raise ConfigurationError(
                    f"cannot stop after {stop_after}: it is not being built"
                )
            models = models[: names.index(stop_after) + 1]

        futures: dict[str, Future[DataFrame]] = {}

        def build_model(model: Model) -> DataFrame:
            for name in model.inputs:
                if name in futures:
                    futures[name].result()
            return self._publish(model, is_kept=model.name in keep)

        # Submitting in dependency order avoids deadlock: tasks only wait on tasks already started.
        with ThreadPoolExecutor(self.threads) as pool:
            for model in models:
                task = inheritable_thread_target(self.warehouse.spark)(build_model)
                futures[model.name] = pool.submit(task, model)
        return RunResult(
            {name: future.result() for name, future in futures.items()}, skipped
        )

    def test(self, run_result: RunResult) -> DataFrame:
        """Run the published models' data tests, then write and return the validation report."""
        suite = {name: self.project.checks[name] for name in run_result.published}
        required = parent_tables(suite) | {
            name for name, checks in suite.items() if checks
        }
        tables = {
            name: df for name, df in run_result.published.items() if name in required
        }
        report_df = run_suite({**self._parent_sources(), **tables}, suite)
        return write_validation(self.warehouse, report_df)

    def materialization(self, model: Model) -> str:
        """Return the materialization this runner uses for a model."""
        return model.materialization(self.row_counts, self.view_row_limit)

    def finished_models(self) -> list[str]:
        """List the models published by any attempt of this run."""
        return files.list_names(self.warehouse.spark, self._journal)

    @property
    def _journal(self) -> str:
        return f"{self.warehouse.folder('runs')}/{self.context.run_id}"

    def _publish(self, model: Model, is_kept: bool) -> DataFrame:
        materialization = self.materialization(model)
        if is_kept and materialization in ("table", "incremental"):
            log.info("keeping %s as stored", model.name)
            return self.warehouse.expose(model.name)

        log.info("publishing %s as %s", model.name, materialization)
        is_incremental = materialization == "incremental"
        existing_df = (
            self.warehouse.table(model.name).read_if_exists()
            if is_incremental
            else None
        )
        definition = partial(model.evaluate, self._read, self.context, existing_df)
        published_df = self.warehouse.publish(
            model.name,
            definition,
            materialization,
            model.unique_key,
            model.partition_by,
        )
        marker_path = f"{self._journal}/{model.name}"
        if not files.exists(self.warehouse.spark, marker_path):
            files.create_text(self.warehouse.spark, marker_path, materialization)
        return published_df

    def _read(self, name: str) -> DataFrame:
        return (
            self.sources.read(name)
            if name in self.project.sources
            else self.warehouse.ref(name)
        )

    def _missing_sources(self, tolerate: bool) -> list[str]:
        missing = [
            name for name in self.project.sources if not self.sources.exists(name)
        ]
        if missing and not tolerate:
            raise MissingTableError(
                f"source tables have not been landed: {', '.join(missing)}"
            )
        return missing

    def _parent_sources(self) -> dict[str, DataFrame]:
        """Read the sources referenced by relationship tests."""
        parents = parent_tables(self.project.checks) - set(self.project.checks)
        return {
            name: self.sources.read(name)
            for name in parents
            if self.sources.exists(name)
        }


def write_validation(warehouse: Warehouse, report_df: DataFrame) -> DataFrame:
    """Write a suite's results and overall status as JSON, and return the results."""
    stored_df = warehouse.write_report("validation", report_df)
    warehouse.write_report("validation_verdict", verdict(stored_df))
    return stored_df
