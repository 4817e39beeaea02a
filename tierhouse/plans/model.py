"""Models, and projects of models that read each other."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame

from tierhouse.errors import ConfigurationError
from tierhouse.functions.naming import STAGING, VIEW_ROW_LIMIT, get_model_role
from tierhouse.operators.checks import Suite
from tierhouse.plans.context import RunContext

BuildFunction = Callable[
    [Mapping[str, DataFrame], RunContext, DataFrame | None], DataFrame
]


@dataclass(frozen=True)
class Model:
    """A named transformation of sources and other models.

    ``build`` takes the inputs by name, the run, and the model's own stored rows. The last is None
    unless the model is incremental and has been loaded before.
    """

    name: str
    inputs: Sequence[str]
    build: BuildFunction
    tags: Sequence[str] = ()
    materialized: str | None = None
    unique_key: Sequence[str] = ()
    partition_by: str | None = None

    def evaluate(
        self,
        read: Callable[[str], DataFrame],
        run: RunContext,
        this: DataFrame | None = None,
    ) -> DataFrame:
        """Give the model's rows over the inputs that ``read`` finds by name."""
        return self.build({name: read(name) for name in self.inputs}, run, this)

    def materialization(
        self,
        row_counts: Mapping[str, int] | None = None,
        view_row_limit: int = VIEW_ROW_LIMIT,
    ) -> str:
        """Choose how to publish: by override, else by role, storing staging over large sources."""
        if self.materialized:
            return self.materialized
        role = get_model_role(self.name)
        largest = max(
            ((row_counts or {}).get(name, 0) for name in self.inputs), default=0
        )
        return (
            "table"
            if role is STAGING and largest > view_row_limit
            else role.materialization
        )


def model(**settings: object) -> Callable[[Callable[..., DataFrame]], Model]:
    """Make a model of a function whose parameters are named after what it reads.

    Two names are special: ``run`` receives the run's context, and ``this`` the model's own stored
    rows. ``settings`` are the other fields of ``Model``.
    """

    def declare(function: Callable[..., DataFrame]) -> Model:
        parameters = list(inspect.signature(function).parameters)

        def build(
            inputs: Mapping[str, DataFrame], run: RunContext, this: DataFrame | None
        ):
            available = {**inputs, "run": run, "this": this}
            return function(*(available[name] for name in parameters))

        inputs = [name for name in parameters if name not in ("run", "this")]
        return Model(function.__name__, inputs, build, **settings)

    return declare


class Project:
    """Models with their data tests. An input that is none of the models is a source."""

    def __init__(self, models: Iterable[Model], checks: Suite | None = None) -> None:
        self._by_name: dict[str, Model] = {}
        for one in models:
            if self._by_name.setdefault(one.name, one) is not one:
                raise ConfigurationError(f"two models are named {one.name}")
        inputs = {name for one in self._by_name.values() for name in one.inputs}
        self.sources = sorted(inputs - self._by_name.keys())
        self.checks = {name: (checks or {}).get(name, ()) for name in self._by_name}

    @cached_property
    def models(self) -> list[Model]:
        """The models, each after those that it reads."""
        graph = TopologicalSorter(
            {name: one.inputs for name, one in self._by_name.items()}
        )
        try:
            return [
                self._by_name[name]
                for name in graph.static_order()
                if name in self._by_name
            ]
        except CycleError as error:
            cycle = " -> ".join(error.args[1])
            raise ConfigurationError(f"models form a cycle: {cycle}") from error

    def tagged(self, tag: str) -> Project:
        """Keep the models of an entity and those that they need. Faults elsewhere don't matter."""
        pending = [name for name, one in self._by_name.items() if tag in one.tags]
        if not pending:
            raise ConfigurationError(f"no model has the tag {tag}")
        needed: dict[str, Model] = {}
        while pending:
            name = pending.pop()
            if name in self._by_name and name not in needed:
                needed[name] = self._by_name[name]
                pending += needed[name].inputs
        return Project(needed.values(), self.checks)

    def downstream_of(self, sources: Collection[str]) -> dict[str, int]:
        """Give each model that needs one of ``sources`` its fewest links from them."""
        distance = dict.fromkeys(sources, 0)
        for one in self.models:
            if upstream := [distance[name] for name in one.inputs if name in distance]:
                distance[one.name] = min(upstream) + 1
        return {name: links for name, links in distance.items() if links}
