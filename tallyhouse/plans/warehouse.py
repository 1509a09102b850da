"""Build and access the catalog's models for one set of raw tables, stored under a single root directory."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from graphlib import TopologicalSorter
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import catalog
from tallyhouse.plans.incremental import build_fact_increment
from tallyhouse.session import configure_skew_handling, run_concurrently
from tallyhouse.settings import Settings
from tallyhouse.sources.raw import SOURCE_SCHEMAS, read_source
from tallyhouse.sources.scratch import new_output_path, materialize
from tallyhouse.sources.table import Table

log = logging.getLogger(__name__)

BUILD_TIME_COLUMN = "_updated_at"
RUN_NUMBER_COLUMN = "_written_in_run"


@dataclass
class Warehouse:
    """Builds models and provides access to them by name.

    Attributes:
        raw_dir: Directory containing the raw tables.
        root: Directory for materialized tables. If None, a new path in the cluster's shared directory is used.
        sources: DataFrames that override the raw tables of the same name.
    """

    spark: SparkSession
    raw_dir: str
    root: str | None = None
    settings: Settings = field(default_factory=Settings)
    sources: Mapping[str, DataFrame] = field(default_factory=dict)
    _frames: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        configure_skew_handling(self.spark)
        self.root = (
            str(self.root).rstrip("/")
            if self.root
            else new_output_path(self.spark, "warehouse")
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}")

    def new_output_folder(self, subdir: str) -> str:
        """Return a timestamped path under `<root>/<subdir>/` to avoid overwriting earlier output."""
        return f"{self.root}/{subdir}/{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"

    def frame(self, name: str) -> DataFrame:
        """Return a raw table or model. A model is read from its table if materialized, and computed otherwise."""
        if name in self.sources:
            return self.sources[name]
        if name not in self._frames:
            if name in SOURCE_SCHEMAS:
                self._frames[name] = read_source(self.spark, self.raw_dir, name)
            elif name in catalog.MATERIALIZABLE_MODELS and self.table(name).exists():
                self._frames[name] = self.table(name).read()
            else:
                self._frames[name] = self.derive(name)
        return self._frames[name]

    def frames(self, *names: str) -> list[DataFrame]:
        return [self.frame(name) for name in names]

    def derive(self, name: str) -> DataFrame:
        """Compute a model from its inputs, even if it is already materialized."""
        if name not in catalog.MODELS:
            raise ValueError(f"There is no model or raw table named {name!r}")
        model = catalog.MODELS[name]
        parameter_values = (
            getattr(self.settings, parameter) for parameter in model.parameters
        )
        return model.define(*self.frames(*model.inputs), *parameter_values)

    def precompute(self, *names: str, **columns_by_table: Sequence[str]) -> "Warehouse":
        """Materialize unbuilt tables to scratch storage for a job that will read them repeatedly.

        A table passed as a keyword argument is pruned to the listed columns for subsequent reads.
        """
        projections = dict.fromkeys(names, ("*",)) | columns_by_table
        missing_tables = [name for name in projections if not self.table(name).exists()]
        dfs = [self.frame(name).select(*projections[name]) for name in missing_tables]
        self._frames.update(
            zip(missing_tables, run_concurrently(self.spark, materialize, dfs))
        )
        return self

    def part(self, name: str) -> DataFrame:
        """Return one of the catalog's `INTERMEDIATE_MODELS`, or the mart containing it if that is materialized."""
        mart = next(
            mart for mart, model in catalog.MARTS.items() if name in model.inputs
        )
        return self.frame(mart if self.table(mart).exists() else name)

    def attributes(self, dimension: str) -> DataFrame:
        """Return the materialized dimension, falling back to its staging view, for callers that need no metrics."""
        return self.frame(
            dimension
            if self.table(dimension).exists()
            else catalog.DIMENSIONS[dimension].inputs[0]
        )

    def read(self, name: str, limit: int | None = None) -> DataFrame:
        """Read a table with an optional row limit. Raises `MissingTableError` if it hasn't been built."""
        df = self.table(name).read()
        return df if limit is None else df.limit(limit)

    def sql(self, statement: str, /, **parameters: Any) -> DataFrame:
        """Run Spark SQL, where `{name}` references a model or raw table and `:name` binds a named parameter."""
        tables = {
            name: self.frame(name)
            for _, name, _, _ in Formatter().parse(statement)
            if name
        }
        return self.spark.sql(statement, parameters, **tables)

    def create_views(self, *selection: str) -> None:
        """Register the selected models or groups as temporary views for `spark.sql`, named after each model."""
        for name in catalog.select(selection):
            self.frame(name).createOrReplaceTempView(name)

    def build(
        self, *selection: str, with_upstream: bool = False, full_refresh: bool = False
    ) -> "Warehouse":
        """Materialize the selected models or groups in dependency order. Staging models remain views.

        Dimensions and marts are overwritten. An existing fact table is upserted incrementally
        unless `full_refresh` is set.
        """
        tables = set(catalog.select(selection, with_upstream)) & set(
            catalog.MATERIALIZABLE_MODELS
        )
        built_at = self.settings.built_at or datetime.now(UTC)
        sorter = TopologicalSorter(
            {
                name: catalog.get_upstream_models(name) & tables
                for name in sorted(tables)
            }
        )
        sorter.prepare()
        while sorter.is_active():
            ready_tables = sorter.get_ready()
            try:
                run_concurrently(
                    self.spark,
                    lambda name: self._store(name, built_at, full_refresh),
                    ready_tables,
                )
            finally:
                self._forget(set(ready_tables))
            sorter.done(*ready_tables)
        return self

    def build_missing(self, *selection: str) -> "Warehouse":
        """Build only the selected tables that don't exist yet."""
        return self.build(
            *(
                name
                for name in catalog.select(selection)
                if not self.table(name).exists()
            )
        )

    def rebuild(self, name: str) -> DataFrame:
        """Fully refresh one table and return its contents."""
        return self.build(name, full_refresh=True).frame(name)

    def _store(self, name: str, built_at: datetime, full_refresh: bool) -> None:
        table = self.table(name)
        model = catalog.MATERIALIZABLE_MODELS[name]
        audit_columns = {BUILD_TIME_COLUMN: F.lit(built_at)}
        if name in catalog.FACTS:
            audit_columns[RUN_NUMBER_COLUMN] = F.lit(self.settings.run_number).cast(
                "long"
            )
        if name in catalog.FACTS and table.exists() and not full_refresh:
            increment_df = build_fact_increment(
                table, *self.frames(*model.inputs), self.settings.lookback_days
            )
            table.merge(increment_df.withColumns(audit_columns), ["order_id"])
        else:
            table.replace(self.derive(name).withColumns(audit_columns), model.layout)
        log.info("Built %s at %s", name, table.path)

    def _forget(self, changed_models: set[str]) -> None:
        for name in catalog.MODELS:
            if (
                name in changed_models
                or catalog.get_upstream_models(name) & changed_models
            ):
                self._frames.pop(name, None)
