"""Parquet storage for the star schema, with atomic commits.

Each load writes to its own folders under ``loads/``. It is committed by a small manifest file
under ``releases/`` that lists the folders of every table, so readers never see a partial load and
a load never modifies the files they are reading.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from posixpath import basename, join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.concurrency import run_concurrently
from casebook.functions.dates import key_period
from casebook.sources.folders import (
    ProgressTracker,
    write_json_atomic,
    list_names,
    read_json,
)
from casebook.sources.outputs import replace_folders, replace_table
from casebook.sources.partitioned import Partitioning
from casebook.sources.tables import create_literal_df
from casebook.warehouse.keys import assert_keys_hold
from casebook.warehouse.star import DIMENSIONS, FACTS, TABLES, StarSchema, Table

# Partition fact and bridge rows by incident period so a merge rewrites only affected partitions.
BY_FACT_PERIOD = Partitioning("period", FACTS.id, key_period)

TableFolders = dict[str, list[str]]


class NotPublishedError(LookupError):
    """Raised when the warehouse has no published release to read."""


@dataclass(frozen=True)
class Release:
    """A committed snapshot of the warehouse: the loads it includes and each table's folders."""

    number: int
    loads: list[str]
    folders: TableFolders

    def without_periods(self, table: Table, periods: Sequence[int]) -> list[str]:
        """Return a table's folders, excluding the partitions for the given periods."""
        excluded_partitions = {f"{BY_FACT_PERIOD.name}={period}" for period in periods}
        return [
            folder
            for folder in self.folders[table.name]
            if basename(folder) not in excluded_partitions
        ]


class Load:
    """The staging directory of one load. Completed tables are never rewritten."""

    def __init__(self, warehouse: Warehouse, load_id: str):
        self.warehouse = warehouse
        self.id = load_id
        self.progress = ProgressTracker(warehouse.spark, self.path("progress"))

    def path(self, name: str) -> str:
        """Return the path of the named output of this load."""
        return join(self.warehouse.root, "loads", self.id, name)

    def base(self) -> Release:
        """Return the base release: the one that was current when this load first started."""
        return Release(
            **self.progress.once("base", lambda: asdict(self.warehouse.current()))
        )

    def write(self, builders: Mapping[Table, Callable[[], DataFrame]]) -> TableFolders:
        """Build and write the tables concurrently, skipping those already completed."""
        write_tasks = [
            partial(self.progress.once, table.name, partial(self._write, table, build))
            for table, build in builders.items()
        ]
        written_folders = run_concurrently(self.warehouse.spark, write_tasks)
        return {
            table.name: folders for table, folders in zip(builders, written_folders)
        }

    def _write(self, table: Table, build: Callable[[], DataFrame]) -> list[str]:
        df = build().select(
            *(F.col(name).cast(data_type) for name, data_type in table.types.items())
        )
        path = self.path(table.name)
        folder = join("loads", self.id, table.name)
        if table in DIMENSIONS:
            replace_table(df, path)
            return [folder]
        replace_folders(BY_FACT_PERIOD.arrange(df), path, BY_FACT_PERIOD.name)
        names = list_names(self.warehouse.spark, path)
        return [
            join(folder, name) for name in names if name.startswith(BY_FACT_PERIOD.name)
        ]


class Warehouse:
    """The star schema stored under ``root``. Load ids make every write idempotent."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        """Return whether any release has been published."""
        return bool(self._release_files())

    def current(self) -> Release:
        """Return the latest release."""
        if not (files := self._release_files()):
            raise NotPublishedError(
                f"No warehouse has been published under {self.root}"
            )
        return Release(**read_json(self.spark, join(self.root, "releases", files[-1])))

    def read(self, folders: TableFolders | None = None) -> StarSchema:
        """Read the latest release, or the tables in ``folders``, with their declared schemas."""
        folders = self.current().folders if folders is None else folders
        return {t: self._read(t, folders[t.name]) for t in TABLES if t.name in folders}

    def create(self) -> Warehouse:
        """Create the eight empty tables if the warehouse does not exist."""
        if not self.exists():
            self.reset()
        return self

    def reset(self) -> None:
        """Atomically truncate all eight tables. Surrogate keys restart at 1 on the next load."""
        load = Load(self, "empty")
        if self.exists() and self.current().loads == [load.id]:
            return

        def write_empty_tables() -> None:
            empty_dfs = {
                t.name: create_literal_df(self.spark, [], t.schema) for t in TABLES
            }
            write_tasks = [
                partial(replace_table, df, load.path(name))
                for name, df in empty_dfs.items()
            ]
            run_concurrently(self.spark, write_tasks)

        load.progress.once("tables", write_empty_tables)
        self.replace_with(
            load, {t.name: [join("loads", load.id, t.name)] for t in TABLES}
        )

    def copy_from(self, star: StarSchema, load_id: str) -> None:
        """Overwrite the warehouse with a copy of ``star``, preserving ids and key violations."""
        if not self.includes(load_id):
            load = Load(self, load_id)
            self.replace_with(
                load, load.write({t: partial(star.get, t) for t in TABLES})
            )

    def append(self, rows: StarSchema, load_id: str) -> None:
        """Append rows to the given tables, provided they violate no key constraint."""
        if not self.includes(load_id):
            load = Load(self, load_id)
            base_folders = load.base().folders
            self.extend_with(
                load, base_folders, load.write({t: partial(rows.get, t) for t in rows})
            )

    def includes(self, load_id: str) -> bool:
        """Return whether the current release already includes this load."""
        return self.exists() and load_id in self.current().loads

    def replace_with(self, load: Load, folders: TableFolders) -> None:
        """Publish a release containing only the given load's tables."""
        release_number = self.current().number + 1 if self.exists() else 1
        self._publish(Release(release_number, [load.id], folders))

    def extend_with(
        self, load: Load, retained_folders: TableFolders, added_folders: TableFolders
    ) -> None:
        """Validate the keys in ``added_folders`` and publish them with ``retained_folders``.

        Raises :class:`FileExistsError` if another load was published since this one started.
        """
        merged_folders = {
            name: folders + added_folders.get(name, [])
            for name, folders in retained_folders.items()
        }
        assert_keys_hold(self.read(merged_folders), self.read(added_folders))
        base = load.base()
        self._publish(Release(base.number + 1, [*base.loads, load.id], merged_folders))

    def _publish(self, release: Release) -> None:
        path = join(self.root, "releases", f"{release.number:09d}.json")
        write_json_atomic(self.spark, path, asdict(release))

    def _release_files(self) -> list[str]:
        names = list_names(self.spark, join(self.root, "releases"))
        return [name for name in names if name.endswith(".json")]

    def _read(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], table.schema)
        paths = [join(self.root, folder) for folder in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)
