"""Stored warehouse tables that change together.

Rows are written to new folders ``{root}/{layer}/{table}/v={version}``, which no
reader knows yet. A commit then names them: one small file under
``{root}/_commits`` that lists, for every table it changes, the folders that
make up the table from now on, and the batches that were applied. So any number
of tables change at once, and a run that fails or stops in between leaves them
as they were.

A table may be one folder, or a first folder followed by later ones: appended
rows, or changes by key, where all rows of a key are those of the last folder
that has it. Readers merge them, and small folders are gathered as they pile up.
Everything goes through the DataFrame reader and writer, so the root may be any
file system that the cluster reaches. One process at a time should change a table.

Folders that a table no longer consists of stay until they are cleaned up. A
reader that needs them for longer says so in ``{root}/_readers``, where every
session sees it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = ("commit string, committed_at timestamp_ntz, layer string, table string, key string, folders array<string>, "
                  "sizes array<long>, feed string, batch string, lines_read long, lines_changed long, seconds double")
_READER_SCHEMA = "event string, reader string, until timestamp_ntz, folders array<string>"
#: Later folders that a table may have before they are gathered in one.
MOST_CHANGES = 8
#: Changes by key are merged into a new first folder when they hold more than this share of its rows.
REWRITE_SHARE = 0.25


@dataclass
class WriteResult:
    layer: str
    table: str
    version: str
    rows: int
    seconds: float


@dataclass(frozen=True)
class TableState:
    """The folders of a table, oldest first, their numbers of rows, and the key by which later ones replace earlier rows."""

    folders: tuple[str, ...]
    sizes: tuple[int, ...]
    key: str | None = None


def _missing(error: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error)


def _time_ordered() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, Change] = {}  # folders that this object wrote, and for which change

    def _table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")

    def snapshot(self) -> dict[tuple[str, str], TableState]:
        """What every stored table consists of now, all taken from the same moment."""
        try:
            latest = F.max_by(F.struct("folders", "sizes", "key"), "commit").alias("state")
            rows = self._commits().where("table is not null").groupBy("layer", "table").agg(latest).collect()
        except Exception as error:
            if _missing(error):
                return {}
            raise
        return {(row["layer"], row["table"]): TableState(tuple(row["state"]["folders"]), tuple(row["state"]["sizes"]), row["state"]["key"])
                for row in rows if row["state"]["folders"]}

    def batches(self) -> DataFrame:
        """One row per applied batch of changes, of those since its feed was last started afresh."""
        started = F.max(F.when(F.col("batch").isNull(), F.col("commit"))).alias("started")
        records = self._commits().where("feed is not null")
        return (records.join(F.broadcast(records.groupBy("feed").agg(started)), "feed")
                .where("batch is not null and (started is null or commit >= started)")
                .select("feed", "batch", "lines_read", "lines_changed", "seconds", "committed_at"))

    def applied(self, feed: str) -> set[str]:
        """The batches of a feed that are in the tables."""
        try:
            return {row["batch"] for row in self.batches().where(F.col("feed") == feed).select("batch").distinct().collect()}
        except Exception as error:
            if _missing(error):
                return set()
            raise

    def statement(self, layer: str, table: str, state: TableState) -> str:
        """SQL that reads a table in the given state."""
        folders = [f"parquet.`{self._table_dir(layer, table)}/v={folder}`" for folder in state.folders]
        if len(folders) == 1 or not state.key:
            return " UNION ALL ".join(f"SELECT * FROM {folder}" for folder in folders)
        key = f"`{state.key}`"
        changes = " UNION ALL ".join(f"SELECT *, {number} AS _change FROM {folder}" for number, folder in enumerate(folders[1:]))
        return (f"WITH changes AS ({changes}), latest AS (SELECT {key} AS _key, max(_change) AS _latest FROM changes GROUP BY {key}) "
                f"SELECT * FROM {folders[0]} AS first LEFT ANTI JOIN latest ON first.{key} <=> latest._key UNION ALL "
                f"SELECT * EXCEPT (_change) FROM changes LEFT SEMI JOIN latest ON {key} <=> latest._key AND _change = latest._latest")

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Change several tables at once: they are committed at the end, or not at all if an error is raised."""
        change = Change(self)
        try:
            yield change
            change.commit()
        finally:
            change.ended = True

    def write(self, df: DataFrame, layer: str, table: str) -> WriteResult:
        """Replace one table and commit it; returns the rows written."""
        start = time.monotonic()
        with self.change() as change:
            result = change.replace(df, layer, table)
        return replace(result, seconds=time.monotonic() - start)

    def current_version(self, layer: str, table: str) -> str | None:
        """Newest committed version of a table, None if it was never committed."""
        state = self.snapshot().get((layer, table))
        return state.folders[-1] if state else None

    def _current(self, layer: str, table: str) -> str:
        state = self.snapshot().get((layer, table))
        if state is None:
            raise FileNotFoundError(f"{layer}.{table} has no committed version under {self.root}")
        return self.statement(layer, table, state)

    def read(self, layer: str, table: str) -> DataFrame:
        """The newest committed version of a table."""
        return self.spark.sql(self._current(layer, table))

    def publish(self, layer: str, table: str, name: str | None = None) -> str:
        """Register the current version as a temporary view for ad-hoc SQL."""
        view = name or f"{layer}_{table}"
        self.read(layer, table).createOrReplaceTempView(view)
        return view

    def _name(self, layer: str, table: str, statement: str) -> str:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{table}` AS {statement}")
        return f"{layer}.{table}"

    def register(self, layer: str, table: str) -> str:
        """Name the current version ``layer.table`` in the session catalog. Readers find either the old or the new version."""
        return self._name(layer, table, self._current(layer, table))

    def attach(self) -> list[str]:
        """Name every stored table ``layer.table``, all as of one moment.

        A persistent metastore keeps the names; without one, a new session that
        knows only the root gets them back this way.
        """
        return [self._name(*place, self.statement(*place, state)) for place, state in sorted(self.snapshot().items())]

    def _folders(self, states: dict[tuple[str, str], TableState]) -> set[str]:
        return {f"{self._table_dir(*place)}/v={folder}" for place, state in states.items() for folder in state.folders}

    def _note_reader(self, reader: str, until: dt.datetime, folders: set[str]) -> None:
        row = (_time_ordered(), reader, until, sorted(folder.removeprefix(self.root) for folder in folders))
        self.spark.createDataFrame([row], _READER_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_readers")

    @contextmanager
    def reading(self, at_most: dt.timedelta = dt.timedelta(days=1)) -> Iterator[Reading]:
        """Read all tables as of one moment; clean-up spares them until the end, or for ``at_most`` if the reader is lost."""
        reader, now = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        states = None
        while states != (current := self.snapshot()):  # what was replaced before the note could be seen may be gone
            states = current
            self._note_reader(reader, now + at_most, self._folders(states))
        try:
            yield Reading(self, states)
        finally:
            self._note_reader(reader, now, set())

    def _being_read(self) -> set[str]:
        try:
            latest = F.max_by(F.struct("until", "folders"), "event").alias("latest")
            notes = self.spark.read.schema(_READER_SCHEMA).json(f"{self.root}/_readers").groupBy("reader").agg(latest)
            now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
            rows = notes.where(F.col("latest.until") > now).select(F.explode("latest.folders")).distinct().collect()
        except Exception as error:
            if _missing(error):
                return set()
            raise
        return {self.root + row[0] for row in rows}

    def _path(self, path: str):
        """A path and its file system, which may be any that Spark reads."""
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path, jvm_path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def versions(self, layer: str, table: str) -> list[str]:
        """The folders that a table has on disk, oldest first, current or not."""
        path, files = self._path(self._table_dir(layer, table))
        names = [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []
        return sorted(name.removeprefix("v=") for name in names if name.startswith("v="))

    def outdated(self) -> list[str]:
        """Folders of known tables that are neither current nor being read, whoever wrote them.

        Those of a change that another process is still writing are among
        them, so look at their age before removing any by hand.
        """
        places = self.snapshot()
        found = {f"{self._table_dir(*place)}/v={version}" for place in places for version in self.versions(*place)}
        ours = {folder for folder, change in self._written.items() if not change.ended}
        return sorted(found - ours - self._folders(self.snapshot()) - self._being_read())

    def clean_up(self) -> list[str]:
        """Delete outdated folders and remains of failed changes; returns what was deleted.

        Only folders that this object wrote are deleted; ``outdated`` lists those
        of earlier runs. Changes in progress and tables being read are spared.
        Names are moved to the newest versions first, so that they work throughout.
        """
        ended = [folder for folder, change in self._written.items() if change.ended]
        self.attach()
        spared = self._folders(self.snapshot()) | self._being_read()
        deleted = [folder for folder in ended if folder not in spared]
        for folder in deleted:
            path, files = self._path(folder)
            if files.exists(path) and not files.delete(path, True):
                raise OSError(f"could not delete {folder}")
            del self._written[folder]
        return deleted


@dataclass(frozen=True)
class Reading:
    """All tables as they were when a reader began."""

    store: TableStore
    states: dict[tuple[str, str], TableState]

    def read(self, layer: str, table: str) -> DataFrame:
        return self.store.spark.sql(self.store.statement(layer, table, self.states[layer, table]))


class Change:
    """Tables written but not yet committed. Its reads see what it has written so far."""

    def __init__(self, store: TableStore):
        self.store, self.spark = store, store.spark
        self.before = store.snapshot()
        self.states = dict(self.before)
        self._builds_on: set[tuple[str, str]] = set()
        self._batches: list[tuple] = []
        self.ended = False  # nothing more will be written or committed

    def _write(self, df: DataFrame, layer: str, table: str) -> WriteResult:
        start, version = time.monotonic(), _time_ordered()
        written, folder = Observation(f"write_{layer}_{table}_{version[-8:]}"), f"{self.store._table_dir(layer, table)}/v={version}"
        self.store._written[folder] = self
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(folder, compression="zstd")
        return WriteResult(layer, table, version, int(written.get["rows"]), time.monotonic() - start)

    def has(self, layer: str, table: str) -> bool:
        return (layer, table) in self.states

    def read(self, layer: str, table: str) -> DataFrame:
        if not self.has(layer, table):
            raise FileNotFoundError(f"{layer}.{table} has no committed version under {self.store.root}")
        return self.spark.sql(self.store.statement(layer, table, self.states[layer, table]))

    def replace(self, df: DataFrame, layer: str, table: str) -> WriteResult:
        """Put new contents in a table's place."""
        result = self._write(df, layer, table)
        self.states[layer, table] = TableState((result.version,), (result.rows,))
        return result

    def drop(self, layer: str, table: str) -> None:
        """Leave a table out from now on, if it is there."""
        self.states.pop((layer, table), None)

    def written(self, result: WriteResult) -> DataFrame:
        """The rows of one write."""
        return self.spark.read.parquet(f"{self.store._table_dir(result.layer, result.table)}/v={result.version}")

    def append(self, df: DataFrame, layer: str, table: str) -> WriteResult:
        """Add rows to a table, which is made if it isn't there."""
        return self._add(df, layer, table, None)

    def upsert(self, df: DataFrame, layer: str, table: str, key: str) -> WriteResult:
        """For each key in ``df``, put its rows in the place of all that the table has for the key."""
        return self._add(df, layer, table, key)

    def _add(self, df: DataFrame, layer: str, table: str, key: str | None) -> WriteResult:
        place = layer, table
        if len(self.states.get(place, TableState((), ())).folders) > 1 and self.states[place].key != key:
            self.replace(self.read(layer, table), layer, table)
        old = self.states.get(place, TableState((), ()))
        if old.folders:
            df = df.select(*self.read(layer, table).columns)
        result = self._write(df, layer, table)
        self._builds_on.add(place)
        if result.rows or not old.folders:
            self.states[place] = TableState((*old.folders, result.version), (*old.sizes, result.rows), key)
            self._gather(layer, table)
        return result

    def _gather(self, layer: str, table: str) -> None:
        """Merge changes into a new first folder if they are many rows, or into one folder of changes if they are many folders."""
        state = self.states[layer, table]
        if state.key and sum(state.sizes[1:]) > REWRITE_SHARE * state.sizes[0]:
            merged = self._write(self.read(layer, table), layer, table)
            self.states[layer, table] = TableState((merged.version,), (merged.rows,))
        elif len(state.folders) > MOST_CHANGES + 1:
            changes = replace(state, folders=state.folders[1:], sizes=state.sizes[1:])
            merged = self._write(self.spark.sql(self.store.statement(layer, table, changes)), layer, table)
            self.states[layer, table] = replace(state, folders=(state.folders[0], merged.version), sizes=(state.sizes[0], merged.rows))

    def started(self, feed: str) -> None:
        """Note that the tables were loaded afresh, so that no batch of the feed is in them."""
        self._batches.append((feed, None, None, None, None))

    def applied(self, feed: str, batch: str, lines_read: int, lines_changed: int, seconds: float) -> None:
        """Note that a batch is in the tables; it is recorded together with them."""
        self._batches.append((feed, batch, lines_read, lines_changed, seconds))

    def commit(self) -> None:
        changed = {place: state for place, state in self.states.items() if state != self.before.get(place)}
        changed |= {place: TableState((), ()) for place in self.before if place not in self.states}
        if not changed and not self._batches:
            return
        if self._builds_on:
            now = self.store.snapshot()
            if late := [place for place in self._builds_on if now.get(place) != self.before.get(place)]:
                raise RuntimeError(f"changed by another run meanwhile: {late}")
        commit, at = _time_ordered(), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(commit, at, *place, state.key, list(state.folders), list(state.sizes), *[None] * 5) for place, state in changed.items()]
        rows += [(commit, at, *[None] * 5, *batch) for batch in self._batches]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{self.store.root}/_commits")
