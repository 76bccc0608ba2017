"""The price store: tables, current feeds and job watermarks.

Data is never overwritten. An update writes new Parquet files and then commits a manifest that lists the
current files and any new watermarks, so its tables, feeds and watermarks all change atomically.
"""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.sql import all_not_null, comma_separated
from pricebook.operators.joins import restrict_to_keys
from pricebook.operators.mutations import (
    delete_by_keys,
    highest_id,
    is_existing_row,
    require_unique_keys,
)
from pricebook.runtime import run_in_parallel
from pricebook.sources.csv_feed import read_csv_feed, write_csv_feed
from pricebook.sources.feed_addresses import FeedPointers
from pricebook.sources.files import AtomicFolder
from pricebook.sources.manifest import ManifestLog
from pricebook.sources.schemas import (
    CLUSTER_COLUMNS,
    FEEDS,
    LEDGERS,
    PAIRED_FILES,
    PRICE_TABLES,
    STORE_TABLES,
)
from pricebook.sources.tables import (
    conform_to_schema,
    empty_table,
    read_snapshot_table,
    read_table,
    scratch_table,
    write_table,
)

Transform = Callable[[DataFrame], DataFrame]

_TABLES = STORE_TABLES | LEDGERS


class StoreView:
    """A read-only view of one version of the store.

    A table that no job has written yet falls back to ``snapshot`` (a directory or another store), or is
    empty if there is no snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        snapshot: "str | StoreView | None",
        outputs: Mapping[str, list[str]],
        marks: Mapping[str, str],
    ):
        self.spark = spark
        self.root = root
        self.snapshot = snapshot
        self.outputs = dict(outputs)
        self.marks = dict(marks)

    def paths(self, output: str) -> list[str]:
        """Return the file paths of a table such as ``tables/ship_to``, or the directory paths of any other output."""
        return [
            f"{self.root}/{relative_path}" for relative_path in self.outputs[output]
        ]

    def has_written(self, name: str) -> bool:
        """Return whether any job has written this table."""
        return f"tables/{name}" in self.outputs

    def table(self, name: str) -> DataFrame:
        """Read a store table with its declared schema."""
        if self.has_written(name):
            return self._read(name, self.outputs[f"tables/{name}"])
        if isinstance(self.snapshot, StoreView):
            return self.snapshot.table(name)
        if self.snapshot is None or name in LEDGERS:
            return self._read(name, [])
        return read_snapshot_table(self.spark, self.snapshot, name)

    def paired_table(self, name: str) -> DataFrame:
        """Union a table with its archive or dummy table, distinguished by a flag column as in a snapshot."""
        flag, paired_name = PAIRED_FILES[name]
        if isinstance(self.snapshot, str) and not (
            self.has_written(name) or self.has_written(paired_name)
        ):
            return read_table(self.spark, self.snapshot, name)
        primary_df = self.table(name).selectExpr("*", f"false AS {flag}")
        return primary_df.unionByName(
            self.table(paired_name).selectExpr("*", f"true AS {flag}")
        )

    def price_tables(self) -> dict[str, DataFrame]:
        """Return the list price, quote and dummy quote tables, keyed by table name."""
        return {name: self.table(name) for name in PRICE_TABLES}

    def feed(self, name: str) -> DataFrame:
        """Read the current delivery of a feed."""
        return read_csv_feed(self.spark, *self.paths(f"feeds/{name}"), FEEDS[name])

    def feed_addresses(self) -> FeedPointers:
        """Return the pointers that consumers use to locate the feeds."""
        return FeedPointers(self.spark, f"{self.root}/feeds")

    def rejected(self, name: str) -> DataFrame:
        """Read all source rows quarantined under this name, each tagged with its run's ``store_version``."""
        return self.spark.read.parquet(*self.paths(f"rejected/{name}"))

    def mark(self, job: str) -> datetime | None:
        """Return a job's watermark (the start time of its last successful run), or ``None`` if it has none."""
        return datetime.fromisoformat(self.marks[job]) if job in self.marks else None

    def frozen(self) -> "StoreView":
        """Return a point-in-time view that is unaffected by later updates."""
        return StoreView(self.spark, self.root, self.snapshot, self.outputs, self.marks)

    def _read(self, name: str, files: Sequence[str]) -> DataFrame:
        if not files:
            return empty_table(self.spark, _TABLES[name])
        return self.spark.read.schema(_TABLES[name]).parquet(
            *[f"{self.root}/{file}" for file in files]
        )


class Store(StoreView):
    """The latest committed version of the store under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, snapshot: str | StoreView | None = None
    ):
        self._manifests = ManifestLog(spark, f"{root}/manifests")
        self.version, manifest = self._manifests.latest()
        super().__init__(
            spark,
            root,
            snapshot,
            manifest.get("outputs", {}),
            manifest.get("marks", {}),
        )
        self._new_feeds: list[str] = manifest.get("new_feeds", [])

    @contextmanager
    def update(self) -> Iterator["Draft"]:
        """Yield a writable draft, and commit it if the block exits without an error."""
        # The previous update may have been interrupted after committing its feeds but before publishing them.
        self._publish_new_feeds()
        draft = Draft(self)
        yield draft
        self.save(draft)

    def save(self, draft: "Draft") -> None:
        """Commit the draft's outputs and watermarks, then update the feed pointers to its new deliveries."""
        manifest = {
            "outputs": draft.outputs,
            "marks": draft.marks,
            "new_feeds": draft.new_feeds,
        }
        self._manifests.add(draft.version, manifest)
        self.version, self.outputs, self.marks = (
            draft.version,
            dict(draft.outputs),
            dict(draft.marks),
        )
        self._new_feeds = draft.new_feeds
        self._publish_new_feeds()

    def _publish_new_feeds(self) -> None:
        if self._new_feeds:
            publish = self.feed_addresses().publish
            folders = {
                name: self.outputs[f"feeds/{name}"][0].removeprefix("feeds/")
                for name in self._new_feeds
            }
            run_in_parallel(
                self.spark,
                *[partial(publish, name, folder) for name, folder in folders.items()],
            )
        self._new_feeds = []


class Draft(StoreView):
    """An uncommitted update. It reads its own writes, which other readers cannot see until it is committed."""

    def __init__(self, store: Store):
        super().__init__(
            store.spark, store.root, store.snapshot, store.outputs, store.marks
        )
        self.version = store.version + 1
        self.new_feeds: list[str] = []
        self._highest_ids: dict[tuple, int | None] = {}
        self._finding_ids = threading.Lock()

    @contextmanager
    def update(self) -> Iterator["Draft"]:
        """Yield this draft, so that a nested job joins its parent's transaction."""
        yield self

    def highest_id(self, name: str) -> int | None:
        """Return the maximum surrogate ID in a price table, if any. The result is cached until the table changes."""
        with self._finding_ids:
            cache_key = (
                name,
                self.has_written(name),
                *self.outputs.get(f"tables/{name}", []),
            )
            if cache_key not in self._highest_ids:
                self._highest_ids[cache_key] = highest_id(
                    self.table(name), PRICE_TABLES[name]
                )
            return self._highest_ids[cache_key]

    def write(self, **tables: DataFrame) -> None:
        """Replace the contents of the named tables."""
        write_tasks = [
            partial(self._write_files, name, _cluster_for_write(name, df))
            for name, df in tables.items()
        ]
        files_per_table = run_in_parallel(self.spark, *write_tasks)
        self.outputs.update(
            {f"tables/{name}": files for name, files in zip(tables, files_per_table)}
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written."""
        return self.revise(
            name,
            lambda target_df: target_df.filter("false"),
            lambda target_df: target_df,
            adding=df,
        )

    def revise(
        self,
        name: str,
        filter_affected: Transform,
        apply_changes: Transform,
        adding: DataFrame | None = None,
    ) -> DataFrame:
        """Update or delete rows of a table, append ``adding``, and return the appended rows as written.

        Both transforms take existing rows: ``filter_affected`` selects those to change, and ``apply_changes`` returns
        the full result, including unchanged rows. Only files containing an affected row are rewritten (copy-on-write).
        """
        retained_files, added_files = run_in_parallel(
            self.spark,
            lambda: self._revised_files(name, filter_affected, apply_changes),
            lambda: (
                []
                if adding is None
                else self._added_files(name, _cluster_for_write(name, adding))
            ),
        )
        self.outputs[f"tables/{name}"] = retained_files + added_files
        return self._read(name, added_files)

    def replace(
        self, name: str, keys: DataFrame, key: Sequence[str], df: DataFrame
    ) -> DataFrame:
        """Delete rows matching ``keys``, which must be unique, then append ``df`` and return its rows as written."""
        return self.revise(name, *_build_delete_transforms(keys, key), adding=df)

    def merge(
        self,
        name: str,
        updates_df: DataFrame,
        key: Sequence[str],
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows into a price table and return them as written. Duplicate keys in the updates raise an error.

        A row that replaces existing rows inherits their surrogate ID, or the smallest if there are several. The
        updates are shuffled once and written directly to their final files, and only their keys are read back.
        ``within`` optionally lists the distinct values they can have in a subset of the key columns, so that a
        small update avoids shuffling unrelated existing rows.
        """
        id_column = PRICE_TABLES[name]
        target_df = candidates_df = self.table(name)
        if within is not None:
            candidates_df = restrict_to_keys(
                target_df, within, within.columns, unique=True
            )
        aggregates = {"kept_id": f"min({id_column})", "_copies": "count_if(_own)"}
        observation = Observation()
        matched_df = _add_aggregates_by_key(
            name,
            updates_df.drop(id_column),
            candidates_df.select(*key, id_column),
            key,
            **aggregates,
        )
        added_files = self._added_files(
            name,
            matched_df.observe(observation, F.expr("count_if(_copies > 1) AS repeats")),
        )
        written_df = self._read(name, added_files)
        if added_files and observation.get["repeats"]:
            require_unique_keys(written_df, key)
        replaced_keys_df = written_df.filter(
            is_existing_row(id_column, self.highest_id(name))
        ).select(*key)
        if name in CLUSTER_COLUMNS and not self.has_written(name):
            # Range partitioning scans its input twice, so materialise the replaced keys first for a large update.
            if within is None:
                replaced_keys_df = scratch_table(replaced_keys_df)
            retained_df = _add_aggregates_by_key(
                name, target_df, replaced_keys_df, key, _stays="bool_and(_own)"
            ).filter("_stays")
            retained_files = self._write_files(name, retained_df)
        else:
            retained_files = self._revised_files(
                name, *_build_delete_transforms(replaced_keys_df, key)
            )
        self.outputs[f"tables/{name}"] = retained_files + added_files
        return written_df

    def write_feed(self, name: str, df: DataFrame) -> None:
        """Replace a feed with a new delivery."""
        output_dir = self._new_part(f"feeds/{name}")
        write_csv_feed(conform_to_schema(df, FEEDS[name]), f"{self.root}/{output_dir}")
        self.outputs[f"feeds/{name}"] = [output_dir]
        self.new_feeds.append(name)

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Quarantine rejected source rows alongside those from earlier runs, so they can be corrected."""
        output = f"rejected/{name}"
        output_dir = self._new_part(output)
        existing_dirs = self.outputs.get(output, [])
        written_df = write_table(
            df.selectExpr("*", f"{self.version}L AS store_version"),
            f"{self.root}/{output_dir}",
        )
        if not existing_dirs or not written_df.isEmpty():
            self.outputs[output] = [*existing_dirs, output_dir]

    def set_mark(self, job: str, moment: datetime | None) -> None:
        """Set a job's watermark to its start time, or clear it with ``None`` to force a full run next time."""
        if moment is None:
            self.marks.pop(job, None)
        else:
            self.marks[job] = moment.isoformat(sep=" ")

    def _new_part(self, output: str) -> str:
        return f"{output}/{self.version:010d}-{uuid.uuid4().hex[:12]}"

    def _added_files(self, name: str, df: DataFrame) -> list[str]:
        files = self._write_files(name, self._numbered(name, df))
        # Spark writes one file even for an empty DataFrame. Omit it so empty files don't accumulate in the table.
        return [] if len(files) == 1 and self._read(name, files).isEmpty() else files

    def _revised_files(
        self, name: str, filter_affected: Transform, apply_changes: Transform
    ) -> list[str]:
        if not self.has_written(name):
            return self._write_files(
                name, _cluster_for_write(name, apply_changes(self.table(name)))
            )
        files = self.outputs[f"tables/{name}"]
        if not files:
            return []
        with_file_name_df = self.table(name).selectExpr(
            "*", "_metadata.file_name AS _file"
        )
        affected_files = {
            row[0]
            for row in filter_affected(with_file_name_df)
            .select("_file")
            .distinct()
            .collect()
        }
        # A manifest entry may also be a whole directory, which is rewritten and then tracked as individual files.
        stale_files = {
            file
            for file in files
            if file.rpartition("/")[2] in affected_files
            or not file.endswith(".parquet")
        }
        new_files = (
            self._write_files(
                name, apply_changes(self._read(name, sorted(stale_files)))
            )
            if stale_files
            else []
        )
        return [file for file in files if file not in stale_files] + new_files

    def _write_files(self, name: str, df: DataFrame) -> list[str]:
        output_dir = self._new_part(f"tables/{name}")
        conform_to_schema(df, _TABLES[name]).write.parquet(f"{self.root}/{output_dir}")
        file_names = AtomicFolder(self.spark, f"{self.root}/{output_dir}").names()
        return sorted(
            f"{output_dir}/{file}" for file in file_names if file.endswith(".parquet")
        )

    def _numbered(self, name: str, df: DataFrame) -> DataFrame:
        """Assign each price its ``kept_id`` or a new ID above the maximum. Tables sharing an ID column interleave IDs."""
        if name not in PRICE_TABLES:
            return df
        id_column = PRICE_TABLES[name]
        tables_sharing_id = [
            table for table, column in PRICE_TABLES.items() if column == id_column
        ]
        step = len(tables_sharing_id)
        max_id = max(
            (
                value
                for value in map(self.highest_id, tables_sharing_id)
                if value is not None
            ),
            default=0,
        )
        start = f"({max_id}L DIV {step} + 1) * {step} + {tables_sharing_id.index(name)}"
        new_id = F.expr(f"{start} + monotonically_increasing_id() * {step}")
        return df.withColumn(
            id_column,
            F.coalesce("kept_id", new_id) if "kept_id" in df.columns else new_id,
        )


def _build_delete_transforms(
    keys: DataFrame, key: Sequence[str]
) -> tuple[Transform, Transform]:
    """Return two transforms: one selects the rows matching ``keys``, and the other removes them."""
    kwargs = {"keys": keys, "key": key, "unique": True}
    return partial(restrict_to_keys, **kwargs), partial(delete_by_keys, **kwargs)


def _add_aggregates_by_key(
    name: str, df: DataFrame, other_df: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add per-key window aggregates to ``df`` over its union with ``other_df``. ``_own`` flags rows from ``df``.

    A single shuffle both matches the keys and clusters the table. Range partitioning co-locates each cluster, but
    splits any that is too large for one task. Keys containing a null never match ``other_df``.
    """
    union_df = df.selectExpr(
        *key, f"* EXCEPT ({comma_separated(key)})", "true AS _own"
    ).unionByName(
        other_df.filter(all_not_null(key)).selectExpr("*", "false AS _own"),
        allowMissingColumns=True,
    )
    if CLUSTER_COLUMNS.get(name) in key:
        key = sorted(key, key=lambda column: column != CLUSTER_COLUMNS[name])
        union_df = union_df.repartitionByRange(*key)
    window_exprs = [
        f"{expr} OVER (PARTITION BY {comma_separated(key)}) AS {alias}"
        for alias, expr in aggregates.items()
    ]
    return union_df.selectExpr("*", *window_exprs).filter("_own")


def _cluster_for_write(name: str, df: DataFrame) -> DataFrame:
    """Rebalance by the cluster column so rows updated together share files. Spark splits oversized partitions."""
    return (
        df.hint("rebalance", CLUSTER_COLUMNS[name]) if name in CLUSTER_COLUMNS else df
    )
