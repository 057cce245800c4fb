"""Publishing the accuracy report: atomic, restatable day partitions.

The published table lives under one root folder:

* ``data/<run>/day=YYYY-MM-DD/`` holds the Parquet files one run wrote for a
  UTC day (``day=__HIVE_DEFAULT_PARTITION__`` for rows without a time);
* ``_log/<version>.json`` holds one committed manifest per version: the data
  folders that make up each day, plus the run's row counts.

A run stages its day folders first, writes the next manifest under a
temporary name and commits by renaming it, which fails if another run has
taken that version.  So a reader sees either the previous version or the new
one, never a partly replaced window.  A run that stops before the rename
leaves only files that no manifest names, which no reader lists; starting it
again stages afresh.  A run that meets changes to its own days since it
staged them discards its staged folders and stages again.  Only the
days a run touches are rewritten, so restating a window costs the window,
not the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattscore.config import DEFAULT_WINDOW, RunWindow
from wattscore.functions.time import ts_literal
from wattscore.sources.schemas import REPORT, REPORT_COLUMNS, REPORT_KEY

NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


def _as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return datetime.fromisoformat(str(value).replace("T", " ").rstrip("Z")).date()


def _days_between(start, end) -> list[str]:
    first, last = _as_date(start), _as_date(end)
    return [(first + timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


@dataclass
class StagedRun:
    """Partition folders written by one run, not yet visible to readers."""

    run: str
    operation: str
    replaces: list[str]
    written: list[str]
    append: bool = False
    metrics: dict = field(default_factory=dict)
    replaced: dict = field(default_factory=dict)  # the folders of the days to replace, as they were when staging


class CommitConflict(RuntimeError):
    """Another run has changed the partitions that a staged run replaces."""


class VersionedTable:
    """A partitioned Parquet table with versioned, atomic commits.

    Subclasses name the partition column and how to derive it from a row.
    """

    schema = None
    partition = "part"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def partition_value(self) -> F.Column:
        raise NotImplementedError

    def prepared(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns of the table, in its order."""
        return rows.select(*self.schema.names)

    def partition_text(self) -> F.Column:
        return F.coalesce(self.partition_value().cast("string"), F.lit(NULL_DAY))

    # ---------------------------------------------------------------- reading
    def manifest(self) -> dict | None:
        """The latest committed manifest, or None when nothing is committed."""
        folder = self._path("_log")
        files = self._files(folder)
        if not files.exists(folder):
            return None
        versions = [status.getPath().getName() for status in files.listStatus(folder)]
        latest = max((name for name in versions if name.endswith(".json") and name[0].isdigit()), default=None)
        if latest is None:
            return None
        return json.loads(self.spark.read.text(f"{self.root}/_log/{latest}", wholetext=True).first().value)

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self, path):
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _publish(self, version: int, manifest: dict) -> bool:
        """Make ``manifest`` the given version, or return False if there is one already."""
        part, final = self._path(f"_log/_{uuid.uuid4().hex}"), self._path(f"_log/{version:020d}.json")
        files = self._files(part)
        out = files.create(part, False)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(files.getUri(), self.spark._jsc.hadoopConfiguration())
        plain = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            context.rename(part, final, plain)
        except Py4JJavaError as error:
            files.delete(part, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def read(self) -> DataFrame:
        """The current rows of the table."""
        current = self.manifest()
        folders = [f"{self.root}/{p}" for paths in (current or {}).get("parts", {}).values() for p in paths]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _part_rows(self, current: dict | None, parts: list[str]) -> DataFrame | None:
        known = (current or {}).get("parts", {})
        folders = [f"{self.root}/{p}" for part in parts for p in known.get(part, [])]
        if not folders:
            return None
        return self.spark.read.schema(self.schema).parquet(*folders)

    # ---------------------------------------------------------------- staging
    def stage(self, rows: DataFrame, operation: str, replaces: list[str], append: bool = False,
              current: dict | None = None) -> StagedRun:
        """Write ``rows`` to a new run folder, partitioned, without committing.

        ``current`` is the manifest that the rows were derived from.
        """
        run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
        # One file for a small partition and several for a large one, however many tasks computed the rows.
        placed = self.prepared(rows).withColumn(self.partition, self.partition_value()).hint("rebalance", self.partition)
        out = placed.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(self.partition_text()).alias("parts"))
        out.write.mode("errorifexists").partitionBy(self.partition).parquet(f"{self.root}/data/{run}")
        seen = obs.get
        known = (current or {}).get("parts", {})
        return StagedRun(run, operation, sorted(set(replaces)), sorted(seen["parts"] or []), append,
                         {"rows_written": int(seen["rows"])}, {d: known.get(d, []) for d in replaces})

    def commit(self, staged: StagedRun, extra_metrics: dict | None = None) -> dict:
        """Make a staged run visible by writing the next manifest.

        Commits of other runs since the staging are kept.  If they changed
        partitions that this run replaces, it raises ``CommitConflict``.
        """
        while True:
            current = self.manifest()
            parts = {d: list(p) for d, p in (current or {}).get("parts", {}).items()}
            if not staged.append:
                if any(parts.get(d, []) != folders for d, folders in staged.replaced.items()):
                    raise CommitConflict(f"run {staged.run} was staged from an older version of its partitions")
                for d in staged.replaces:
                    parts.pop(d, None)
            for d in staged.written:
                parts.setdefault(d, []).append(f"data/{staged.run}/{self.partition}={d}")
            version = (current["version"] + 1) if current else 0
            manifest = {
                "version": version,
                "operation": staged.operation,
                "run": staged.run,
                "parts": parts,
                "metrics": {**staged.metrics, **(extra_metrics or {})},
                "committed_at": datetime.now(timezone.utc).isoformat(),
            }
            if self._publish(version, manifest):
                return manifest

    def run(self, stage: Callable[[], StagedRun], metrics: Callable[[], dict] = dict) -> dict:
        """Stage and commit, and start again if another run changed the same partitions meanwhile."""
        while True:
            staged = stage()
            try:
                return self.commit(staged, metrics())
            except CommitConflict:
                folder = self._path(f"data/{staged.run}")
                self._files(folder).delete(folder, True)

    # ------------------------------------------------------------- operations
    def overwrite(self, rows: DataFrame) -> dict:
        """Replace the whole table with ``rows``."""
        def stage() -> StagedRun:
            current = self.manifest()
            return self.stage(rows, "overwrite", list((current or {}).get("parts", {})), current=current)

        return self.run(stage)

    def append(self, rows: DataFrame) -> dict:
        """Add ``rows`` next to the existing ones."""
        return self.commit(self.stage(rows, "append", [], append=True))

    def merge_by_key(self, rows: DataFrame, key: list[str], operation: str = "merge_by_key") -> dict:
        """Replace all stored rows whose key appears in ``rows`` by the rows
        of ``rows`` for that key and insert the others; the rest stays.

        Only the partitions holding incoming keys are rewritten.  The driver
        learns which partitions those are (at most the partition count),
        never the rows.
        """
        return self.run(lambda: self._stage_merge(rows, key, operation))

    def _stage_merge(self, rows: DataFrame, key: list[str], operation: str) -> StagedRun:
        current = self.manifest()
        # The incoming rows are computed once; finding their partitions and merging read the written copy.
        fresh = f"{self.root}/data/incoming-{uuid.uuid4().hex}"
        self.prepared(rows).write.parquet(fresh)
        new = self.spark.read.schema(self.schema).parquet(fresh)
        parts = [r[0] for r in new.select(self.partition_text()).distinct().collect()]
        merged = new
        old = self._part_rows(current, parts)
        if old is not None:
            cond = None
            for k in key:
                c = old[k].eqNullSafe(new[k])
                cond = c if cond is None else cond & c
            merged = merged.unionByName(old.join(new.select(*key), cond, "left_anti"))
        staged = self.stage(merged, operation, parts, current=current)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(fresh)
        self._files(folder).delete(folder, True)
        return staged


class ReportTable(VersionedTable):
    """The published accuracy report, partitioned by UTC day of ``ts``."""

    schema = REPORT
    partition = "day"

    def __init__(self, spark: SparkSession, root: str, stamped: bool = False):
        """With ``stamped``, new rows carry the time of their load in ``inserted_ts``; rows stored without it have null there."""
        super().__init__(spark, root)
        if stamped:
            self.schema = T.StructType([*REPORT.fields, T.StructField("inserted_ts", T.TimestampNTZType())])

    def prepared(self, rows: DataFrame) -> DataFrame:
        if "inserted_ts" in self.schema.names and "inserted_ts" not in rows.columns:
            rows = rows.withColumn("inserted_ts", ts_literal(datetime.now(timezone.utc)))
        return super().prepared(rows)

    def partition_value(self) -> F.Column:
        return F.to_date("ts")

    def stage_window(self, report: DataFrame, start, end) -> StagedRun:
        """Stage a restatement of the closed window ``[start, end]``: the new
        rows plus the rows of the window's edge days that lie outside it."""
        current = self.manifest()
        days = _days_between(start, end)
        inside = (F.col("ts") >= ts_literal(start)) & (F.col("ts") <= ts_literal(end))
        rows = self.prepared(report)
        kept = self._part_rows(current, days)
        if kept is not None:
            rows = rows.unionByName(kept.where(~inside))
        return self.stage(rows, "restate_window", days, current=current)

    def restate_window(self, report: DataFrame, start, end, extra_metrics: dict | None = None) -> dict:
        """Replace every row with ``start <= ts <= end`` by ``report``."""
        return self.run(lambda: self.stage_window(report, start, end), lambda: extra_metrics or {})

    def delete_window(self, start, end) -> dict:
        """Remove every row with ``start <= ts <= end``."""
        return self.restate_window(self.spark.createDataFrame([], REPORT), start, end)

    def upsert_by_key(self, report: DataFrame) -> dict:
        """Merge ``report`` by report key instead of by time window."""
        return self.merge_by_key(report, list(REPORT_KEY), "upsert_by_key")


def export_by_day(report: DataFrame, path: str, window: RunWindow | None = None) -> None:
    """Write ``report`` as Parquet partitioned by UTC ``day``.

    Days present in ``report`` replace their partitions.  With the window that
    was recomputed, exported days of it without rows now become empty; all
    other days stay as they are.
    """
    seen = Observation(f"export_{uuid.uuid4().hex[:8]}")
    placed = report.withColumn("day", F.to_date("ts")).hint("rebalance", "day")
    days = placed.observe(seen, F.collect_set(F.col("day").cast("string")).alias("days"))
    (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    if window is not None:
        exported = report.sparkSession.read.schema(days.schema).parquet(path).select(F.col("day").cast("string")).distinct()
        stale = {r.day for r in exported.collect()} & set(_days_between(window.start, window.end)) - set(seen.get["days"])
        for day in sorted(stale):
            report.limit(0).write.mode("overwrite").parquet(f"{path}/day={day}")


def restatement_diff(published: DataFrame, report: DataFrame, start, end) -> DataFrame:
    """Per report key in the window: whether a restatement adds, removes,
    changes or keeps it, with row counts and the largest metered value per
    side.  Rows of one key are compared as sets of measure tuples."""
    inside = (F.col("ts") >= ts_literal(start)) & (F.col("ts") <= ts_literal(end))
    measures = F.struct(*REPORT_COLUMNS[4:])

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.where(inside).groupBy(*REPORT_KEY).agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.max("metered").alias(f"{tag}_metered"),
            F.array_sort(F.collect_set(measures)).alias(f"{tag}_set"),
        )

    old, new = side(published, "old"), side(report, "new")
    both = old.join(new, list(REPORT_KEY), "full_outer")
    change = (
        F.when(F.col("old_rows").isNull(), "added")
        .when(F.col("new_rows").isNull(), "removed")
        .when(F.col("old_set").eqNullSafe(F.col("new_set")), "same")
        .otherwise("changed")
    )
    return both.select(
        *REPORT_KEY, change.alias("change"),
        F.coalesce("old_rows", F.lit(0)).cast("long").alias("old_rows"),
        F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
        "old_metered", "new_metered",
    )


def publish_report(table: ReportTable, inputs, window=None) -> dict:
    """Compute the report for ``window`` and restate that closed window of
    ``table`` in one atomic commit.

    The report plan is evaluated once, by the staging write; the row counts
    of its stages are gathered during that write and stored in the commit.
    Running the job again with the same inputs gives the same table.
    """
    from wattscore.plans.report import observed_counts, report_stages

    window = window or DEFAULT_WINDOW
    last: list = []

    def stage() -> StagedRun:
        observed: dict = {}
        stages = report_stages(inputs, window, observe=observed)
        last[:] = [stages, observed]
        return table.stage_window(stages.report, window.start, window.end)

    return table.run(stage, lambda: {f"{name}_rows": n for name, n in observed_counts(*last).items()})
