"""Publishing several tables as one consistent version.

Parquet writes are atomic per table at best, never across tables. A snapshot
is a folder ``<root>/v=<version>/`` holding the changed tables plus a small
manifest table written *last*. Readers only trust versions that have a
manifest, and the manifest names the paths of every table of the version, so
unchanged tables are referenced instead of copied, and added rows are a further
path of their table. A writer that stops before
the manifest leaves an invisible version; rerunning with the same version id
writes to fresh folders. The latest version is the one published last.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "manifest"
MANIFEST_SCHEMA = ("version string, table_name string, path string, row_count bigint, next_id bigint, "
                   "comment string, published_at bigint")


def new_version() -> str:
    """A sortable, unique version id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def manifest_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """Manifest rows of every published version, or None when nothing is published."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/v=*/{MANIFEST}-*")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> str | None:
    rows = manifest_rows(spark, root)
    if rows is None:
        return None
    return rows.agg(F.max_by("version", "published_at")).first()[0]


def version_rows(spark: SparkSession, root: str, version: str | None = None) -> list:
    """Manifest rows of a published version (the latest by default), one for each path of a table."""
    rows = manifest_rows(spark, root)
    if rows is None:
        return []
    version = version or rows.agg(F.max_by("version", "published_at")).first()[0]
    return rows.where(F.col("version") == version).orderBy("table_name", "path").collect()


def table_paths(spark: SparkSession, root: str, version: str | None = None) -> dict[str, list[str]]:
    """Paths of the tables of a published version (the latest by default)."""
    paths: dict[str, list[str]] = {}
    for row in version_rows(spark, root, version):
        paths.setdefault(row.table_name, []).append(row.path)
    return paths


def read_snapshot_table(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    return spark.read.parquet(*table_paths(spark, root, version)[name])


def read_version(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    """All tables of one published version."""
    return {name: spark.read.parquet(*paths) for name, paths in table_paths(spark, root, version).items()}


def is_published(spark: SparkSession, root: str, version: str) -> bool:
    rows = manifest_rows(spark, root)
    return rows is not None and rows.where(F.col("version") == version).limit(1).count() > 0


def write_tables(spark: SparkSession, root: str, version: str, tables: dict[str, DataFrame],
                 parallel: int = 4) -> list[tuple[str, str, int]]:
    """Write tables into new folders of a version (invisible until its manifest exists).

    Independent tables are written as concurrent Spark jobs, so small tables
    do not wait for large ones. Returns (table_name, path, row_count) in the
    given order; counts are observed during the writes.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import Observation

    base = f"{root.rstrip('/')}/v={version}"

    def write(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, df = item
        # A fresh folder per attempt: a rerun after a stop never touches what an
        # earlier attempt left; the manifest names the folders that count.
        path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"count_{name}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return name, path, int(obs.get["rows"])

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        return list(pool.map(write, tables.items()))


def write_manifest(spark: SparkSession, root: str, version: str, rows: list[tuple[str, str, int]],
                   extra: dict[str, dict] | None = None) -> DataFrame:
    """Publish a version: the manifest, with each table's path, row count, next free
    id and description, is the last thing written. Every attempt has a folder of its
    own, so one that stopped half-way does not stand in the way of the next."""
    from cinemetry.schema import TABLES

    extra = extra or {}
    now = time.time_ns()
    manifest = spark.createDataFrame(
        [(version, n, p, c, extra.get(n, {}).get("next_id"), TABLES[n].comment if n in TABLES else None, now)
         for n, p, c in rows], MANIFEST_SCHEMA)
    path = f"{root.rstrip('/')}/v={version}/{MANIFEST}-{uuid.uuid4().hex[:12]}"
    manifest.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def publish(spark: SparkSession, root: str, changed: dict[str, DataFrame],
            unchanged: dict[str, str] | None = None, version: str | None = None,
            extra: dict[str, dict] | None = None, parallel: int = 4,
            appended: dict[str, DataFrame] | None = None) -> tuple[str, DataFrame]:
    """Write ``changed`` tables and then the manifest; return (version, manifest).

    ``unchanged`` maps table names to existing paths that the version reuses; without
    it, all other tables of the latest version are carried forward. ``appended`` holds
    new rows of such tables, which are all that is written of them.
    ``extra`` adds per-table values (such as next ids) to the manifest rows. With
    ``parallel`` 1 the tables are written one by one in the given order.
    """
    version, appended = version or new_version(), appended or {}
    if unchanged is None:
        kept = [(r.table_name, r.path, r.row_count) for r in version_rows(spark, root) if r.table_name not in changed]
    else:
        kept = [(name, path, spark.read.parquet(path).count()) for name, path in unchanged.items()]
    rows = write_tables(spark, root, version, changed, parallel) if changed else []
    rows += write_tables(spark, root, version, appended, parallel) if appended else []
    return version, write_manifest(spark, root, version, rows + kept, extra)
