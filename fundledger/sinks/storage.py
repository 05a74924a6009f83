"""Writing tables so that readers never see a half-written result.

Plain Parquet folders have no transactions. ``publish_table`` gives them one
atomic step: each run writes a complete new snapshot folder, and only after
that write has committed does it add a file named by the snapshot's version to
the table's ``_commits`` folder (a single atomic rename). Readers take the
newest of these files, so they see either the previous table or the new one,
never a mix, and a failed run leaves no visible trace. Old snapshots stay until
removed by the owner.

The file of a commit says what was committed: where the data lies, its schema
and what the writer noted of it. A reader therefore needs one listing and one
small file, however large the table is. ``commit`` puts several tables into one
such file; they change together or not at all.

All paths go through Hadoop's FileSystem API, so the same code works on a
local disk, HDFS or an object store. Scratch and state live below the shared
folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Names the folder for published tables when it differs from ``spark.checkpoint.dir``.
SHARED_DIR_SETTING = "spark.fundledger.dir"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def has_shared_dir(spark: SparkSession) -> bool:
    settings = (spark.conf.get(name, None) for name in (SHARED_DIR_SETTING, "spark.checkpoint.dir"))
    return bool(any(settings) or spark.sparkContext.getCheckpointDir())


def input_identity(spark: SparkSession, path: str) -> str:
    """Path, last change, size and number of files of an input table.

    It differs whenever files are added, removed or replaced, and takes two
    calls for a table of any number of files.
    """
    fs, jpath = _fs(spark, path)
    status, content = fs.getFileStatus(jpath), fs.getContentSummary(jpath)
    return f"{status.getPath().toString()} {status.getModificationTime()} {content.getLength()} {content.getFileCount()}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    The folders that SHARED_DIR_SETTING or ``spark.checkpoint.dir`` name are used
    as given, so later sessions find the tables of earlier ones. Only a folder
    set by ``SparkContext.setCheckpointDir`` alone is new in each session. It
    must be on storage every executor can reach, so a missing setting is an
    error rather than a local default.
    """
    found = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return found.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's tables below the shared folder."""
    return "/".join([shared_dir(spark), "fundledger", *parts])


def keyed_dir(spark: SparkSession, job: str, *key_parts) -> str:
    """Folder of one job's tables for one input and parameter set.

    Each run publishes new snapshots of the same tables there, replacing the
    previous run's results for the same input and parameters atomically.
    """
    text = "\n".join(repr(p) for p in key_parts)
    return work_dir(spark, job, hashlib.sha256(text.encode("utf-8")).hexdigest()[:24])


def new_version(made_by: str | None = None) -> str:
    """Sortable version label for a snapshot, ending in ``made_by`` or else in a random text."""
    return f"{int(time.time() * 1000):013d}-{made_by or uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Stored:
    """One written table: its folder, its schema, and what its writer noted of the rows."""

    path: str
    schema: dict
    noted: dict[str, str | None] = field(default_factory=dict)
    fmt: str = "parquet"
    bucketed: tuple[str, int] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if self.bucketed:
            # Only a table of the session's catalog can tell Spark how its files are bucketed.
            name, (column, number) = _catalog_name(self.path), self.bucketed
            if not spark.catalog.tableExists(name):
                layout = f"CLUSTERED BY (`{column}`) INTO {int(number)} BUCKETS"
                spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING {self.fmt} {layout} LOCATION :folder", {"folder": self.path})
            return spark.table(name)
        return spark.read.format(self.fmt).schema(schema).load(self.path).select(*schema.names)


def _catalog_name(folder: str) -> str:
    return f"fundledger_{hashlib.sha256(folder.encode('utf-8')).hexdigest()[:24]}"


def store_bucketed(df: DataFrame, folder: str, column: str, number: int) -> Stored:
    """Write ``df`` to the new ``folder`` in hash buckets of ``column``, one file each.

    Joins and aggregates by ``column`` read such a table without an exchange.
    """
    writer = df.repartition(number, column).write.mode("errorifexists").format("parquet").bucketBy(number, column)
    writer.option("path", folder).saveAsTable(_catalog_name(folder))
    return Stored(folder, json.loads(df.schema.json()), bucketed=(column, number))


def stored_bytes(spark: SparkSession, folder: str) -> int:
    fs, path = _fs(spark, folder)
    return fs.getContentSummary(path).getLength()


def store(
    df: DataFrame,
    folder: str,
    partition_by: list[str] | None = None,
    cluster_by: str | None = None,
    sort_by: list[str] | None = None,
    notes: dict[str, str] | None = None,
    rebalance: bool = True,
    fmt: str = "parquet",
) -> Stored:
    """Write ``df`` to the new ``folder``; no reader sees it before a commit names it.

    Partitioned tables are rebalanced by their partition columns first: each
    partition gets files of a good size, however many tasks computed its rows.
    Rows of a partition with equal values of the expression ``cluster_by`` go
    to the same files as far as these sizes allow, and ``sort_by`` orders the
    rows of a file, so that filters on these columns skip most of a partition.
    Without ``rebalance`` rows stay in the tasks and the order they come in.
    ``notes`` are SQL aggregates, worked out while writing and kept as text.
    """
    written, seen = df, Observation()
    if notes:
        written = written.observe(seen, *(F.expr(value).cast("string").alias(name) for name, value in notes.items()))
    if rebalance and partition_by and cluster_by:
        written = written.withColumn("_cluster", F.expr(cluster_by)).hint("rebalance", *partition_by, "_cluster").drop("_cluster")
    elif rebalance and partition_by:
        written = written.hint("rebalance", *partition_by)
    if sort_by:
        written = written.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = written.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    stored = Stored(folder, json.loads(df.schema.json()), fmt=fmt)
    if not notes:
        return stored
    # Nothing is observed of a table without rows.
    noted = dict.fromkeys(notes) if stored.read(df.sparkSession).isEmpty() else dict(seen.get)
    return replace(stored, noted=noted)


@dataclass(frozen=True)
class Commit:
    """Tables that were committed together, by name, and the identity of what they were made from."""

    version: str
    tables: dict[str, Stored]
    made_from: str | None = None


def commit(
    spark: SparkSession, root: str, tables: dict[str, Stored], made_from: str | None = None, version: str | None = None
) -> Commit:
    """Make ``tables`` the current ones of ``root``, all of them in one atomic step."""
    done = Commit(version or new_version(), tables, made_from)
    text = json.dumps({"tables": {name: vars(table) for name, table in tables.items()}, "made_from": made_from})
    folder = f"{root.rstrip('/')}/_commits"
    fs, draft = _fs(spark, f"{folder}/_{done.version}")
    file = fs.create(draft, False)
    try:
        file.write(bytearray(text, "utf-8"))
    finally:
        file.close()
    if not fs.rename(draft, _fs(spark, f"{folder}/{done.version}")[1]):
        raise RuntimeError(f"version {done.version} of {root} was committed twice")
    return done


def last_commit(spark: SparkSession, root: str) -> Commit | None:
    """What the newest commit of ``root`` says, or None."""
    version = _last_version(spark, root)
    if version is None:
        return None
    fs, path = _fs(spark, f"{root.rstrip('/')}/_commits/{version}")
    file = fs.open(path)
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
    finally:
        file.close()
    return Commit(version, {name: Stored(**table) for name, table in found["tables"].items()}, found["made_from"])


def publish_table(
    df: DataFrame, table_root: str, made_from: str | None = None, write: Callable[..., Stored] = store, **layout
) -> str:
    """Write ``df`` as a new snapshot of ``table_root`` and commit it atomically.

    ``layout`` is that of ``write``, by default of :func:`store`. Returns the snapshot path. If the
    write fails nothing is committed and readers keep the previous snapshot.
    """
    version = new_version()
    snapshot = f"{table_root.rstrip('/')}/snapshots/{version}"
    commit(df.sparkSession, table_root, {"": write(df, snapshot, **layout)}, made_from, version)
    return snapshot


def kept_table(spark: SparkSession, table_root: str, made_from: str, build: Callable[[], DataFrame], **layout) -> Commit:
    """The commit of ``table_root`` that was made from ``made_from``; built and published first if it is another one."""
    found = last_commit(spark, table_root)
    if found is None or found.made_from != made_from:
        publish_table(build(), table_root, made_from, **layout)
        found = last_commit(spark, table_root)
    return found


def publish_buckets(
    df: DataFrame, table_root: str, bucket_col: str, buckets: list[int], made_by: str | None = None, rebalance: bool = True
) -> str:
    """Replace the given buckets of a bucketed table with the rows of ``df``.

    ``df`` holds every row of those buckets; one Spark job writes them as a
    new snapshot partitioned by ``bucket_col``, then each bucket is committed
    with its own marker. A listed bucket without rows becomes empty. Other
    buckets keep their snapshots, so the cost follows the touched buckets,
    not the table. Each bucket switches atomically; a run that stops between
    markers leaves every bucket either old or new. ``made_by`` ends the
    version's name, which :func:`bucket_versions` gives. Without ``rebalance``
    rows stay in their tasks, for a ``df`` that already holds buckets together.
    """
    spark = df.sparkSession
    root = table_root.rstrip("/")
    version = new_version(made_by)
    snapshot = f"{root}/snapshots/{version}"
    rows = df.hint("rebalance", bucket_col) if rebalance else df
    rows.write.mode("errorifexists").partitionBy(bucket_col).parquet(snapshot)
    for bucket in buckets:
        create_marker(spark, f"{root}/_commits/{int(bucket)}/{version}")
    return snapshot


def bucket_versions(spark: SparkSession, table_root: str, buckets: list[int] | None = None) -> dict[int, str]:
    """Newest committed version of each bucket."""
    root = table_root.rstrip("/")
    found = {}
    for name in list_names(spark, f"{root}/_commits"):
        if name.isdigit() and (buckets is None or int(name) in buckets):
            versions = [v for v in list_names(spark, f"{root}/_commits/{name}") if not v.startswith(("_", "."))]
            if versions:
                found[int(name)] = max(versions)
    return found


def bucket_paths(
    spark: SparkSession, table_root: str, bucket_col: str, buckets: list[int] | None = None
) -> list[str]:
    """Data folders of the newest committed snapshot of each bucket that holds rows."""
    versions = bucket_versions(spark, table_root, buckets)
    folders = [f"{table_root.rstrip('/')}/snapshots/{version}/{bucket_col}={bucket}" for bucket, version in versions.items()]
    return [folder for folder in folders if path_exists(spark, folder)]


def bucket_parts(
    spark: SparkSession, table_root: str, bucket_col: str, buckets: list[int] | None = None, whole: str = "whole"
) -> dict[int, list[str]]:
    """Data folders of the snapshots that make up each bucket, for a table to which snapshots are added.

    These are all committed snapshots of the bucket from the last one made by
    ``whole``, which holds everything before it.
    """
    root = table_root.rstrip("/")
    found = {}
    for name in list_names(spark, f"{root}/_commits"):
        if name.isdigit() and (buckets is None or int(name) in buckets):
            versions = sorted(v for v in list_names(spark, f"{root}/_commits/{name}") if not v.startswith(("_", ".")))
            start = max((i for i, version in enumerate(versions) if version.endswith(f"-{whole}")), default=0)
            folders = [f"{root}/snapshots/{version}/{bucket_col}={name}" for version in versions[start:]]
            found[int(name)] = [folder for folder in folders if path_exists(spark, folder)]
    return found


def create_marker(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file; False when it already exists."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath.getParent())
    return bool(fs.createNewFile(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def _last_version(spark: SparkSession, root: str) -> str | None:
    names = list_names(spark, f"{root.rstrip('/')}/_commits")
    return max((name for name in names if not name.startswith(("_", "."))), default=None)


def latest_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest committed snapshot of ``table_root``, or None."""
    version = _last_version(spark, table_root)
    return None if version is None else f"{table_root.rstrip('/')}/snapshots/{version}"


def delete_snapshot(spark: SparkSession, snapshot: str) -> None:
    """Delete the data of a snapshot whose path ``publish_table`` returned to the same run."""
    fs, path = _fs(spark, snapshot)
    fs.delete(path, True)


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    """Read the newest committed snapshot of ``table_root``, with the schema that its commit names."""
    found = last_commit(spark, table_root)
    if found is None:
        raise FileNotFoundError(f"no committed snapshot below {table_root}")
    return found.tables[""].read(spark)


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a bounded report as exactly one UTF-8 CSV file with a header.

    Rows keep the order of ``df`` within its single partition; the caller
    sorts with ``sortWithinPartitions`` after ``repartition(1)``. The file is
    staged in a folder of its own and then moved into place; an existing file
    of the same name is an error, so each run writes into a fresh folder.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    staging = f"{folder}/_staging-{new_version()}"
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(staging)
    )
    fs, staging_path = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {staging}, found {len(parts)}")
    target = f"{folder}/{file_name}"
    _, target_path = _fs(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move CSV into {target}")
    fs.delete(staging_path, True)
    return target
