"""Catalog tables, exported snapshots and checkpoint folders.

Tables are replaced in full, so a rerun leaves the same state.  Every
replacement writes a new folder and only then points the table to it: jobs that
are reading the former version keep its files, and a job that fails half-way
changes nothing.  Former versions stay until their owner removes them.  Exports and lineage cuts live in shared folders named by the
session: `spark.moneytrail.lake.dir` for exports (default: an `_exports` folder
in the warehouse) and `spark.checkpoint.dir` for checkpoints.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger("moneytrail")

LAKE_CONF = "spark.moneytrail.lake.dir"
#: Jobs of one application may replace the same table side by side.
catalog_lock = threading.Lock()


def lake_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_exports"


def source_key(root: str) -> str:
    """Short name of a source folder, for what is stored from it."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:8]


def source_dir(spark: SparkSession, root: str) -> str:
    """Folder for state that belongs to one source folder, such as stream sinks and models."""
    return f"{lake_dir(spark)}/sources/{source_key(root)}"


def source_table(name: str, root: str) -> str:
    """Name of the table that holds `name` for one source folder, so that two sources never share rows."""
    return f"{name}_{source_key(root)}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be set (`spark.checkpoint.dir`) to shared
    storage.  Only a local-mode session without one gets a fresh folder of its
    own, which is what tests use.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="moneytrail-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` reliably in the checkpoint folder and continue from there.

    Executors may be lost; a reliable checkpoint survives that, unlike cached
    blocks, and later actions reuse the stored rows instead of recomputing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write `df` as Parquet into the shared checkpoint folder and continue from those files.

    Like `cut_lineage`, but later steps read only the columns and rows they
    need.  Column names must be distinct, and the order of rows is not kept.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/rows-{uuid.uuid4()}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_rows_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Like `store_rows`, with the rows dealt by `keys`: joins and groupings on exactly these do not shuffle them again."""
    spark = df.sparkSession
    name = f"rows_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{ensure_checkpoint_dir(spark)}/{name}"
    dealt = df.repartition(parts, *keys).write.bucketBy(parts, *keys).option("compression", "zstd")
    dealt.saveAsTable(name, format="parquet", path=path)
    stored = spark.table(name)
    # The name was only needed to record how rows are dealt; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


def ensure_namespace(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]}")


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds the versions of a table."""
    return f"{lake_dir(spark)}/tables/{name.replace('.', '/')}"


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders, in name order, that match `pattern` and were written to their end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def newest_complete(spark: SparkSession, pattern: str) -> str | None:
    """Last of the complete folders that match `pattern`; None without one."""
    return max(complete_folders(spark, pattern), default=None)


def new_stamp() -> str:
    """Name part that sorts by time and is never given twice."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the catalog's table read `path`; only a change of columns creates it anew."""
    with catalog_lock:
        if spark.catalog.tableExists(name):
            if spark.table(name).schema.simpleString() == schema.simpleString():
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                spark.catalog.refreshTable(name)
                return
            spark.sql(f"DROP TABLE {name}")
        ensure_namespace(spark, name)
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def replace_table(df: DataFrame, name: str, check: Callable[[DataFrame], object] | None = None) -> DataFrame:
    """Write `df` as the newest version of a table, and return the rows of that version.

    `check` sees the written rows first; if it raises, the table stays as it was.
    """
    spark = df.sparkSession
    path = f"{table_location(spark, name)}/version-{new_stamp()}"
    df.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    if check:
        check(stored)
    _point_table(spark, name, path, stored.schema)
    return stored


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Rows of the newest complete version of a table, also while another job points the catalog to a new one."""
    return spark.read.parquet(newest_complete(spark, f"{table_location(spark, name)}/version-*"))


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Add rows to the newest version of a table, or start it with them."""
    spark = df.sparkSession
    if not attach_table(spark, name):
        return replace_table(df, name)
    df.select(*spark.table(name).columns).write.insertInto(name)
    return spark.table(name)


def attach_table(spark: SparkSession, name: str) -> bool:
    """Whether a table exists; one whose files exist but which the catalog forgot is registered again."""
    if spark.catalog.tableExists(name):
        return True
    path = newest_complete(spark, f"{table_location(spark, name)}/version-*")
    if path:
        _point_table(spark, name, path, spark.read.parquet(path).schema)
    return path is not None


def table_exists(spark: SparkSession, name: str) -> bool:
    return attach_table(spark, name)


def replace_partition(df: DataFrame, folder: str, column: str, value: object) -> None:
    """Replace the rows of one `column` value in a stored table; the other values' files are not touched.

    `df` comes without the column.  As with whole tables, earlier versions stay for those who are reading them.
    """
    df.write.parquet(f"{folder.rstrip('/')}/{column}={value}/version={new_stamp()}")


def read_partitions(spark: SparkSession, folder: str, column: str, value: object = "*") -> DataFrame | None:
    """Newest rows of one value of a table stored by `replace_partition`, or of all; None if there are none."""
    newest: dict[str, str] = {}
    for path in complete_folders(spark, f"{folder.rstrip('/')}/{column}={value}/version=*"):
        newest[path.rsplit("/", 1)[0]] = path
    if not newest:
        return None
    return spark.read.option("basePath", folder).parquet(*newest.values()).drop("version")


def export_snapshot(df: DataFrame, root: str, load_date) -> str:
    """Write a Snappy Parquet export of one date and return its folder; earlier exports of that date stay."""
    path = f"{root.rstrip('/')}/load_date={load_date}/export={new_stamp()}"
    df.write.option("compression", "snappy").parquet(path)
    return path


def newest_export(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and date of the newest complete export under `root`."""
    path = newest_complete(spark, f"{root.rstrip('/')}/load_date=*/export=*")
    if path is None:
        raise FileNotFoundError(f"no complete export under {root}")
    return path, path.split("/load_date=")[-1].split("/")[0]
