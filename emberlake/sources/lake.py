"""The stored copy: a day-partitioned Parquet table and the jobs that replace its days.

Layout: ``<root>/incident_day=<yyyy-MM-dd>/part-*.parquet``. District and battalion stay data
columns; files are range-partitioned and sorted by (day, district, battalion), so Parquet
statistics let readers skip row groups on those columns too, and a hot day or district is
spread over several tasks instead of one.

Replacing days never deletes anything before the new data is complete: rows are first written
to a staging folder made for the run, then published with Spark's own overwrite, and only then
is the staging folder removed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.dates import format_day
from emberlake.functions.paths import partition_segment, segment_text, segment_value
from emberlake.sources.schema import DAY_COLUMN, stored_schema

DEFAULT_PARTITION_BY = (DAY_COLUMN,)
DAY_FOLDER_PARTITIONS = ("incident_date", "neighborhood_district", "battalion")
DEFAULT_SORT_BY = ("neighborhood_district", "battalion", "id")
# Day-folder files with fewer rows are stored plain: setting up dictionaries and codecs takes longer than their rows.
PACKED_ROWS = 100


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this run created itself."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def day_folder(root: str, day) -> str:
    """The folder holding one day of the stored copy."""
    return f"{root.rstrip('/')}/{DAY_COLUMN}={format_day(day)}"


def write_table(df: DataFrame, root: str, partition_by: Sequence[str] = DEFAULT_PARTITION_BY,
                sort_by: Sequence[str] = DEFAULT_SORT_BY, mode: str = "overwrite",
                overwrite: str = "dynamic") -> None:
    """Write ``df`` as Parquet under ``root``, split into folders by ``partition_by``.

    Rows are rebalanced on the partition columns: adaptive execution sizes the write tasks
    from the shuffle statistics, splits a hot day over several tasks and merges small ones,
    without an extra sampling pass over the input. Within a task, rows are sorted by the
    partition and sort columns, so each task writes one file per folder it holds and Parquet
    statistics on district and battalion let readers skip row groups. With
    ``overwrite='dynamic'`` only the folders present in ``df`` are replaced, and only when the
    job commits.
    """
    parts = [c for c in partition_by if c in df.columns]
    keys = parts + [c for c in sort_by if c in df.columns and c not in parts]
    laid_out = df.hint("rebalance", *parts) if parts else df
    if keys:
        laid_out = laid_out.sortWithinPartitions(*keys)
    writer = laid_out.write.mode(mode).option("partitionOverwriteMode", overwrite)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(root)


def read_table(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read the stored copy under ``root``; an absent or empty root gives an empty typed table.

    The schema is always given, so partition values are never re-inferred (a district '05'
    stays text) and a day folder without data files is simply empty.
    """
    schema = schema or stored_schema()
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
    if is_folder(spark, root):
        reader = reader.option("basePath", root)
    return reader.parquet(root)


def stage(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a staging folder and return the staged copy (lineage cut at the write).

    The staging table is written as it comes, with no shuffle and no folders; it is read back
    once or twice by the publishing step.
    """
    write_table(df, folder, partition_by=(), sort_by=(), overwrite="static")
    return spark.read.schema(df.schema).parquet(folder)


def data_files(spark: SparkSession, folder: str) -> set[str]:
    """The Parquet files anywhere under ``folder``."""
    fs, path = _jvm_path(spark, folder)
    found = set()
    listing = fs.listFiles(path, True) if fs.exists(path) else None
    while listing is not None and listing.hasNext():
        name = listing.next().getPath().toString()
        if name.endswith(".parquet"):
            found.add(name)
    return found


def check_layout(spark: SparkSession, root: str, partition_by: Sequence[str]) -> None:
    """Refuse to write folders that differ from the table's: Spark could no longer read it."""
    fs, path = _jvm_path(spark, root)
    listing = fs.listFiles(path, True) if fs.exists(path) else None
    while listing is not None and listing.hasNext():
        name = listing.next().getPath().toString()
        if name.endswith(".parquet"):
            stored = [part.split("=")[0] for part in name.split("/") if "=" in part]
            stored = stored[stored.index(DAY_COLUMN):] if DAY_COLUMN in stored else stored
            if stored != list(partition_by):
                raise ValueError(f"{root} is partitioned by {stored}, not by {list(partition_by)}")
            return


def replace_day(spark: SparkSession, df: DataFrame, root: str, day,
                sub_partitions: Sequence[str] = ()) -> None:
    """Replace one day's rows with ``df``'s rows of that day; other days are untouched.

    Spark writes the new files aside and swaps them in when the job commits, so an error while
    writing leaves the old day as it was. Files that then still stand in the day's folder belong
    to sub-partitions that vanished, or to a day without rows, and are emptied last.
    """
    partition_by = (DAY_COLUMN, *sub_partitions)
    check_layout(spark, root, partition_by)
    old = data_files(spark, day_folder(root, day))
    rows = df.where(F.col(DAY_COLUMN) == F.lit(format_day(day)).cast("date"))
    write_table(rows, root, partition_by=partition_by, overwrite="dynamic")
    for folder in {name.rpartition("/")[0] for name in old & data_files(spark, day_folder(root, day))}:
        _empty_folder(spark, folder)


def replace_days(df: DataFrame, root: str, sub_partitions: Sequence[str] = ()) -> None:
    """Replace every day present in ``df`` in one job; days absent from ``df`` survive.

    Rows without a day must be removed first (see ``emberlake.operators.transforms``).
    """
    spark, partition_by = df.sparkSession, (DAY_COLUMN, *sub_partitions)
    check_layout(spark, root, partition_by)
    days = [r[0] for r in df.select(DAY_COLUMN).distinct().collect()] if sub_partitions else []
    old = {name for day in days for name in data_files(spark, day_folder(root, day))}
    write_table(df, root, partition_by=partition_by, overwrite="dynamic")
    left = {name for day in days for name in data_files(spark, day_folder(root, day))}
    for folder in {name.rpartition("/")[0] for name in old & left}:
        _empty_folder(spark, folder)


def _empty_folder(spark: SparkSession, folder: str) -> None:
    empty = spark.createDataFrame([], stored_schema()).drop(DAY_COLUMN)
    write_table(empty, folder, partition_by=(), overwrite="static")


def clear_day(spark: SparkSession, root: str, day) -> None:
    """Leave a day of the stored copy without rows (its folder keeps only a commit marker)."""
    _empty_folder(spark, day_folder(root, day))


def write_day_folder(df: DataFrame, root: str, day) -> None:
    """Write one day's typed rows in the layout that ``read_day_folders`` reads."""
    write_table(df.drop(DAY_COLUMN), f"{root.rstrip('/')}/{format_day(day)}", partition_by=DAY_FOLDER_PARTITIONS,
                sort_by=("id",))


def _write_leaf_files(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that writes its sorted rows as one file per day folder and batch, and returns their count.

    A file gets its name once it is complete, and the same one whenever the task runs again.
    """
    keys = (DAY_COLUMN, *DAY_FOLDER_PARTITIONS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = TaskContext.get(), 0
        for number, batch in enumerate(batches):
            name, start = f"part-{task.partitionId():05d}-{number:05d}", 0
            data = pa.Table.from_batches([batch]).drop_columns(list(keys))
            ends = {end for key in keys for end in pc.run_end_encode(batch.column(key)).run_ends.to_pylist()}
            for end in sorted(ends):
                day, *values = (batch.column(key)[start].as_py() for key in keys)
                leaf = "/".join([folder, str(day), *map(partition_segment, DAY_FOLDER_PARTITIONS, values)])
                os.makedirs(leaf, exist_ok=True)
                unfinished, packed = f"{leaf}/_{name}.{task.taskAttemptId()}", end - start >= PACKED_ROWS
                pq.write_table(data.slice(start, end - start), unfinished, store_schema=False, use_dictionary=packed,
                               write_statistics=packed, compression="snappy" if packed else "none")
                os.replace(unfinished, f"{leaf}/{name}.parquet")
                start = end
            rows += batch.num_rows
        yield pa.RecordBatch.from_pydict({"rows": [rows]})
    return write


def write_day_folders(df: DataFrame, root: str) -> None:
    """Write every day of ``df`` in the layout that ``read_day_folders`` reads, in one job.

    ``root`` must not exist yet, so that nothing is replaced. The layout has a folder for almost every row,
    and making files takes most of the time, so the work is dealt to as many tasks as the session shuffles to,
    in ranges that end in the id: a day or district with many rows is spread over several tasks.

    On a file system of the machine, such as a shared mount, Hadoop starts two processes for each file to set
    its permissions. There the tasks write their files with Arrow, and the finished folder is renamed to ``root``.
    On other stores Spark writes folders named ``incident_day=<day>``, which are then renamed to the bare day.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    fs, path = _jvm_path(spark, root)
    if fs.exists(path):
        raise FileExistsError(root)
    keys, tasks = (DAY_COLUMN, *DAY_FOLDER_PARTITIONS), int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.where(F.col(DAY_COLUMN).isNotNull()).repartitionByRange(tasks, *keys, "id")
            .sortWithinPartitions(*keys, "id"))
    if fs.getUri().getScheme() == "file":
        staged = _jvm_path(spark, f"{root}-staged-{uuid.uuid4().hex}")[1]
        fs.mkdirs(staged)
        rows.mapInArrow(_write_leaf_files(staged.toUri().getPath()), "rows long").agg(F.sum("rows")).collect()
        if not fs.rename(staged, path):
            raise FileExistsError(root)
        return
    staged = f"{root}/_staged"
    rows.write.partitionBy(*keys).parquet(staged)
    for found in fs.listStatus(_jvm_path(spark, staged)[1]):
        name = found.getPath().getName()
        if name.startswith(f"{DAY_COLUMN}="):
            fs.rename(found.getPath(), _jvm_path(spark, f"{root}/{name.partition('=')[2]}")[1])
    remove_own_folder(spark, staged)


def read_day_folders(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read the layout ``<root>/<day>/incident_date=…/neighborhood_district=…/battalion=…/``.

    Bare day folders break partition discovery, so files are listed recursively and the
    partition values are restored from each file's path, decoded, with the default-partition
    marker as null. Spark plans a task for every few files, however small; they are joined into as many
    tasks as the session shuffles to.
    """
    from emberlake.sources.schema import typed_schema

    typed = schema or typed_schema()
    in_path = DAY_FOLDER_PARTITIONS
    file_schema = type(typed)([f for f in typed.fields if f.name not in in_path])
    if not path_exists(spark, root):
        return spark.createDataFrame([], typed)
    raw = (spark.read.schema(file_schema).option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.parquet").parquet(root)
           .coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    # The metadata path is URI-escaped on top of Spark's own folder escaping.
    path = F.expr("try_url_decode(replace(_metadata.file_path, '+', '%2B'))")
    found = raw.select("*", *[segment_text(path, c).alias(c) for c in in_path])
    restored = found.select(*[segment_value(F.col(c), c).alias(c) if c in in_path else c
                              for c in found.columns])
    return restored.select(*[F.col(f.name).cast(f.dataType) for f in typed.fields])
