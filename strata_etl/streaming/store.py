"""Idempotent per-batch tables and the folder layout of stored layers.

A stored layer is a Parquet folder partitioned by the flow that wrote a row
and the micro-batch it came in (``_flow=<name>/_batch_id=<n>``). Writes use
dynamic partition overwrite, so when Spark retries a micro-batch after a
failure, the retry replaces exactly that batch's files: every input row lands
once, however often its batch runs. Readers pass the stored schema so that
partition values keep their types (a boolean flag stays boolean).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata_etl.sources.tables import path_exists

FLOW = "_flow"
BATCH = "_batch_id"

# Stored layers are written often and read in part; this codec keeps them a third smaller than Spark's default.
COMPRESSION = "zstd"
# Up to so many partitions, every task may write a file of its own into each.
FEW_PARTITIONS = 8


class BatchTable:
    """A stored layer written one (flow, micro-batch) partition at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    @property
    def stored_schema(self) -> T.StructType:
        fields = list(self.schema.fields)
        fields.append(T.StructField(FLOW, T.StringType()))
        fields.append(T.StructField(BATCH, T.LongType()))
        return T.StructType(fields)

    def write(self, df: DataFrame, flow: str, batch_id: int) -> None:
        """Write the rows of one micro-batch, replacing what an earlier attempt left."""
        self.write_partitions(df.withColumns({FLOW: F.lit(flow), BATCH: F.lit(batch_id).cast("bigint")}))

    def write_partitions(self, df: DataFrame) -> None:
        """Replace every partition that ``df``, which names flow and micro-batch, has rows for."""
        replace_partitions(df.select(*self.stored_schema.fieldNames()), self.path, [*self.partition_by, FLOW, BATCH])

    def remove(self, mark: Callable[[DataFrame], DataFrame]) -> list[tuple]:
        """Take rows out of the table; ``mark`` adds a column ``removed`` that is true for them.

        Only partitions that hold such rows are written again. Returns their values.
        """
        by = [*self.partition_by, FLOW, BATCH]
        marked = mark(self.read(keep_partitions=True))
        places = marked.groupBy(*by).agg(F.max("removed").alias("any_removed"), F.min("removed").alias("all_removed"))
        places = places.where("any_removed").collect()
        if places:
            rest = mark(self.read_places(places)).where("not removed").drop("removed")
            emptied = [tuple(p[c] for c in by) for p in places if p["all_removed"]]
            replace_partitions(rest.select(*self.stored_schema.fieldNames()), self.path, by, emptied)
        return [tuple(p[c] for c in by) for p in places]

    def read_places(self, places: Sequence[tuple]) -> DataFrame:
        """Rows of the partitions with the given values, in the order of the partition columns."""
        by = [*self.partition_by, FLOW, BATCH]
        return self.read_folders([partition_folder(self.path, by, place) for place in places])

    def batch_folders(self, flow: str, batch_id: int, **values) -> list[str]:
        """Existing folders of one batch (one per value combination of the other partition columns)."""
        return glob_folders(self.spark, f"{self.folder_of(**values)}/{FLOW}={flow}/{BATCH}={batch_id}")

    def batches(self, **values) -> list[tuple[str, int]]:
        """Flow and number of every stored micro-batch, optionally under some partition values only."""
        folders = glob_folders(self.spark, f"{self.folder_of(**values)}/{FLOW}=*/{BATCH}=*")
        return sorted({(partition_value(f, FLOW), int(partition_value(f, BATCH))) for f in folders})

    def folder_of(self, **values) -> str:
        """The folder, or a pattern of those, above the flows of the given partition values."""
        return "/".join([self.path, *(f"{c}={values.get(c, '*')}" for c in self.partition_by)])

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Rows of the given batch folders, partition values restored from the folder names."""
        if not folders:
            return self.spark.createDataFrame([], self.stored_schema)
        return self.spark.read.schema(self.stored_schema).option("basePath", self.path).parquet(*folders)

    def read_batch(self, flow: str, batch_id: int) -> DataFrame:
        """One batch's rows, read from its own folders only (no listing of the whole table)."""
        return self.read_folders(self.batch_folders(flow, batch_id)).select(*self.schema.fieldNames())

    def read(self, keep_partitions: bool = False) -> DataFrame:
        if not path_exists(self.spark, self.path):
            df = self.spark.createDataFrame([], self.stored_schema)
        else:
            df = self.spark.read.schema(self.stored_schema).parquet(self.path)
        return df if keep_partitions else df.select(*self.schema.fieldNames())


def gathered(rows: DataFrame, partitions: int, *by: str) -> DataFrame:
    """The rows to be written into so many ``partitions`` by the columns ``by``, without a flood of small files.

    With many partitions the rows of each are brought to one task, or to several
    when it is large. A few take files from every task, which saves moving all rows.
    """
    return rows if partitions <= FEW_PARTITIONS else rows.hint("rebalance", *by)


def partition_folder(path: str, by: Sequence[str], values: Sequence) -> str:
    texts = (str(v).lower() if isinstance(v, bool) else v for v in values)
    return "/".join([path, *(f"{c}={t}" for c, t in zip(by, texts))])


def replace_partitions(rows: DataFrame, path: str, by: Sequence[str], emptied: Iterable[tuple] = ()) -> None:
    """Write ``rows`` in place of all partitions that they fall into; the ``emptied`` ones, without rows, lose theirs."""
    rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression=COMPRESSION).partitionBy(*by).parquet(path)
    nothing = rows.sparkSession.createDataFrame([], rows.drop(*by).schema)
    for place in emptied:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(partition_folder(path, by, place))


def glob_folders(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return [] if found is None else sorted(str(st.getPath().toString()) for st in found if st.isDirectory())


def partition_value(folder: str, column: str) -> str:
    """The value of a partition column in a folder's path."""
    return next(part for part in reversed(folder.split("/")) if part.startswith(f"{column}=")).split("=", 1)[1]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster's file system (not the local disk of the Spark driver)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, None if it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    source = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def describe_table(spark: SparkSession, path: str, comment: str, quality: str) -> None:
    """Record a stored table's comment and quality tier in ``_table.json`` beside its data.

    Names starting with ``_`` are skipped by Spark's file readers, so the
    description never mixes with the rows.
    """
    import json

    body = json.dumps({"comment": comment, "properties": {"quality": quality}}, sort_keys=True)
    write_text(spark, f"{path.rstrip('/')}/_table.json", body)
