"""Incremental customer dimensions as ordinary tables partitioned by key bucket.

::

    <root>/parts=<n>/changes/bucket=<b>/_flow=changes/_batch_id=<v>/   collapsed changes of each batch
    <root>/parts=<n>/scd1/bucket=<b>/                                  type 1 winners, tombstones included
    <root>/parts=<n>/scd2/bucket=<b>/                                  type 2 history, no delete predicate
    <root>/truncates/_flow=changes/_batch_id=<v>/                      greatest truncate of each batch

``changes`` is only ever added to, one partition per micro-batch, and is what
everything else follows from. A batch derives the dimensions again for the
buckets it touched, and dynamic partition overwrite replaces just these. A batch
that stopped and runs again writes the same partitions again.

The number of buckets grows with the dimension: once they hold too much, the
changes are dealt anew into ``parts=<4 n>``, which counts from when it is complete.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata_etl.functions.schemas import CUSTOMER_FEED_SCHEMA, CUSTOMER_KEY, END_AT, SEQUENCE
from strata_etl.operators import cdc
from strata_etl.sources.tables import list_children, path_exists
from strata_etl.streaming.store import BATCH, FLOW, BatchTable, gathered, glob_folders, partition_value, replace_partitions, write_text

# Changes per bucket at which more buckets are made, and how many times more.
CHANGES_PER_BUCKET = 4_000_000
GROWTH = 4
CHANGES = "changes"


class DimensionState:
    """Dimension tables under ``root``; ``buckets`` is the number of key buckets to start with."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, per_bucket: int = CHANGES_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.first_buckets = buckets or 1
        self.per_bucket = per_bucket
        self._buckets: int | None = None

    # ------------------------------------------------------------ layout

    @property
    def buckets(self) -> int:
        """Number of key buckets of the newest complete set of tables."""
        if self._buckets is None:
            names = [n for n in list_children(self.spark, self.root) if n.startswith("parts=")]
            ready = [int(n[6:]) for n in names if path_exists(self.spark, f"{self.root}/{n}/_READY")]
            self._buckets = max(ready, default=self.first_buckets)
        return self._buckets

    def bucket_of(self, key: Column, buckets: int | None = None) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets or self.buckets)).cast("int")

    def _path(self, table: str, buckets: int | None = None) -> str:
        return f"{self.root}/parts={buckets or self.buckets}/{table}"

    def _changes(self, buckets: int | None = None) -> BatchTable:
        return BatchTable(self.spark, self._path(CHANGES, buckets), _with_bucket(self._schema("pairs")), ["bucket"])

    @property
    def _truncates(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/truncates", T.StructType([T.StructField("t", T.TimestampType())]))

    _schemas: dict[str, T.StructType] = {}

    def _schema(self, table: str) -> T.StructType:
        """Schema of a stored table, derived once from the plans that produce it."""
        if not DimensionState._schemas:
            pairs = cdc.change_pairs(self.spark.createDataFrame([], CUSTOMER_FEED_SCHEMA))
            DimensionState._schemas = {
                "pairs": pairs.schema,
                "scd1": cdc.scd1_state_from_pairs(pairs).schema,
                "scd2": cdc.scd2_from_pairs(pairs).schema,
            }
        return DimensionState._schemas[table]

    # ------------------------------------------------------------ reading

    def latest(self) -> int:
        """The newest batch that brought a change, -1 if none did."""
        batches = glob_folders(self.spark, f"{self._path(CHANGES)}/bucket=*/{FLOW}=*/{BATCH}=*")
        return max((int(partition_value(b, BATCH)) for b in batches), default=-1)

    def buckets_changed_after(self, batch: int) -> list[int]:
        """Buckets in which batches newer than ``batch`` changed a key."""
        folders = glob_folders(self.spark, f"{self._path(CHANGES)}/bucket=*/{FLOW}=*/{BATCH}=*")
        return sorted({int(partition_value(f, "bucket")) for f in folders if int(partition_value(f, BATCH)) > batch})

    def customers_changed_after(self, batch: int) -> DataFrame:
        """Keys of the customers for whom batches newer than ``batch`` brought a change."""
        return self._changes().read(keep_partitions=True).where(F.col(BATCH) > batch).select(CUSTOMER_KEY).distinct()

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """``scd1``, ``scd2``, ``current`` (its open versions) or ``scd2_deletes``, optionally some buckets only."""
        if table == "scd2_deletes":
            return cdc.scd2_from_pairs(self._merged_changes(buckets), deletes=True)
        if table == "current":
            return self.read("scd2", buckets).where(F.col(END_AT).isNull())
        schema = self._schema(table)
        path = self._path(table)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(_with_bucket(schema)).parquet(path)
        return _only(stored, buckets).select(*schema.fieldNames())

    def _merged_changes(self, buckets: list[int] | None = None) -> DataFrame:
        held = _only(self._changes().read(), buckets).drop("bucket")
        if cdc.longest_history(held) <= cdc.VERSIONS_PER_GROUP:
            # Merging, the latest change and the next version all go by customer: one shuffle serves them.
            held = held.repartition(CUSTOMER_KEY)
        return cdc.merge_pairs(held)

    def truncate_mark(self) -> dt.datetime | None:
        return self._truncates.read().agg(F.max("t")).first()[0]

    def customer_scd1(self) -> DataFrame:
        """The visible type 1 table: tombstones and truncated keys hidden."""
        return cdc.visible_scd1(self.read("scd1"), self._truncates.read().agg(F.max("t")))

    # ------------------------------------------------------------ writing

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Take in a batch of feed rows and derive the dimensions of the keys' buckets again."""
        pairs = cdc.change_pairs(changes).withColumn("bucket", self.bucket_of(F.col(CUSTOMER_KEY)))
        self._changes().write(gathered(pairs, self.buckets, "bucket"), CHANGES, batch)
        truncates = changes.where(cdc.is_truncate()).agg(F.max(SEQUENCE).alias("t")).where("t is not null")
        self._truncates.write(truncates, CHANGES, batch)
        touched = [int(partition_value(f, "bucket")) for f in self._changes().batch_folders(CHANGES, batch)]
        if touched:
            held = self._changes().read().count()
            if held > self.buckets * self.per_bucket:
                self._grow(held)
            else:
                self._derive(touched)
        write_text(self.spark, self._path("_READY"), "")

    def remove(self, removed: DataFrame, remaining: DataFrame) -> list[int]:
        """Undo feed rows: derive what they contributed to from the ``remaining`` feed; returns the buckets changed.

        Stored changes are collapsed per key and sequence, so those of the removed
        rows are replaced by what the remaining rows give for the same key and sequence.
        """
        batch = self.latest()
        pair = [F.col(CUSTOMER_KEY), F.col(SEQUENCE).alias("seq")]
        gone = removed.where(F.col(CUSTOMER_KEY).isNotNull() & F.col(SEQUENCE).isNotNull()).select(*pair).distinct()
        marked = gone.withColumn("removed", F.lit(True))
        buckets = [r[0] for r in gone.select(self.bucket_of(F.col(CUSTOMER_KEY))).distinct().collect()]
        if buckets:
            self._changes().remove(
                lambda rows: rows.join(marked, [CUSTOMER_KEY, "seq"], "left").withColumn("removed", F.coalesce("removed", F.lit(False)))
            )
            same = remaining.join(gone.withColumnRenamed("seq", SEQUENCE), [CUSTOMER_KEY, SEQUENCE], "left_semi")
            again = cdc.change_pairs(same).withColumn("bucket", self.bucket_of(F.col(CUSTOMER_KEY)))
            # Beside what batches brought, under the newest batch's number.
            self._changes().write(gathered(again, len(buckets), "bucket"), f"after-removal-{uuid.uuid4().hex}", batch)
            self._derive(buckets, may_empty=True)
        if not removed.where(cdc.is_truncate()).isEmpty():
            mark = remaining.where(cdc.is_truncate()).agg(F.max(SEQUENCE).alias("t")).where("t is not null")
            self._truncates.remove(lambda rows: rows.withColumn("removed", F.lit(True)))
            self._truncates.write(mark, "after-removal", batch)
        return buckets

    def _derive(self, buckets: list[int] | None, may_empty: bool = False) -> None:
        merged = self._merged_changes(buckets)
        for table, derived in (("scd1", cdc.scd1_state_from_pairs(merged)), ("scd2", cdc.scd2_from_pairs(merged))):
            placed = derived.withColumn("bucket", self.bucket_of(F.col(CUSTOMER_KEY)))
            emptied = set(buckets) - {r[0] for r in placed.select("bucket").distinct().collect()} if may_empty else ()
            rows = gathered(placed, self.buckets if buckets is None else len(buckets), "bucket")
            replace_partitions(rows, self._path(table), ["bucket"], [(b,) for b in emptied])

    def _grow(self, held: int) -> None:
        """Deal all changes into more buckets and derive every dimension there."""
        wanted = self.buckets
        while held > wanted * self.per_bucket:
            wanted *= GROWTH
        stored = self._changes().read(keep_partitions=True)
        dealt = stored.withColumn("bucket", self.bucket_of(F.col(CUSTOMER_KEY), wanted))
        self._changes(wanted).write_partitions(dealt.hint("rebalance", "bucket"))
        self._buckets = wanted
        self._derive(None)


def _only(stored: DataFrame, buckets: list[int] | None) -> DataFrame:
    return stored if buckets is None else stored.where(F.col("bucket").isin(buckets))


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])


def dimension_sizes_by_run(spark: SparkSession, changes: DataFrame, root: str, batch: str = "batch") -> DataFrame:
    """Apply numbered change batches one after another as separate runs; size the dimensions after each.

    The list of batch numbers is collected (one value per batch); each batch
    is merged into the stored state as its own run, then the stored
    tables are counted. Columns: the batch number, its change rows, and the
    row counts of type 1, type 2, open type 2, delete-aware type 2 and its
    open rows.
    """
    state = DimensionState(spark, root)
    numbers = [r[0] for r in changes.select(batch).distinct().orderBy(batch).collect()]
    rows = []
    for run, number in enumerate(numbers):
        part = changes.where(F.col(batch) == F.lit(number)).drop(batch)
        n_changes = part.count()
        state.apply(part, run)
        is_open = F.count_if(F.col(END_AT).isNull())
        scd2 = state.read("scd2").agg(F.count("*"), is_open).first()
        deletes = state.read("scd2_deletes").agg(F.count("*"), is_open).first()
        rows.append((number, n_changes, state.customer_scd1().count(), *scd2, *deletes))
    schema = (
        f"{batch} int, changes bigint, scd1_rows bigint, scd2_rows bigint, scd2_open bigint, "
        "scd2_delete_rows bigint, scd2_delete_open bigint"
    )
    return spark.createDataFrame(rows, schema)
