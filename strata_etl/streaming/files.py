"""Loading a folder of order CSV files of any size into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata_etl.functions.schemas import INGESTED_AT, ORDER_SCHEMA, SOURCE_FILE
from strata_etl.sources.landing import read_order_files, stream_csv_names
from strata_etl.streaming.store import BatchTable

FLOW = "orders_files"

FILE_ORDER_SCHEMA = T.StructType(
    [*ORDER_SCHEMA.fields, T.StructField(INGESTED_AT, T.TimestampType()), T.StructField(SOURCE_FILE, T.StringType())]
)


def load_order_folder(
    spark: SparkSession, folder: str, root: str, max_files_per_trigger: int = 1000
) -> tuple[DataFrame, int]:
    """Store the rows of all CSV files that arrived in ``folder`` since the last call with this ``root``.

    Returns the whole stored table and the number of micro-batches that this call
    loaded, 0 if no file is new. A stopped load goes on where it ended.
    """
    table = BatchTable(spark, f"{root}/orders_files_bronze", FILE_ORDER_SCHEMA)
    loaded = []

    def store(names: DataFrame, batch_id: int) -> None:
        table.write(read_order_files(names, folder), FLOW, batch_id)
        loaded.append(batch_id)

    stream_csv_names(spark, folder, max_files_per_trigger).writeStream.foreachBatch(store).option(
        "checkpointLocation", f"{root}/progress"
    ).trigger(availableNow=True).start().awaitTermination()
    return table.read(), len(loaded)
