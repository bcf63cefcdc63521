"""Order CSV files from the landing folder.

The landing folder is modelled as rows ``(file_path, arrived_at, body)``, one
per file, the whole file content in ``body``. That is the shape Spark gives
for a folder read with the ``wholetext`` text option (see
:func:`landing_files_from_folder`), and the shape of a landing table that has
already captured the files. Everything below is built from Spark expressions:
lines are split and fields matched to header names inside the JVM, one file
row at a time, so no file passes through the Spark driver. Files of a folder that
are too long for one task are read in splits (:func:`read_order_files`).

Reading rules:

* only names ending in ``.csv`` (case-sensitive) are read;
* lines end in LF or CRLF; line one is the header, blank lines yield nothing;
* fields are separated by commas outside double quotes and matched to the
  trimmed header names, so files may order their columns differently; header
  columns outside the order schema are ignored and schema columns a file
  lacks are NULL;
* an empty field is NULL and a value that does not parse as its type is NULL;
  text is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata_etl.functions.schemas import INGESTED_AT, ORDER_COLUMNS, ORDER_SCHEMA, SOURCE_FILE
from strata_etl.functions.values import ORDER_PARSERS
from strata_etl.sources.tables import ANY_FILE_AGE

EXPECTED_HEADER = list(ORDER_COLUMNS)

# One field followed by its separating comma: text in which commas only stand
# between double quotes, or any text without commas (after a quote that is never
# closed). Applied to the line with a comma appended. The quantifiers never give
# back what they took, so a field with any number of quotes needs no deep stack.
_FIELD_PATTERN = '([^,"]*+(?:"[^"]*+"[^,"]*+)*+|[^,]*+),'


def is_csv_name(path: Column) -> Column:
    """TRUE for file names ending in ``.csv``, case-sensitive."""
    return F.substring_index(path, "/", -1).endswith(".csv")


def csv_files(landing: DataFrame) -> DataFrame:
    """The files ingestion reads, spread over the cluster's task slots.

    A landing table holds whole files per row, so a few row groups can carry
    many files; parsing them would then run in a handful of tasks. When the
    scan yields fewer partitions than the cluster has slots, the file rows are
    hash-partitioned by path to use every slot. A scan that already has that
    many partitions is left alone, so large inputs are not shuffled.
    """
    files = landing.where(is_csv_name(F.col("file_path")))
    if landing.isStreaming:
        return files
    slots = landing.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < slots:
        files = files.repartition(slots, "file_path")
    return files


def _strip_cr(text: Column) -> Column:
    return F.regexp_replace(text, "\r\\z", "")


def header_names(body: Column) -> Column:
    """Trimmed names of the first line of a file."""
    first = _strip_cr(F.substring_index(body, "\n", 1))
    return F.transform(F.split(first, ",", -1), lambda x: F.trim(x))


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, split at commas outside double quotes, unquoted; a doubled quote is one quote."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _text_of(header: Column, fields: Column, name: str) -> Column:
    """Text of the field under header ``name``; NULL when absent or empty."""
    idx = F.array_position(header, F.lit(name))
    text = F.when(idx > 0, F.try_element_at(fields, idx.cast("int")))
    return F.when(text != "", text)


def _texts(header: Column, fields: Column) -> list[Column]:
    """``t_<column>`` for each order column."""
    return [_text_of(header, fields, c).alias(f"t_{c}") for c in ORDER_COLUMNS]


def data_lines(files: DataFrame) -> DataFrame:
    """One row per non-blank data line of the given CSV files.

    Columns: ``file_path``, ``arrived_at``, ``line_number`` (the header is
    line 1, blank lines are counted), ``raw_line`` (without its line end),
    ``n_header`` and ``n_fields`` (name and field counts) and ``t_<column>``,
    the text under each order column's header name (NULL when absent or empty).

    Each line is split and matched to the header inside the generator that
    produces the line rows, so the work runs once per line: filters on later
    columns cannot be pushed below a generator and so cannot repeat it.
    """
    lines = F.transform(
        F.split(F.col("body"), "\n", -1),
        lambda text, i: F.struct(
            (i + 1).cast("int").alias("line_number"),
            _strip_cr(text).alias("raw_line"),
            split_fields(_strip_cr(text)).alias("fields"),
        ),
    )
    exploded = files.select(
        "file_path",
        "arrived_at",
        header_names(F.col("body")).alias("header"),
        F.inline(lines),
    )
    header, fields = F.col("header"), F.col("fields")
    return exploded.where((F.col("line_number") > 1) & (F.col("raw_line") != "")).select(
        "file_path",
        "arrived_at",
        "line_number",
        "raw_line",
        F.size(header).alias("n_header"),
        F.size(fields).alias("n_fields"),
        *_texts(header, fields),
    )


def typed_order_columns(schema: T.StructType = ORDER_SCHEMA) -> list[Column]:
    """Typed columns of the order schema (or a stored copy of it) from the line texts."""
    cols = []
    for field in schema.fields:
        text = F.col(f"t_{field.name}")
        parser = ORDER_PARSERS.get(field.name)
        value = parser(text) if parser else text
        cols.append(value.cast(field.dataType).alias(field.name))
    return cols


def parse_order_files(landing: DataFrame, schema: T.StructType = ORDER_SCHEMA) -> DataFrame:
    """Typed order rows of the landing CSV files, as the files bronze layer stores them.

    One row per non-blank data line with the nine order columns,
    ``_ingested_at`` (the file's arrival time) and ``_source_file``. No quality
    rule is applied here. A file uploaded twice under two names is read twice.
    """
    return _typed_rows(data_lines(csv_files(landing)), schema)


def _typed_rows(lines: DataFrame, schema: T.StructType) -> DataFrame:
    return lines.select(
        *typed_order_columns(schema),
        F.col("arrived_at").alias(INGESTED_AT),
        F.col("file_path").alias(SOURCE_FILE),
    )


def bad_records(landing: DataFrame) -> DataFrame:
    """Data lines that cannot be read cleanly, with their problems.

    ``extra_fields``: more fields than header names; ``missing_fields``:
    fewer; ``unparsable_value``: a non-empty field of a typed column that is
    not a valid value of its type.
    """
    lines = data_lines(csv_files(landing))
    n_fields = F.col("n_fields")
    n_header = F.col("n_header")
    unparsable = F.lit(False)
    for name, parser in ORDER_PARSERS.items():
        text = F.col(f"t_{name}")
        unparsable = unparsable | (text.isNotNull() & parser(text).isNull())
    problems = F.array_compact(
        F.array(
            F.when(n_fields > n_header, F.lit("extra_fields")),
            F.when(n_fields < n_header, F.lit("missing_fields")),
            F.when(F.col("_unparsable"), F.lit("unparsable_value")),
        )
    )
    flagged = lines.withColumn("_unparsable", unparsable)
    return flagged.where((n_fields != n_header) | F.col("_unparsable")).select(
        F.col("file_path").alias(SOURCE_FILE),
        "line_number",
        problems.alias("problems"),
        "raw_line",
    )


def header_drift(landing: DataFrame) -> DataFrame:
    """CSV files whose header is not exactly the nine order columns in order."""
    expected = F.array(*[F.lit(c) for c in EXPECTED_HEADER])
    files = csv_files(landing).select(
        "file_path", "arrived_at", header_names(F.col("body")).alias("h")
    )
    present_in_header_order = F.filter("h", lambda x: F.array_contains(expected, x))
    present_in_expected_order = F.filter(expected, lambda x: F.array_contains(F.col("h"), x))
    return files.where(~F.col("h").eqNullSafe(expected)).select(
        "file_path",
        "arrived_at",
        F.filter("h", lambda x: ~F.array_contains(expected, x)).alias("extra_columns"),
        F.filter(expected, lambda x: ~F.array_contains(F.col("h"), x)).alias("missing_columns"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
    )


def file_report(landing: DataFrame) -> DataFrame:
    """Every landing file: whether it is read and how many data lines it yields."""
    expected = F.array(*[F.lit(c) for c in EXPECTED_HEADER])
    read = is_csv_name(F.col("file_path"))
    lines = F.split(F.col("body"), "\n", -1)
    n_data = F.size(F.filter(lines, lambda x, i: (i > 0) & (_strip_cr(x) != "")))
    return landing.select(
        "file_path",
        "arrived_at",
        read.alias("read"),
        F.when(read, n_data).otherwise(0).cast("bigint").alias("data_lines"),
        F.when(read, header_names(F.col("body")) == expected).alias("header_ok"),
    )


def landing_files_from_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Rows ``(file_path, arrived_at, body)`` for the files under ``folder``.

    Each file becomes one row through the text source's ``wholetext`` option.
    ``file_path`` is relative to ``folder`` and ``arrived_at`` is the file's
    modification time. ``glob`` (for example ``*.csv``) keeps other files from
    being read at all.
    """
    return _file_rows(spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob), folder)


def _file_rows(read: DataFrame, folder: str) -> DataFrame:
    return read.select(
        _relative_to(folder, F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("body"),
    )


def _relative_to(folder: str, path: Column) -> Column:
    return F.regexp_replace(path, "^.*?" + _regex_escape(folder.rstrip("/") + "/"), "")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


# ---------------------------------------------------------------- files of any size


def stream_csv_names(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the CSV files under ``folder``, each once: ``path`` and ``length``, no content."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.csv", maxFileAge=ANY_FILE_AGE
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select("path", "length")


def read_order_files(names: DataFrame, folder: str, schema: T.StructType = ORDER_SCHEMA) -> DataFrame:
    """Typed order rows, as :func:`parse_order_files` gives them, of some files under ``folder``.

    ``names`` has ``path`` and ``length`` of each; their number is bounded by the
    stream that lists them. Files longer than Spark's greatest split
    (``spark.sql.files.maxPartitionBytes``) are read line by line in as many tasks
    as they have splits, the others as a whole.
    """
    spark = names.sparkSession
    split = int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    listed = names.collect()
    small = [_literal_path(row["path"]) for row in listed if row["length"] <= split]
    large = [_literal_path(row["path"]) for row in listed if row["length"] > split]
    parts = []
    if small:
        files = _file_rows(spark.read.text(small, wholetext=True), folder)
        parts.append(data_lines(csv_files(files)))
    if large:
        parts.append(_lines_of_large_files(spark, large, folder))
    if not parts:
        files = spark.createDataFrame([], "file_path string, arrived_at timestamp, body string")
        parts.append(data_lines(files))
    rows = [_typed_rows(lines, schema) for lines in parts]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


def _literal_path(path: str) -> str:
    """The path with characters escaped that would make it a pattern."""
    return "".join("\\" + ch if ch in "\\*?[]{}" else ch for ch in path)


def _numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path``, ``arrived_at`` and ``line`` of files longer than a split, with a mark on each file's first line.

    The first split of such a file has the greatest length and so opens a task of
    its own; the file's first line is the first row of that task.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        _strip_cr(F.col("value")).alias("line"),
        ((F.col("_metadata.file_block_start") == 0) & (row_in_task == 0)).alias("is_header"),
    )


def _lines_of_large_files(spark: SparkSession, paths: list[str], folder: str) -> DataFrame:
    # Only the first rows of a file's first task are read for its header.
    headers = [_numbered_lines(spark, [path]).where("is_header").select("path", "line").first() for path in paths]
    names = spark.createDataFrame(headers, "path string, header_line string").select(
        "path", header_names(F.col("header_line")).alias("header")
    )
    lines = _numbered_lines(spark, paths).where(~F.col("is_header") & (F.col("line") != ""))
    # One row for each of the listed files.
    split = lines.join(F.broadcast(names), "path").select(
        _relative_to(folder, F.col("path")).alias("file_path"), "arrived_at", "header", split_fields(F.col("line")).alias("fields")
    )
    return split.select("file_path", "arrived_at", *_texts(F.col("header"), F.col("fields")))
