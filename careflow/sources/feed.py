"""The outside-practice visit feed.

Practices deliver CSV files of text columns.  Files land either as raw CSV in
a folder, read by :func:`read_csv_folder`, or already split into rows in a
table with the file name, line number and load time (``external_visit``).
Both forms are cleaned by :func:`clean_feed`.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from careflow.functions.dates import parse_feed_date
from careflow.functions.text import clean_field, trim_space
from careflow.schemas import FEED_TEXT_COLUMNS

# Delivered files are read only when their name ends with this suffix
# (case-sensitive, so '.CSV' and '.csv.bak' are skipped).
CSV_SUFFIX = ".csv"


def accepted_file(source_file) -> F.Column:
    """True for feed files that should be read."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return col.endswith(CSV_SUFFIX)


def clean_feed(raw: DataFrame, text_columns: Sequence[str] = FEED_TEXT_COLUMNS) -> DataFrame:
    """Accepted feed rows with trimmed text, nulls for '' and 'NA', and a visit date.

    Repeated rows are kept; the file name, line number and load time pass
    unchanged.
    """
    cleaned = raw.filter(accepted_file("source_file")).withColumns(
        {c: clean_field(c) for c in text_columns}
    )
    return cleaned.select(
        "source_file",
        "line_no",
        "mrn",
        "practice_name",
        "last_seen",
        parse_feed_date("last_seen").alias("visit_date"),
        "extra_1",
        "extra_2",
        "loaded_at",
    )


def _inspect_files(spark: SparkSession, folder: str, wanted: Mapping[str, str]) -> tuple[DataFrame, int, list[str]]:
    """Where each file has its wanted columns (_path, _at), the most columns of any file, and files with line breaks in a field."""
    lines = spark.read.option("pathGlobFilter", f"*{CSV_SUFFIX}").text(folder).select(
        F.col("_metadata.file_path").alias("_path"),
        "value",
        F.when(trim_space("value") != "", F.struct("_metadata.file_block_start", F.monotonically_increasing_id())).alias("_order"),
    )
    # A field that goes on in the next line leaves its opening quote without a partner.
    unpaired = F.char_length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
    # One line for each file reaches the driver.
    files = lines.groupBy("_path").agg(F.min_by("value", "_order").alias("header"), F.bool_or(unpaired).alias("broken")).collect()
    rows, width = [], 1
    for path, header, _ in files:
        names = [name.strip().upper() for name in next(csv.reader([(header or "").removeprefix("\ufeff")]), [])]
        missing = [text for text in wanted if text not in names]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        rows.append((path, [names.index(text) for text in wanted]))
        width = max(width, len(names))
    return spark.createDataFrame(rows, "_path string, _at array<int>"), width, [f["_path"] for f in files if f["broken"]]


def _read_rows(spark: SparkSession, folder: str, width: int, multi_line: bool) -> DataFrame:
    """The fields of every row below the headers, with the file, the block of the file and the order in it."""
    fields = [f"_c{i}" for i in range(width)]
    return (
        spark.read.schema(StructType([StructField(f, StringType()) for f in fields]))
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("pathGlobFilter", f"*{CSV_SUFFIX}")
        .csv(folder)
        .select(
            F.array(*fields).alias("_fields"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
            F.monotonically_increasing_id().alias("_order"),
        )
    )


def _with_line_numbers(rows: DataFrame) -> DataFrame:
    """Number the rows of each file from 2, after its header.

    Rows are numbered within their block of the file; the rows of earlier blocks are
    added. So a file of many blocks is not sorted by one task.
    """
    blocks = rows.groupBy("_path", "_block").count()
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("_path", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    in_block = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_order"))
    return (
        rows.withColumn("_row", in_block)
        .join(before, ["_path", "_block"])
        .withColumn("line_no", (F.col("_row") + F.col("_before") + 1).cast("int"))
    )


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    *,
    header_names: Mapping[str, str] | None = None,
    line_numbers: bool = True,
) -> DataFrame:
    """Stacks a folder of headed CSV files by column name, all as text.

    ``header_names`` maps each output column to its header text in the files
    (matched ignoring case and surrounding spaces); by default the output
    column names are the header texts.  Files may have their columns in any
    order and further ones besides.  A file that lacks a column stops the run
    with a ValueError naming it.  Only names ending in '.csv' are read.
    Quoted fields may hold commas, quotes and line breaks.  A file with such line
    breaks is read by one task; any other is split.

    The result has the feed columns plus ``source_file`` (the file name),
    ``line_no`` (the row's number in its file; the header is 1, blank lines do
    not count; null without ``line_numbers``, which saves a shuffle) and
    ``loaded_at`` (the file's modification time).
    """
    names = dict(header_names or {c: c for c in FEED_TEXT_COLUMNS})
    wanted = {v.strip().upper(): k for k, v in names.items()}
    places, width, broken = _inspect_files(spark, folder, wanted)
    rows = _read_rows(spark, folder, width, multi_line=False)
    if broken:
        whole = _read_rows(spark, folder, width, multi_line=True)
        in_broken = F.col("_path").isin(broken)
        rows = rows.filter(~in_broken).unionByName(whole.filter(in_broken))
    rows = _with_line_numbers(rows) if line_numbers else rows.withColumn("line_no", F.lit(None).cast("int"))
    return rows.join(places, "_path").select(
        F.url_decode(F.replace(F.element_at(F.split("_path", "/"), -1), F.lit("+"), F.lit("%2B"))).alias("source_file"),
        "line_no",
        *(F.col("_fields")[F.col("_at")[i]].alias(name) for i, name in enumerate(wanted.values())),
        F.col("_mtime").cast("timestamp_ntz").alias("loaded_at"),
    )


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Writes a headed CSV folder, replacing an old one; null prints as NA.

    Values are written as they are: no trimming, and an empty string stays
    empty rather than quoted.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
