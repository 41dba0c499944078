"""Reading and writing files: CSV exports, plain-text logs and Parquet datasets.

CSV can be read three ways: with a declared schema (preferred: no extra
pass over the data, types are exact), with types inferred from the values
(one extra pass), or with every column as text. Text files give one row per
line in a ``value`` column. Parquet paths may be glob patterns, which Spark
expands when it lists files, so a pattern picks exactly the files it names.

Written CSV keeps values exactly: no trimming of leading or trailing spaces,
NULL as an empty unquoted field and the empty string as ``""``, quotes only
where needed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Spark's CSV reader returns the same token for an empty unquoted field and
# for a quoted empty one (""), so both would become NULL. Quoted empties are
# read as this character instead and turned back into "" afterwards, which
# keeps NULL and the empty string apart.
_QUOTED_EMPTY = "\u0000"

# Options that keep text exactly as stored when writing CSV.
EXACT_CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "escape": '"',
}


# A complete quoted field, and a quoted field that its line does not complete.
_QUOTED_FIELD = r'(?:^|(?<=,))"[^"]*+(?:""[^"]*+)*+"(?=,|\r?$)'
_OPEN_FIELD = r'(?:^|,)"'


def _one_line_per_record(spark: SparkSession, path: str) -> bool:
    """Whether reading these CSV files line by line gives the same records as reading them whole.

    It does unless a quoted field goes on in the next line, line ends are
    mixed, a line holds only white space or a header line comes again
    further down. One pass over the lines tells, in as many tasks as the
    files have splits.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    first = lines.select("value").first()
    if first is None:
        return False
    value = F.col("value")
    open_field = value.contains('"') & F.regexp_replace(value, _QUOTED_FIELD, "").rlike(_OPEN_FIELD)
    stray = value.rlike(r"(?s)\r.") | value.rlike(r"^[\x00-\x20]+$")
    found = lines.agg(
        F.max(open_field | stray).alias("broken"),
        F.count_distinct(value.endswith("\r")).alias("line_ends"),
        F.count_if(value == first.value).alias("headers"),
    ).first()
    return not found.broken and found.line_ends == 1 and found.headers <= len(lines.inputFiles())


def _csv_reader(spark: SparkSession, path: str, null_value: str | None, multi_line: bool, header: bool = True):
    multi_line = multi_line and not _one_line_per_record(spark, path)
    reader = (
        spark.read.option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .option("emptyValue", _QUOTED_EMPTY)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader


def _restore_empty_strings(df: DataFrame) -> DataFrame:
    fixed = {
        f.name: F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(fixed) if fixed else df


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    null_value: str | None = None,
    multi_line: bool = True,
    strict: bool = False,
    header: bool = True,
) -> DataFrame:
    """Read CSV with a declared schema.

    Without a ``header`` line the schema names the columns by their position.

    With ``strict`` a value that does not fit its type fails the job instead
    of becoming NULL.

    ``null_value`` is the text that means NULL; by default only an empty
    unquoted field does, so a text such as ``NA`` stays text. Set
    ``multi_line`` when quoted fields may hold line breaks. Files that do
    hold some are read whole, one task per file; others are split.
    """
    return _restore_empty_strings(
        _csv_reader(spark, path, null_value, multi_line, header)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .schema(schema)
        .csv(path)
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    sampling_ratio: float = 1.0,
    null_value: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header, inferring each column's type from the values.

    Inference reads the data (or the ``sampling_ratio`` share of it) once
    before the real scan, so declared schemas are preferred for large inputs.
    """
    return _restore_empty_strings(
        _csv_reader(spark, path, null_value, multi_line)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )


def read_csv_strings(
    spark: SparkSession, path: str, null_value: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header, every column as text."""
    return _restore_empty_strings(
        _csv_reader(spark, path, null_value, multi_line).option("inferSchema", "false").csv(path)
    )


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    header: bool = True,
    rows_per_file: int = 250_000,
) -> None:
    """Write a DataFrame as CSV, keeping text exactly.

    A part file has at most ``rows_per_file`` rows: a file with line breaks
    in quoted fields can only be read whole, by one task. ``single_file``
    writes one part file (one task): only for small exports.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**EXACT_CSV_WRITE_OPTIONS)
        .option("header", str(header).lower())
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("maxRecordsPerFile", 0 if single_file else rows_per_file)
        .csv(path)
    )


def write_text_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text column as UTF-8 lines, each ended by a newline."""
    df.select(column).write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line (``value``), without the line ends."""
    return spark.read.option("lineSep", "\n").text(path)


def read_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every Parquet file or folder matching a path pattern as one table."""
    return spark.read.parquet(pattern)


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or return None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
