"""CSV, JSON, Parquet and text files: writing them and reading them back with declared types."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tessera.functions.dates import parse_iso_date


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet files (replacing the folder by default)."""
    df.write.mode(mode).parquet(path)


#: Stands for NULL when CSV is read: a control character that no value consists of. With Spark's default,
#: the empty text, quoted empty values would read as NULL too.
CSV_NULL = "\u0001"
#: Most rows of one CSV file; readers that allow line breaks inside quotes take a file as a whole.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", date_format: str = "yyyy-MM-dd") -> None:
    """CSV with one header line per file; fields holding the separator, quotes or line breaks are quoted.

    Empty text is written as ``""`` and NULL as nothing. White space at either end of a value is kept
    (Spark's CSV writer trims it unless told not to).
    """
    (
        df.write.mode(mode)
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", date_format)
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite", date_format: str = "yyyy-MM-dd") -> None:
    """One JSON object per line (splittable), dates as ISO text."""
    df.write.mode(mode).option("dateFormat", date_format).json(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet files, under a declared schema when one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, date_format: str = "yyyy-MM-dd", multi_line: bool = True
) -> DataFrame:
    """CSV with a header and declared types; nothing between separators reads as NULL, ``""`` as empty text.

    Quoted values may span lines, so each file is read by one task. Without ``multi_line`` files are
    split across tasks, for data that has no line breaks in its values.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("multiLine", multi_line)
        .option("dateFormat", date_format)
        .csv(path)
    )


def read_csv_dropping_repeated_headers(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files whose header line may repeat inside the data (appended to in place).

    Every field is read as text first; lines equal to the header are removed and then the declared
    types are applied (text that does not parse becomes NULL). Quoted values may span lines unless
    ``multi_line`` is off (which lets large files split across tasks).
    """
    names = schema.fieldNames()
    as_text = StructType([StructField(n, StringType(), True) for n in names])
    raw = (
        spark.read.schema(as_text)
        .option("header", False)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("multiLine", multi_line)
        .csv(path)
    )
    is_header = F.lit(True)
    for n in names:
        is_header = is_header & F.col(n).eqNullSafe(F.lit(n))
    typed = []
    for f in schema.fields:
        if isinstance(f.dataType, DateType):
            typed.append(parse_iso_date(f.name).alias(f.name))
        elif isinstance(f.dataType, StringType):
            typed.append(F.col(f.name))
        else:
            typed.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return raw.filter(~is_header).select(*typed)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Skip the header and return every field as text, honouring quotes; missing fields are ''."""
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return df.na.fill("")


def read_json(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False) -> DataFrame:
    """JSON records: one object per line, or (``multi_line``) whole files holding arrays."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text_split(spark: SparkSession, path: str, sep: str = ",", header: str | None = None) -> DataFrame:
    """Lines of text split on ``sep`` into a ``fields`` array; lines equal to ``header`` are dropped.

    No quote handling: a separator inside quotes still splits. Without ``header`` every line is kept.
    """
    lines = spark.read.text(path)
    if header is not None:
        lines = lines.filter(F.col("value") != F.lit(header))
    return lines.select(F.split("value", re.escape(sep), -1).alias("fields"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and column types inferred from the text (one extra pass over the files)."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("multiLine", True)
        .option("inferSchema", True)
        .csv(path)
    )


def read_whole_files(spark: SparkSession, path: str, preview_chars: int = 100) -> DataFrame:
    """One row per file: its path, its whole text, its length and its first ``preview_chars`` characters."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.char_length("value").alias("chars"),
        F.substring("value", 1, preview_chars).alias("preview"),
    )


def write_json_arrays(df: DataFrame, path: str, indent: int = 2, date_format: str = "yyyy-MM-dd") -> None:
    """Write each partition as one file holding an indented JSON array of its records.

    Records are encoded and indented on the JVM (integers stay integers, NULL fields are left out); Python
    only puts the brackets and commas between them, one Arrow batch at a time.
    """
    import pandas as pd

    record = F.to_json(F.struct(*df.columns), {"dateFormat": date_format, "pretty": "true"})
    encoded = df.select(F.regexp_replace(record, "(?m)^", " " * indent).alias("value"))

    def frame(batches):
        started = False
        for pdf in batches:
            if len(pdf):
                marks = [",\n" if started else "[\n", *[",\n"] * (len(pdf) - 1)]
                started = True
                yield pd.DataFrame({"value": pd.Series(marks, index=pdf.index) + pdf["value"]})
        if started:
            yield pd.DataFrame({"value": ["]"]})

    encoded.mapInPandas(frame, "value string").write.mode("overwrite").text(path)
