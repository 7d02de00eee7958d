"""Read a folder of published CSV files into a single DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.naming import FileKind, parse_output_name
from odflow.operators.skew import broadcast_if_small
from odflow.sources.zone_list import CSV_DIALECT

_FIELD_ORDER = ("tag", "date", "band", "window")


def read_published(spark: SparkSession, folder: str, kind: FileKind) -> DataFrame:
    """Read all files of `kind` in `folder`, adding the fields parsed from each file name.

    Other files are ignored. A mismatched header or malformed row in a matching file fails the
    read, since skipping it would produce an incomplete network.
    """
    pattern = "".join(text + ("*" if field else "") for text, field in kind.parts)
    file_path = F.col("_metadata.file_path").alias("file")
    # Spark percent-encodes file names but leaves plus signs unescaped.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    parsed = parse_output_name(kind, file_name)
    fields = [field for field in _FIELD_ORDER if field in parsed]
    # Use the file listing to parse names once per file rather than once per row.
    files = (
        spark.read.load(folder, format="binaryFile", pathGlobFilter=pattern)
        .select(file_path, *(parsed[field].alias(field) for field in fields))
        .dropna(subset="date")
    )
    rows = (
        spark.read.schema(
            f"source string, target string, {kind.value} {kind.value_type}"
        )
        .options(
            **CSV_DIALECT, pathGlobFilter=pattern, enforceSchema=False, mode="FAILFAST"
        )
        .csv(folder)
        .select(file_path, *kind.columns)
    )
    files = broadcast_if_small(files, len(files.inputFiles()))
    return rows.join(files, "file").select(*fields, *kind.columns)
