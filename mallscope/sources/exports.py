"""CSV reports and delimited text exports for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.sources.feeds import LINE_SCHEMA, Feed
from mallscope.sources.files import Location
from mallscope.sources.scratch import ScratchFolder, materialize

NULL_TEXT = "\\N"
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_csv(df: DataFrame, output_dir: str, single_file: bool = False) -> DataFrame:
    """Write a DataFrame as CSV with a header, overwriting any previous export, and return the exact rows written.

    Rows are computed, formatted and written in parallel. With ``single_file``, the part files are then concatenated
    under one header, regardless of size; otherwise each has its own. ``_SUCCESS`` marks a complete export.
    """
    unexpected = [
        name
        for name in Location(df.sparkSession, output_dir).names()
        if not _is_export_file(name)
    ]
    if unexpected:
        raise ValueError(
            f"{output_dir} holds {unexpected[0]}, which is not part of an export, and is left untouched"
        )
    materialized_df = materialize(df)
    if single_file:
        _write_single_csv(materialized_df, output_dir)
    else:
        materialized_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
            output_dir, header=True
        )
    return materialized_df


def write_text(df: DataFrame, feed: Feed, output_dir: str) -> None:
    """Write a DataFrame as delimited text in a feed's format, overwriting the day or month partitions it covers."""

    def format_field(name: str) -> Column:
        text = F.col(name).cast("string")
        if feed.table.types[name] == "string":
            text = F.translate(text, f"{feed.separator}\r\n", "   ")
        return F.coalesce(text, F.lit(NULL_TEXT))

    lines_df = df.select(
        F.concat_ws(feed.separator, *map(format_field, feed.fields)).alias("value"),
        feed.period_field,
    )
    writer = lines_df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", compression="none"
    )
    writer.partitionBy(feed.period_field).text(output_dir)


def read_text_lines(spark: SparkSession, feed: Feed, input_dir: str) -> DataFrame:
    """Read the raw lines written by ``write_text``, along with their day or month partition column."""
    if not any(
        name.startswith(f"{feed.period_field}=")
        for name in Location(spark, input_dir).names()
    ):
        return spark.createDataFrame([], f"{feed.period_field} string, line string")
    text_df = spark.read.schema(f"{LINE_SCHEMA}, {feed.period_field} string").text(
        input_dir
    )
    return text_df.select(feed.period_field, F.col("value").alias("line"))


def read_text_table(spark: SparkSession, feed: Feed, *input_dirs: str) -> DataFrame:
    """Read text files recursively into a typed DataFrame with one row per line, including malformed lines.

    Missing fields, ``\\N`` and unparseable numbers become null, extra fields are ignored, and strings are unchanged.
    """
    text_df = (
        spark.read.schema(LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .text(list(input_dirs))
    )

    def parse_field(position: int, name: str) -> Column:
        field = F.nullif(F.get("fields", position), F.lit(NULL_TEXT))
        return (
            field
            if feed.table.types[name] == "string"
            else feed.fields[name].read(field)
        ).alias(name)

    fields_df = text_df.select(F.split("value", f"\\{feed.separator}").alias("fields"))
    return feed.table.conform(
        fields_df.select(*(parse_field(*field) for field in enumerate(feed.fields)))
    )


def _write_single_csv(df: DataFrame, output_dir: str) -> None:
    staging_dir = ScratchFolder(df.sparkSession)
    target = Location(df.sparkSession, output_dir)
    try:
        df.write.mode("append").options(**_CSV_OPTIONS).csv(
            staging_dir.path, header=False
        )
        # For an empty DataFrame, Spark writes one header-only file, using the same quoting rules as for the data.
        writer = df.limit(0).write.mode("overwrite").options(**_CSV_OPTIONS)
        writer.option(_SUCCESS_MARKER_CONF, False).csv(output_dir, header=True)
        (output_file,) = target.parts()
        output_file.write_joined(output_file.read_text(), staging_dir.parts())
        (target / "_SUCCESS").write_text("")
    finally:
        staging_dir.discard()


def _is_export_file(name: str) -> bool:
    base_name = name.removeprefix(".").removesuffix(".crc")
    return base_name in ("_SUCCESS", "_temporary") or (
        base_name.startswith("part-") and base_name.endswith(".csv")
    )
