"""Tab-separated report files for plotting tools."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    transform,
)

from streamlens.session import get_task_count
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.text_files import write_lines


def format_tsv_line(*column_names: str) -> Column:
    """Format the given columns as a tab-separated line. Nulls become empty fields."""
    return concat_ws(
        "\t", *(coalesce(col(name).cast("string"), lit("")) for name in column_names)
    )


def format_partition_headers(partitions: Column, prefixes: Sequence[str]) -> Column:
    """Format tab-separated ``PREFIX-i`` headers, repeating all prefixes for each ``i`` in the array ``partitions``."""

    def build_headers(part_no: Column) -> Column:
        return array(
            *(concat(lit(f"{prefix}-"), part_no.cast("string")) for prefix in prefixes)
        )

    return array_join(flatten(transform(partitions, build_headers)), "\t")


def write_text_files(
    folder: JobFolder,
    name: str,
    headers: DataFrame,
    lines: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
) -> None:
    """Write one file per value of ``by``, with the ``line`` from ``headers`` followed by ``lines`` sorted by ``order``.

    Each file is written by a single task, so this is best suited to sampled series. Full results are stored as Parquet.
    """
    # Header rows have nulls in the sort columns, so they sort first.
    all_lines = headers.select(*by, "line").unionByName(
        lines.select(*by, *order, "line"), allowMissingColumns=True
    )
    sorted_lines = all_lines.repartition(
        get_task_count(folder.spark), *by
    ).sortWithinPartitions(*by, *order)
    output = folder.versioned(name)
    output.commit_files(partial(write_lines, sorted_lines, by), output.next_version())


def publish_series(
    folder: JobFolder,
    df: DataFrame,
    columns: dict[str, str],
    order: Sequence[str],
    by: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Publish ``df`` as ``series`` and as a text ``report``, and return the series.

    ``columns`` maps report headers to column names.
    """
    series = folder.publish("series", df)
    headers = series.select(*by).distinct().withColumn("line", lit("\t".join(columns)))
    write_text_files(
        folder,
        "report",
        headers,
        series.withColumn("line", format_tsv_line(*columns.values())),
        by,
        order,
    )
    return series


def publish_latency_report(
    folder: JobFolder, lines: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Publish the output of ``pivot_samples_by_partition`` as ``series`` and as a text ``report``.

    Every run in ``partitions`` gets a report, even if it has no samples.
    """
    series = folder.publish("series", lines)
    header = format_partition_headers(
        col("partitions"), ["INPUT", "OUTPUT", "VISIBLE", "LATENCY"]
    )
    report_lines = series.withColumnRenamed("report_line", "line")
    write_text_files(
        folder,
        "report",
        partitions.withColumn("line", header),
        report_lines,
        ["run_id"],
        ["sample_no"],
    )
    return series


def publish_throughput_report(
    folder: JobFolder, table: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Publish the output of ``build_throughput_table`` as ``series``, with a ``report`` per run in ``partitions``."""
    series = folder.publish("series", table)
    header = concat(
        lit("TIME\tTHROUGHPUT\t"), format_partition_headers(col("partitions"), ["PART"])
    )
    line = concat_ws(
        "\t", "time_ms", "throughput", col("part_rates").cast("array<string>")
    )
    report_lines = series.withColumn("line", line)
    write_text_files(
        folder,
        "report",
        partitions.withColumn("line", header),
        report_lines,
        ["run_id"],
        ["time_ms"],
    )
    return series
