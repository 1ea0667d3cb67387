"""Row-level DataFrame utilities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from streamlens.functions.numbers import Operand, to_column
from streamlens.session import get_task_count

_CHUNK_SIZE = 16_384


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(lit(None).alias("_nothing"))
        .filter(lit(False))
        .to(to_nullable_schema(schema))
    )


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a ``StructType`` or DDL string to a schema in which every column is nullable."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst pushes a filter on a derived column below its projection by duplicating the expression, which
    would parse every string again. Emitting the columns from a single-row generator blocks that predicate pushdown.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def spread(df: DataFrame, output_col: str, first: Operand, last: Operand) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, stored in ``output_col``.

    Ranges are split into chunks and repartitioned before they are exploded, so even a single
    long range is processed in parallel on all cores.
    """
    bounds = {
        "_first": to_column(first).cast("long"),
        "_last": to_column(last).cast("long"),
    }
    ranges = df.withColumns(bounds).filter(col("_first") <= col("_last"))
    chunks = ranges.withColumn(
        "_first", explode(sequence("_first", "_last", lit(_CHUNK_SIZE)))
    )
    chunk_values = sequence("_first", least(col("_first") + (_CHUNK_SIZE - 1), "_last"))
    return (
        chunks.repartition(get_task_count(df.sparkSession))
        .withColumn(output_col, explode(chunk_values))
        .drop(*bounds)
    )
