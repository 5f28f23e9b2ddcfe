"""What arrived in every column of a delivery of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens.sources.tables import MatchSources


def column_report(sources: MatchSources) -> DataFrame:
    """Rows, nulls, range of numbers and length of text per table and column; one scan per table."""
    none = F.lit(None).cast("double")
    parts = []
    for name, df in sources.tables.items():
        aggs, rows = [F.count(F.lit(1)).alias("rows")], []
        for i, field in enumerate(df.schema.fields):
            value = F.col(f"`{field.name}`")
            low, high, length = none, none, F.lit(None).cast("bigint")
            if isinstance(field.dataType, T.StringType):
                aggs.append(F.coalesce(F.sum(F.length(value)), F.lit(0)).cast("bigint").alias(f"length{i}"))
                length = F.col(f"length{i}")
            elif isinstance(field.dataType, T.NumericType):
                aggs += [F.min(value).alias(f"low{i}"), F.max(value).alias(f"high{i}")]
                low, high = F.col(f"low{i}").cast("double"), F.col(f"high{i}").cast("double")
            aggs.append(F.count_if(value.isNull()).alias(f"nulls{i}"))
            rows.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.col("rows").alias("row_count"),
                F.col(f"nulls{i}").alias("nulls"), low.alias("min_value"), high.alias("max_value"),
                length.alias("text_length")))
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionAll, parts)
