"""The types of CSV columns that nobody declared, found from all their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.session import publish
from pitchlens.sources.tables import delivered_text, read_source

MISSING = ("", "NA", "NaN")
NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
# Most whole numbers look like this, and no number holds any of these.
PLAIN_WHOLE = r"^[+-]?[0-9]{1,18}(\.0*)?\z"
NEVER_IN_NUMBER = r"[A-DF-Za-df-z:]|[0-9]-"
DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$"


def whole_number(value: Column) -> Column:
    """The text as a BIGINT if it is a whole number within 64 bits (``673.0`` is one), else null.

    Casts to decimals are slow, and slower where they fail, so only unusual numbers go through them.
    """
    exact, near = value.try_cast("decimal(38,10)"), value.try_cast("double")
    return (F.when(value.rlike(PLAIN_WHOLE), F.substring_index(value, ".", 1).try_cast("bigint"))
            .when(value.rlike(NEVER_IN_NUMBER), F.lit(None).cast("bigint"))
            .when((exact == F.floor(exact)) & (near == F.rint(near)), exact.try_cast("bigint")))


FITS = {"BIGINT": lambda v: whole_number(v).isNotNull(), "DOUBLE": lambda v: v.rlike(NUMBER),
        "TIMESTAMP": lambda v: v.rlike(DATE) & v.try_cast("timestamp_ntz").isNotNull()}
CASTS = {"BIGINT": whole_number, "DOUBLE": lambda v: v.try_cast("double") + F.lit(0.0),
         "TIMESTAMP": lambda v: v.try_cast("timestamp_ntz"), "STRING": lambda v: v}


def different_fields(df: DataFrame) -> DataFrame:
    """(at, value, times): the different fields of each column of a table of text, cleaned, and how often each comes.

    Equal fields are counted in every task before they are exchanged, and only different ones are cleaned.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("at"), F.col(f"`{c}`").alias("field")) for i, c in enumerate(df.columns)])))
    fields = long.groupBy("at", "field").agg(F.count(F.lit(1)).alias("times"))
    return fields.select("at", delivered_text(F.col("field"), MISSING).alias("value"), "times")


def column_types(df: DataFrame, name: str) -> DataFrame:
    """One row per column of a table of text: its position, type, missing and different values."""
    spark = df.sparkSession
    values = publish(different_fields(df), spark, "csv-values")
    value = F.col("value")
    found = {r["at"]: r for r in values.groupBy("at").agg(
        F.count(value).alias("known"), F.sum(F.when(value.isNull(), F.col("times"))).alias("nulls"),
        *[F.count(F.when(value.isNotNull() & ~fits(value), 1)).alias(kind) for kind, fits in FITS.items()]).collect()}
    kinds = {at: next((k for k in FITS if r["known"] and not r[k]), "STRING") for at, r in found.items()}
    typed = F.lit(None).cast("string")
    for kind, cast in CASTS.items():
        own = [at for at, k in kinds.items() if k == kind]
        typed = F.when(F.col("at").isin(own), cast(value).cast("string")).otherwise(typed)
    counts = values.select("at", typed.alias("value")).where("value is not null").distinct().groupBy("at").count()
    distinct = {r["at"]: r["count"] for r in counts.collect()}  # one row per column
    rows = [(name, c, i + 1, kinds.get(i, "STRING"), found[i]["nulls"] or 0 if i in found else 0, distinct.get(i, 0))
            for i, c in enumerate(df.columns)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nulls bigint, distinct_values bigint")


def discovered_types(spark: SparkSession, folder: str, names: tuple[str, ...]) -> DataFrame:
    """``column_types`` of the CSV files ``<folder>/<name>.csv``."""
    return reduce(DataFrame.unionAll, [column_types(read_source(spark, f"{folder}/{n}.csv", "csv"), n) for n in names])


def read_undeclared(spark: SparkSession, path: str) -> DataFrame:
    """A CSV table with every column cast to the type that all its values have."""
    raw = read_source(spark, path, "csv")
    return raw.select(*[CASTS[r["data_type"]](delivered_text(F.col(f"`{r['column_name']}`"), MISSING)).alias(r["column_name"])
                        for r in sorted(column_types(raw, "").collect(), key=lambda r: r["position"])])
