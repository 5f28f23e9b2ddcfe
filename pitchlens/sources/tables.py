"""The seven match-analysis inputs, read with declared schemas.

Columns are bound by name, never by position, and cast to the declared type:
ids written as floating point (``673.0``) become integers, text numbers are
parsed, and NaN measures become null so that means and counts skip them.
A missing input is reported together with every other missing input in one
error, before any job runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens.operators.lookups import DEFAULT_BROADCAST_BYTES, fits_broadcast, size_aggregates

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()

LINEUP_SIDES = ("home", "away")
LINEUP_SLOTS = tuple(range(1, 12))
LINEUP_COLUMNS = tuple(f"{side}_player_{slot}" for side in LINEUP_SIDES for slot in LINEUP_SLOTS)

TEAM_TACTICS = (
    "buildUpPlaySpeed", "buildUpPlayDribbling", "buildUpPlayPassing", "chanceCreationPassing",
    "chanceCreationCrossing", "chanceCreationShooting", "defencePressure", "defenceAggression",
    "defenceTeamWidth",
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "country": _schema(("id", L), ("name", S)),
    "league": _schema(("id", L), ("country_id", L), ("name", S)),
    "team": _schema(("id", L), ("team_api_id", L), ("team_fifa_api_id", D),
                    ("team_long_name", S), ("team_short_name", S)),
    "team_attributes": _schema(("seq", L), ("team_fifa_api_id", D), ("team_api_id", L), ("date", TS),
                               *[(c, D) for c in TEAM_TACTICS], ("buildUpPlaySpeedClass", S)),
    "player": _schema(("player_api_id", L), ("player_name", S), ("player_fifa_api_id", L),
                      ("birthday", TS), ("height", D), ("weight", D)),
    "player_attributes": _schema(("seq", L), ("player_api_id", L), ("date", TS), ("overall_rating", D),
                                 ("potential", D), ("preferred_foot", S), ("attacking_work_rate", S),
                                 ("defensive_work_rate", S)),
    "matches": _schema(("id", L), ("country_id", L), ("league_id", L), ("season", S), ("stage", I),
                       ("date", TS), ("match_api_id", L), ("home_team_api_id", L),
                       ("away_team_api_id", L), ("home_team_goal", I), ("away_team_goal", I),
                       *[(c, L) for c in LINEUP_COLUMNS]),
}
TABLE_NAMES = tuple(TABLE_SCHEMAS)

# Columns the jobs cannot do without; other declared columns read as null when absent.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "country": ("id", "name"),
    "league": ("id", "country_id", "name"),
    "team": ("team_api_id", "team_long_name", "team_short_name"),
    "team_attributes": ("seq", "team_api_id", "date"),
    "player": ("player_api_id", "height", "weight"),
    "player_attributes": ("seq", "player_api_id", "date", "overall_rating"),
    "matches": ("id", "country_id", "league_id", "season", "home_team_api_id", "away_team_api_id",
                "home_team_goal", "away_team_goal", *LINEUP_COLUMNS),
}


class MissingSourcesError(FileNotFoundError):
    """Raised once, naming every input table that could not be found."""

    def __init__(self, missing: list[str], root: str):
        self.missing = list(missing)
        super().__init__(f"missing input tables under {root}: {', '.join(self.missing)}")


@dataclass
class MatchSources:
    """The conformed input tables plus the column count each source file had."""

    tables: dict[str, DataFrame]
    source_columns: dict[str, int] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def small_tables(self, names: tuple[str, ...], max_rows: int,
                     max_bytes: int = DEFAULT_BROADCAST_BYTES) -> set[str]:
        """The tables among ``names`` within ``max_rows`` rows and ``max_bytes`` bytes, checked in one job.

        Every task measures its own part of a table. The byte bound covers the whole table, so it also
        bounds any projection of it that is broadcast. Results are remembered per
        pair of bounds.
        """
        known = self.__dict__.setdefault("_small", {})
        todo = [n for n in names if (n, max_rows, max_bytes) not in known]
        if todo:
            parts = [self.tables[n].agg(*size_aggregates(self.tables[n]))
                     .select(F.lit(n).alias("name"), "rows", "bytes") for n in todo]
            for row in reduce(DataFrame.unionAll, parts).collect():
                known[(row["name"], max_rows, max_bytes)] = fits_broadcast(
                    row["rows"], row["bytes"], max_rows, max_bytes)
        return {n for n in names if known[(n, max_rows, max_bytes)]}


def _integral(c: Column) -> Column:
    """A floating value as a BIGINT when it is a whole number, else null."""
    return F.when(F.isnan(c) | (c != F.floor(c)), F.lit(None)).otherwise(F.floor(c)).cast(L)


def _to_double(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast(D))


def conform(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast one source column to its declared type without raising on dirty values."""
    if isinstance(source, T.StringType):
        text = F.nullif(F.trim(value), F.lit(""))
        if isinstance(target, T.StringType):
            return value
        if isinstance(target, (T.LongType, T.IntegerType)):
            exact = text.try_cast(T.DecimalType(38, 6))
            return F.when(exact == F.floor(exact), exact.try_cast(target))
        if isinstance(target, T.DoubleType):
            return _to_double(text.try_cast(D))
        return text.try_cast(target)
    if isinstance(target, (T.LongType, T.IntegerType)) and isinstance(
            source, (T.DoubleType, T.FloatType, T.DecimalType)):
        return _integral(value.cast(D)).cast(target)
    if isinstance(target, T.DoubleType):
        return _to_double(value.cast(D))
    if source == target:
        return value
    return value.try_cast(target)


def read_source(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Every field is read as text and cast by name afterwards: a supplied CSV
        # schema would bind by position, and inferred types would turn 673.0 ids into
        # doubles. Doubled quotes escape quotes inside quoted fields, which may hold line
        # breaks; a file is then read by one task, so large tables should come in several.
        reader = reader.options(header="true", inferSchema="false", nullValue="NA", multiLine="true",
                                escape='"', mode="PERMISSIVE")
    return reader.load(path)


def delivered_text(value: Column, missing: tuple[str, ...] = ("", "NA")) -> Column:
    """A CSV field without the spaces and tabs around it; null if it then says that nothing is there."""
    trimmed = F.btrim(value, F.lit(" \t"))
    return F.when(~trimmed.isin(*missing), trimmed)


def _bind(name: str, raw: DataFrame, from_csv: bool = False) -> DataFrame:
    """The declared columns of a table. Text stays as stored; CSV fields lose their padding."""
    schema = TABLE_SCHEMAS[name]
    present = {f.name: f.dataType for f in raw.schema.fields}
    absent = [c for c in REQUIRED_COLUMNS[name] if c not in present]
    if absent:
        raise ValueError(f"table {name} lacks required columns: {', '.join(absent)}")
    columns = []
    for fld in schema.fields:
        if fld.name in present:
            value = F.col(f"`{fld.name}`")
            if from_csv:
                value = delivered_text(value)
            columns.append(conform(value, present[fld.name], fld.dataType).alias(fld.name))
        else:
            columns.append(F.lit(None).cast(fld.dataType).alias(fld.name))
    return raw.select(*columns)


def load_sources(spark: SparkSession, root: str, fmt: str = "parquet",
                 file_names: dict[str, str] | None = None,
                 tables: tuple[str, ...] = TABLE_NAMES) -> MatchSources:
    """Read the input tables under ``root`` (``<root>/<name>.<fmt>``).

    ``file_names`` maps a table name to another file name, e.g. ``{"matches": "Match.csv"}``.
    Raises :class:`MissingSourcesError` naming all absent tables at once.
    """
    file_names = file_names or {}
    base = root.rstrip("/")
    raw, missing = {}, []
    for name in tables:
        path = f"{base}/{file_names.get(name, f'{name}.{fmt}')}"
        try:
            raw[name] = read_source(spark, path, fmt)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingSourcesError(missing, base)
    return MatchSources(
        tables={name: _bind(name, df, fmt == "csv") for name, df in raw.items()},
        source_columns={name: len(df.columns) for name, df in raw.items()},
    )


def source_shapes(sources: MatchSources) -> DataFrame:
    """One row per input table: its name, row count and source column count.

    All counts come from one Spark job, a union of per-table aggregates.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(sources.source_columns[name]).cast(I).alias("column_count"))
        for name, df in sources.tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)
