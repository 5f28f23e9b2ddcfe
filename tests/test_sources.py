"""The loader: name-bound casting of dirty CSV text, NaN handling, and one error for all missing inputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitchlens.sources.tables import MissingSourcesError, TABLE_NAMES, load_sources, source_shapes


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


def _minimal_tables(folder: str) -> None:
    slots = ",".join(f"{s}_player_{i}" for s in ("home", "away") for i in range(1, 12))
    _write(folder, "country", "name,id\nEltor,1\n")
    _write(folder, "league", "id,country_id,name\n10,1,Liga Uno\n")
    # Made-up team rows with a quoted comma, a float id and an empty field.
    _write(folder, "team", 'id,team_api_id,team_fifa_api_id,team_long_name,team_short_name\n'
                           '1,42.0,,"Club A, Reserves",CAR\n2,43,7.0,Club B,CBB\n')
    _write(folder, "team_attributes", "seq,team_api_id,date,defencePressure\n1,42,2010-01-01 00:00:00,NA\n")
    _write(folder, "player", "player_api_id,height,weight\n5,180.0,NaN\n")
    _write(folder, "player_attributes", "seq,player_api_id,date,overall_rating\n1,5,2010-02-01,70\n")
    _write(folder, "matches", "id,country_id,league_id,season,home_team_api_id,away_team_api_id,"
                              f"home_team_goal,away_team_goal,{slots}\n"
                              "1,1,10,2010/2011,42,43,2,1," + ",".join(["5"] + [""] * 21) + "\n")


def test_csv_binds_by_name_and_casts(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _minimal_tables(folder)
    src = load_sources(spark, folder, fmt="csv")
    team = {r.id: r for r in src.team.collect()}
    assert team[1].team_api_id == 42 and team[1].team_fifa_api_id is None
    assert team[1].team_long_name == "Club A, Reserves" and team[2].team_fifa_api_id == 7
    assert src.country.first().id == 1 and src.country.first().name == "Eltor"
    assert src.team_attributes.first().defencePressure is None
    assert src.player.first().weight is None
    m = src.matches.first()
    assert m.home_player_1 == 5 and m.home_player_2 is None and m.home_team_goal == 2
    shapes = {r.table_name: (r.row_count, r.column_count) for r in source_shapes(src).collect()}
    assert shapes["team"] == (2, 5) and shapes["country"] == (1, 2)


def test_missing_inputs_are_named_together(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _minimal_tables(folder)
    os.remove(os.path.join(folder, "player.csv"))
    os.remove(os.path.join(folder, "matches.csv"))
    with pytest.raises(MissingSourcesError) as err:
        load_sources(spark, folder, fmt="csv")
    assert err.value.missing == ["player", "matches"]
    assert set(err.value.missing) <= set(TABLE_NAMES)


def test_csv_round_trip_gives_the_same_enriched_table(spark):
    from pitchlens.plans.enrichment import enrich
    from support import scale_dir

    parquet = load_sources(spark, scale_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="csv-round-")
    for name, df in parquet.tables.items():
        # Written as plain CSV with doubled quotes; the writer must keep leading and
        # trailing spaces, which names carry.
        (df.coalesce(1).write.option("header", "true").option("escape", '"').option("nullValue", "NA")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(f"{folder}/{name}.csv"))
    csv = load_sources(spark, folder, fmt="csv")
    a, b = enrich(parquet), enrich(csv)
    # Text read from CSV loses its padding.
    a = a.withColumns({f.name: F.btrim(F.col(f.name), F.lit(" \t")) for f in a.schema if f.dataType.simpleString() == "string"})
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == parquet.matches.count()


def test_padded_csv_names_join_and_filter(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _minimal_tables(folder)
    _write(folder, "country", 'name,id\n" Eltor\t",1\n')
    _write(folder, "league", "id,country_id,name\n10,1, Liga Uno \n11,1,\t\n12,1, NA\n")
    from pitchlens.plans.study import MatchStudy
    study = MatchStudy(spark, folder, fmt="csv")
    assert [r.name for r in study.sources.league.orderBy("id").collect()] == ["Liga Uno", None, None]
    assert study.mart.where("country_name = 'Eltor' and league_name = 'Liga Uno'").count() == 1


def test_undeclared_csv_columns_get_the_type_of_all_their_values(spark):
    from pitchlens.sources.discovery import column_types, read_undeclared
    from pitchlens.sources.tables import read_source

    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "found", "whole,real,day,word,none,mixed,big,part\n"
           "673.0,1.5,2010-01-01,a, ,1,9223372036854775807,2012-01-01\n"
           "NA,-Infinity,2010-01-02 10:00:00, a ,NA,x,1,2012\n"
           "1.0E3,1.50,NaN,A,NaN,2,9223372036854775808,NA\n"
           "673, .5 ,2010-1-1,12d,,2,1,NA\n")
    rows = {r.column_name: (r.position, r.data_type, r.nulls, r.distinct_values)
            for r in column_types(read_source(spark, f"{folder}/found.csv", "csv"), "found").collect()}
    assert rows == {"whole": (1, "BIGINT", 1, 2), "real": (2, "DOUBLE", 0, 3), "day": (3, "TIMESTAMP", 1, 2),
                    "word": (4, "STRING", 0, 3), "none": (5, "STRING", 4, 0), "mixed": (6, "STRING", 0, 3),
                    "big": (7, "DOUBLE", 0, 2), "part": (8, "STRING", 2, 2)}
    table = read_undeclared(spark, f"{folder}/found.csv")
    assert dict(table.dtypes)["whole"] == "bigint" and dict(table.dtypes)["day"] == "timestamp_ntz"
    assert [r.whole for r in table.collect()] == [673, None, 1000, 673]


def test_equal_csv_fields_are_counted_before_they_are_cleaned(spark):
    from pitchlens.sources.discovery import different_fields

    found = different_fields(spark.createDataFrame([(" 5",), ("5",), ("5",), ("NA ",)], "a string"))
    assert sorted(((r.value or "", r.times) for r in found.collect())) == [("", 1), ("5", 1), ("5", 2)]
    below = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)[1].split("\n", 1)[1]
    assert "trim" not in below


def test_whole_numbers_are_told_apart_at_their_limits(spark):
    from pitchlens.sources.discovery import whole_number

    texts = {"+5": 5, "-0": 0, "673.": 673, "673.5": None, "5d": None, "1e3": 1000, "1e-3": None, "-": None, "": None,
             "999999999999999999.00": 10 ** 18 - 1, "-9223372036854775808": -2 ** 63, "9223372036854775808": None,
             "2008-08-17": None, "12:30": None, "000000000000000000005": 5}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", whole_number(F.col("text")).alias("n"))
    assert {r.text: r.n for r in rows.collect()} == texts
