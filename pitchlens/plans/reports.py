"""The whole batch analysis, and one dashboard refresh, written as tables.

Each output is written as Parquet under one run folder in the shared work
folder; the result is a manifest with one row per output: its name, row
count and location. Outputs are written a few at a time, each write being
its own distributed job.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from pitchlens.operators.slices import SliceFilter, slice_rows
from pitchlens.plans import analysis as an
from pitchlens.plans import dashboard as db
from pitchlens.plans import enrichment as en
from pitchlens.plans import forecasts as fc
from pitchlens.plans import forests as fr
from pitchlens.plans import summaries as su
from pitchlens.plans.study import MatchStudy
from pitchlens.session import new_output_path, publish
from pitchlens.sources.tables import source_shapes

CONCURRENT_WRITES = 4


def write_outputs(study: MatchStudy, run_name: str,
                  outputs: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Write every output under a new run folder; return (output, rows, path) per output."""
    spark = study.spark
    run = new_output_path(spark, run_name)

    def write(item):
        name, build = item
        path = f"{run}/{name}"
        build().write.parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        manifest = list(pool.map(write, outputs.items()))
    return spark.createDataFrame(manifest, "output STRING, rows BIGINT, path STRING")


def batch_outputs(study: MatchStudy) -> dict[str, Callable[[], DataFrame]]:
    e = lambda: study.enriched
    m = lambda: study.mart
    return {
        "sources": lambda: source_shapes(study.sources),
        "enriched": e,
        "mart": m,
        "training": lambda: study.training,
        "mart_exclusions": lambda: en.mart_exclusions(e()),
        "table_shape": lambda: an.table_shape(e()),
        "outcome_level_counts": lambda: su.outcome_level_counts(e()),
        "outcome_distribution": lambda: su.outcome_distribution(e()),
        "numeric_summary": lambda: an.enriched_numeric_summary(e()),
        "mart_profile": lambda: an.table_profile(m()),
        "advantage_by_outcome": lambda: su.advantage_by_outcome(e()),
        "mean_by_outcome": lambda: su.labelled_means(e(), ("diff_pressure",)).unionByName(
            su.labelled_means(m(), ("height_advantage", "rating_advantage"))),
        "boxplot_stats": lambda: an.boxplot_stats(e(), m()),
        "boxplot_outliers": lambda: an.boxplot_outliers(e(), m()),
        "anova_by_outcome": lambda: an.anova_by_outcome(e()),
        "correlation_base8": lambda: an.correlation(e(), an.CORRELATION_BASE8),
        "correlation_full9": lambda: an.correlation(e(), an.CORRELATION_FULL9),
        "correlation_pairs_full9": lambda: an.correlation_upper(e(), an.CORRELATION_FULL9),
        "goal_difference_drivers": lambda: fc.goal_difference_drivers(e()),
        "ols_base3_coefficients": lambda: an.ols_coefficients(e(), en.BASE3),
        "ols_base3_fit_summary": lambda: an.ols_fit_summary(e(), en.BASE3),
        "ols_full7_coefficients": lambda: an.ols_coefficients(e(), en.FULL7),
        "ols_full7_fit_summary": lambda: an.ols_fit_summary(e(), en.FULL7),
        "forest_base3_gini_importance": lambda: fr.gini(study, "base3"),
        "forest_base3_confusion": lambda: fr.left_out_confusion(study, "base3"),
        "forest_full7_gini_importance": lambda: fr.gini(study, "full7"),
        "forest_full7_confusion": lambda: fr.left_out_confusion(study, "full7"),
        "forest_full7_permutation_importance": lambda: fr.left_out_permutation(study, "full7"),
        "filter_choices": lambda: su.filter_choices(m()),
        "team_name_choices": lambda: su.team_name_choices(m()),
    }


def batch_analysis(study: MatchStudy) -> DataFrame:
    """Load, enrich, publish mart and training set, then every summary, test and model."""
    return write_outputs(study, "batch_report", batch_outputs(study))


def dashboard_outputs(study: MatchStudy, flt: SliceFilter,
                      features: tuple[str, ...] | None = None) -> dict[str, Callable[[], DataFrame]]:
    rows = lambda: slice_rows(study.mart, flt)
    chosen = db.menu_features(features)
    fitted = publish(db.fit(rows(), chosen), study.spark, "slice-model")  # three outputs read it
    return {
        "kpis": lambda: db.kpis(rows()),
        "outcome_distribution": lambda: db.outcomes(rows()),
        "mean_by_outcome": lambda: db.size_means(rows()),
        "boxplot_stats": lambda: db.rating_box(rows()),
        "ols_coefficients": lambda: db.coefficients(fitted),
        "ols_fit": lambda: db.fit_quality(fitted),
        "model_equation": lambda: db.equation(fitted),
        "trend_line": lambda: db.trend_line(rows()),
        "rating_bins": lambda: db.rating_bins(rows()),
        "forest_importance": lambda: fr.forest_importance(
            slice_rows(fr.mart_rows_with_id(study), flt), fr.spec_for(chosen)),
    }


def dashboard_refresh(study: MatchStudy, flt: SliceFilter,
                      features: tuple[str, ...] | None = None) -> DataFrame:
    """Every dashboard output for one slice and feature list."""
    return write_outputs(study, "dashboard", dashboard_outputs(study, flt, features))
