"""pitchlens: which factors go with winning a head-to-head contest, computed on Spark.

The package joins match records to team and player snapshot histories, derives
home-minus-away features, and measures how they relate to a home win with
profiles, grouped summaries, ANOVA, correlation, linear regression and
random-forest importance. Every operator takes and returns DataFrames, so each
statistic runs over all the data or over any filtered slice.

Layout:
    sources/    declared schemas and the validated loader for the seven inputs
    functions/  column expressions (outcome labels, rounding, text, p-values)
    operators/  reusable DataFrame operators (snapshots, lineups, quantiles,
                ANOVA, correlation, least squares, forests, slices)
    plans/      the match-analysis jobs composed from the operators
    streaming/  the incremental newest-snapshot job
"""

__version__ = "0.1.0"
