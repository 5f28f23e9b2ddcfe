"""Input tables: declared schemas and the validated loader."""

from pitchlens.sources.tables import (
    TABLE_NAMES,
    TABLE_SCHEMAS,
    MatchSources,
    MissingSourcesError,
    conform,
    load_sources,
    source_shapes,
)

__all__ = [
    "TABLE_NAMES",
    "TABLE_SCHEMAS",
    "MatchSources",
    "MissingSourcesError",
    "conform",
    "load_sources",
    "source_shapes",
]
