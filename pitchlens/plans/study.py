"""One analysis over one set of input tables.

A :class:`MatchStudy` loads the seven inputs once and publishes the enriched
match table once to the shared work folder; the mart, the training set and
every statistic then start from those stored files. This mirrors how the
analysis is used: the batch report and each dashboard refresh read the same
precomputed mart.
"""

from __future__ import annotations

from functools import cached_property
from threading import Lock, RLock

from pyspark.sql import DataFrame, SparkSession

from pitchlens.plans import enrichment
from pitchlens.session import publish
from pitchlens.sources.tables import MatchSources, load_sources


class MatchStudy:
    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 file_names: dict[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.file_names = file_names
        self._publishing = RLock()
        self._enriched: DataFrame | None = None

    @cached_property
    def sources(self) -> MatchSources:
        return load_sources(self.spark, self.source_dir, self.fmt, self.file_names)

    @property
    def enriched(self) -> DataFrame:
        """The enriched match table, written once and read back, also when outputs ask for it in parallel."""
        with self._publishing:
            if self._enriched is None:
                self._enriched = publish(enrichment.enrich(self.sources), self.spark, "enriched")
            return self._enriched

    @property
    def mart(self) -> DataFrame:
        return enrichment.analysis_mart(self.enriched)

    @property
    def training(self) -> DataFrame:
        return enrichment.training_set(self.mart)


_STUDIES: dict[tuple[str, str, str], tuple[frozenset, MatchStudy]] = {}
_LOCK = Lock()


def input_files(spark: SparkSession, source_dir: str) -> frozenset[tuple[str, int, int]]:
    """Path, size and modification time of every file under ``source_dir``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if store.exists(path):
        files = store.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return frozenset(found)


def study_for(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> MatchStudy:
    """The session's study of ``source_dir``, created on first use and whenever its files have changed."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), fmt)
    files = input_files(spark, source_dir)
    with _LOCK:
        known = _STUDIES.get(key)
        if known is None or known[0] != files:
            known = _STUDIES[key] = files, MatchStudy(spark, source_dir, fmt)
        return known[1]


def forget_studies() -> None:
    """Drop every remembered study, so the next job reloads and republishes."""
    with _LOCK:
        _STUDIES.clear()
