"""One run over the tables under a root folder: derived DataFrames, built lazily.

Jobs share these definitions, so a composed job (for example the file ledger,
which needs validation outcomes and master matches) plans each step once.
"""

from __future__ import annotations

import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config as C
from meterflow.operators import master as M
from meterflow.operators import quality as Q
from meterflow.operators import validation as V
from meterflow.sources import feed as FD
from meterflow.sources.tables import Tables


class Run:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: C.Settings = C.DEFAULT,
        overrides: dict[str, DataFrame] | None = None,
        count: int | None = None,
    ):
        """``count`` is the number of feed and stored readings where ``overrides`` replaces their tables."""
        self.spark = spark
        self.count = count
        self.root = root
        self.settings = settings
        self.tables = Tables(spark, root, overrides)

    def install(self, every: DataFrame) -> None:
        """Use validation results computed elsewhere (a stream's state) for every
        later step of this run instead of validating again."""
        outcomes, versions = V.outcomes_in(every), V.versions_in(every)
        feed_cols, enriched, classified_cols = self.feed.columns, self.enriched, self.validation["classified"].columns
        enriched.unpersist()
        validation = dict(self.validation)
        validation["classified"] = outcomes.select(*classified_cols)
        # An outcome carries its reading's typed columns, so the raw records need no second decoding.
        self.__dict__["feed"] = outcomes.select(*feed_cols)
        self.__dict__["enriched"] = outcomes.select(*enriched.columns)
        validation["every"] = every
        validation["outcomes"] = outcomes
        validation["versions"] = versions
        self.__dict__["validation"] = validation
        self.__dict__["outcomes"] = outcomes
        self.__dict__["versions"] = versions
        self.__dict__.pop("split", None)
        self.__dict__.pop("current", None)

    def materialize(self, folder: str) -> None:
        """Write the validated feed and the version table, in one pass, under ``folder``
        and read every later step from there.

        A job that derives many tables from one validation (the whole-chain run)
        then reads short Parquet lineages instead of recomputing decoding,
        master matching and the windows for each table, and a lost executor
        costs a re-read rather than a replay of the whole chain."""
        path = f"{folder}/validated"
        self.validation["every"].write.mode("overwrite").parquet(path)
        self.install(self.spark.read.parquet(path))

    def release(self) -> None:
        """Drop the cached steps of this run (a micro-batch calls this when done)."""
        for value in list(self.__dict__.values()):
            if isinstance(value, DataFrame) and value.storageLevel.useMemory | value.storageLevel.useDisk:
                value.unpersist()
            elif isinstance(value, dict):
                for v in value.values():
                    if isinstance(v, DataFrame) and v.storageLevel.useMemory | v.storageLevel.useDisk:
                        v.unpersist()

    @functools.cached_property
    def raw_records(self) -> DataFrame:
        return FD.decode_raw_records(self.tables.reading_feed)

    @functools.cached_property
    def feed(self) -> DataFrame:
        """Typed feed readings with family and calendar columns."""
        return FD.feed_readings(self.tables.reading_feed)

    @functools.cached_property
    def master(self) -> DataFrame:
        return M.master_intervals(self.tables.service_points)

    @functools.cached_property
    def enriched(self) -> DataFrame:
        """Feed rows with master matches (match_cnt, master columns, finding).

        Kept in memory and on disk: every validation branch reads it, and parsing
        the JSON again for each would dominate the run."""
        return M.enrich_with_master(self.feed, self.master).persist(StorageLevel.MEMORY_AND_DISK)

    def _validate(self, readings: DataFrame) -> dict:
        count = self.count or self.tables.stored_count("reading_feed", "curated_readings")
        return V.validate(readings, self.tables.curated_readings, self.settings, count)

    @functools.cached_property
    def validation(self) -> dict:
        return self._validate(self.enriched)

    @functools.cached_property
    def one_pass(self) -> dict:
        """The validation without master data, for steps that go over the readings once.

        Nothing is kept for them, so fields that they don't use are never typed. If another step has
        kept the readings already, this is the validation of those."""
        return self.validation if "enriched" in self.__dict__ else self._validate(self.feed)

    @functools.cached_property
    def outcomes(self) -> DataFrame:
        """Every feed record with its typed columns and decision."""
        return self.validation["outcomes"]

    @functools.cached_property
    def versions(self) -> DataFrame:
        return self.one_pass["versions"]

    @functools.cached_property
    def split(self) -> DataFrame:
        return V.split_versions(self.versions)

    @functools.cached_property
    def current(self) -> DataFrame:
        return self.split.where(F.col("target") == "current")

    def read_time_codes(self) -> DataFrame:
        return self.feed.where(F.col("read_time").isNotNull()).select(
            "record_id", Q.read_time_code(self.settings).alias("code")
        )
