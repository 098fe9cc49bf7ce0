"""Keyed merges of changed rows into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources.files import exists, list_names


def merge_by_key(base: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changes`` replace base rows with the same key; other changes are inserted.

    One anti-join and a union: the result does not depend on how often the
    same changes are merged.
    """
    kept = base.join(changes.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(changes.select(*base.columns))


class VersionedTable:
    """A Parquet table updated by whole versions: ``root/v=<n>`` plus a commit marker.

    Readers see the highest committed version; a writer builds the next
    version from the current one and commits it last, so a failed merge
    leaves the previous version in place and a rerun rebuilds the same one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[int]:
        return sorted(int(n.split("=")[1]) for n in list_names(self.spark, f"{self.root}/commits") if n.startswith("v="))

    def current_version(self) -> int:
        versions = self.committed()
        return versions[-1] if versions else 0

    def read(self, at_most: int | None = None) -> DataFrame:
        """The latest committed version (or the latest not above ``at_most``)."""
        versions = [v for v in self.committed() if at_most is None or v <= at_most]
        if not versions:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v={versions[-1]}")

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version (or as ``version``) and mark it committed."""
        v = self.current_version() + 1 if version is None else version
        # An uncommitted folder of this version is a failed earlier attempt of this writer.
        df.write.mode("overwrite").parquet(f"{self.root}/v={v}")
        self.spark.createDataFrame([(v,)], "version int").write.mode("overwrite").parquet(f"{self.root}/commits/v={v}")
        return v

    def merge(self, changes: DataFrame, keys: list[str]) -> int:
        """Merge ``changes`` into the current version and commit the result."""
        return self.commit(merge_by_key(self.read(), changes, keys))

    def exists(self) -> bool:
        return exists(self.spark, f"{self.root}/commits")
