"""Tables with one row per key, kept as whole versions.

A merge writes the table's next version beside the one before it. A version
counts once all its files are written, so readers never see half a merge and a
run that fails leaves the earlier version current. Old versions stay until their
owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import latest_per_key

STATUS = "status"  # what the merge that wrote the version did with the row


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths in the pattern's file system that match it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [match.getPath().toString() for match in matches or []]


class KeyedTable(NamedTuple):
    """One row per ``keys`` in ``folder``.

    With ``order``, a stored row gives way only to a row of greater ``order``, so
    loads may come late, twice or in any order. Without it, the newest load wins.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    order: Sequence[str] = ()

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return sorted(int(path.split("/")[-2].removeprefix("version="))
                      for path in found_paths(self.spark, f"{self.folder}/version=*/_SUCCESS"))

    def read(self, version: int | None = None) -> DataFrame | None:
        """Rows of a version, by default the current one, with ``status``; None before the first merge."""
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.folder}/version={versions[-1] if version is None else version}")

    def merge(self, rows: DataFrame) -> dict[str, int]:
        """Write the table's next version with ``rows`` merged in; returns how many rows had which ``status``.

        ``status`` tells what became of each row: 'new', 'replaced', or 'kept' if
        ``rows`` held nothing newer for its key. Of several rows with one key the
        last by ``order`` counts. Null keys are keys like any other.
        """
        columns = [c for c in rows.columns if c != STATUS]
        loaded = latest_per_key(rows.select(columns), self.keys, self.order)
        before = self.read()
        if before is None:
            merged = loaded.withColumn(STATUS, F.lit("new"))
        else:
            old, new = F.col("old"), F.col("new")
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
            newer = F.lit(True)
            if self.order:
                newer = F.struct(*[F.col(f"new.{c}") for c in self.order]) > F.struct(*[F.col(f"old.{c}") for c in self.order])
            taken = old.isNull() | (new.isNotNull() & newer)
            merged = (before.select(F.struct(*columns).alias("old"))
                      .join(loaded.select(F.struct(*columns).alias("new")), same, "full")
                      .select(F.when(taken, new).otherwise(old).alias("row"),
                              F.when(old.isNull(), "new").when(taken, "replaced").otherwise("kept").alias(STATUS))
                      .select("row.*", STATUS))
        started = found_paths(self.spark, f"{self.folder}/version=*")
        version = max((int(path.rpartition("=")[2]) for path in started), default=0) + 1
        merged.write.parquet(f"{self.folder}/version={version}")
        return self.counts(version)

    def counts(self, version: int | None = None) -> dict[str, int]:
        """How many rows the merge behind a version added, replaced and kept."""
        found = dict.fromkeys(("new", "replaced", "kept"), 0)
        rows = self.read(version)
        return found if rows is None else found | {r[STATUS]: r["count"] for r in rows.groupBy(STATUS).count().collect()}
