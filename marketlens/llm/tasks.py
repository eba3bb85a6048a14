"""Small helpers shared by the operators of this package."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import checkpoint_dir


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that a task holds few texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def annotate(docs: DataFrame, fields: StructType, compute: Callable[[pa.Array], Sequence[pa.Array]],
             keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns worked out from ``text`` to each row of ``docs``, in Arrow batches.

    ``compute`` gets a short run of texts and returns an array for each of
    ``fields``. ``keep`` names the columns of ``docs`` to return, by default all;
    a column with the name of a new one is replaced.
    """
    new = {name.lower() for name in fields.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    rows = docs.select(*kept, docs["text"].alias("_text"))
    schema = StructType([*rows.drop("_text").schema.fields, *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            *own, texts = part.columns
            yield pa.record_batch([*own, *compute(texts)], names=schema.names)

    return rows.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no more than
    the step that was running.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Latest:
    """The newest version of a table that is worked on in rounds; storing one removes the version before it."""

    def __init__(self) -> None:
        self.path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self.path
        self.path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
        df.write.parquet(self.path)
        if before:
            folder = spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.schema(df.schema).parquet(self.path)


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Runs of sorted rows that are equal in their first ``keys`` columns: the key, and the other values row by row."""
    rows = (row for batch in slices(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, run in groupby(rows, lambda row: row[:keys]):
        yield key, (row[keys:] for row in run)


def as_batches(rows: Iterable[Sequence], schema: pa.Schema, most: int = 128) -> Iterator[pa.RecordBatch]:
    """Rows of plain values as short Arrow batches."""
    for part in batched(rows, most):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def numbered(df: DataFrame, *keys: str) -> DataFrame:
    """Number the rows of each combination of ``keys`` from 0 without gaps, as ``_at``.

    ``df`` has a column ``_row`` read from stored files, as ``with_row`` gives it.
    Rows are first numbered within the task that wrote them, and the counts of
    these parts are then added up, so no task sees all rows of a frequent key.
    """
    part = F.shiftright("_row", 33).alias("_part")  # the task is in the upper bits
    within = Window.partitionBy(*keys, "_part").orderBy("_row")
    counts = df.groupBy(*keys, part).agg(F.count("*").alias("_count"))
    before = F.sum("_count").over(Window.partitionBy(*keys).orderBy("_part")) - F.col("_count")
    same = [F.col(f"rows.{k}").eqNullSafe(F.col(f"parts.{k}")) for k in (*keys, "_part")]
    rows = df.withColumn("_part", part).withColumn("_at", F.row_number().over(within) - 1)
    return (rows.alias("rows").join(counts.withColumn("_before", before).alias("parts"), same)
            .select(*[f"rows.{c}" for c in df.columns], (F.col("_at") + F.col("_before")).alias("_at")))


def with_row(df: DataFrame) -> DataFrame:
    """Store ``df`` with ``_row``, a number that stays the same when a later task is repeated."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, count: str) -> DataFrame:
    """Join each row to the one row of ``groups`` with its ``key``; ``count`` holds the group's rows.

    Groups with more than a thousandth of all rows number under a thousand, so
    they are broadcast and their rows stay where they are; the others are joined
    as Spark sees fit. Keys must not be null.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(count) * 1000 > total))
    small = groups.where(F.col(count) * 1000 <= total)
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(small, key))


def lowest_per_key(df: DataFrame, key: str, order: str, most: int) -> DataFrame:
    """The ``most`` rows with the lowest ``order`` for each value of ``key``.

    Rows are first ranked in 64 buckets of each key, so no task sees all rows of
    a frequent one.
    """
    bucket = F.pmod(F.xxhash64(order), F.lit(64))
    for parts in ([key, bucket], [key]):
        at = F.row_number().over(Window.partitionBy(*parts).orderBy(order))
        df = df.withColumn("_at", at).where(F.col("_at") <= most).drop("_at")
    return df


def sampled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``label`` and text of a bounded sample: of each label the ``most`` ids with the lowest hashes.

    Only ids and labels are ranked and the chosen ones broadcast, ``most`` for
    each label, so texts aren't shuffled. Null ids, labels and texts are left out.
    """
    usable = labels.select("doc_id", F.col(label).alias("_label"), F.xxhash64("doc_id").alias("_hash")).dropna()
    chosen = lowest_per_key(usable, "_label", "_hash", most).select("doc_id", "_label")
    return (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("_label").alias(label), "text"))


def paired_parts(df: DataFrame, key: str, by: str, most: int) -> DataFrame:
    """Split groups of ``key`` over ``most`` rows so that all their pairs still meet.

    A large group is dealt into parts by the hash of ``by``, and each row goes
    to every pair of parts that holds its own. Adds ``part`` (the row's own),
    ``low`` and ``high`` (the pair); ``key, low, high`` names a block of at most
    about ``2 * most`` rows. Pairs within one part meet where low = high.
    """
    large = (df.groupBy(key).count().where(F.col("count") > most)
             .select(F.col(key).alias("_key"), F.ceil(F.col("count") / most).cast("int").alias("_parts")))
    part = F.pmod(F.xxhash64(by, F.lit(7)), F.col("_parts")).cast("int")
    return (df.join(large, F.col(key) == F.col("_key"), "left")
            .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
            .withColumn("part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("low", F.least("part", "_other"))
            .withColumn("high", F.greatest("part", "_other"))
            .drop("_key", "_parts", "_other"))
