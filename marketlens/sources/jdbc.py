"""Parallel extracts from an operational database over JDBC.

The window filter and column list go into the ``dbtable`` subquery, so the
database does the filtering; the read is split into ``num_partitions``
ranges of a numeric or date column, each fetched by its own task, so no
single connection carries the whole window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_window(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                time_column: str, start: dt.date, end: dt.date,
                partition_column: str, lower: int | str, upper: int | str,
                num_partitions: int, properties: dict[str, str] | None = None,
                fetch_size: int = 10000) -> DataFrame:
    """Rows of ``table`` with ``start <= time_column < end``, read in parallel.

    ``lower``/``upper`` bound the stride of ``partition_column`` (rows outside
    them still arrive, in the first and last partitions); pick a column
    spread evenly over the window, such as the order id or the date itself.
    Credentials and driver come in ``properties`` (``user``, ``password``,
    ``driver``).
    """
    select = ", ".join(columns)
    query = (f"(SELECT {select} FROM {table} "
             f"WHERE {time_column} >= '{start.isoformat()}' "
             f"AND {time_column} < '{end.isoformat()}') AS window_rows")
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", query)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower))
              .option("upperBound", str(upper))
              .option("numPartitions", str(num_partitions))
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
