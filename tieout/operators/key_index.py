"""An index for repeated key lookups against a large table, such as one per streaming micro-batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tieout.frames import union_by_name
from tieout.operators.skew import broadcast_join, find_hot_keys
from tieout.sources.staging import materialize, new_staging_path


class KeyIndex:
    """A copy of the rows, bucketed and sorted by key once so that lookups don't reshuffle it.

    Rows with hot keys are stored separately to avoid skewed buckets. Rows with a null key are dropped.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.key, rows = key, rows.where(isnotnull(key))
        self._hot = find_hot_keys([key], rows)
        if self._hot is not None:
            self._hot_rows = materialize(
                broadcast_join(rows, self._hot, [key], "left_semi")
            )
            rows = broadcast_join(rows, self._hot, [key], "left_anti")
        self._buckets = _write_bucketed(rows, key)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``. Only the distinct lookup keys are shuffled."""
        lookup_keys = keys_df.select(self.key).distinct()
        matches = [self._buckets.join(lookup_keys, self.key, "left_semi")]
        if self._hot is not None:
            hot_lookup_keys = broadcast_join(
                lookup_keys, self._hot, [self.key], "left_semi"
            )
            matches.append(
                broadcast_join(self._hot_rows, hot_lookup_keys, [self.key], "left_semi")
            )
        return union_by_name(matches)


def _write_bucketed(rows: DataFrame, key: str) -> DataFrame:
    spark = rows.sparkSession
    table_name = f"tieout_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=new_staging_path(spark, "buckets"))
    # Spark only reads bucketing metadata from the catalog. The DataFrame retains it, and the files survive the DROP.
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed
