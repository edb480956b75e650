"""Tables bucketed by key, so that a small change rewrites only the affected buckets."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.sources.snapshot import Dataset
from tablemend.sources.working_copy import BUCKET_COLUMN, WorkingCopy


class BucketedTable:
    """A working copy table in which a row's bucket ID is its numeric ``key`` modulo the bucket count.

    The bucket count is fixed by the first write and defaults to the session's number of shuffle partitions. If another
    job has overwritten the table, all buckets are treated as affected and the table is rebucketed.
    """

    def __init__(
        self, db: WorkingCopy, table: str, key: Column, buckets: int | None = None
    ):
        self._db, self._table = db, table
        default_buckets = buckets or int(
            db.spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.buckets = self._stored().buckets or default_buckets
        self.bucket = F.pmod(key, F.lit(self.buckets)).cast("int")

    def touched_by(self, rows: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of ``rows``. Collects at most one value per bucket to the driver."""
        return set(rows.agg(F.collect_set(self.bucket)).first()[0])

    def read(self, bucket_ids: Collection[int]) -> DataFrame:
        """Read the given buckets without opening any other files. The table must exist."""
        return self._db.spark.read.schema(self._db.schema(self._table)).parquet(
            *self._paths(bucket_ids)
        )

    def replace(self, bucket_ids: Collection[int], rows: DataFrame) -> None:
        """Overwrite the data that ``read`` returns for ``bucket_ids`` with ``rows``."""
        unchanged_paths = sorted(
            set(self._stored().paths) - set(self._paths(bucket_ids))
        )
        self._db.write_buckets(
            self._table,
            rows.withColumn(BUCKET_COLUMN, self.bucket),
            self.buckets,
            unchanged_paths,
        )

    def _stored(self) -> Dataset:
        return self._db.dataset(self._table) if self._table in self._db else Dataset(())

    def _paths(self, bucket_ids: Collection[int]) -> list[str]:
        dataset = self._stored()
        return [
            path
            for path in dataset.paths
            if not dataset.buckets or int(path.rpartition("=")[2]) in bucket_ids
        ]
