"""Test that checkpoints and copies are compressed in every storage layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablemend.session import session_settings
from tablemend.sources.layouts import Clustering, write_clustered, write_sorted
from tablemend.sources.working_copy import WorkingCopy
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_tables_use_zstd_unless_session_overrides_codec(spark, target, settings, codec):
    df = spark.range(40, numPartitions=1).selectExpr("id", "greatest(id, 20) AS key")
    with session_settings(spark, settings), WorkingCopy(spark, target) as db:
        db.write("plain", df)
        write_sorted(db, "sorted", df, ["key"])
        write_clustered(db, "clustered", Clustering("key", 2), df)
    footers = (pq.read_metadata(path) for path in Path(target).rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}
    assert all(
        collect_sorted_rows(db[table]) == collect_sorted_rows(df)
        for table in db.table_names
    )
