"""Published and restored snapshots keep the source's physical layout, preserving query performance."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tablemend.snapshots.publish import publish_snapshot
from tablemend.snapshots.restore import dump_snapshot, restore_snapshot
from tablemend.sources.layouts import (
    Clustering,
    get_table_layout,
    split_by_key,
    write_clustered,
    write_sorted,
)
from tablemend.sources.snapshot import load_snapshot
from tablemend.sources.working_copy import WorkingCopy
from tests.support import (
    collect_comparable_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)


def through_a_text_dump(spark, source: str, target: str) -> None:
    dump_snapshot(spark, source, f"{source}-dump")
    restore_snapshot(spark, f"{source}-dump", target)


@pytest.mark.parametrize("copy", [publish_snapshot, through_a_text_dump])
def test_copy_preserves_buckets_hot_keys_and_sorted_row_groups(
    spark, tmp_path, target, copy
):
    df = spark.range(300, numPartitions=1).selectExpr(
        "id", "if(id < 100, 0, id) AS owner", "id % 3 AS market"
    )
    with WorkingCopy(spark, str(tmp_path / "source")) as source:
        write_clustered(source, "clustered", Clustering("owner", 4), df)
        write_sorted(source, "sorted", df, ["market"], row_group_rows=100)
    copy(spark, str(tmp_path / "source"), target)

    copied = load_snapshot(spark, target)
    for table in ("clustered", "sorted"):
        assert collect_comparable_rows(copied[table]) == collect_comparable_rows(df)
        assert get_table_layout(copied, table) == get_table_layout(source, table) != {}
        assert all(
            path.startswith(copied.folder) for path in copied.dataset(table).paths
        )
    bucketed_df, hot_key_df = split_by_key(copied, "clustered", "owner")
    assert count_shuffled_rows(bucketed_df.groupBy("owner").count(), "owner") == 0
    assert collect_sorted_rows(hot_key_df.groupBy("owner").count()) == [(0, 100)]
    (file,) = Path(urlparse(*copied.dataset("sorted").paths).path).glob("*.parquet")
    metadata = pq.read_metadata(file)
    market_stats = [
        metadata.row_group(index).column(2).statistics
        for index in range(metadata.num_row_groups)
    ]
    assert [(stats.min, stats.max) for stats in market_stats] == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
