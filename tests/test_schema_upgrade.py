from dataclasses import dataclass
from pathlib import Path

import pytest

from tablemend.errors import DataError, PlanError
from tablemend.plans.duckdb_sql import FLAT_COLUMN_COUNTS
from tablemend.plans.schema_changes import RenameColumn, SplitTable
from tablemend.plans.schema_upgrade import upgrade_schema_version
from tablemend.registry.external_ids import rename_external_ids
from tablemend.sources.schemas import (
    ACCOUNTS,
    MOVES,
    MOVE_LINES,
)
from tablemend.sources.snapshot import load_latest_version


@pytest.mark.parametrize(
    "change",
    [
        RenameColumn(ACCOUNTS, "absent", "new"),
        SplitTable(ACCOUNTS, ("code",), MOVES, "account_id"),
    ],
)
def test_incompatible_schema_change_is_rejected_before_any_write(
    spark, database, target, change
):
    with pytest.raises(PlanError):
        upgrade_schema_version(
            spark,
            database(),
            target,
            [RenameColumn(MOVE_LINES, "name", "label"), change],
            (),
            (),
        )
    assert not Path(target).exists()


def test_schema_change_that_drops_rows_is_not_committed(spark, database, target):
    @dataclass
    class DropRows:
        table: str

        def __call__(self, df, old):
            return {self.table: df.filter("id > 1")}

    with pytest.raises(DataError, match="ids were lost"):
        upgrade_schema_version(
            spark,
            database(account_account=[{"id": 1}]),
            target,
            [DropRows(ACCOUNTS)],
            (),
            (),
        )
    assert load_latest_version(spark, target) is None
