"""Test that streaming results match batch results, regardless of micro-batch boundaries or replays."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from tablemend.sources.schemas import FILES, MOVE_LINES, MESSAGES, TRANSLATIONS
from tablemend.sources.scratch import materialize
from tablemend.sources.snapshot import load_snapshot
from tablemend.streaming import duckdb_sql as sql
from tablemend.streaming import translations
from tablemend.streaming.arrivals import read_inbox_stream
from tablemend.streaming.balance import (
    BALANCE_AUDIT,
    ENTRY_PRECISION,
    RANGE_WIDTH,
    stream_balance_audit,
)
from tablemend.streaming.messages import (
    MONTHLY_NPS,
    follow_scores,
    stream_monthly_nps,
    stream_sanitize_messages,
)
from tablemend.streaming.statements import stream_bank_statements
from tablemend.streaming.translations import (
    MERGED_EDITS,
    REJECTED_EDITS,
    stream_translation_upserts,
)
from tests.support import collect_by_id, records, collect_sorted_rows, write_table

STREAMING_JOBS = {
    stream_balance_audit: (MOVE_LINES, sql.ENTRY_IMBALANCES),
    stream_bank_statements: (FILES, sql.MONTHLY_CASH_FLOW),
    stream_monthly_nps: (MESSAGES, sql.MONTHLY_NPS),
    stream_translation_upserts: (TRANSLATIONS, sql.CURRENT_TEXTS),
}


def test_late_edit_does_not_reinsert_deleted_key(spark, database, tmp_path, target):
    source, inbox = database(), tmp_path / "inbox"
    key = {"name": "n", "res_id": 1, "lang": "fr_FR"}
    batches = [
        [
            key | {"id": 1, "write_date": datetime(2025, 1, 2)},
            key | {"id": 2, "lang": "de_DE", "value": ""},
            {"id": 3},
        ],
        [key | {"id": 4, "write_date": datetime(2025, 1, 1), "value": "late"}],
    ]
    for batch_index, edits in enumerate(batches):
        write_table(inbox / f"{batch_index}.parquet", TRANSLATIONS, edits)
        assert collect_sorted_rows(
            stream_translation_upserts(spark, source, target, str(inbox)), "id", "value"
        ) == [(2, "")]
    assert collect_sorted_rows(load_snapshot(spark, target)[REJECTED_EDITS], "id") == [
        (3,)
    ]


def test_running_query_deduplicates_ratings_and_preserves_session_config(
    spark, tmp_path, target
):
    inbox = tmp_path / "inbox"
    original_settings = spark.conf.getAll
    inbox.mkdir()
    query = follow_scores(
        read_inbox_stream(spark, str(inbox), MESSAGES), target, every="100 milliseconds"
    )
    try:
        for batch_index, (scores, expected) in enumerate(
            [({1: 10.0}, 100), ({1: 10.0, 2: 3.0}, 0)]
        ):
            rows = [
                {"id": n, "date": datetime(2025, 1, 1), "rating": {"score": score}}
                for n, score in scores.items()
            ]
            write_table(tmp_path / "draft", MESSAGES, rows)
            (tmp_path / "draft").rename(inbox / f"{batch_index}.parquet")
            query.processAllAvailable()
            assert collect_sorted_rows(
                load_snapshot(spark, target)[MONTHLY_NPS], "nps"
            ) == [(expected,)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_settings


def test_empty_table_returns_empty_result(spark, database):
    assert stream_translation_upserts(spark, database()).isEmpty()


def run_micro_batches(spark, job, source, table, batches, tmp_path, **options):
    """Run a streaming job once per input batch and yield the target snapshot after each run."""
    for batch_index, rows in enumerate(batches):
        write_table(tmp_path / "inbox" / f"{batch_index}.parquet", table, rows)
        job(spark, source, str(tmp_path / "target"), str(tmp_path / "inbox"), **options)
        yield load_snapshot(spark, str(tmp_path / "target"))


OLD_TEXTS = records(
    "id res_id", *((n, n) for n in range(400)), name="n", lang="fr_FR", value="old"
)


def test_small_batch_is_merged_immediately_and_rewrites_one_range(
    spark, database, tmp_path
):
    batches = [OLD_TEXTS, [OLD_TEXTS[7] | {"id": 999, "value": "new"}]]
    first_db, second_db = run_micro_batches(
        spark,
        stream_translation_upserts,
        database(),
        TRANSLATIONS,
        batches,
        tmp_path,
        range_rows=100,
    )
    assert collect_by_id(second_db[MERGED_EDITS], "value", "res_id") == dict.fromkeys(
        range(400), "old"
    ) | {7: "new"}
    paths_before, paths_after = (
        set(db.dataset(MERGED_EDITS).paths) for db in (first_db, second_db)
    )
    assert (len(paths_before), len(paths_after), len(paths_before & paths_after)) == (
        8,
        8,
        7,
    )


def test_merges_only_edits_that_change_latest_record(
    spark, database, tmp_path, monkeypatch
):
    merged_batches = []
    merge_edits = translations.merge_edits

    def merge_edits_spy(db, edits_df, range_rows):
        edits_df = materialize(edits_df)
        merged_batches.append(collect_sorted_rows(edits_df, "id"))
        merge_edits(db, edits_df, range_rows)

    monkeypatch.setattr(translations, "merge_edits", merge_edits_spy)
    stale_edits = [row | {"id": -1 - row["id"], "value": "late"} for row in OLD_TEXTS]
    batches = [
        OLD_TEXTS,
        OLD_TEXTS + stale_edits,
        [*stale_edits, OLD_TEXTS[7] | {"id": 999, "value": None}],
    ]
    first_db, second_db, third_db = run_micro_batches(
        spark, stream_translation_upserts, database(), TRANSLATIONS, batches, tmp_path
    )
    assert merged_batches[1:] == [[], [(999,)]]
    assert second_db.dataset(MERGED_EDITS) == first_db.dataset(MERGED_EDITS)
    assert third_db[MERGED_EDITS].count() == 399


def test_balance_audit_rewrites_only_affected_ranges_and_reuses_state_on_restart(
    spark, database, tmp_path
):
    next_range_id = RANGE_WIDTH + 1
    source = database(
        account_move=records("id", (1,), (next_range_id,), company_id=1),
        res_company=[{"id": 1, "currency": {"decimal_places": 2}}],
    )
    batches = [
        records("id move_id balance", (1, 1, 5), (2, next_range_id, 7)),
        records("id move_id balance", (3, next_range_id, -7)),
    ]
    first_db, second_db = run_micro_batches(
        spark, stream_balance_audit, source, MOVE_LINES, batches, tmp_path, buckets=2
    )
    assert [
        collect_by_id(db[BALANCE_AUDIT], "imbalance", "move_id")
        for db in (first_db, second_db)
    ] == [{1: 5, next_range_id: 7}, {1: 5}]
    assert (
        second_db.dataset(BALANCE_AUDIT).paths
        == first_db.dataset(BALANCE_AUDIT).paths[:1]
    )
    assert second_db.dataset(ENTRY_PRECISION) == first_db.dataset(ENTRY_PRECISION)
