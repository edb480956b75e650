from tablemend.payments import notices
from tablemend.sources.snapshot import load_snapshot
from tests.support import records, collect_sorted_rows

# Synthetic bank statement with one record for each kind of validation failure.
STATEMENT = "\ufeffCrédit;Date;Débit\r\n1,5;01/02/2024;4\r\n\r\n1;31/02/2024;\r\n1.5;01/02/2024;\r\n;01/02/2024; \r\n"


def test_second_unpaid_invoice_escalates_notice_to_reminder(spark, database, target):
    rejected_payments = [(1, 1), (2, 1), (3, 2), (4, 99)]
    invoices = [
        (5, 1, "partial"),
        (6, 1, "paid"),
        (7, 2, "not_paid"),
        (8, 2, "partial"),
    ]
    entries = records(
        "id partner_id",
        *rejected_payments,
        payment_id=1,
        payment_type="inbound",
        state="cancel"
    )
    entries += records(
        "id partner_id payment_state",
        *invoices,
        move_type="out_invoice",
        state="posted"
    )
    notices.render_payment_notices(
        spark,
        database(account_move=entries, res_partner=[{"id": 1}, {"id": 2}]),
        target,
    )
    first_notice, reminder = collect_sorted_rows(
        load_snapshot(spark, target)[notices.NOTICE_OUTBOX]
    )
    assert (first_notice[:4], reminder[:4]) == (
        (1, 2, 1, "first"),
        (2, 1, 2, "reminder"),
    )
    assert first_notice[4] and reminder[4] and first_notice[4] != reminder[4]
