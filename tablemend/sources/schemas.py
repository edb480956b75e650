"""Names, keys and declared schemas of the tables in a database dump."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql.types import StructType

MOVE_LINES = "account_move_line"
MOVES = "account_move"
ASSET_LINES = "account_asset_line"
ACCOUNTS = "account_account"
COMPANIES = "res_company"
PARTNERS = "res_partner"
MESSAGES = "mail_message"
TEMPLATES = "mail_template"
TRANSLATIONS = "ir_translation"
MODEL_DATA = "ir_model_data"
FILTERS = "ir_filters"
FIELDS = "ir_model_fields"
VIEWS = "ir_ui_view"
ACCESS_RULES = "ir_rule"
ASSET_PROFILES = "account_asset_profile"
FILES = "file_store"

# Tables that jobs or the schema upgrade derive from columns of the tables above.
ASSETS = "account_asset"
MEMBERSHIPS = "mail_channel_member"
PAYMENTS = "account_payment"
BANK_LINES = "account_bank_statement_line"
JOURNALS = "account_journal"
METHOD_LINES = "account_payment_method_line"
ATTACHMENT_LISTING = "attachment_listing"
ATTACHMENT_CONTENTS = "attachment_content"

# Model names that the registry and translation rows use to reference templates and views.
TEMPLATE_MODEL = "mail.template"
VIEW_MODEL = "ir.ui.view"

TABLE_SCHEMAS = {
    MOVE_LINES: """
        id bigint, move_id bigint, journal_id bigint, account_id bigint, account_root_id bigint, partner_id bigint,
        product_id bigint, old_invoice_line_id bigint, name string, display_type string, date_maturity date,
        price_subtotal decimal(20,6), amount_currency decimal(20,6), balance decimal(20,6), debit decimal(20,6),
        credit decimal(20,6), amount_residual decimal(20,6), write_date timestamp_ntz""",
    MOVES: """
        id bigint, company_id bigint, journal_id bigint, partner_id bigint, move_type string, state string,
        payment_state string, date date, name string, ref string, sequence_prefix string, sequence_number bigint,
        payment_id bigint, payment_type string, payment_method_id bigint, payment_method_line_id bigint,
        statement_line_id bigint, is_reconciled boolean, write_date timestamp_ntz""",
    ASSET_LINES: "id bigint, asset_id bigint, asset_name string, move_id bigint, name string",
    ACCOUNTS: "id bigint, code string, name string, root_id bigint",
    COMPANIES: """
        id bigint, name string, currency struct<name: string, decimal_places: int>,
        journals array<struct<id: bigint, code: string, name: string, type: string>>,
        method_lines array<struct<id: bigint, journal_id: bigint, payment_method_id: bigint, code: string,
                                  name: string, payment_type: string, payment_provider_id: bigint>>,
        settings array<struct<model: string, name: string, value: string, active: boolean>>""",
    PARTNERS: """
        id bigint, name string, parent_id bigint, active boolean, is_company boolean, lang string, account_id bigint,
        mail_channel_id bigint, users array<struct<login: string, group_names: array<string>>>,
        channel_ids array<bigint>, follows array<struct<res_model: string, res_id: bigint>>""",
    MESSAGES: """
        id bigint, parent_id bigint, partner_id bigint, date timestamp_ntz, model string, record_name string,
        body string, channel_names array<string>, template_xmlid string,
        rating struct<score: double, rating_text: string, access_token: string, operator: string,
                      rating_status: string>""",
    TEMPLATES: "id bigint, model string, name string, body_html string, partner_to string, lang string, active boolean",
    TRANSLATIONS: """
        id bigint, name string, res_id bigint, lang string, value string, state string, write_date timestamp_ntz""",
    MODEL_DATA: "id bigint, module string, name string, model string, res_id bigint",
    FILTERS: "id bigint, name string, model_id string, domain string, action_id bigint, active boolean",
    FIELDS: """
        id bigint, model string, name string, type string, relation string, selection array<string>, store boolean,
        translate boolean""",
    VIEWS: "id bigint, name string, model string, inherit_id bigint, priority int, active boolean",
    ACCESS_RULES: "id bigint, name string, model string, domain string, active boolean",
    ASSET_PROFILES: "id bigint, name string, journal_id bigint, active boolean",
    FILES: "path string, content binary, modified timestamp_ntz",
}

ALL_TABLES = tuple(TABLE_SCHEMAS)
DATABASE_TABLES = tuple(name for name in TABLE_SCHEMAS if name != FILES)

# A dump may omit these tables. The migration includes them when present.
OPTIONAL_TABLES = (FIELDS, VIEWS, ACCESS_RULES, ASSET_PROFILES)
CORE_TABLES = tuple(name for name in DATABASE_TABLES if name not in OPTIONAL_TABLES)

# Tables that may receive duplicate rows, so ``id`` identifies a record but is not unique.
TABLES_WITH_DUPLICATES = (MESSAGES,)


@dataclass(frozen=True)
class TableKey:
    """The non-null key columns that identify a row. Duplicates are allowed unless ``unique`` is set."""

    columns: tuple[str, ...] = ("id",)
    unique: bool = True


NO_KEY = TableKey(())

# Keys of all built-in tables, including job outputs.
TABLE_KEYS = {
    **{
        table: TableKey(unique=table not in TABLES_WITH_DUPLICATES)
        for table in DATABASE_TABLES
    },
    FILES: TableKey(("path",)),
    ASSETS: TableKey(),
    MEMBERSHIPS: TableKey(("partner_id", "channel_id"), unique=False),
    PAYMENTS: TableKey(("move_id",)),
    BANK_LINES: TableKey(("move_id",)),
    JOURNALS: NO_KEY,
    METHOD_LINES: NO_KEY,
    ATTACHMENT_LISTING: TableKey(("rel_path",)),
    ATTACHMENT_CONTENTS: TableKey(("sha256",)),
    "account_journal_payment_method": TableKey(("journal_id", "payment_method_id")),
    "applied_language_edit": TableKey(("name",)),
    "balance_audit": TableKey(("move_id",)),
    "bank_statement_digest": NO_KEY,
    "bank_statement_file": TableKey(("path",)),
    "bank_statement_line": NO_KEY,
    "bank_statement_quarantine": NO_KEY,
    "entry_precision": TableKey(("move_id",)),
    "ir_translation_map": TableKey(("res_id", "model", "field")),
    "mail_followers": NO_KEY,
    "mail_message_channel": TableKey(("message_id", "position")),
    "mail_template_text": TableKey(("template_id", "lang")),
    "monthly_nps": NO_KEY,
    "payment_notice_outbox": NO_KEY,
    "rating_rating": TableKey(("message_id",)),
    "rating_request_outbox": NO_KEY,
    "res_company_setting": NO_KEY,
    "res_users": NO_KEY,
    "res_users_role_line": TableKey(),
    "translation_edit_quarantine": NO_KEY,
    "translation_text": TableKey(("res_id", "name", "lang")),
}


@cache
def declared_schema(table: str) -> StructType:
    """Return the expected schema of ``table`` in a dump. Requires an active Spark session."""
    return StructType.fromDDL(TABLE_SCHEMAS[table])


def model_to_table(model: str) -> str:
    """The table that stores a model: ``account.move`` lives in ``account_move``."""
    return model.replace(".", "_")
