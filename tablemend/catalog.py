"""Registry of the jobs exposed by the CLI."""

from tablemend.filters import access_rules, validation
from tablemend.filters import repair as filter_repair
from tablemend.ledger import (
    accounts,
    balance,
    clustering,
    consistency,
    depreciation,
    document_numbers,
    products,
    profile,
    repair,
    repair_preview,
    search,
)
from tablemend.messages import confidential, ratings
from tablemend.partners import channels, hierarchy, users
from tablemend.partners import search as partner_search
from tablemend.payments import bank, methods, notices
from tablemend.plans import final_step, migration, schema_upgrade
from tablemend.registry import external_ids, removal
from tablemend.reporting import kpis
from tablemend.snapshots import (
    attachments,
    change_dump,
    compare,
    configuration,
    dump_audit,
    edits,
    housekeeping,
    integrity,
    publish,
    restore,
    sanitize,
)
from tablemend.snapshots import profile as snapshot_profile
from tablemend.streaming import balance as balance_stream
from tablemend.streaming import messages, statements, translations
from tablemend.translations import (
    approved,
    audits,
    backup,
    preserve,
    record_edits,
    rows,
    templates,
)
from tablemend.translations import edits as language_edits
from tablemend.views import orphans, priorities

JOB_REGISTRY = (
    migration.migrate_database,
    migration.resume_migration,
    migration.run_upgrade_steps,
    final_step.run_final_step,
    final_step.resume_final_step,
    schema_upgrade.upgrade_schema_version,
    restore.dump_snapshot,
    dump_audit.verify_dump,
    restore.restore_snapshot,
    change_dump.dump_changes,
    change_dump.restore_changes,
    sanitize.sanitize_snapshot,
    publish.publish_snapshot,
    attachments.ingest_files,
    attachments.export_files,
    attachments.sync_file_store,
    attachments.verify_attachments,
    attachments.purge_unlisted_contents,
    compare.diff_snapshots,
    compare.count_changes,
    compare.preview_reference_repair,
    edits.update_rows,
    edits.delete_rows,
    edits.patch_named_records,
    configuration.apply_patches,
    configuration.apply_configuration_patches,
    snapshot_profile.profile_tables,
    snapshot_profile.profile_columns,
    snapshot_profile.checksum_columns,
    snapshot_profile.count_distinct_values,
    integrity.audit_dangling_references,
    integrity.repair_dangling_references,
    integrity.check_id_lists,
    housekeeping.list_unused_folders,
    repair.repair_ledger,
    repair.rebalance_invoice_lines,
    repair.propagate_maturity,
    repair.purge_grouped_lines,
    repair_preview.compare_trial_balances,
    repair_preview.compare_balance_audits,
    repair_preview.audit_locked_changes,
    clustering.cluster_ledger,
    balance.audit_unbalanced_entries,
    balance.round_to_currency,
    consistency.audit_stored_values,
    consistency.audit_repeated_lines,
    depreciation.move_depreciation_entries,
    depreciation.renumber_depreciation_entries,
    accounts.backfill_account_roots,
    accounts.normalize_account_codes,
    accounts.open_partner_accounts,
    document_numbers.split_document_numbers,
    document_numbers.audit_number_gaps,
    document_numbers.number_posted_entries,
    document_numbers.void_cancelled_numbers,
    search.search_entries,
    search.search_line_labels,
    search.group_entries_by_month,
    search.sort_entries,
    profile.approx_ledger_profile,
    profile.approx_amount_quantiles,
    profile.sample_rehearsal_ledger,
    products.suggest_missing_products,
    methods.audit_unsupported_payments,
    methods.link_used_payment_methods,
    methods.assign_payment_method_lines,
    methods.migrate_payment_methods,
    bank.import_bank_statements,
    bank.recompute_reconciled,
    notices.render_payment_notices,
    external_ids.resolve_external_ids,
    external_ids.rename_external_ids,
    external_ids.register_partner_ids,
    removal.delete_retired_templates,
    removal.purge_module_records,
    removal.delete_named_records,
    orphans.delete_orphaned_views,
    priorities.reprioritize_views,
    backup.export_translations,
    backup.import_translations,
    backup.mark_translated,
    preserve.save_translated_fields,
    preserve.restore_translated_fields,
    language_edits.apply_language_edits,
    record_edits.edit_translations,
    record_edits.edit_record_names,
    rows.apply_translations,
    rows.fold_translations,
    rows.patch_template_texts,
    rows.merge_template_texts,
    templates.copy_template_language,
    templates.replace_in_template_languages,
    templates.tag_template_names,
    templates.reset_templates_from_base,
    templates.archive_listed_templates,
    templates.delete_superseded_templates,
    approved.detect_content_drift,
    approved.load_template_files,
    audits.audit_translation_coverage,
    audits.audit_template_fields,
    audits.audit_translation_conflicts,
    filter_repair.repair_saved_filters,
    filter_repair.remap_filter_actions,
    filter_repair.audit_rewrite_reruns,
    validation.validate_saved_filters,
    access_rules.rewrite_access_rules,
    users.grant_groups,
    users.create_user_tables,
    channels.prune_channel_members,
    hierarchy.partner_hierarchy_roots,
    hierarchy.access_rule_impact,
    partner_search.search_partners,
    confidential.cascade_delete_threads,
    ratings.recompute_rating_text,
    ratings.render_rating_requests,
    kpis.refresh_kpi_tables,
    kpis.kpi_turnover,
    kpis.kpi_turnover_cumulated,
    kpis.kpi_expenses,
    kpis.kpi_customer_fidelity,
    kpis.kpi_orders_by_product,
    balance_stream.stream_balance_audit,
    statements.stream_bank_statements,
    messages.stream_sanitize_messages,
    messages.stream_monthly_nps,
    translations.stream_translation_upserts,
)
