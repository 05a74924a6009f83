"""Every report job by name, for the command line and for tests.

Each job takes ``(spark, tables_dir)``, reads the landed tables from that
folder and returns a DataFrame. Jobs that write keep their tables below the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundledger.plans import annual, approximate, banking, corrections, donors, forecast, giftaid, ledger, quality, retention, snapshots, summary, trustees
from fundledger.streaming import upsert

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "current_transaction_versions": ledger.current_transaction_versions_job,
    "transaction_quarantine": ledger.transaction_quarantine_job,
    "enrich_ledger": ledger.enrich_ledger_job,
    "enrich_ledger_strict": ledger.enrich_ledger_strict_job,
    "publish_ledger": ledger.publish_ledger_job,
    "ledger_as_of": ledger.ledger_as_of_job,
    "ledger_history": ledger.ledger_history_job,
    "ledger_snapshots": snapshots.ledger_snapshots_job,
    "line_item_ledger": ledger.line_item_ledger_job,
    "load_chart_of_accounts": ledger.load_chart_of_accounts_job,
    "expense_category_dim": ledger.expense_category_dim_job,
    "ledger_upsert": upsert.ledger_upsert_job,
    "ledger_periods": summary.ledger_periods_job,
    "date_bounds": quality.date_bounds_job,
    "congregation_list": quality.congregation_list_job,
    "report_year_list": annual.report_year_list_job,
    "ledger_sql_view": quality.ledger_sql_view_job,
    "unmapped_account_codes": quality.unmapped_account_codes_job,
    "duplicate_landings_report": quality.duplicate_landings_report_job,
    "bank_account_activity": quality.bank_account_activity_job,
    "bank_statement_balances": banking.bank_statement_balances_job,
    "donor_name_variants": quality.donor_name_variants_job,
    "summary_scope": summary.summary_scope_job,
    "accounts_included": summary.accounts_included_job,
    "accounts_excluded": summary.accounts_excluded_job,
    "income_vs_expenses": summary.income_vs_expenses_job,
    "giver_count": summary.giver_count_job,
    "regular_vs_oneoff": summary.regular_vs_oneoff_job,
    "internal_vs_external": summary.internal_vs_external_job,
    "donor_totals": summary.donor_totals_job,
    "donor_top_fifth_flags": summary.donor_top_fifth_flags_job,
    "donor_top_fifth_share": summary.donor_top_fifth_share_job,
    "expenses_by_account": summary.expenses_by_account_job,
    "expense_category_pivot_mean": summary.expense_category_pivot_mean_job,
    "large_expenses": summary.large_expenses_job,
    "category_detail": summary.category_detail_job,
    "category_rows": summary.category_rows_job,
    "non_salary_expenses": summary.non_salary_expenses_job,
    "regular_income_vs_expenses": summary.regular_income_vs_expenses_job,
    "reserves": summary.reserves_job,
    "all_rows_listing": summary.all_rows_listing_job,
    "summary_all_grains": summary.summary_all_grains_job,
    "congregation_income_vs_expenses": summary.congregation_income_vs_expenses_job,
    "summary_report": summary.summary_report_job,
    "approx_giver_count": approximate.approx_giver_count_job,
    "approx_top_fifth_threshold": approximate.approx_top_fifth_threshold_job,
    "annual_income_table": annual.annual_income_table_job,
    "annual_expense_table": annual.annual_expense_table_job,
    "annual_export_csv": annual.annual_export_csv_job,
    "account_audit": annual.account_audit_job,
    "annual_account_names": annual.annual_account_names_job,
    "annual_report": annual.annual_report_job,
    "giftaid_claim": giftaid.giftaid_claim_job,
    "giftaid_total": giftaid.giftaid_total_job,
    "giftaid_audit": giftaid.giftaid_audit_job,
    "giftaid_donor_list": giftaid.giftaid_donor_list_job,
    "giftaid_claim_by_tax_year": giftaid.giftaid_claim_by_tax_year_job,
    "giftaid_report": giftaid.giftaid_report_job,
    "donor_giving_history": giftaid.donor_giving_history_job,
    "giving_statements": donors.giving_statements_job,
    "regular_giving_runs": donors.regular_giving_runs_job,
    "monthly_income_by_donor": forecast.monthly_income_by_donor_job,
    "income_monthly_pivot": forecast.income_monthly_pivot_job,
    "income_forecast": forecast.income_forecast_job,
    "monthly_expense_by_category": forecast.monthly_expense_by_category_job,
    "expense_monthly_pivot": forecast.expense_monthly_pivot_job,
    "expense_forecast": forecast.expense_forecast_job,
    "save_forecasts": forecast.save_forecasts_job,
    "one_off_schedule": forecast.one_off_schedule_job,
    "current_balance": forecast.current_balance_job,
    "income_expense_projection": forecast.income_expense_projection_job,
    "balance_projection": forecast.balance_projection_job,
    "congregation_balance_projection": forecast.congregation_balance_projection_job,
    "forecast_report": forecast.forecast_report_job,
    "income_forecast_backtest": forecast.income_forecast_backtest_job,
    "donor_retention": trustees.donor_retention_job,
    "fund_balances": trustees.fund_balances_job,
    "giftaid_first_claim_dates": trustees.claim_schedule_job,
    "category_budget_variance": trustees.budget_variance_job,
    "ingest_reconciliation": corrections.ingest_reconciliation_job,
    "giftaid_claim_adjustment": corrections.claim_adjustment_job,
    "prior_year_adjustments": corrections.prior_year_adjustments_job,
    "split_posting_effect": corrections.split_posting_effect_job,
    "double_entries": corrections.double_entries_job,
    "quarantine_repair": corrections.quarantine_repair_job,
    "retention_erasure": retention.retention_erasure_job,
}
