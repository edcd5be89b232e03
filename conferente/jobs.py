"""Registry of jobs by name. Each job takes `(spark, data_dir)` and returns a DataFrame.

No job modifies the data directory: load and merge jobs run on a temporary copy.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from conferente.analytics import (
    estimates,
    network,
    recipients,
    states,
    suppliers,
    taxes,
)
from conferente.audits import (
    amounts,
    corrections,
    headers,
    loads,
    peers,
    profile,
    rules,
)
from conferente.learning import anomalies, chapters, forecast, matching, risk, segments
from conferente.models import gold, quality, report, silver
from conferente.plans import (
    build,
    compaction,
    export,
    extract,
    history,
    load,
    merge,
    refresh,
    retention,
    scheduled,
    views,
)
from conferente.sources import tables
from conferente.streaming import (
    enrichment,
    failing_files,
    ingest,
    monitors,
    sessions,
    supplier_totals,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        tables.bronze_headers,
        tables.bronze_items,
        gold.gold_supplier_taxes,
        gold.supplier_taxes_all_environments,
        gold.gold_alerts,
        gold.gold_monthly_trend,
        gold.monthly_trend_all_environments,
        gold.gold_cfop_profile,
        quality.quality_checks,
        quality.quality_failures,
        report.final_report,
        silver.silver_items,
        silver.silver_invoices,
        silver.item_classification,
        build.build_layers,
        compaction.warehouse_compaction,
        load.inbox_load_storage_errors,
        retention.warehouse_retention,
        views.sql_on_built_tables,
        states.state_trade_flows,
        profile.warehouse_profile,
        export.gold_export,
        extract.xml_file_verdicts,
        extract.xml_headers,
        extract.xml_items,
        extract.xml_totals,
        extract.xml_parse_summary,
        history.invoice_version_history,
        load.pending_files,
        load.inbox_load,
        load.inbox_load_ledger,
        load.manual_first_load,
        merge.upsert_headers,
        merge.upsert_totals,
        merge.replace_items,
        merge.stable_item_ids,
        merge.ledger_merge,
        refresh.incremental_invoice_refresh,
        scheduled.scheduled_run,
        amounts.totals_reconciliation,
        amounts.line_amount_check,
        amounts.icms_base_recheck,
        amounts.tolerance_sweep,
        corrections.month_restatement,
        corrections.alert_changes,
        corrections.invoice_correction_diff,
        headers.access_key_audit,
        headers.numbering_audit,
        headers.double_billing,
        loads.duplicate_files,
        loads.changed_loaded_files,
        loads.warehouse_integrity_audit,
        loads.load_error_causes,
        loads.load_delay_by_month,
        peers.icms_rate_outliers,
        peers.unit_price_outliers,
        peers.ncm_conflicts,
        peers.returns_matched_to_sales,
        rules.statutory_rate_audit,
        rules.operation_code_audit,
        estimates.approx_active_counts,
        estimates.approx_value_quantiles,
        estimates.approx_frequent_products,
        estimates.audit_sample,
        network.trading_groups,
        network.supplier_importance,
        network.alert_exposure,
        network.circular_trading,
        recipients.recipient_taxes,
        recipients.recipient_review_queue,
        suppliers.supplier_master,
        suppliers.supplier_month_growth,
        suppliers.supplier_abc,
        taxes.tax_cube,
        taxes.icms_credit_carry_forward,
        anomalies.invoice_anomaly_scores,
        chapters.ncm_chapter_classifier,
        forecast.supplier_tax_forecast,
        matching.product_matching,
        risk.invoice_risk_model,
        segments.supplier_segments,
        enrichment.stream_item_header_join,
        failing_files.stream_failing_files,
        ingest.stream_invoice_upsert,
        monitors.stream_alerts,
        monitors.stream_half_hour_intake,
        monitors.stream_inconsistency_spikes,
        sessions.stream_upload_sessions,
        supplier_totals.stream_supplier_totals,
    )
}
