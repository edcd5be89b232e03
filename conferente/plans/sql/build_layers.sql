SELECT model, row_count, round(total, 2) AS control_total
FROM (
    SELECT 'silver_items', count(*), fsum(valor_produto) FROM {silver_items}
    UNION ALL SELECT 'silver_invoices', count(*), fsum(total_produtos) FROM {silver_invoices}
    UNION ALL
    SELECT 'gold_supplier_taxes', count(*), fsum(total_mercadorias) FROM {gold_supplier_taxes}
    UNION ALL SELECT 'gold_alerts', count(*), fsum(valor_produto) FROM {gold_alerts}
    UNION ALL
    SELECT 'gold_monthly_trend', count(*), fsum(total_mercadorias) FROM {gold_monthly_trend}
    UNION ALL SELECT 'gold_cfop_profile', count(*), fsum(valor_total) FROM {gold_cfop_profile}
) AS built (model, row_count, total)
