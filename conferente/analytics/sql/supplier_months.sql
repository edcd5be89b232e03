SELECT
    emit_cnpj,
    date_trunc('month', issue_day)::TIMESTAMP AS month,
    count(*) AS invoices,
    round(fsum(goods), 2) AS goods,
    round(fsum(taxes), 2) AS taxes
FROM {production_invoices}
WHERE emit_cnpj IS NOT NULL AND issue_day IS NOT NULL
GROUP BY ALL
