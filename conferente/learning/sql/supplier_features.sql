SELECT
    emit_cnpj,
    ln(count(*)) AS log_notas,
    ln(1 + greatest(favg(goods), 0)) AS log_ticket,
    count(*) FILTER (nota_tem_inconsistencia) / count(*) AS inconsistent_share
FROM {production_invoices}
WHERE emit_cnpj IS NOT NULL
GROUP BY emit_cnpj
