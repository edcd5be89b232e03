SELECT
    emit_cnpj,
    count(*) AS qtd_notas,
    sum(lines)::BIGINT AS qtd_itens,
    round(fsum(coalesce(goods, 0)), 2) AS total_mercadorias,
    round(fsum(coalesce(taxes, 0)), 2) AS total_impostos,
    sum(flagged)::BIGINT AS itens_inconsistentes
FROM {delivery_totals}
SEMI JOIN {winning_deliveries} USING (entrega_id)
WHERE lines > 0 AND ambiente <> '2'
GROUP BY emit_cnpj
