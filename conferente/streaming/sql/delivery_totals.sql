WITH nfe_itens AS {delivered_items}
SELECT
    deliveries.*,
    try_cast(regexp_extract(data_emissao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS issue_day,
    coalesce(lines, 0) AS lines, goods, taxes, coalesce(flagged, 0) AS flagged
FROM {distinct_deliveries} AS deliveries
LEFT JOIN (
    SELECT
        chave_acesso AS entrega_id,
        count(*) AS lines,
        fsum(valor_produto) AS goods,
        fsum(list_sum([icms_valor_declarado, pis_valor_declarado, cofins_valor_declarado]))
            AS taxes,
        count(*) FILTER (flag_item_inconsistente) AS flagged
    FROM {checked_items}
    GROUP BY chave_acesso
) USING (entrega_id)
