SELECT
    *,
    round(valor_total * 100 / nullif(round(fsum(valor_total) OVER (), 2), 0), 2) AS pct_volume_total
FROM (
    SELECT
        cfop,
        any_value(cfop_categoria) AS cfop_categoria,
        any_value(cfop_descricao) AS cfop_descricao,
        count(DISTINCT chave_acesso) AS qtd_notas,
        count(*) AS qtd_itens,
        round(fsum(valor_produto), 2) AS valor_total,
        round(valor_total / count(valor_produto), 2) AS valor_medio_item,
        round(fsum(icms_valor_declarado), 2) AS icms_total,
        round(favg(icms_aliquota), 2) AS aliquota_icms_media,
        sum(flag_item_inconsistente::INT)::BIGINT AS itens_inconsistentes
    FROM {production_items}
    GROUP BY cfop
)
