SELECT
    grouping(ano_mes, cfop_categoria, ncm_categoria)::INT AS level,
    ano_mes, cfop_categoria, ncm_categoria,
    count(*) AS qtd_itens,
    count(DISTINCT chave_acesso) AS qtd_notas,
    count(*) FILTER (flag_item_inconsistente) AS itens_inconsistentes,
    round(fsum(coalesce(valor_produto, 0)), 2) AS valor_total,
    round(fsum(coalesce(icms_valor_declarado, 0)), 2) AS icms_total,
    round(fsum(coalesce(pis_valor_declarado, 0)), 2) AS pis_total,
    round(fsum(coalesce(cofins_valor_declarado, 0)), 2) AS cofins_total
FROM {production_items}
GROUP BY CUBE (ano_mes, cfop_categoria, ncm_categoria)
HAVING count(*) > 0
