-- Every item with its taxes recomputed and its labels; DuckDB rounds a double's binary value.
SELECT
    *,
    round(valor_produto * icms_aliquota / 100, 2) AS icms_valor_calculado,
    round(valor_produto * pis_aliquota / 100, 2) AS pis_valor_calculado,
    round(valor_produto * cofins_aliquota / 100, 2) AS cofins_valor_calculado,
    round(icms_valor_declarado - icms_valor_calculado, 2) AS icms_divergencia,
    round(pis_valor_declarado - pis_valor_calculado, 2) AS pis_divergencia,
    round(cofins_valor_declarado - cofins_valor_calculado, 2) AS cofins_divergencia,
    abs(icms_divergencia) > 0.02 AS flag_icms_inconsistente,
    abs(pis_divergencia) > 0.02 AS flag_pis_inconsistente,
    abs(cofins_divergencia) > 0.02 AS flag_cofins_inconsistente,
    flag_icms_inconsistente OR flag_pis_inconsistente OR flag_cofins_inconsistente
        AS flag_item_inconsistente
FROM nfe_itens
JOIN {item_classification} USING (id)
