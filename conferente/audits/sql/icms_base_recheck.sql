SELECT
    chave_acesso, num_item, valor_produto, icms_bc, icms_divergencia,
    round(icms_bc * icms_aliquota / 100, 2) AS icms_on_base,
    round(icms_valor_declarado - icms_on_base, 2) AS divergence_on_base,
    CASE
        WHEN icms_bc IS NULL THEN 'no_base'
        WHEN abs(divergence_on_base) <= 0.02 THEN 'explained'
        ELSE 'still_wrong'
    END AS verdict
FROM {production_items}
WHERE flag_icms_inconsistente
