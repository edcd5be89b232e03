SELECT * FROM (
    SELECT
        chave_acesso,
        num_item,
        unnest([
            if(cfop GLOB '[26]*' AND icms_aliquota NOT IN (0, 4, 7, 12), 'interstate_rate', NULL),
            if(icms_aliquota NOT BETWEEN 0 AND 40, 'icms_out_of_range', NULL),
            if(pis_aliquota NOT IN (0, 0.65, 1.65), 'unlisted_pis_rate', NULL),
            if(cofins_aliquota NOT IN (0, 3, 7.6), 'unlisted_cofins_rate', NULL),
            if(
                cofins_aliquota
                    <> CASE pis_aliquota WHEN 0 THEN 0 WHEN 0.65 THEN 3 WHEN 1.65 THEN 7.6 END,
                'mixed_regimes',
                NULL
            ),
            if((pis_aliquota IS NULL) <> (cofins_aliquota IS NULL), 'lone_contribution', NULL)
        ]) AS problem,
        emit_cnpj, cfop, icms_aliquota, pis_aliquota, cofins_aliquota, valor_produto
    FROM {production_items}
)
WHERE problem IS NOT NULL
