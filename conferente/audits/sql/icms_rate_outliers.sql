WITH
rated AS (
    SELECT * FROM {production_items}
    WHERE COLUMNS(['emit_cnpj', 'ncm', 'cfop', 'icms_aliquota']) IS NOT NULL
),
usual AS (
    SELECT
        emit_cnpj, ncm, cfop, icms_aliquota AS usual_rate,
        (sum(count(*)) OVER (PARTITION BY emit_cnpj, ncm, cfop))::BIGINT AS peers
    FROM rated
    GROUP BY emit_cnpj, ncm, cfop, icms_aliquota
    QUALIFY peers >= 5 AND 5 * count(*) >= 4 * peers
)
SELECT
    chave_acesso, num_item, emit_cnpj, ncm, cfop, icms_aliquota, usual_rate, peers,
    round(valor_produto * (icms_aliquota - usual_rate) / 100, 2) AS tax_effect
FROM rated
JOIN usual USING (emit_cnpj, ncm, cfop)
WHERE icms_aliquota <> usual_rate
