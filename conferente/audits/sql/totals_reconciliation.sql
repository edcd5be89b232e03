WITH
declared AS (
    SELECT * FROM nfe_totais UNPIVOT INCLUDE NULLS (
        declared FOR measure IN (vbc_total, icms_total, pis_total, cofins_total, vprod_total)
    )
),
sums AS (
    SELECT chave_acesso, measure, round(fsum(amount), 2) AS total
    FROM nfe_itens UNPIVOT (amount FOR measure IN (
        icms_bc AS vbc_total,
        icms_valor_declarado AS icms_total,
        pis_valor_declarado AS pis_total,
        cofins_valor_declarado AS cofins_total,
        valor_produto AS vprod_total
    ))
    GROUP BY ALL
)
SELECT
    chave_acesso, measure, declared,
    coalesce(total, 0) AS item_sum,
    round(declared - item_sum, 2) AS difference
FROM declared
LEFT JOIN sums USING (chave_acesso, measure)
WHERE declared IS NULL OR abs(difference) > 0.02
