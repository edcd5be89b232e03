WITH routed AS (
    SELECT
        * EXCLUDE (dest_uf),
        '1[1-7]|2[1-9]|3[1235]|4[1-3]|5[0-3]' AS states,
        if(regexp_full_match(left(chave_acesso, 2), states), left(chave_acesso, 2), NULL) AS origin,
        if(regexp_full_match(dest_uf, states) OR dest_uf = 'EX', dest_uf, NULL) AS destination,
        CASE destination WHEN origin THEN '5' WHEN 'EX' THEN '7' ELSE '6' END AS digit
    FROM {production_items} LEFT JOIN nfe_destinos USING (chave_acesso)
    WHERE tipo_nf = '1'
), flows AS (
    SELECT
        ano_mes, origin AS origin_uf, destination AS dest_uf,
        count(DISTINCT chave_acesso) AS qtd_notas,
        count(*) AS qtd_itens,
        round(fsum(coalesce(valor_produto, 0)), 2) AS valor_total,
        round(fsum(coalesce(icms_valor_declarado, 0)), 2) AS icms_total,
        if(origin || destination IS NULL, NULL, count(*) FILTER (left(cfop, 1) <> digit))
            AS miscoded_items
    FROM routed
    GROUP BY ano_mes, origin, destination
)
SELECT
    there.*,
    CASE WHEN there.ano_mes IS NOT NULL AND there.dest_uf NOT IN (there.origin_uf, 'EX')
        THEN round(there.valor_total - coalesce(back.valor_total, 0), 2)
    END AS balance
FROM flows AS there
LEFT JOIN flows AS back ON back.ano_mes = there.ano_mes
    AND back.origin_uf = there.dest_uf AND back.dest_uf = there.origin_uf
