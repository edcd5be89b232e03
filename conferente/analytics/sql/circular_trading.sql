WITH legs AS (
    SELECT
        ano_mes, emit_cnpj AS seller, dest_cnpj AS buyer,
        count(*) AS invoices,
        round(fsum(coalesce(vnf_total, 0)), 2) AS billed
    FROM {production_headers}
    LEFT JOIN nfe_totais USING (chave_acesso)
    WHERE tipo_nf = '1'
    GROUP BY ALL
)
SELECT
    a.ano_mes, a.seller AS cnpj_a, b.seller AS cnpj_b, c.seller AS cnpj_c,
    a.invoices + b.invoices + c.invoices AS qtd_notas,
    least(a.billed, b.billed, c.billed) AS circulated
FROM legs AS a
JOIN legs AS b ON b.ano_mes = a.ano_mes AND b.seller = a.buyer
JOIN legs AS c ON c.ano_mes = a.ano_mes AND c.seller = b.buyer AND c.buyer = a.seller
WHERE a.seller < b.seller AND a.seller < c.seller AND b.seller <> c.seller
