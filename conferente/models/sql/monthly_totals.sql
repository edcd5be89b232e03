-- Over the invoice summaries that the enclosing statement calls `reported`.
SELECT
    ano_mes,
    count(*) AS qtd_notas,
    count(DISTINCT reported.emit_cnpj) AS qtd_fornecedores_ativos,
    round(fsum(total_produtos), 2) AS total_mercadorias,
    round(fsum(icms_declarado), 2) AS icms_total,
    round(fsum(pis_declarado), 2) AS pis_total,
    round(fsum(cofins_declarado), 2) AS cofins_total,
    round(icms_total + pis_total + cofins_total, 2) AS carga_tributaria_total,
    round(total_mercadorias / qtd_notas, 2) AS ticket_medio,
    sum(nota_tem_inconsistencia::INT)::BIGINT AS notas_inconsistentes,
    round(notas_inconsistentes * 100 / qtd_notas, 1) AS pct_inconsistentes
FROM reported
LEFT JOIN {dated_headers} USING (chave_acesso)
GROUP BY ano_mes
