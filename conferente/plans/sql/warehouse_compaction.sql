SELECT
    table_name,
    coalesce(headers.ano_mes, 'unknown') AS ano_mes,
    count(*) AS row_count,
    count(DISTINCT chave_acesso) AS invoices
FROM (
    SELECT 'nfe_cabecalho' AS table_name, chave_acesso FROM nfe_cabecalho
    UNION ALL SELECT 'nfe_itens', chave_acesso FROM nfe_itens
    UNION ALL SELECT 'nfe_totais', chave_acesso FROM nfe_totais
)
LEFT JOIN {dated_headers} AS headers USING (chave_acesso)
GROUP BY ALL
