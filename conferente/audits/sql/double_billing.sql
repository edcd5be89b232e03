SELECT
    chave_acesso,
    lag(chave_acesso) OVER alike AS previous_key,
    emit_cnpj, dest_cnpj, vnf_total,
    (issue_day - lag(issue_day) OVER alike)::INT AS days_apart
FROM {production_headers}
JOIN nfe_totais USING (chave_acesso)
WHERE emit_cnpj IS NOT NULL AND dest_cnpj IS NOT NULL AND issue_day IS NOT NULL AND vnf_total > 0
WINDOW alike AS (PARTITION BY emit_cnpj, dest_cnpj, vnf_total ORDER BY issue_day, chave_acesso)
QUALIFY days_apart <= 3
