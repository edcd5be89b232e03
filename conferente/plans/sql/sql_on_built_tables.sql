SELECT
    ranking_volume, supplier.emit_cnpj, supplier.emit_nome, total_mercadorias,
    count(prioridade) AS qtd_alertas,
    count(prioridade) FILTER (severidade = 'ALTA') AS qtd_alta,
    min(prioridade) AS first_prioridade,
    arg_min(chave_acesso, prioridade) AS chave_acesso,
    arg_min(arquivo_origem, prioridade) AS arquivo_origem
FROM {gold_supplier_taxes} AS supplier
LEFT JOIN (
    SELECT prioridade, severidade, header.*
    FROM {gold_alerts} JOIN nfe_cabecalho AS header USING (chave_acesso)
) AS alert
    ON alert.emit_cnpj IS NOT DISTINCT FROM supplier.emit_cnpj
    AND alert.emit_nome IS NOT DISTINCT FROM supplier.emit_nome
GROUP BY ALL
