SELECT 'alerts' AS section, severity_rank AS position, severidade AS label, count(*) AS qtd
FROM {graded_alerts}
GROUP BY ALL
UNION ALL BY NAME
SELECT
    'suppliers' AS section, ranking_volume::INT AS position, emit_nome AS label, qtd_notas AS qtd,
    total_mercadorias, carga_tributaria_total
FROM {gold_supplier_taxes}
WHERE ranking_volume <= 3
