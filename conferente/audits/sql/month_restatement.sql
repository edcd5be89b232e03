WITH
items AS {merged_items},
headers AS {upsert_headers},
earlier AS {gold_monthly_trend},
later AS (
    WITH nfe_itens AS (FROM items), nfe_cabecalho AS (FROM headers)
    SELECT * FROM {gold_monthly_trend}
)
SELECT
    coalesce(earlier.ano_mes, later.ano_mes) AS ano_mes,
    coalesce(earlier.qtd_notas, 0) AS notas_before,
    coalesce(later.qtd_notas, 0) AS notas_after,
    coalesce(earlier.total_mercadorias, 0) AS mercadorias_before,
    coalesce(later.total_mercadorias, 0) AS mercadorias_after,
    coalesce(earlier.carga_tributaria_total, 0) AS carga_before,
    coalesce(later.carga_tributaria_total, 0) AS carga_after,
    round(carga_after - carga_before, 2) AS carga_change
FROM earlier
FULL JOIN later ON earlier.ano_mes IS NOT DISTINCT FROM later.ano_mes
WHERE notas_before <> notas_after
    OR mercadorias_before <> mercadorias_after
    OR carga_before <> carga_after
