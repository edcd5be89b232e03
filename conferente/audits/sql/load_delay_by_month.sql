SELECT
    ano_mes,
    count(*) AS qtd_notas,
    count(*) FILTER (loaded > last_day(issue_day)) AS loaded_after_month,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_days,
    max(delay) AS max_days
FROM (
    SELECT
        *,
        make_timestamp(epoch_us(carregado_em))::DATE AS loaded,
        (loaded - issue_day)::INT AS delay
    FROM {production_headers}
    WHERE issue_day IS NOT NULL
)
GROUP BY ano_mes
