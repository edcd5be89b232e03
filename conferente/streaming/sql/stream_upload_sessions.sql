WITH
gaps AS (
    SELECT
        *,
        epoch_us(recebido_em) - lag(epoch_us(recebido_em))
            OVER (PARTITION BY emit_cnpj ORDER BY recebido_em) AS gap
    FROM {distinct_deliveries}
    WHERE emit_cnpj IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 30 * 60 * 1000000)
            OVER (PARTITION BY emit_cnpj ORDER BY recebido_em) AS session
    FROM gaps
)
SELECT
    emit_cnpj,
    min(recebido_em) AS session_start,
    max(recebido_em) AS session_end,
    count(*) AS deliveries,
    count(DISTINCT chave_acesso) AS invoices,
    count(*) FILTER (NOT loadable) AS rejected
FROM numbered
GROUP BY emit_cnpj, session
