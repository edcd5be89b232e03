SELECT
    emit_cnpj, window_start,
    count(*) AS deliveries,
    count(*) FILTER (flagged > 0) AS inconsistent
FROM (
    SELECT
        *,
        to_timestamp((floor(epoch(recebido_em) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM {delivery_totals}
    WHERE loadable AND ambiente <> '2' AND emit_cnpj IS NOT NULL
)
GROUP BY ALL
HAVING inconsistent >= 2 AND 2 * inconsistent >= count(*)
