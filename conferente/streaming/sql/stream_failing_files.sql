WITH attempts AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        row_number() OVER (PARTITION BY arquivo, status ORDER BY processado_em, registro_id) AS nth,
        lead(processado_em) OVER in_order AS next_at
    FROM (SELECT DISTINCT * FROM registros_carga)
    WINDOW in_order AS (PARTITION BY arquivo ORDER BY processado_em, registro_id)
)
SELECT
    arquivo,
    first(registro_id ORDER BY place) AS first_attempt,
    count(*) AS failures,
    min(processado_em) AS started_at,
    max(processado_em) AS last_failed_at,
    last(detalhes ORDER BY place) AS last_details,
    last(next_at ORDER BY place) AS recovered_at
FROM attempts
WHERE status = 'erro'
GROUP BY arquivo, place - nth
HAVING count(*) >= 3
