WITH used AS (
    SELECT emit_cnpj, serie, try_cast(numero_nf AS BIGINT) AS n, count(*) AS uses
    FROM {production_headers}
    WHERE emit_cnpj IS NOT NULL AND serie IS NOT NULL AND regexp_full_match(numero_nf, '[0-9]{1,9}')
    GROUP BY ALL
)
SELECT
    emit_cnpj, serie, 'gap' AS kind,
    n + 1 AS first_number,
    lead(n) OVER (PARTITION BY emit_cnpj, serie ORDER BY n) - 1 AS last_number,
    last_number - n AS qtd
FROM used
QUALIFY qtd > 0
UNION ALL
SELECT emit_cnpj, serie, 'reused', n, n, uses FROM used WHERE uses > 1
