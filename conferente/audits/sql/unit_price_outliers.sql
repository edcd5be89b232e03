WITH
priced AS (
    SELECT chave_acesso, num_item, codigo_produto, unidade, valor_unitario
    FROM {production_items}
    WHERE valor_unitario > 0
),
medians AS (
    SELECT
        codigo_produto, unidade,
        list(valor_unitario ORDER BY valor_unitario)[(count(*) + 1) // 2] AS median_price,
        count(*) AS peers
    FROM priced
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN valor_unitario > 3 * median_price THEN 'high'
        WHEN 3 * valor_unitario < median_price THEN 'low'
    END AS direction
FROM priced
JOIN medians USING (codigo_produto, unidade)
WHERE peers >= 10 AND direction IS NOT NULL
