WITH RECURSIVE
pairs AS {trading_pairs},
reached (cnpj, hops, nearest_source) USING KEY (cnpj) AS (
    SELECT emit_cnpj, 0, emit_cnpj
    FROM {production_items}
    WHERE emit_cnpj IS NOT NULL
    GROUP BY emit_cnpj
    HAVING 10 * count(*) FILTER (id IN (SELECT id FROM {graded_alerts} WHERE severidade = 'ALTA'))
        >= count(*)
    UNION ALL
    SELECT buyer, min(hops) + 1, min(nearest_source)
    FROM reached
    JOIN pairs ON seller = cnpj
    WHERE buyer NOT IN (SELECT cnpj FROM recurring.reached)
    GROUP BY buyer
)
SELECT * FROM reached
