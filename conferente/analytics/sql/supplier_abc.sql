SELECT
    ranking_volume, emit_cnpj, emit_nome, total_mercadorias,
    so_far / overall AS cumulative_share,
    CASE
        WHEN 100 * (so_far - cents) < 80 * overall THEN 'A'
        WHEN 100 * (so_far - cents) < 95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *,
        round(total_mercadorias * 100)::HUGEINT AS cents,
        sum(cents) OVER (ORDER BY ranking_volume) AS so_far,
        sum(cents) OVER () AS overall
    FROM {gold_supplier_taxes}
    WHERE total_mercadorias > 0
)
