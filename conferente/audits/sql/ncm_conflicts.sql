WITH
coded AS (SELECT * FROM {production_items} WHERE regexp_full_match(ncm, '[0-9]{8}')),
usual AS (
    SELECT codigo_produto, ncm AS usual_ncm
    FROM coded
    GROUP BY codigo_produto, ncm
    QUALIFY row_number() OVER (PARTITION BY codigo_produto ORDER BY count(*) DESC, ncm) = 1
)
SELECT
    codigo_produto, emit_cnpj, ncm, usual_ncm,
    count(*) AS qtd_itens,
    round(fsum(coalesce(valor_produto, 0)), 2) AS valor_total,
    left(ncm, 2) <> left(usual_ncm, 2) AS other_chapter
FROM coded
JOIN usual USING (codigo_produto)
WHERE ncm <> usual_ncm
GROUP BY ALL
