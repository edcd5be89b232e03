WITH RECURSIVE
pairs AS {trading_pairs},
links AS (SELECT seller AS a, buyer AS b FROM pairs UNION SELECT buyer, seller FROM pairs),
reaches (cnpj, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, other FROM reaches JOIN links ON a = cnpj WHERE other < b
),
members AS (SELECT cnpj, min(other) AS group_id FROM reaches GROUP BY cnpj),
issued AS (SELECT seller AS cnpj, sum(invoices) AS invoices FROM pairs GROUP BY seller)
SELECT
    cnpj,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(invoices) OVER (PARTITION BY group_id))::BIGINT AS group_invoices
FROM members
LEFT JOIN issued USING (cnpj)
