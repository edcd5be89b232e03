WITH
active AS {supplier_months},
calendar AS (
    SELECT emit_cnpj, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM active
    GROUP BY emit_cnpj
)
SELECT
    emit_cnpj,
    strftime(month, '%Y-%m') AS ano_mes,
    coalesce(invoices, 0) AS qtd_notas,
    coalesce(goods, 0) AS total_mercadorias,
    coalesce(taxes, 0) AS total_impostos,
    total_mercadorias / nullif(lag(total_mercadorias) OVER series, 0) AS growth_factor,
    round(fsum(total_mercadorias) OVER (series ROWS 2 PRECEDING), 2) AS trailing_3_months,
    round(fsum(total_impostos) OVER (PARTITION BY emit_cnpj, year(month) ORDER BY month), 2)
        AS impostos_year_to_date
FROM calendar
LEFT JOIN active USING (emit_cnpj, month)
WINDOW series AS (PARTITION BY emit_cnpj ORDER BY month)
