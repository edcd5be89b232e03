WITH
active AS (SELECT * FROM {supplier_months} WHERE month <= '2024-12-01'),
calendar AS (
    SELECT
        emit_cnpj,
        unnest(generate_series(min(month), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month
    FROM active
    GROUP BY emit_cnpj
),
series AS (
    SELECT emit_cnpj, date_diff('month', DATE '2024-12-01', month) AS x, coalesce(taxes, 0) AS y
    FROM calendar
    LEFT JOIN active USING (emit_cnpj, month)
),
lines AS (
    SELECT
        emit_cnpj, count(*)::INT AS months,
        regr_intercept(y, x) AS level, regr_slope(y, x) AS slope,
        unnest([1, 2, 3]) AS ahead
    FROM series
    GROUP BY emit_cnpj
    HAVING count(*) >= 6
)
SELECT
    emit_cnpj,
    strftime(DATE '2024-12-01' + to_months(ahead), '%Y-%m') AS ano_mes,
    months,
    if(level + slope * ahead < 0.005, 0, level + slope * ahead) AS forecast
FROM lines
