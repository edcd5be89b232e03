WITH RECURSIVE
sales AS (
    SELECT *, round(coalesce(icms_declarado, 0) * 100)::HUGEINT AS cents
    FROM {production_invoices}
    WHERE tipo_nf = '1' AND issue_day IS NOT NULL
),
months AS (
    SELECT
        cnpj, ano_mes, sum(debit) AS debit, sum(credit) AS credit,
        row_number() OVER (PARTITION BY cnpj ORDER BY ano_mes) AS step
    FROM (
        SELECT emit_cnpj AS cnpj, ano_mes, cents AS debit, 0 AS credit FROM sales
        UNION ALL SELECT dest_cnpj, ano_mes, 0, cents FROM sales
    )
    WHERE cnpj IS NOT NULL
    GROUP BY cnpj, ano_mes
),
settled AS (
    SELECT *, debit - credit AS balance FROM months WHERE step = 1
    UNION ALL
    SELECT months.*, months.debit - months.credit + least(settled.balance, 0)
    FROM settled
    JOIN months ON months.cnpj = settled.cnpj AND months.step = settled.step + 1
)
SELECT
    cnpj, ano_mes,
    debit / 100 AS debit,
    credit / 100 AS credit,
    greatest(balance, 0) / 100 AS payable,
    greatest(-balance, 0) / 100 AS carried_credit
FROM settled
