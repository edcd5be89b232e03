WITH
invoices AS (
    SELECT
        *,
        regexp_replace(emit_cnpj, '[^0-9]', '', 'g') AS cnpj,
        nullif(emit_nome, '') AS spelling
    FROM {production_invoices}
    WHERE cnpj <> ''
),
names AS (
    SELECT cnpj, spelling AS nome
    FROM invoices
    WHERE spelling IS NOT NULL
    GROUP BY cnpj, spelling
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY count(*) DESC, spelling) = 1
)
SELECT
    cnpj,
    nome,
    count(DISTINCT spelling) AS spellings,
    count(*) AS qtd_notas,
    round(fsum(total_produtos), 2) AS total_mercadorias,
    min(issue_day) AS first_day,
    max(issue_day) AS last_day
FROM invoices
LEFT JOIN names USING (cnpj)
GROUP BY ALL
