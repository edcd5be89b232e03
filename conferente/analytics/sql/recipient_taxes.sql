WITH
invoices AS {production_invoices},
largest AS (
    SELECT dest_cnpj AS buyer, emit_cnpj AS top_supplier, round(fsum(goods), 2) AS top_goods
    FROM invoices
    WHERE emit_cnpj IS NOT NULL
    GROUP BY dest_cnpj, emit_cnpj
    QUALIFY row_number() OVER (PARTITION BY dest_cnpj ORDER BY top_goods DESC, emit_cnpj) = 1
)
SELECT
    dest_cnpj,
    count(*) AS qtd_notas,
    count(DISTINCT emit_cnpj) AS qtd_fornecedores,
    count(*) FILTER (nota_tem_inconsistencia) AS notas_inconsistentes,
    round(fsum(goods), 2) AS total_mercadorias,
    round(fsum(taxes), 2) AS total_impostos,
    top_supplier,
    top_goods / nullif(total_mercadorias, 0) AS top_supplier_share
FROM invoices
LEFT JOIN largest ON buyer IS NOT DISTINCT FROM dest_cnpj
GROUP BY dest_cnpj, top_supplier, top_goods
