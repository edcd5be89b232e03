SELECT
    invoices.*, tipo_nf, issue_day, ano_mes,
    coalesce(total_produtos, 0) AS goods,
    coalesce(icms_declarado, 0) + coalesce(pis_declarado, 0) + coalesce(cofins_declarado, 0)
        AS taxes
FROM {silver_invoices} AS invoices
JOIN {production_headers} USING (chave_acesso)
