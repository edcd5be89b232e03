-- One row per data test and row of its table that breaks it.
WITH
items AS {silver_items},
invoices AS {silver_invoices},
suppliers AS {gold_supplier_taxes},
alerts AS {gold_alerts},
months AS {gold_monthly_trend},
operations AS {gold_cfop_profile},
cells (model, column_name, subject, content) AS (
    SELECT 'silver_items', 'chave_acesso', chave_acesso, chave_acesso FROM items
    UNION ALL SELECT 'silver_items', 'valor_produto', chave_acesso, valor_produto FROM items
    UNION ALL SELECT 'silver_items', 'cfop_categoria', chave_acesso, cfop_categoria FROM items
    UNION ALL SELECT 'silver_invoices', 'chave_acesso', chave_acesso, chave_acesso FROM invoices
    UNION ALL SELECT 'silver_invoices', 'total_produtos', chave_acesso, total_produtos FROM invoices
    UNION ALL SELECT 'gold_supplier_taxes', 'emit_cnpj', emit_cnpj, emit_cnpj FROM suppliers
    UNION ALL
    SELECT 'gold_supplier_taxes', 'total_mercadorias', emit_cnpj, total_mercadorias FROM suppliers
    UNION ALL SELECT 'gold_alerts', 'prioridade', chave_acesso, prioridade FROM alerts
    UNION ALL SELECT 'gold_alerts', 'severidade', chave_acesso, severidade FROM alerts
    UNION ALL SELECT 'gold_monthly_trend', 'ano_mes', ano_mes, ano_mes FROM months
    UNION ALL SELECT 'gold_cfop_profile', 'cfop', cfop, cfop FROM operations
)
SELECT model, column_name, kind, subject, content
FROM cells
JOIN {declared_checks} USING (model, column_name)
QUALIFY CASE kind
    WHEN 'not_null' THEN content IS NULL
    WHEN 'unique' THEN count(content) OVER (PARTITION BY model, column_name, kind, content) > 1
    ELSE NOT regexp_full_match(content, accepted)
END
