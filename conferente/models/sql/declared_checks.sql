SELECT * FROM (VALUES
    ('silver_items', 'chave_acesso', 'not_null', NULL),
    ('silver_items', 'valor_produto', 'not_null', NULL),
    ('silver_items', 'cfop_categoria', 'not_null', NULL),
    ('silver_items', 'cfop_categoria', 'accepted_values',
        '(Entrada|Saída) (Estadual|Interestadual|Exterior)|CFOP Desconhecido'),
    ('silver_invoices', 'chave_acesso', 'not_null', NULL),
    ('silver_invoices', 'chave_acesso', 'unique', NULL),
    ('silver_invoices', 'total_produtos', 'not_null', NULL),
    ('gold_supplier_taxes', 'emit_cnpj', 'not_null', NULL),
    ('gold_supplier_taxes', 'emit_cnpj', 'unique', NULL),
    ('gold_supplier_taxes', 'total_mercadorias', 'not_null', NULL),
    ('gold_alerts', 'prioridade', 'not_null', NULL),
    ('gold_alerts', 'severidade', 'accepted_values', 'ALTA|MÉDIA|BAIXA'),
    ('gold_monthly_trend', 'ano_mes', 'not_null', NULL),
    ('gold_monthly_trend', 'ano_mes', 'unique', NULL),
    ('gold_cfop_profile', 'cfop', 'not_null', NULL),
    ('gold_cfop_profile', 'cfop', 'unique', NULL)
) AS checks (model, column_name, kind, accepted)
