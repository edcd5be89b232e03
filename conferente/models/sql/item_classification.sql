SELECT
    id,
    coalesce(directions.label, 'CFOP Desconhecido') AS cfop_categoria,
    coalesce(operations.label, 'Operação não mapeada: ' || cfop) AS cfop_descricao,
    coalesce(goods.label, 'Outros (NCM ' || left(ncm, 2) || ')') AS ncm_categoria
FROM nfe_itens
-- Direction and reach of an operation, by the first digit of its code.
LEFT JOIN (VALUES
    ('1', 'Entrada Estadual'),
    ('2', 'Entrada Interestadual'),
    ('3', 'Entrada Exterior'),
    ('5', 'Saída Estadual'),
    ('6', 'Saída Interestadual'),
    ('7', 'Saída Exterior')
) AS directions (digit, label) ON left(cfop, 1) = digit
-- Nature of a domestic outbound operation, by the last three digits of its code.
LEFT JOIN (VALUES
    ('101', 'Venda de Produção Própria'),
    ('102', 'Venda de Mercadoria Adquirida'),
    ('201', 'Devolução de Compra'),
    ('202', 'Devolução de Venda'),
    ('411', 'Devolução c/ Substituição Tributária'),
    ('910', 'Remessa para Demonstração'),
    ('949', 'Outras Saídas')
) AS operations (ending, label) ON if(digit IN ('5', '6'), substr(cfop, 2), NULL) = ending
-- Kind of goods, by chapter.
LEFT JOIN (VALUES
    ('39', 'Plásticos'),
    ('48', 'Papel e Papelão'),
    ('73', 'Obras de Ferro ou Aço'),
    ('84', 'Máquinas e Equipamentos'),
    ('85', 'Equipamentos Elétricos/Eletrônicos'),
    ('90', 'Instrumentos de Precisão'),
    ('94', 'Móveis e Mobiliário')
) AS goods (chapter, label) ON left(ncm, 2) = chapter
