WITH
corrections AS (SELECT * FROM {winning_deliveries} SEMI JOIN nfe_cabecalho USING (chave_acesso)),
a AS (SELECT entrega_id, nfe_itens.* FROM nfe_itens JOIN corrections USING (chave_acesso)),
b AS (SELECT entrega_id, chave_acesso, unnest(itens, recursive := true) FROM corrections)
SELECT
    coalesce(a.chave_acesso, b.chave_acesso) AS chave_acesso,
    coalesce(a.num_item, b.num_item) AS num_item,
    coalesce(a.entrega_id, b.entrega_id) AS entrega_id,
    CASE
        WHEN a.entrega_id IS NULL THEN 'added'
        WHEN b.entrega_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(
        ',',
        if(a.codigo_produto IS DISTINCT FROM b.codigo_produto, 'codigo_produto', NULL),
        if(a.descricao_produto IS DISTINCT FROM b.descricao_produto, 'descricao_produto', NULL),
        if(a.ncm IS DISTINCT FROM b.ncm, 'ncm', NULL),
        if(a.cfop IS DISTINCT FROM b.cfop, 'cfop', NULL),
        if(a.unidade IS DISTINCT FROM b.unidade, 'unidade', NULL),
        if(a.quantidade IS DISTINCT FROM b.quantidade, 'quantidade', NULL),
        if(a.valor_unitario IS DISTINCT FROM b.valor_unitario, 'valor_unitario', NULL),
        if(a.valor_produto IS DISTINCT FROM b.valor_produto, 'valor_produto', NULL),
        if(a.icms_bc IS DISTINCT FROM b.icms_bc, 'icms_bc', NULL),
        if(a.icms_aliquota IS DISTINCT FROM b.icms_aliquota, 'icms_aliquota', NULL),
        if(a.icms_valor_declarado IS DISTINCT FROM b.icms_valor_declarado,
            'icms_valor_declarado', NULL),
        if(a.pis_aliquota IS DISTINCT FROM b.pis_aliquota, 'pis_aliquota', NULL),
        if(a.pis_valor_declarado IS DISTINCT FROM b.pis_valor_declarado,
            'pis_valor_declarado', NULL),
        if(a.cofins_aliquota IS DISTINCT FROM b.cofins_aliquota, 'cofins_aliquota', NULL),
        if(a.cofins_valor_declarado IS DISTINCT FROM b.cofins_valor_declarado,
            'cofins_valor_declarado', NULL)
    ) END AS changed_columns,
    a.valor_produto AS valor_before,
    b.valor_produto AS valor_after
FROM a
FULL JOIN b ON a.chave_acesso = b.chave_acesso AND a.num_item IS NOT DISTINCT FROM b.num_item
WHERE changed_columns IS DISTINCT FROM ''
