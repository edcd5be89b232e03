WITH lines AS {production_items}
SELECT
    back.chave_acesso, back.num_item, back.codigo_produto, back.icms_aliquota,
    sale.chave_acesso AS sale_key,
    sale.num_item AS sale_item,
    sale.icms_aliquota AS sale_icms_aliquota,
    (back.issue_day - sale.issue_day)::INT AS days_since_sale
FROM (SELECT * FROM lines WHERE regexp_full_match(cfop, '[56](201|202|411)')) AS back
LEFT JOIN (SELECT * FROM lines WHERE regexp_full_match(cfop, '[56](101|102)')) AS sale
    ON sale.codigo_produto = back.codigo_produto
    AND sale.emit_cnpj = back.dest_cnpj
    AND sale.dest_cnpj = back.emit_cnpj
    AND sale.issue_day <= back.issue_day
QUALIFY row_number() OVER (
    PARTITION BY back.id
    ORDER BY sale.issue_day DESC, sale.chave_acesso DESC, sale.num_item, sale.icms_aliquota DESC
) = 1
