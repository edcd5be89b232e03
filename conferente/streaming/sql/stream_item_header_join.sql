SELECT
    id, items.chave_acesso, num_item, valor_produto,
    headers.chave_acesso IS NOT NULL AS matched,
    emit_cnpj, data_emissao, ambiente
FROM nfe_itens AS items
LEFT JOIN nfe_cabecalho AS headers
    ON headers.chave_acesso = items.chave_acesso
    AND abs(epoch_us(headers.carregado_em) - epoch_us(items.carregado_em)) <= 30 * 60 * 1000000
