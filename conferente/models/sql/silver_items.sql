SELECT
    items.* EXCLUDE (id, icms_bc, carregado_em),
    emit_cnpj, emit_nome, dest_cnpj, dest_nome, data_emissao, ambiente,
    ambiente = '2' AS flag_nota_homologacao
FROM {checked_items} AS items
LEFT JOIN nfe_cabecalho USING (chave_acesso)
