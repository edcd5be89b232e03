SELECT
    chave_acesso, emit_cnpj, emit_nome, dest_cnpj, dest_nome, data_emissao,
    count(*) AS qtd_itens,
    round(fsum(valor_produto), 2) AS total_produtos,
    round(fsum(icms_valor_declarado), 2) AS icms_declarado,
    round(fsum(icms_valor_calculado), 2) AS icms_calculado,
    round(fsum(icms_divergencia), 2) AS icms_divergencia_total,
    round(fsum(pis_valor_declarado), 2) AS pis_declarado,
    round(fsum(pis_valor_calculado), 2) AS pis_calculado,
    round(fsum(cofins_valor_declarado), 2) AS cofins_declarado,
    round(fsum(cofins_valor_calculado), 2) AS cofins_calculado,
    bool_or(flag_icms_inconsistente) AS tem_icms_inconsistente,
    bool_or(flag_pis_inconsistente) AS tem_pis_inconsistente,
    bool_or(flag_cofins_inconsistente) AS tem_cofins_inconsistente,
    bool_or(flag_item_inconsistente) AS nota_tem_inconsistencia,
    any_value(flag_nota_homologacao) AS nota_homologacao,
    sum(flag_item_inconsistente::INT)::BIGINT AS qtd_itens_inconsistentes,
    round(qtd_itens_inconsistentes * 100 / qtd_itens, 1) AS pct_itens_inconsistentes
FROM {silver_items}
GROUP BY ALL
