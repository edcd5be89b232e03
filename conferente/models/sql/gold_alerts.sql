SELECT
    row_number() OVER (
        ORDER BY divergencia_total_abs DESC, chave_acesso, num_item,
            icms_valor_declarado, pis_valor_declarado, cofins_valor_declarado
    ) AS prioridade,
    severidade, chave_acesso, num_item, emit_nome, dest_nome, data_emissao, descricao_produto,
    ncm_categoria, cfop_descricao, valor_produto, divergencia_total_abs, descricao_problema,
    flag_icms_inconsistente, icms_divergencia, flag_pis_inconsistente, pis_divergencia,
    flag_cofins_inconsistente, cofins_divergencia
FROM {graded_alerts}
