SELECT
    chave_acesso, entrega_id, recebido_em, arquivo_origem, emit_cnpj, ambiente,
    len(itens) AS qtd_itens,
    round(list_sum([item.valor_produto FOR item IN itens]), 2) AS total_produtos,
    totais.vnf_total,
    versions
FROM {winning_deliveries}
