SELECT * FROM (
    SELECT
        chave_acesso,
        unnest([
            if(bool_or(tipo_nf || direction IN ('0Saída', '1Entrada')), 'wrong_direction', NULL),
            if(count(DISTINCT reach) FILTER (reach <> 'Desconhecido') > 1, 'mixed_reach', NULL)
        ]) AS problem,
        emit_cnpj,
        tipo_nf,
        count(*) AS qtd_itens,
        round(fsum(coalesce(valor_produto, 0)), 2) AS total_produtos
    FROM (
        SELECT *, split(cfop_categoria, ' ') AS words, words[1] AS direction, words[2] AS reach
        FROM {production_items}
    )
    GROUP BY chave_acesso, emit_cnpj, tipo_nf
)
WHERE problem IS NOT NULL
