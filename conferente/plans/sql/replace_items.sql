WITH winners AS {winning_deliveries}
SELECT * EXCLUDE (id) FROM nfe_itens ANTI JOIN winners USING (chave_acesso)
UNION ALL BY NAME
SELECT chave_acesso, unnest(itens, recursive := true), carregado_em, entrega_id FROM winners
