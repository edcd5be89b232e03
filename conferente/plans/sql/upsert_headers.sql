WITH winners AS {winning_deliveries}
SELECT *, 'kept' AS action FROM nfe_cabecalho ANTI JOIN winners USING (chave_acesso)
UNION ALL BY NAME
SELECT
    * EXCLUDE (entrega_id, recebido_em, itens, totais, loadable, versions),
    if(chave_acesso IN (SELECT chave_acesso FROM nfe_cabecalho), 'replaced', 'inserted') AS action
FROM winners
