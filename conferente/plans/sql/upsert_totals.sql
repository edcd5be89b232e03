WITH winners AS {winning_deliveries}
SELECT *, 'kept' AS action FROM nfe_totais ANTI JOIN winners USING (chave_acesso)
UNION ALL BY NAME
SELECT
    chave_acesso, totais.*, carregado_em,
    if(chave_acesso IN (SELECT chave_acesso FROM nfe_totais), 'replaced', 'inserted') AS action
FROM winners
