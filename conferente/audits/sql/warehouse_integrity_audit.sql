WITH lines AS (
    SELECT chave_acesso, count(*) AS n, list(coalesce(num_item, 0) ORDER BY num_item) AS numbers
    FROM nfe_itens
    GROUP BY chave_acesso
)
SELECT * FROM (
    SELECT
        chave_acesso,
        unnest([
            if(arquivo_origem IS NULL, 'no_header', NULL),
            if(arquivo_origem IS NOT NULL AND n IS NULL, 'no_items', NULL),
            if(arquivo_origem IS NOT NULL AND nfe_totais.carregado_em IS NULL, 'no_totals', NULL),
            if(arquivo_origem IS NOT NULL AND arquivo IS NULL, 'file_not_in_ledger', NULL),
            if(status <> 'sucesso', 'file_failed', NULL),
            if(numbers <> generate_series(1, n), 'item_numbers', NULL)
        ]) AS problem,
        arquivo_origem,
        coalesce(n, 0) AS qtd_itens
    FROM nfe_cabecalho
    FULL JOIN lines USING (chave_acesso)
    FULL JOIN nfe_totais USING (chave_acesso)
    LEFT JOIN arquivos_processados ON arquivo = arquivo_origem
)
WHERE problem IS NOT NULL
