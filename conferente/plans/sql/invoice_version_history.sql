SELECT
    chave_acesso,
    (row_number() OVER in_order)::INT AS version,
    entrega_id, arquivo_origem, ambiente, vnf_total, valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current
FROM (
    SELECT chave_acesso, arquivo_origem, ambiente, vnf_total, headers.carregado_em AS valid_from
    FROM nfe_cabecalho AS headers
    LEFT JOIN nfe_totais USING (chave_acesso)
    UNION ALL BY NAME
    SELECT
        chave_acesso, arquivo_origem, ambiente, totais.vnf_total, recebido_em AS valid_from,
        entrega_id
    FROM {distinct_deliveries}
    WHERE loadable
)
WINDOW in_order AS (
    PARTITION BY chave_acesso ORDER BY entrega_id IS NOT NULL, valid_from, entrega_id
)
