WITH
deliveries AS {distinct_deliveries},
nfe_itens AS {delivered_items},
nfe_cabecalho AS (
    SELECT
        * REPLACE (entrega_id AS chave_acesso),
        chave_acesso AS invoice,
        recebido_em AS carregado_em
    FROM deliveries
)
SELECT
    entrega_id, num_item, invoice AS chave_acesso, emit_cnpj, recebido_em,
    severidade, divergencia_total_abs, descricao_problema
FROM {graded_alerts}
