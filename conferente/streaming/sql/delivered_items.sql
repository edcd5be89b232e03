-- The items of all loadable deliveries, in the shape of stored ones; the key is the delivery's id.
SELECT row_number() OVER (ORDER BY chave_acesso, num_item) AS id, *
FROM (
    SELECT entrega_id AS chave_acesso, unnest(itens, recursive := true), recebido_em AS carregado_em
    FROM {distinct_deliveries}
    WHERE loadable
)
