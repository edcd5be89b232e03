SELECT *, recebido_em AS carregado_em, count(*) OVER (PARTITION BY chave_acesso) AS versions
FROM {distinct_deliveries}
WHERE loadable
QUALIFY row_number() OVER (PARTITION BY chave_acesso ORDER BY recebido_em DESC, entrega_id DESC) = 1
