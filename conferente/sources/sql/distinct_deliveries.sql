SELECT
    *,
    chave_acesso IS NOT NULL
        AND list_unique([coalesce(item.num_item::TEXT, 'none') FOR item IN itens]) = len(itens)
        AS loadable
FROM nfe_entregas
QUALIFY row_number() OVER (PARTITION BY entrega_id) = 1
