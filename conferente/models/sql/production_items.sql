SELECT items.*, headers.* EXCLUDE (chave_acesso, carregado_em)
FROM {checked_items} AS items
JOIN {production_headers} AS headers USING (chave_acesso)
