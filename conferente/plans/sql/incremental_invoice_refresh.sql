WITH items AS {merged_items}, headers AS {upsert_headers}
SELECT *, chave_acesso IN (SELECT chave_acesso FROM {winning_deliveries}) AS refreshed
FROM (
    WITH nfe_itens AS (FROM items), nfe_cabecalho AS (FROM headers)
    SELECT * FROM {silver_invoices}
)
