SELECT emit_cnpj AS seller, dest_cnpj AS buyer, count(*) AS invoices
FROM {production_headers}
WHERE emit_cnpj <> dest_cnpj
GROUP BY ALL
