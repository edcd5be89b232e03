SELECT row_number() OVER (ORDER BY line) AS id, line.* EXCLUDE (entrega_id)
FROM {replace_items} AS line
