SELECT
    chave_acesso, num_item,
    if(difference IS NULL, 'incomplete', 'mismatch') AS problem,
    valor_produto, expected, difference
FROM (
    SELECT
        *,
        round(quantidade * valor_unitario, 2) AS expected,
        round(valor_produto - expected, 2) AS difference
    FROM nfe_itens
)
WHERE difference IS NULL OR abs(difference) > 0.02
