SELECT
    *,
    try_cast(regexp_extract(data_emissao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS issue_day,
    strftime(issue_day, '%Y-%m') AS ano_mes
FROM nfe_cabecalho
