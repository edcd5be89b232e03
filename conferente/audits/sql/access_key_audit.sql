WITH keys AS (
    SELECT
        *,
        regexp_full_match(chave_acesso, '[0-9]{44}') AS well_formed,
        list_sum([try_cast(chave_acesso[43 - n] AS INT) * (2 + n % 8) FOR n IN range(43)]) % 11 AS r
    FROM {dated_headers}
)
SELECT * FROM (
    SELECT
        chave_acesso,
        unnest(if(NOT well_formed, ['format'], [
            if(chave_acesso[44] <> if(r < 2, 0, 11 - r)::TEXT, 'check_digit', NULL),
            if(chave_acesso[7:20] <> emit_cnpj, 'issuer', NULL),
            if(chave_acesso[3:6] <> strftime(issue_day, '%y%m'), 'month', NULL)
        ])) AS problem,
        arquivo_origem
    FROM keys
)
WHERE problem IS NOT NULL
