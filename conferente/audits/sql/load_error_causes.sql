SELECT
    nullif(trim(regexp_replace(regexp_extract(detalhes, '^[^:\n]*'), '[0-9]+', '#', 'g'), ' '), '')
        AS cause,
    count(*) AS files,
    min(processado_em) AS oldest_attempt,
    max(processado_em) AS latest_attempt,
    last(arquivo ORDER BY processado_em, arquivo) AS latest_file
FROM arquivos_processados
WHERE status = 'erro'
GROUP BY cause
