WITH cells AS (
    SELECT table_name, column_name, value.kind, value.text
    FROM (
        UNPIVOT (
            SELECT 'nfe_cabecalho' AS table_name,
                struct_pack(kind := typeof(COLUMNS(*)), text := COLUMNS(*)::TEXT) FROM nfe_cabecalho
            UNION ALL BY NAME SELECT 'nfe_itens' AS table_name,
                struct_pack(kind := typeof(COLUMNS(*)), text := COLUMNS(*)::TEXT) FROM nfe_itens
            UNION ALL BY NAME SELECT 'nfe_totais' AS table_name,
                struct_pack(kind := typeof(COLUMNS(*)), text := COLUMNS(*)::TEXT) FROM nfe_totais
            UNION ALL BY NAME SELECT 'arquivos_processados' AS table_name,
                struct_pack(kind := typeof(COLUMNS(*)), text := COLUMNS(*)::TEXT)
                FROM arquivos_processados
        ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE value
    )
), typed AS (
    SELECT
        *,
        if(kind = 'VARCHAR', text, NULL) AS word,
        count(*) OVER (PARTITION BY table_name, column_name, text) AS uses,
        if(kind IN ('INTEGER', 'BIGINT', 'DOUBLE'), try_cast(text AS DOUBLE), NULL) AS any_number,
        if(isfinite(any_number), any_number, NULL) AS number,
        if(kind LIKE 'TIMESTAMP%', text, NULL)::TIMESTAMPTZ AS instant
    FROM cells
)
SELECT
    table_name, column_name,
    count(kind) AS row_count,
    count(kind) - count(text) AS null_count,
    count(DISTINCT if(number = 0, '0', text)) AS distinct_count,
    if(data_type = 'VARCHAR', count(word) FILTER (word = ''), NULL) AS empty_count,
    max(length(word))::INT AS max_length,
    first(word ORDER BY uses DESC, word) FILTER (word IS NOT NULL) AS top_value,
    max(uses) FILTER (word IS NOT NULL) AS top_count,
    min(number) AS min_value,
    (list(number ORDER BY number) FILTER (number IS NOT NULL))[(count(number) + 1) // 2]
        AS median_value,
    max(number) AS max_value,
    min(instant) AS earliest,
    max(instant) AS latest
FROM information_schema.columns LEFT JOIN typed USING (table_name, column_name)
WHERE table_name IN ('nfe_cabecalho', 'nfe_itens', 'nfe_totais', 'arquivos_processados')
GROUP BY table_name, column_name, data_type
