WITH last_attempts AS (
    SELECT
        * EXCLUDE (registro_id),
        count(*) OVER file AS attempts,
        count(*) FILTER (status = 'erro') OVER file AS errors
    FROM (SELECT DISTINCT * FROM registros_carga)
    WINDOW file AS (PARTITION BY arquivo)
    QUALIFY row_number() OVER (file ORDER BY processado_em DESC, registro_id DESC) = 1
)
SELECT *, 0::BIGINT AS attempts, 0::BIGINT AS errors
FROM arquivos_processados
ANTI JOIN last_attempts USING (arquivo)
UNION ALL BY NAME
SELECT * FROM last_attempts
