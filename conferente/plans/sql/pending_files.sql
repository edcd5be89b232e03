SELECT substr(caminho, 5) AS arquivo, status AS previous_status
FROM xml_arquivos
LEFT JOIN arquivos_processados ON caminho = 'raw/' || arquivo
WHERE regexp_full_match(caminho, 'raw/[^/]*\.xml') AND status IS DISTINCT FROM 'sucesso'
