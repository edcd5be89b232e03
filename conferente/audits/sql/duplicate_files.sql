SELECT
    caminho,
    first(caminho) OVER (PARTITION BY conteudo ORDER BY modificado_em, caminho) AS original,
    count(*) OVER (PARTITION BY conteudo) AS group_size,
    octet_length(conteudo) AS size_bytes
FROM xml_arquivos
QUALIFY group_size > 1
