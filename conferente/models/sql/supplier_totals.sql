-- Over the invoice summaries that the enclosing statement calls `reported`.
SELECT
    *,
    row_number() OVER (ORDER BY total_mercadorias DESC, emit_cnpj, emit_nome) AS ranking_volume
FROM (
    SELECT
        emit_cnpj,
        emit_nome,
        count(*) AS qtd_notas,
        sum(qtd_itens)::BIGINT AS qtd_itens_total,
        round(fsum(total_produtos), 2) AS total_mercadorias,
        round(fsum(icms_declarado), 2) AS icms_total_declarado,
        round(fsum(icms_calculado), 2) AS icms_total_calculado,
        round(icms_total_declarado - icms_total_calculado, 2) AS icms_divergencia_total,
        round(fsum(pis_declarado), 2) AS pis_total,
        round(fsum(cofins_declarado), 2) AS cofins_total,
        round(icms_total_declarado + pis_total + cofins_total, 2) AS carga_tributaria_total,
        round(carga_tributaria_total * 100 / nullif(total_mercadorias, 0), 2)
            AS pct_carga_tributaria,
        sum(nota_tem_inconsistencia::INT)::BIGINT AS notas_com_inconsistencia,
        round(notas_com_inconsistencia * 100 / qtd_notas, 1) AS pct_notas_inconsistentes
    FROM reported
    GROUP BY emit_cnpj, emit_nome
)
