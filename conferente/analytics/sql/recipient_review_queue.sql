SELECT
    dest_cnpj,
    (row_number() OVER (PARTITION BY dest_cnpj ORDER BY worst, at_stake DESC, chave_acesso))::INT
        AS position,
    chave_acesso, emit_cnpj, severidade, qtd_alertas, at_stake
FROM (
    SELECT
        chave_acesso, dest_cnpj, emit_cnpj,
        min(severity_rank) AS worst,
        min_by(severidade, severity_rank) AS severidade,
        count(*) AS qtd_alertas,
        round(fsum(
            if(flag_icms_inconsistente, abs(icms_divergencia), 0)
            + if(flag_pis_inconsistente, abs(pis_divergencia), 0)
            + if(flag_cofins_inconsistente, abs(cofins_divergencia), 0)
        ), 2) AS at_stake
    FROM {graded_alerts}
    WHERE dest_cnpj IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
