WITH flagged AS (
    -- Per tax: name, declared, recomputed, divergence, and the limits of MÉDIA and ALTA.
    SELECT *, [
        ('ICMS', icms_valor_declarado, icms_valor_calculado, icms_divergencia, 10, 50),
        ('PIS', pis_valor_declarado, pis_valor_calculado, pis_divergencia, 5, 20),
        ('COFINS', cofins_valor_declarado, cofins_valor_calculado, cofins_divergencia, 5, 20)
    ]::STRUCT(tax TEXT, declared DOUBLE, due DOUBLE, gap DOUBLE, medium INT, high INT)[] AS taxes
    FROM {production_items}
    WHERE flag_item_inconsistente
)
SELECT
    * EXCLUDE (taxes),
    list_min([CASE WHEN abs(t.gap) > t.high THEN 1 WHEN abs(t.gap) > t.medium THEN 2 ELSE 3 END
        FOR t IN taxes]) AS severity_rank,
    ['ALTA', 'MÉDIA', 'BAIXA'][severity_rank] AS severidade,
    round(abs(taxes[1].gap) + abs(taxes[2].gap) + abs(taxes[3].gap), 2) AS divergencia_total_abs,
    array_to_string([
        printf('%s: declarado R$%s vs calculado R$%s (dif: R$%s)',
            t.tax, (t.declared + 0)::TEXT, (t.due + 0)::TEXT, t.gap::TEXT)
        FOR t IN taxes IF abs(t.gap) > 0.02
    ], ' | ') AS descricao_problema
FROM flagged
