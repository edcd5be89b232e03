WITH
grid AS (
    SELECT tolerance_cents, unnest(['ICMS', 'PIS', 'COFINS']) AS tax
    FROM unnest([0, 1, 2, 5, 10, 100, 1000, 5000]) AS tolerances (tolerance_cents)
),
divergences AS (
    SELECT chave_acesso, tax, gap
    FROM {production_items} UNPIVOT (gap FOR tax IN (
        icms_divergencia AS "ICMS", pis_divergencia AS "PIS", cofins_divergencia AS "COFINS"
    ))
)
SELECT
    tolerance_cents,
    grid.tax,
    count(gap) AS items_over,
    count(DISTINCT chave_acesso) AS invoices_over,
    round(fsum(if(gap > 0, gap, 0)), 2) AS overstated,
    round(fsum(if(gap < 0, -gap, 0)), 2) AS understated
FROM grid
LEFT JOIN divergences ON grid.tax = divergences.tax AND round(abs(gap) * 100) > tolerance_cents
GROUP BY ALL
