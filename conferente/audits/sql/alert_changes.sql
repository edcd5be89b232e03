WITH
items AS {merged_items},
headers AS {upsert_headers},
earlier AS {gold_alerts},
later AS (
    WITH nfe_itens AS (FROM items), nfe_cabecalho AS (FROM headers)
    SELECT * FROM {gold_alerts}
)
SELECT
    coalesce(earlier.chave_acesso, later.chave_acesso) AS chave_acesso,
    coalesce(earlier.num_item, later.num_item) AS num_item,
    CASE
        WHEN earlier.severidade IS NULL THEN 'opened'
        WHEN later.severidade IS NULL THEN 'closed'
        ELSE 'changed'
    END AS change,
    earlier.severidade AS severidade_before,
    later.severidade AS severidade_after,
    earlier.divergencia_total_abs AS divergencia_before,
    later.divergencia_total_abs AS divergencia_after
FROM earlier
FULL JOIN later
    ON earlier.chave_acesso = later.chave_acesso
    AND earlier.num_item IS NOT DISTINCT FROM later.num_item
WHERE severidade_before IS DISTINCT FROM severidade_after
    OR divergencia_before IS DISTINCT FROM divergencia_after
