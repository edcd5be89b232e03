SELECT
    model,
    column_name,
    kind,
    if(kind = 'not_null', count(found.kind), count(DISTINCT content)) AS failures,
    failures = 0 AS passed
FROM {declared_checks}
LEFT JOIN {offending_rows} AS found USING (model, column_name, kind)
GROUP BY model, column_name, kind
