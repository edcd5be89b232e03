SELECT model, column_name, kind, subject, count(*) AS offending_rows
FROM {offending_rows}
GROUP BY ALL
