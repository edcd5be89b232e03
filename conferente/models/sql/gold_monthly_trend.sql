WITH reported AS (SELECT * FROM {silver_invoices} WHERE NOT nota_homologacao)
SELECT * FROM {monthly_totals}
