WITH reported AS {silver_invoices}
SELECT * FROM {monthly_totals}
