"""Silver and gold tables, their data quality checks and the closing report."""
