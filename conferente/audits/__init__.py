"""Read-only audits that flag invoices, items and files for manual review."""
