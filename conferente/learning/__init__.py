"""Models trained on warehouse data: classification, risk, clustering, forecasting, matching."""
