"""Read-only reports on suppliers, recipients, monthly activity and the trading network."""
