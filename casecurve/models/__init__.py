"""Statistical models, forecasting and clustering for case curves."""
