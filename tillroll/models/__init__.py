"""Sales models: regional clustering, category and margin imputation, and demand forecasting."""
