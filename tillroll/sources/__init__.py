"""Sales data sources: catalog tables, Parquet tables, CSV folders and order tables."""
