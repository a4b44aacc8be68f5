"""Reading and writing: Parquet tables, CSV, JSON reports, stored tables, HTML pages."""
