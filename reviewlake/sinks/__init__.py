"""Writers: Parquet folders, catalog tables, cells, documents, search bulk files, graphs, JDBC."""
