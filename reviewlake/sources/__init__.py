"""Readers: raw dumps, delimited text, Parquet, catalog tables, JDBC, cells, graphs, documents."""
