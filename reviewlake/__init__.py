"""reviewlake: Spark jobs for a business-review data platform.

The package turns the raw dumps of a review platform (nested JSON records and a
relational copy of the same data) into a Parquet warehouse, search documents,
wide-column attribute cells, a friend graph and compacted file archives. Every
job is a Spark DataFrame plan; nothing is collected to the driver.

Layout:
  sources/    readers for raw JSON, delimited text, Parquet, catalog tables,
              JDBC, cell stores, graph exchange files and document files
  sinks/      writers for Parquet, catalog tables, cells, documents, search
              bulk files, graph exchange files and JDBC
  functions/  column expressions (calendar, opening hours, geo text, JSON)
  operators/  DataFrame -> DataFrame transforms, one module per area
  plans/      whole jobs over a dataset folder, returning DataFrames
  streaming/  Structured Streaming jobs over a landing folder
"""

__all__ = ["session", "schemas"]
