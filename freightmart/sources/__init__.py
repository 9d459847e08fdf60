"""Data sources and sinks: table layouts, Parquet folders, the landing folder and workbooks."""
