"""Reading and writing tables: schemas, Parquet folders, CSV exports and scratch space."""
