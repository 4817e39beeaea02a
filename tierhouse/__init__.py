"""Load, test and migrate a medallion (bronze, silver, gold) data warehouse with PySpark."""
