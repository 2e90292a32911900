"""hashvault: a Data Vault 2.0 warehouse built and checked with PySpark DataFrames."""
