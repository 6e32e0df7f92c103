"""Stores (Parquet and JDBC), catalog readers and the ledger store."""
