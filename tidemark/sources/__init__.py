"""Declared schemas, table readers and the Parquet table store."""

from tidemark.sources.readers import read_table, Inputs
from tidemark.sources.store import TableStore, run_store
from tidemark.sources import schemas

__all__ = ["Inputs", "TableStore", "read_table", "run_store", "schemas"]
