"""Readers for the store tables."""

from stockpulse.sources.csv import import_csv_folder, read_seed_csv, read_upload_csv
from stockpulse.sources.tables import StoreTables, read_table

__all__ = ["StoreTables", "read_table", "read_upload_csv", "read_seed_csv", "import_csv_folder"]
