"""Readers of the raw tables: charge extract, correction messages, statute catalog."""

from cohortlens.sources.extract import (
    CHARGE_TEXT_COLUMNS,
    REQUIRED_COLUMNS,
    map_null_tokens,
    read_charge_extract,
)
from cohortlens.sources.tables import read_amendments, read_statute_catalog, table_path

__all__ = [
    "CHARGE_TEXT_COLUMNS",
    "REQUIRED_COLUMNS",
    "map_null_tokens",
    "read_charge_extract",
    "read_amendments",
    "read_statute_catalog",
    "table_path",
]
