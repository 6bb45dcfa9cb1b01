"""Readers for the vocabulary tables and the curated term file, and table sinks."""

from arborist.sources.tables import (
    ATOMS_SCHEMA,
    EXTENSIONS_SCHEMA,
    POSITIONS_SCHEMA,
    RELATIONS_SCHEMA,
    VocabularyTables,
    load_vocabulary,
    read_extensions_csv,
    read_table,
)
from arborist.sources.sinks import read_written, write_table

__all__ = [
    "ATOMS_SCHEMA",
    "EXTENSIONS_SCHEMA",
    "POSITIONS_SCHEMA",
    "RELATIONS_SCHEMA",
    "VocabularyTables",
    "load_vocabulary",
    "read_extensions_csv",
    "read_table",
    "read_written",
    "write_table",
]
