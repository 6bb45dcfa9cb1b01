"""arborist: build and query term hierarchies with Spark.

The library flattens a concept thesaurus stored as three tables (names, tree
positions and relations) plus a file of hand-curated terms into ancestor,
path-level and parent/child tables, and offers analyses over the same data.
Every operator is a plain function from DataFrames to a DataFrame; the jobs in
``arborist.plans`` and ``arborist.streaming`` compose them from stored tables.
"""

from arborist.functions.names import name_kind_rank, name_words, nfc, normalize_name
from arborist.functions.paths import (
    parent_path,
    path_prefix,
    segment_count,
    starts_with_any,
    top_segment,
)
from arborist.sources.tables import VocabularyTables, load_vocabulary, read_extensions_csv

__all__ = [
    "VocabularyTables",
    "load_vocabulary",
    "read_extensions_csv",
    "name_kind_rank",
    "name_words",
    "nfc",
    "normalize_name",
    "parent_path",
    "path_prefix",
    "segment_count",
    "starts_with_any",
    "top_segment",
]
