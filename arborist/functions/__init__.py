"""Column expressions shared by the operators: dotted paths and name text."""

from arborist.functions.names import name_kind_rank, name_words, nfc, normalize_name
from arborist.functions.paths import (
    parent_path,
    path_prefix,
    prefix_depths,
    segment_count,
    starts_with_any,
    top_segment,
)

__all__ = [
    "name_kind_rank",
    "name_words",
    "nfc",
    "normalize_name",
    "parent_path",
    "path_prefix",
    "prefix_depths",
    "segment_count",
    "starts_with_any",
    "top_segment",
]
