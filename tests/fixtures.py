"""A hand-worked vocabulary small enough to check every result by hand.

All codes, names and texts are made up for the tests. K1 is the root C01
with children K2 (C01.001) and K3 (C01.200); K4 sits under both; K6 and K7
are in the behaviour and mental branches; K8 is out of scope; K9 is a
supplemental concept mapped to K4, K1 (by another vocabulary) and K8.
"""

from __future__ import annotations

import datetime as dt

from arborist.sources.tables import (
    ATOMS_SCHEMA,
    EXTENSIONS_SCHEMA,
    POSITIONS_SCHEMA,
    RELATIONS_SCHEMA,
    VocabularyTables,
)

ATOMS = [
    ("K1", "MSH", "MH", "D1", "Root"),
    ("K2", "MSH", "MH", "D2", "Left"),
    ("K2", "MSH", "ET", "D2", "Alias of left"),
    ("K2", "OTH", "MH", "X2", "Foreign name"),
    ("K3", "MSH", "MH", "D3", "Right"),
    ("K4", "MSH", "MH", "D4", "Shared"),
    ("K5", "MSH", "PEP", "D4", "Shared variant"),
    ("K6", "MSH", "MH", "D6", "Group"),
    ("K7", "MSH", "MH", "D7", "Mind"),
    ("K8", "MSH", "MH", "D8", "Outside"),
    ("K9", "MSH", "NM", "S9", "Rare"),
]
POSITIONS = [
    ("K1", "MSH", "C01"),
    ("K2", "MSH", "C01.001"),
    ("K2", "MSH", "C01.001"),
    ("K2", "OTH", "C99"),
    ("K3", "MSH", "C01.200"),
    ("K4", "MSH", "C01.001.300"),
    ("K4", "MSH", "C01.200.300"),
    ("K6", "MSH", "M01.955"),
    ("K7", "MSH", "F03.100"),
    ("K8", "MSH", "A01"),
    ("K8", "MSH", None),
]
RELATIONS = [
    ("K1", "K0", "MSH", "PAR", None),
    ("K2", "K1", "MSH", "PAR", None),
    ("K3", "K1", "MSH", "PAR", None),
    ("K4", "K2", "MSH", "PAR", None),
    ("K4", "K3", "MSH", "PAR", None),
    ("K4", "K1", "MSH", "RB", None),
    ("K5", "K4", "MSH", "RB", None),
    ("K8", "K1", "OTH", "PAR", None),
    ("K9", "K4", "MSH", "RB", "mapped_from"),
    ("K9", "K1", "OTH", "RO", "mapped_from"),
    ("K9", "K8", "MSH", "RO", "mapped_from"),
]
EXTENSIONS = [
    ("E1", "Added", "D4", "Shared", "Two parent paths, so two rows"),
    ("E2", "Orphan", "D404", "Missing", "Unknown parent"),
    ("E3", "Nested", "E1", "Added", "Parent is not a descriptor"),
]

FILED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def atoms_df(spark, rows=ATOMS):
    full = [(i, cui, sab, tty, code, s, "ENG", "N") for i, (cui, sab, tty, code, s) in enumerate(rows)]
    return spark.createDataFrame(full, ATOMS_SCHEMA)


def positions_df(spark, rows=POSITIONS):
    full = [(i, 100 + i, cui, sab, hcd) for i, (cui, sab, hcd) in enumerate(rows)]
    return spark.createDataFrame(full, POSITIONS_SCHEMA)


def relations_df(spark, rows=RELATIONS):
    full = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RELATIONS_SCHEMA)


def extensions_df(spark, rows=EXTENSIONS):
    full = [(*r, FILED + dt.timedelta(days=i)) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, EXTENSIONS_SCHEMA)


def golden_tables(spark, atoms=ATOMS, positions=POSITIONS, relations=RELATIONS, extensions=EXTENSIONS):
    return VocabularyTables(
        atoms_df(spark, atoms),
        positions_df(spark, positions),
        relations_df(spark, relations),
        extensions_df(spark, extensions),
    )


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def sort_rows(values):
    return sorted(values, key=_key)


def rows(df, columns=None):
    cols = columns or df.columns
    return sort_rows(tuple(r[c] for c in cols) for r in df.collect())
