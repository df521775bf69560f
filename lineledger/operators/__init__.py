"""Reusable DataFrame operators: each takes and returns DataFrames."""

from lineledger.operators.relational import (
    distinct_rows,
    first_per_key,
    stack_by_name,
)
from lineledger.operators.merge import MergeConflict, upsert
from lineledger.operators.audit import audit_row, load_audit
from lineledger.operators.spread_join import heavy_keys, spread_left_join

__all__ = [
    "distinct_rows",
    "first_per_key",
    "stack_by_name",
    "MergeConflict",
    "upsert",
    "audit_row",
    "load_audit",
    "heavy_keys",
    "spread_left_join",
]
