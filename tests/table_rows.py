"""Rows of a result in a fixed order, for comparisons in tests."""

from __future__ import annotations


def rows(df, order=None):
    """Collected rows as plain tuples, sorted for comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=sort_key)


def sort_key(r):
    """Orders rows column by column: numbers numerically, other values as text, NULL last."""
    def part(v):
        if v is None:
            return (True, 0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (False, 0, v)
        return (False, 1, str(v))
    return tuple(part(v) for v in r)
