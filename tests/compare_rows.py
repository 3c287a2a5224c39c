"""Compare a Spark result with a DuckDB result as multisets, floats within a relative tolerance."""

import datetime as dt
import math
from collections import Counter


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bool, int, float, str, dt.date)) or value is None:
        return value
    try:  # Decimal and other numbers
        return float(value)
    except (TypeError, ValueError):
        return value


def _close(a, b, rel: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or isinstance(x, str) or isinstance(y, str):
                if x != y:
                    return False
            elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _key(row):
    return tuple("~float" if isinstance(v, float) else v for v in row)


def diff(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the DuckDB result."""
    a = Counter(tuple(_norm(v) for v in row) for row in spark_rows)
    b = Counter(tuple(_norm(v) for v in row) for row in duck_rows)
    extra, missing = a - b, b - a
    if not extra or not missing:
        return extra, missing
    pool: dict = {}
    for row, n in missing.items():
        pool.setdefault(_key(row), []).extend([row] * n)
    still_extra: Counter = Counter()
    for row, n in extra.items():
        candidates = pool.get(_key(row), [])
        for _ in range(n):
            match = next((i for i, c in enumerate(candidates) if _close(row, c, rel)), None)
            if match is None:
                still_extra[row] += 1
            else:
                candidates.pop(match)
    still_missing = Counter(r for rows in pool.values() for r in rows)
    return still_extra, still_missing
