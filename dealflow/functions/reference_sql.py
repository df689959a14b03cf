"""SQL fragments shared by the reference SQL kept beside the reports.

The reference SQL states, in DuckDB's dialect, what a report returns; the
test suite runs it over the same tables and compares. Spark's decimal
average is rounded half up to 6 places, which DuckDB's ``avg`` (a double)
does not reproduce, so the average is written in exact integer arithmetic:
cents summed as HUGEINT, scaled to millionths, rounded half away from zero.
"""


def exact_avg(column: str = "amount") -> str:
    """Mean of the non-null values of a 2-place decimal column, rounded half up to 6 places."""
    cents = f"SUM(CAST({column} * 100 AS HUGEINT))"
    n = f"COUNT({column})"
    micro = f"SIGN({cents}) * ((ABS({cents}) * 20000 + {n}) // (2 * {n}))"
    return f"CAST(CAST({micro} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6))"


CLOSED_SUM = "SUM(CASE WHEN status = 'Closed' THEN amount ELSE 0 END)"
OPEN_SUM = "SUM(CASE WHEN status <> 'Closed' THEN amount ELSE 0 END)"
