"""Shared SQL pieces of the reference queries that state what the reports return (DuckDB dialect).

Tables are visible as views under their names; timestamps are compared as UTC wall time.
"""

# The store view: latest write per key, ties to the largest value (NaN above numbers, NULL lowest).
STORE_VIEW = """
SELECT machine, signal, timezone('UTC', ts) AS ts, value, timezone('UTC', written_at) AS written_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY machine, signal, ts ORDER BY written_at DESC, value DESC NULLS LAST) AS rn
  FROM signal_points
) WHERE rn = 1
"""

USABLE = f"SELECT * FROM ({STORE_VIEW}) WHERE value IS NOT NULL AND NOT isnan(value)"
