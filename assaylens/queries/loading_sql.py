"""DuckDB SQL for the queries in `loading` that do not read files."""

from assaylens.queries.imprecision_sql import REPORT_LINES

LATEST_LOTS = f"""
SELECT qc_name, instrument, lot, period_end, n, mean, uom, source_file,
    count(DISTINCT (n, mean, uom)) OVER same_lot AS n_versions
FROM ({REPORT_LINES}) WHERE qc_name IS NOT NULL AND instrument IS NOT NULL AND lot IS NOT NULL
WINDOW same_lot AS (PARTITION BY qc_name, instrument, lot, period_end)
QUALIFY row_number() OVER (
    same_lot ORDER BY received_at DESC, n DESC, mean DESC, uom DESC, source_file DESC
) = 1"""
