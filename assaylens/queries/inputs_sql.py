"""Shared DuckDB SQL fragments for numeric handling, grading, the catalog and the limits."""

from assaylens.schemas import LIMIT_COLUMNS

# Adding and subtracting 1.5 * 2**52 rounds a double to the nearest integer, with ties to even.
_ROUNDING_MAGIC_NUMBER = "6755399441055744e0"


def round_half_even(value: str, places: int) -> str:
    """Build SQL that rounds to `places` decimals by scaling, rounding half to even and unscaling."""
    return f"((({value}) * 1e{places} + {_ROUNDING_MAGIC_NUMBER}) - {_ROUNDING_MAGIC_NUMBER}) / 1e{places}"


def not_nan(value: str) -> str:
    """Convert NaN to null. Parquet statistics omit NaN, which can make DuckDB skip `isnan`."""
    return f"if(({value})::VARCHAR LIKE '%nan', NULL, {value})"


def parse_number(text: str) -> str:
    """Build SQL that parses a string as a finite double, yielding null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast({text} AS DOUBLE))
        THEN try_cast({text} AS DOUBLE) END"""


def exact_mean(value: str, places: int) -> str:
    """Build SQL that averages values with at most `places` decimals without summation error."""
    return not_nan(f"sum(round({value} * 1e{places})) / (count({value}) * 1e{places})")


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_dmy_date(text: str) -> str:
    """Build SQL that parses a DD/MM/YYYY string as a date, yielding null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {text}[7:] > '0000'
        THEN try_strptime({text}, '%d/%m/%Y')::DATE END"""


def strip_matrix_tag(qc_name: str) -> str:
    """Build SQL that strips the urine or CSF suffix from a control name."""
    return f"regexp_replace({qc_name}, '( [(]Urine[)]|[(]CSF[)])$', '')"


def grade(value: str, metric: str) -> str:
    """Build SQL that grades the absolute value against the limit columns for `metric`."""
    return f"""CASE
        WHEN abs({value}) <= {metric}_optimal THEN 'Optimal'
        WHEN abs({value}) <= {metric}_desirable THEN 'Desirable'
        WHEN abs({value}) <= {metric}_minimal THEN 'Minimal'
        WHEN abs({value}) > {metric}_minimal THEN 'Not met'
        ELSE 'Not evaluated' END"""


NAMED_MAPPINGS = (
    "SELECT * FROM mappings WHERE assay IS NOT NULL AND measurand IS NOT NULL"
)

MEASURAND_CATALOG = f"""
SELECT assay, measurand, sort_order,
    row_number() OVER (PARTITION BY assay ORDER BY sort_order NULLS LAST, measurand)::INT AS seq_no,
    coalesce(is_ratio, false) AS is_ratio,
    if(is_ratio, ratio_numerator, NULL) AS ratio_numerator,
    if(is_ratio, ratio_denominator, NULL) AS ratio_denominator,
    n_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY assay, measurand) AS n_rows
    FROM ({NAMED_MAPPINGS})
    QUALIFY row_number() OVER (PARTITION BY assay, measurand ORDER BY mapping_id) = 1
)"""

_TARGET_VERSIONS = f"""
SELECT assay, measurand, issued_on,
    {", ".join(f"{round_half_even(not_nan(limit), 1)} AS {limit}" for limit in LIMIT_COLUMNS)}
FROM targets
WHERE assay IS NOT NULL AND measurand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY assay, measurand, issued_on ORDER BY target_id DESC) = 1"""

TARGETS_CURRENT = f"""
SELECT * FROM ({_TARGET_VERSIONS})
QUALIFY issued_on = max(issued_on) OVER (PARTITION BY assay, measurand)"""

TARGETS_HISTORY = f"""
SELECT assay, measurand, (row_number() OVER in_time)::INT AS version_no, issued_on AS valid_from,
    lead(issued_on) OVER in_time AS valid_to, {", ".join(LIMIT_COLUMNS)}
FROM (
    SELECT *, [{", ".join(LIMIT_COLUMNS)}] AS limits FROM ({_TARGET_VERSIONS})
    QUALIFY limits IS DISTINCT FROM
        lag(limits) OVER (PARTITION BY assay, measurand ORDER BY issued_on)
)
WINDOW in_time AS (PARTITION BY assay, measurand ORDER BY issued_on)"""
