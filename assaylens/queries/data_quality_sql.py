"""DuckDB SQL for the queries in `data_quality`."""

from assaylens.queries.bias_sql import BIAS_MEAN, CLEAN_RESULTS, EQA_BIAS
from assaylens.queries.imprecision_sql import REPORT_LINES
from assaylens.queries.inputs_sql import (
    MEASURAND_CATALOG,
    NAMED_MAPPINGS,
    parse_dmy_date,
    not_nan,
    parse_number,
    strip_matrix_tag,
)
from assaylens.schemas import LIMIT_COLUMNS, METRICS, REQUEST_FIELDS, TIERS

MAPPINGS_VALIDATE = f"""
SELECT mapping_id, unnest(list_distinct(if(assay IS NULL OR measurand IS NULL, ['missing_key'], [
    if(EXISTS (
        FROM mappings AS o
        WHERE o.assay = m.assay AND o.measurand = m.measurand AND o.mapping_id < m.mapping_id
    ), 'repeated_key', NULL),
    if(sort_order IS NULL, 'missing_order', NULL),
    if(EXISTS (
        FROM mappings AS o
        WHERE o.assay = m.assay AND o.measurand <> m.measurand AND o.sort_order = m.sort_order
    ), 'tied_order', NULL),
    if(is_ratio IS NULL, 'missing_flag', NULL),
    if(is_ratio AND (a_is_ratio IS NULL OR b_is_ratio IS NULL), 'unknown_operand', NULL),
    if(is_ratio AND (a_is_ratio OR b_is_ratio), 'nested_ratio', NULL),
    if(qc_name IS NOT NULL AND ({not_nan("range_lower")} <= {not_nan("range_upper")}) IS NOT TRUE,
        'bad_range', NULL),
    if((scheme IS NULL) <> (eqa_analyte IS NULL), 'half_eqa_link', NULL)
]))) AS fault, assay, measurand
FROM (
    SELECT r.*, a.is_ratio AS a_is_ratio, b.is_ratio AS b_is_ratio FROM mappings AS r
    LEFT JOIN ({MEASURAND_CATALOG}) AS a ON a.assay = r.assay AND a.measurand = r.ratio_numerator
    LEFT JOIN ({MEASURAND_CATALOG}) AS b ON b.assay = r.assay AND b.measurand = r.ratio_denominator
) AS m"""


def _limit_faults(metric: str) -> str:
    optimal, desirable, minimal = (not_nan(f"{metric}_{tier}") for tier in TIERS)
    return f"""
    if({optimal} IS NULL OR {desirable} IS NULL OR {minimal} IS NULL, '{metric}_missing', NULL),
    if(least({optimal}, {desirable}, {minimal}) <= 0, '{metric}_not_positive', NULL),
    if({optimal} > {desirable} OR {optimal} > {minimal} OR {desirable} > {minimal}, '{metric}_misordered', NULL)"""


TARGETS_VALIDATE = f"""
SELECT target_id, unnest(list_distinct([
    CASE WHEN assay IS NULL OR measurand IS NULL THEN 'missing_key'
        WHEN NOT EXISTS (FROM mappings AS m WHERE m.assay = t.assay AND m.measurand = t.measurand)
        THEN 'unknown_measurand' END,
    if(EXISTS (
        FROM targets AS o WHERE o.assay = t.assay AND o.measurand = t.measurand
            AND o.issued_on = t.issued_on AND o.target_id > t.target_id
    ), 'repeated_in_edition', NULL),
    {", ".join(map(_limit_faults, METRICS))}
])) AS fault, assay, measurand
FROM targets AS t"""

REPORT_REQUESTS_VALIDATE = f"""
SELECT request_id, unnest(list_distinct([
    if({" OR ".join(f"coalesce({name}, '') = ''" for name in REQUEST_FIELDS)},
        'missing_field', NULL),
    if(assay_name IS NOT NULL AND NOT EXISTS (FROM mappings WHERE assay = assay_name),
        'unknown_assay', NULL),
    if(EXISTS (
        FROM report_requests AS o
        WHERE o.mu_doc_name = r.mu_doc_name AND o.request_id <> r.request_id
    ), 'name_clash', NULL),
    if((qc_start_date IS NOT NULL AND first_day IS NULL)
        OR (qc_end_date IS NOT NULL AND last_day IS NULL), 'bad_date', NULL),
    if(first_day > last_day, 'reversed_dates', NULL),
    if(measurand <> 'multiple' AND lower(trim(measurand, ' ')) = 'multiple', 'near_multiple', NULL)
])) AS fault, mu_doc_name
FROM (
    SELECT *, {parse_dmy_date("qc_start_date")} AS first_day, {parse_dmy_date("qc_end_date")} AS last_day
    FROM report_requests
) AS r"""


def _count_by_reason(*reasons: str) -> str:
    return ", ".join(
        f"count(*) FILTER (reason = '{reason}') AS n_{reason}" for reason in reasons
    )


def _mapping_exists(condition: str) -> str:
    return " OR ".join(
        f"EXISTS (FROM ({NAMED_MAPPINGS}) AS m WHERE m.qc_name = {name} AND {condition})"
        for name in ("own_name", "csf_name")
    )


_IN_RANGE = f"mean BETWEEN {not_nan('range_lower')} AND {not_nan('range_upper')}"

QC_ROW_ACCOUNTING = f"""
SELECT source_file, count(*) AS n_rows,
    {_count_by_reason("unnamed", "unmapped", "no_mean", "out_of_range", "low_count", "used")}
FROM (
    SELECT source_file, CASE
        WHEN qc_name IS NULL THEN 'unnamed'
        WHEN NOT ({_mapping_exists("true")}) THEN 'unmapped'
        WHEN mean IS NULL THEN 'no_mean'
        WHEN NOT ({_mapping_exists(_IN_RANGE)}) THEN 'out_of_range'
        WHEN n >= 10 THEN 'used' ELSE 'low_count' END AS reason
    FROM ({REPORT_LINES})
) GROUP BY ALL"""

EQA_ROW_ACCOUNTING = f"""
SELECT scheme, count(*) AS n_rows,
    {_count_by_reason("not_numeric", "excluded", "zero_target", "outlier", "unmapped", "used")},
    first(result_raw ORDER BY n_alike DESC, result_raw)
        FILTER (result_raw IS NOT NULL AND {parse_number("result_raw")} IS NULL) AS top_bad_text
FROM (
    SELECT r.scheme, result_raw, count(*) OVER (PARTITION BY r.scheme, result_raw) AS n_alike, CASE
        WHEN b.result_id IS NULL THEN 'not_numeric'
        WHEN EXISTS (
            FROM eqa_exclusions AS x
            WHERE x.scheme = r.scheme AND x.eqa_analyte = r.eqa_analyte AND x.specimen = r.specimen
        ) THEN 'excluded'
        WHEN target = 0 THEN 'zero_target'
        WHEN abs(bias_pct) >= 100 THEN 'outlier'
        WHEN EXISTS (
            FROM ({NAMED_MAPPINGS}) AS m WHERE m.scheme = r.scheme AND m.eqa_analyte = r.eqa_analyte
        ) THEN 'used' ELSE 'unmapped' END AS reason
    FROM eqa_results AS r LEFT JOIN ({EQA_BIAS}) AS b ON b.result_id = r.result_id
) GROUP BY ALL"""

EQA_FILE_PREVIEW = """
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY result_id)::INT AS seq_no,
    count(*) OVER (PARTITION BY source_file) AS n_file_rows,
    result_id, scheme, eqa_analyte, specimen, result_raw, target_raw
FROM eqa_results QUALIFY seq_no <= 5"""


def _is_unchanged(column: str) -> str:
    return f"""(new.{column} IS NOT DISTINCT FROM old.{column}
        OR {parse_number(f"new.{column}")} = {parse_number(f"old.{column}")})"""


EQA_AMENDMENTS = f"""
WITH versions AS (
    SELECT r.*, bias_pct, row_number() OVER (
        PARTITION BY r.scheme, r.eqa_analyte, r.specimen ORDER BY received_at, result_id
    ) AS version_no
    FROM eqa_results AS r LEFT JOIN ({EQA_BIAS}) USING (result_id)
)
SELECT new.result_id, old.result_id AS previous_id, scheme, eqa_analyte, specimen,
    CASE WHEN {_is_unchanged("result_raw")} AND {_is_unchanged("target_raw")} THEN 'repeat'
        WHEN {_is_unchanged("target_raw")} THEN 'result' WHEN {_is_unchanged("result_raw")} THEN 'target'
        ELSE 'both' END AS change,
    old.bias_pct AS old_bias_pct, new.bias_pct AS new_bias_pct,
    (epoch_us(new.received_at) - epoch_us(old.received_at)) // 86400000000 AS days_later
FROM versions AS new JOIN versions AS old USING (scheme, eqa_analyte, specimen)
WHERE new.version_no = old.version_no + 1"""

EQA_EXCLUSION_AUDIT = f"""
SELECT scheme, eqa_analyte, specimen, n_entries, count(result_id) AS n_results,
    count(bias_pct) AS n_removed, {BIAS_MEAN} AS removed_bias_mean,
    CASE WHEN n_results = 0 THEN 'unmatched' WHEN n_removed = 0 THEN 'redundant'
        ELSE 'effective' END AS status
FROM (SELECT scheme, eqa_analyte, specimen, count(*) AS n_entries FROM eqa_exclusions GROUP BY ALL)
LEFT JOIN eqa_results USING (scheme, eqa_analyte, specimen)
LEFT JOIN (SELECT result_id, bias_pct FROM ({EQA_BIAS}) WHERE abs(bias_pct) < 100) USING (result_id)
GROUP BY scheme, eqa_analyte, specimen, n_entries"""

# DuckDB computes Levenshtein distance in bytes, so first map each character to a single byte.
UNMAPPED_NAME_SUGGESTIONS = f"""
WITH known AS (
    SELECT 'qc' AS kind, '' AS scheme, {strip_matrix_tag("qc_name")} AS name FROM mappings
    UNION SELECT 'eqa', scheme, eqa_analyte FROM mappings
), unmapped AS (
    SELECT kind, scheme, name, count(*) AS n_rows FROM (
        SELECT 'qc' AS kind, '' AS scheme, qc_name AS name FROM qc_report
        UNION ALL SELECT 'eqa', scheme, eqa_analyte FROM eqa_results
    ) ANTI JOIN known USING (kind, scheme, name)
    WHERE scheme IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), spelt AS (
    SELECT name, lower(trim(name, ' ')) AS folded
    FROM (SELECT name FROM known UNION SELECT name FROM unmapped)
), alphabet AS (
    SELECT list(DISTINCT letter) AS letters
    FROM (SELECT unnest(string_split(folded, '')) AS letter FROM spelt) WHERE letter <> ''
), coded AS (
    SELECT name, translate(folded, (SELECT array_to_string(letters, '') FROM alphabet),
        (SELECT string_agg(chr(i::INT), '') FROM range(1, 128) AS codes (i))) AS code
    FROM spelt
), near AS (
    SELECT kind, scheme, u.name, k.name AS suggestion, levenshtein(u.code, k.code)::INT AS distance
    FROM (FROM unmapped JOIN coded USING (name)) AS u
    JOIN (FROM known JOIN coded USING (name)) AS k USING (kind, scheme)
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY kind, scheme, u.name ORDER BY distance, suggestion) = 1
)
SELECT kind, scheme, name AS raw_name, n_rows, suggestion, distance
FROM unmapped LEFT JOIN near USING (kind, scheme, name)"""

LINKED_ASSAY_GROUPS = f"""
WITH RECURSIVE uses AS (SELECT *, {strip_matrix_tag("qc_name")} AS control FROM ({NAMED_MAPPINGS})),
links AS (
    SELECT a.assay, b.assay AS other FROM uses AS a JOIN uses AS b USING (control)
    UNION SELECT a.assay, b.assay FROM uses AS a JOIN uses AS b USING (scheme, eqa_analyte)
), reachable AS (
    SELECT assay, assay AS other FROM uses
    UNION SELECT r.assay, l.other FROM reachable AS r JOIN links AS l ON l.assay = r.other
)
SELECT r.assay, min(other) AS group_name, count(DISTINCT other) AS group_size,
    count(DISTINCT (other, measurand)) AS group_measurands
FROM reachable AS r JOIN uses ON uses.assay = r.other GROUP BY ALL"""

REVIEW_LINEAGE = f"""
WITH own AS (
    SELECT assay, measurand AS source, 'cv' AS metric, row_id, source_file, received_at
    FROM (
        SELECT *, unnest([own_name, csf_name]) AS tagged
        FROM (SELECT *, row_number() OVER () AS row_id FROM ({REPORT_LINES}))
    ) AS line JOIN mappings AS m ON m.qc_name = line.tagged
    WHERE mean BETWEEN {not_nan("range_lower")} AND {not_nan("range_upper")}
        AND n >= 10 AND {not_nan("uom / mean")} IS NOT NULL
    UNION ALL
    SELECT assay, measurand, 'bias', result_id, source_file, received_at
    FROM ({CLEAN_RESULTS}) JOIN mappings USING (scheme, eqa_analyte)
)
SELECT assay, measurand, metric, source_file, count(DISTINCT row_id) AS n_rows,
    max(received_at) AS last_received
FROM (
    SELECT *, unnest(if(is_ratio, [ratio_numerator, ratio_denominator], [measurand])) AS source
    FROM ({MEASURAND_CATALOG})
) JOIN own USING (assay, source)
GROUP BY ALL"""

TARGETS_BIOLOGICAL_CHECK = f"""
SELECT target_id, limit_name, assay, measurand, stated_limit,
    CASE split_part(limit_name, '_', 1)
        WHEN 'cv' THEN f * cvi
        WHEN 'bias' THEN f / 2 * sqrt(cvi ** 2 + cvg ** 2)
        ELSE f / 2 * sqrt(cvi ** 2 + cvg ** 2) + 1.65e0 * (f * cvi) END AS derived_limit,
    CASE WHEN stated_limit IS NULL THEN 'missing'
        WHEN abs(stated_limit - derived_limit) <= 0.0501 THEN 'agrees'
        WHEN stated_limit < derived_limit THEN 'stricter' ELSE 'looser' END AS status
FROM (
    SELECT *, unnest({LIMIT_COLUMNS}) AS limit_name, unnest({[0.25, 0.5, 0.75] * 3})::DOUBLE AS f,
        unnest([{", ".join(map(not_nan, LIMIT_COLUMNS))}]) AS stated_limit,
        if(isfinite(biol_cvi) AND biol_cvi > 0, {not_nan("biol_cvi")}, NULL) AS cvi,
        if(isfinite(biol_cvg) AND biol_cvg > 0, {not_nan("biol_cvg")}, NULL) AS cvg
    FROM targets
)
WHERE derived_limit IS NOT NULL"""
