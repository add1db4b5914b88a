"""DuckDB reference queries for the jobs in `tabwright.plans.intake`."""

from tabwright.plans.samples_sql import parse_integer, parse_double

IS_BLANK = r"regexp_full_match(line_text, '[ \t]*')"
ANY_MARKER = "user_id=|feature_9=|feature_10="

# DuckDB also accepts trailing commas and other spellings of NaN and infinity.
_WITHOUT_STRINGS = r"""regexp_replace(line_text, '"([^"\\]|\\.)*"', '0', 'g')"""
IS_JSON_OBJECT = rf"""(
    json_valid(line_text) AND regexp_matches(line_text, '^[ \t]*[{{]')
    AND NOT regexp_matches({_WITHOUT_STRINGS}, ',[ \t]*[]}}]|-NaN')
    AND NOT regexp_matches(
        regexp_replace({_WITHOUT_STRINGS}, 'NaN|Infinity', '0', 'g'), '(?i)nan|inf'))"""


def _extract_marker_value(name: str) -> str:
    value = f"regexp_extract(line_text, '{name}=(.*?)({ANY_MARKER}|$)', 1)"
    return f"CASE WHEN contains(line_text, '{name}=') THEN trim({value}, ' ') END AS {name}"


MARKER_FIELDS = f"""
SELECT *, {_extract_marker_value("user_id")}, {_extract_marker_value("feature_9")}, {_extract_marker_value("feature_10")}
FROM marker_lines"""

LABEL_FIELDS = """
SELECT *, string_split(line_text, chr(9))[1] AS user_id, string_split(line_text, chr(9))[2] AS label
FROM label_lines"""

_VALIDATED_LINES = f"""
SELECT 'json' AS source, file_name, line_no, line_text,
       CASE WHEN {IS_BLANK} THEN NULL WHEN NOT {IS_JSON_OBJECT} THEN 'not_object' END AS reason
FROM json_lines
UNION ALL
SELECT 'marker', file_name, line_no, line_text,
       CASE WHEN {IS_BLANK} THEN NULL
            WHEN user_id || feature_9 || feature_10 IS NULL THEN 'missing_field'
            WHEN '' IN (user_id, feature_9, feature_10) THEN 'empty_field' END
FROM ({MARKER_FIELDS})
UNION ALL
SELECT 'label', file_name, line_no, line_text,
       CASE WHEN {IS_BLANK} THEN NULL
            WHEN label IS NULL THEN 'missing_field'
            WHEN '' IN (user_id, label) THEN 'empty_field' END
FROM ({LABEL_FIELDS})"""

MALFORMED_LINES = f"SELECT * FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"

FILE_VALIDATION_RESULTS = f"""
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER ({IS_BLANK}) AS n_blank,
       count(reason) AS n_malformed, min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       count(reason) = 0 AS passed
FROM ({_VALIDATED_LINES}) GROUP BY source, file_name"""


def _cast_failures(table: str, name: str, cast_expr: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
           count({cast_expr}) AS n_converted, count({name}) - count({cast_expr}) AS n_lost,
           (SELECT {name} FROM {table} WHERE {name} IS NOT NULL AND {cast_expr} IS NULL
            GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS top_lost_text
    FROM {table}"""


CAST_FAILURES = f"""
{_cast_failures("extra_features", "feature_9", parse_double("feature_9"))}
UNION ALL {_cast_failures("extra_features", "feature_10", parse_double("feature_10"))}
UNION ALL {_cast_failures("user_labels", "label", parse_integer("label"))}"""
