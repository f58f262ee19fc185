"""DuckDB reference queries for staging."""

from starprep.listings.schema import FIELDS
from starprep.listings.sql import ALL_FIELDS, with_parsed_numbers

_NULL_MARKERS = """'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_COLUMNS = ", ".join(
    f"if(f[{i}] IN ({_NULL_MARKERS}), NULL, f[{i}]) AS {name}"
    for i, name in enumerate(FIELDS, 1)
)


def nullify_csv_markers(table: str, text_columns: tuple[str, ...]) -> str:
    replacements = ", ".join(
        f"if({name} IN ({_NULL_MARKERS}), NULL, {name}) AS {name}"
        for name in text_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def deduplicate_by_id(table: str) -> str:
    return f"""SELECT {ALL_FIELDS}, row_ord FROM ({with_parsed_numbers(table)})
    WHERE annonce_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY annonce_id ORDER BY row_ord) = 1"""


SPLIT_LINES_CTE = f"""split_lines AS (
    SELECT *, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') AS well_formed,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS f
    FROM annonces_csv)"""

ACCEPTED_RECORDS_SQL = f"""
WITH {SPLIT_LINES_CTE}
SELECT file_name, {_COLUMNS}, row_number() OVER (ORDER BY file_name, line_no) AS row_ord
FROM split_lines
WHERE line_no <> 1 AND well_formed AND len(f) <= 13 AND f[1] NOT IN ({_NULL_MARKERS})
"""

STAGED_LISTINGS_SQL = deduplicate_by_id("annonces_raw")
