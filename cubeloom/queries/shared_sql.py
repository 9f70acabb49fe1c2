"""DuckDB SQL fragments shared by multiple queries."""

from cubeloom.queries.tables import SALE_FIELDS

PRICE_TOTAL_SQL = "sum(coalesce(price, 0))::BIGINT"
SALE_MEASURES_SQL = f"count(*) AS sale_count, {PRICE_TOTAL_SQL} AS total"
SHAPE_MEASURES_SQL = "count(*) AS shape_count, sum(coalesce(y, 0)) AS fact_value"
SALE_FIELDS_SQL = ", ".join(SALE_FIELDS)
SALE_KEY_SQL = "concat(city, '$', type, '$')"

FLAT_SHAPES_SQL = (
    "(SELECT *, features.area AS area, origin.method AS method FROM shape_results)"
)

DATED_SALES_SQL = """(
SELECT *, CASE WHEN right(sale_date, 4) <> '0000' AND regexp_full_match(sale_date,
        '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]{3,5} [0-9]{4}')
    THEN try_strptime(sale_date[5:11] || right(sale_date, 4), '%b %d %Y')::DATE END AS sale_day
FROM home_sales)"""

EDITED_SALES_SQL = f"""(
WITH deciding AS (
    SELECT * FROM home_sale_edits WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY edit_id DESC) = 1)
SELECT sale_id, {SALE_FIELDS_SQL}, NULL::BIGINT AS last_edit_id
FROM home_sales WHERE sale_id NOT IN (SELECT sale_id FROM deciding)
UNION ALL
SELECT sale_id, {SALE_FIELDS_SQL}, edit_id FROM deciding WHERE op <> 'delete')"""

DECIMAL_TEXT_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

RECORD_FIELDS_SQL = r"""if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+'),
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1), NULL)"""

CSV_LEDGER_SQL = rf"""(
WITH split AS (
    SELECT line_id, line, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
        lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM home_csv_lines),
judged AS (
    SELECT line_id, f, CASE
        WHEN line IN ('', '{",".join(SALE_FIELDS)}') THEN 'skipped'
        WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),){{12}}')
            AND list_bool_and(list_transform([f[5], f[6], f[7], f[10]], lambda x: x IS NULL
                OR (regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INT) IS NOT NULL)))
            AND list_bool_and(list_transform([f[11], f[12]], lambda x: x IS NULL
                OR (regexp_full_match(x, {DECIMAL_TEXT_SQL})
                    AND isfinite(try_cast(x AS DOUBLE)) IS TRUE)))
        THEN 'loaded' ELSE 'rejected' END AS status
    FROM split)
SELECT line_id, status, f[1] AS street, f[2] AS city, f[3] AS zip, f[4] AS state,
    f[5]::INT AS beds, f[6]::INT AS baths, f[7]::INT AS sq__ft, f[8] AS type, f[9] AS sale_date,
    f[10]::INT AS price, f[11]::DOUBLE AS latitude, f[12]::DOUBLE AS longitude
FROM (SELECT line_id, status, if(status = 'loaded', f, NULL) AS f FROM judged))"""

# DuckDB's JSON parser is more lenient and keeps the first occurrence of a duplicate key. Those
# cases are tested against Python's parser instead.
JSON_DOCUMENTS_SQL = f"""(
SELECT line_id, doc, CASE
    WHEN doc IS NULL THEN NULL
    WHEN coalesce(json_type(doc, '$.y'), 'NULL') = 'NULL' THEN 0
    WHEN regexp_full_match(trim(doc ->> '$.y', ' '), {DECIMAL_TEXT_SQL})
        THEN try_cast(doc ->> '$.y' AS DOUBLE) END AS fact
FROM (
    SELECT line_id, if(json_valid(line) AND ltrim(line) LIKE '{{%', line, NULL)::JSON AS doc
    FROM shape_json_lines))"""

JSON_CELLS_SQL = f"""(
SELECT line_id, fact, list_transform([doc -> '$.features.Area', doc -> '$.color', doc -> '$.h'],
    lambda x: if(json_type(x) IN ('OBJECT', 'ARRAY'), json_normalize(x), x ->> '$')) AS t
FROM {JSON_DOCUMENTS_SQL})"""

PAIR_VALUES_SQL = """(
SELECT line_id, split_part(line, ',', 1) AS dimensions,
    CASE WHEN regexp_full_match(split_part(line, ',', 2), '[+-]?[0-9]+')
        THEN try_cast(split_part(line, ',', 2) AS INT) END AS fact_value
FROM staged_pair_lines)"""

LAST_PRICES_SQL = """(
SELECT type, city, max(sale_id) AS last_id,
    arg_max(coalesce(price, 0), sale_id)::BIGINT AS fact_value
FROM home_sales GROUP BY type, city)"""
