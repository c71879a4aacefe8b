"""Reference SQL for the atomic imports. Deliveries are processed sequentially."""

from peerlake.schema import TABLES, Field


def _field_metadata_sql(table_name: str, position: int, field: Field) -> str:
    domain = field.domain
    choices = domain and domain.choices and list(domain.choices)
    constraints = [field.required, field.parent, domain and domain.max_length, choices]
    values = [
        table_name,
        len(TABLES[table_name].fields),
        position,
        field.kind,
        *constraints,
    ]
    return (
        f"({', '.join('NULL' if value is None else repr(value) for value in values)})"
    )


_FIELD_METADATA = ", ".join(
    _field_metadata_sql(name, position, field)
    for name, table in TABLES.items()
    for position, field in enumerate(table.fields, 1)
)
_STORED_KEYS = " UNION ALL ".join(
    f"SELECT '{name}', {table.key}::VARCHAR FROM {name}"
    for name, table in TABLES.items()
)

# For the tables listed in `imported`, read their files' `lines` and parse data lines into `cells`.
_CELLS_CTE = rf"""
declared(table_name, width, place, kind, required, parent, max_length, choices) AS (
    VALUES {_FIELD_METADATA}
),
lines AS (FROM import_lines JOIN imported ON file_name = table_name || '.csv'),
split AS (
    SELECT *, format('\{{0}}("(?:[^"]|"")*"|[^"\{{0}}]*)', sep) AS pattern,
           CASE WHEN regexp_full_match(sep || line_text, '(?:' || pattern || ')+')
                THEN regexp_extract_all(sep || line_text, pattern, 1) END AS fields
    FROM lines WHERE line_no > 1
),
texts AS (
    SELECT *, CASE WHEN fields[place] LIKE '"%' THEN replace(fields[place][2:-2], '""', '"')
                   ELSE nullif(fields[place], '') END AS text
    FROM split JOIN declared USING (table_name)
),
cells AS (
    SELECT *,
           CASE WHEN kind = 'string' THEN text
                WHEN kind = 'int' AND text ~ '-?\d+' THEN try_cast(text AS INT)::VARCHAR
                WHEN kind = 'bigint' AND text ~ '-?\d+' THEN try_cast(text AS BIGINT)::VARCHAR
                WHEN kind = 'time' AND text ~ '([01]\d|2[0-3]):[0-5]\d:[0-5]\d' THEN text
                WHEN kind = 'date' AND text ~ '\d\d\d\d-\d\d-\d\d' AND text >= '0001'
                THEN try_cast(text AS DATE)::VARCHAR END AS value
    FROM texts
)"""

# The recursive `judged` CTE sets each delivery's status based on the previously `loaded` ones.
_VALIDATION_CTE = f"""{_CELLS_CTE},
stored(table_name, value) AS ({_STORED_KEYS}),
brought AS (
    SELECT delivery_id, table_name, value, count(*) AS copies
    FROM cells WHERE place = 1 GROUP BY ALL
),
needed(delivery_id, table_name, value) AS (
    SELECT delivery_id, parent, value FROM cells WHERE parent IS NOT NULL AND value IS NOT NULL
),
holders AS (SELECT table_name, value, list(delivery_id) AS ids FROM brought GROUP BY ALL),
rivalries AS (
    SELECT delivery_id, flatten(list(DISTINCT ids)) AS rivals,
           bool_or(copies > 1 OR stored.value IS NOT NULL) AS repeats_key
    FROM brought JOIN holders USING (table_name, value) LEFT JOIN stored USING (table_name, value)
    GROUP BY delivery_id
),
dependencies AS (
    SELECT delivery_id, list(DISTINCT coalesce(ids, [])) AS needs
    FROM needed ANTI JOIN brought USING (delivery_id, table_name, value)
    ANTI JOIN stored USING (table_name, value) LEFT JOIN holders USING (table_name, value)
    GROUP BY delivery_id
),
faulty AS (
    SELECT DISTINCT delivery_id, true AS has_bad_line FROM cells
    WHERE len(fields) IS DISTINCT FROM width OR (value IS NULL AND (required OR text IS NOT NULL))
       OR length(value) > max_length OR NOT list_contains(choices, value)
),
arrivals AS (
    SELECT delivery_id, row_number() OVER (ORDER BY delivery_id) AS turn,
           count(DISTINCT table_name) < (SELECT count(*) FROM imported) AS lacks_file
    FROM lines GROUP BY delivery_id
),
deliveries AS MATERIALIZED (
    FROM arrivals LEFT JOIN faulty USING (delivery_id) LEFT JOIN rivalries USING (delivery_id)
    LEFT JOIN dependencies USING (delivery_id)
),
judged(turn, delivery_id, status, loaded, queue) AS (
    SELECT 0, NULL::BIGINT, NULL::VARCHAR, []::BIGINT[], list(d ORDER BY turn) FROM deliveries d
    UNION ALL
    SELECT turn + 1, d.delivery_id,
           CASE WHEN d.lacks_file THEN 'missing_file'
                WHEN d.has_bad_line THEN 'bad_line'
                WHEN d.repeats_key OR list_has_any(d.rivals, earlier) THEN 'duplicate_key'
                WHEN false IN [list_has_any(ids, earlier) FOR ids IN d.needs] THEN 'orphan'
                ELSE 'loaded' END,
           earlier, queue
    FROM (
        SELECT turn, queue, queue[turn + 1] AS d,
               IF(status = 'loaded', list_append(loaded, delivery_id), loaded) AS earlier
        FROM judged WHERE turn < len(queue)
    )
)"""

IMPORT_DELIVERIES = f"""
WITH RECURSIVE imported(table_name) AS (SELECT unnest({list(TABLES)})), {_VALIDATION_CTE}
SELECT delivery_id, table_name, status, count(*) FILTER (line_no > 1) AS lines_read,
       IF(status = 'loaded', lines_read, 0) AS rows_added
FROM (SELECT delivery_id, status, unnest({list(TABLES)}) AS table_name FROM judged WHERE turn > 0)
LEFT JOIN lines USING (delivery_id, table_name)
GROUP BY delivery_id, table_name, status
"""

IMPORT_BADGE_FILES = f"""
WITH RECURSIVE imported(table_name) AS (SELECT 'time_tracking'), {_VALIDATION_CTE}
SELECT swipe[1]::BIGINT AS id, delivery_id, swipe[2] AS peer, swipe[3]::DATE AS visit_date,
       epoch(swipe[4]::TIME)::INT AS time_s, swipe[5]::INT AS state
FROM (
    SELECT delivery_id, list(value ORDER BY place) AS swipe
    FROM cells JOIN judged USING (delivery_id) WHERE status = 'loaded'
    GROUP BY delivery_id, line_id
)
"""
