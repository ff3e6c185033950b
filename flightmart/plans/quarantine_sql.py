"""DuckDB reference query for the job in `quarantine`."""

from flightmart.plans.bronze_sql import VALIDATED_LINES, TYPED_FIELDS

LINES_AFTER_REPROCESSING = f"""
    WITH first_load AS ({VALIDATED_LINES}),
    latest AS (
        SELECT * FROM flight_csv_mends WHERE line_text IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY file_name, line_no ORDER BY received_at DESC, mend_id DESC) = 1
    ),
    mended AS (
        SELECT file_name, line_no, reason IS NULL AS was_good,
            if(was_good, f.line_text, coalesce(latest.line_text, f.line_text)) AS line_text
        FROM first_load f LEFT JOIN latest USING (file_name, line_no)
    ),
    judged AS (
        SELECT * REPLACE (if(reason IS NULL, fields, NULL) AS fields)
        FROM ({VALIDATED_LINES.replace("flight_csv_lines", "mended")})
    )
    SELECT file_name, line_no,
        CASE WHEN was_good THEN 'loaded' WHEN reason IS NULL THEN 'replayed' ELSE 'quarantined' END
            AS status,
        reason, if(reason IS NULL, NULL, line_text) AS line_text, {TYPED_FIELDS}
    FROM judged
"""
