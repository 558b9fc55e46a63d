-- Load raw CSV exports into a typed table with each booking's latest sound record.
WITH split AS (
    SELECT line_id, regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^,"]*)){10}') AS has_shape,
           [nullif(trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' '), '')
            FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,"]*)', 1)] AS f
    FROM booking_export
    WHERE raw_line <> '' AND NOT starts_with(raw_line, 'Booking ID,')
), typed AS (
    SELECT line_id,
           try_cast(regexp_extract(f[1], '^-?\d+$') AS BIGINT) AS booking_id,
           try_cast(regexp_extract(f[2], '^-?\d+$') AS BIGINT) AS guest_id,
           f[3] AS hotel, coalesce(f[4], 'unknown') AS country, f[5] AS segment,
           try_cast(regexp_extract(f[6], '^\d{4}-\d\d-\d\d$') AS DATE) AS booked_on,
           try_cast(regexp_extract(f[7], '^\d{4}-\d\d-\d\d$') AS DATE) AS arrival_date,
           try_cast(regexp_extract(f[8], '^-?\d+$') AS INT) AS nights,
           try_cast(regexp_extract(f[9], '^-?\d+(\.\d\d?)?$') AS DECIMAL(18, 2)) AS nightly_rate,
           CASE f[10] WHEN '1' THEN true WHEN '0' THEN false END AS is_canceled,
           CASE WHEN NOT has_shape THEN 'bad_shape'
                WHEN booking_id IS NULL OR hotel IS NULL OR booked_on IS NULL
                  OR arrival_date IS NULL OR is_canceled IS NULL
                  OR f[2] IS NOT NULL AND guest_id IS NULL
                  OR f[8] IS NOT NULL AND nights IS NULL
                  OR f[9] IS NOT NULL AND nightly_rate IS NULL THEN 'bad_value' END AS fault
    FROM split
), loaded AS (
    SELECT * EXCLUDE (fault) FROM typed
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY line_id DESC) = 1
)
SELECT line_id, coalesce(fault, if(loaded.booking_id IS NULL, 'superseded', 'loaded')) AS status,
       loaded.* EXCLUDE (line_id)
FROM typed LEFT JOIN loaded USING (line_id)
