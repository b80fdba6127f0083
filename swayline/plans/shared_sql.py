"""DuckDB common table expressions (CTEs) shared by several jobs' SQL queries."""

# Raw readings with time and magnitude; ``sound`` filters to those with a pid, time and finite axes.
READINGS_SQL = """
readings AS (
    SELECT *, make_timestamp(time_ms * 1000) AS time,
           CASE WHEN isfinite(x) AND isfinite(y) AND isfinite(z)
                THEN sqrt(x * x + y * y + z * z) END AS mag
    FROM accel_readings),
sound AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, time) AS window_start
    FROM readings WHERE pid IS NOT NULL AND time IS NOT NULL AND mag IS NOT NULL)
"""

# Mean absolute deviation of the magnitude from 1 g, per person and window.
INTENSITIES_SQL = f"""
{READINGS_SQL},
intensities AS (
    SELECT pid, window_start, count(*) AS n, avg(abs(mag - 1)) AS intensity, max(mag) AS mag_max
    FROM sound GROUP BY ALL)
"""

# Ticks with a non-null timestamp, each assigned to one tumbling and two sliding 30-second windows.
TICK_WINDOWS_SQL = """
tumbling AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, ts) AS window_start,
           window_start + INTERVAL 30 SECOND AS window_end
    FROM rate_ticks WHERE ts IS NOT NULL),
sliding AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, ts) - to_seconds(back) AS window_start,
           window_start + INTERVAL 30 SECOND AS window_end
    FROM (SELECT *, unnest([0, 15]) AS back FROM rate_ticks WHERE ts IS NOT NULL))
"""

# Non-blank lines of each file body in ``files``, parsed into lists of CSV fields.
_LINES_SQL = r"""
pieces AS (
    SELECT * EXCLUDE (body), generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no,
           regexp_replace(unnest(string_split(body, chr(10))), '\r$', '') AS line
    FROM files),
lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%'
            THEN replace(regexp_replace(f, '^"((?:[^"]|"")*)"?$', '\1'), '""', '"') ELSE f END, '')
    ) AS fields
    FROM pieces WHERE trim(line, ' ') <> '')
"""

# Lines of the landed sensor files, parsed into typed columns.
SENSOR_LINES_SQL = rf"""
files AS (SELECT * FROM landed_files),
{_LINES_SQL},
spelled AS (
    SELECT *, trim(fields[1], ' ') AS t,
           regexp_extract(
               t, '^(\d{{4}}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{{1,6}})?)'
                  || '(?:Z|([+-])(\d\d):(\d\d))?$', ['clock', 'sign', 'hh', 'mm']) AS part,
           list_transform(fields[3:5], lambda f: CASE
               WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END) AS axes
    FROM lines),
typed AS (
    SELECT file_id, folder, landed_at, line_no, line, len(fields) AS n_fields,
           CASE WHEN regexp_full_match(t, '\d{{13}}') THEN make_timestamp(t::BIGINT * 1000)
                ELSE try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
                    try_cast(part.sign || part.hh AS INT) * 60
                    + try_cast(part.sign || part.mm AS INT), 0)) END AS time,
           fields[2] AS pid, axes[1] AS x, axes[2] AS y, axes[3] AS z,
           sqrt(x * x + y * y + z * z) AS mag
    FROM spelled),
complete AS (SELECT * FROM typed WHERE time IS NOT NULL AND pid IS NOT NULL AND mag IS NOT NULL)
"""

# Lines of the result files written by previous runs, with fields kept as strings.
RESULT_LINES_SQL = f"""
files AS (SELECT * FROM sink_files WHERE rel_path LIKE 'part-%.csv' AND rel_path NOT LIKE '%/%'),
{_LINES_SQL},
results AS (
    SELECT file_id, work_dir, fields[1] AS time_text, fields[2] AS pid, fields[3] AS mag_text
    FROM lines)
"""
