"""Reference SQL for the batch jobs, written for DuckDB.

Each constant states, in plain SQL over the input tables (registered as
views under their table names), what one job returns.  The tests run these
in DuckDB and compare them with the Spark jobs, so the same result is
reached by a second, independent engine and method (for example DuckDB's
ASOF JOIN in place of the ordered scans).
"""

# Reading bodies parsed by the same rules as the Spark loader.
_READINGS = r"""
rb_raw AS (
  SELECT seq, received_at, body,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM reading_bodies
),
rb_fields AS (
  SELECT seq, received_at, body, j,
         json_type(j) AS top_t,
         json_extract_string(j, '$.sensorId') AS sensor,
         json_type(j, '$.value') AS v_t,
         json_extract_string(j, '$.value') AS v_s,
         json_type(j, '$.timestamp') AS t_t,
         json_extract_string(j, '$.timestamp') AS t_s,
         CAST(json_extract(j, '$.timestamp') AS VARCHAR) AS t_a
  FROM rb_raw
),
rb_parts AS (
  SELECT *,
    CASE
      WHEN t_t = 'ARRAY' AND regexp_full_match(t_a, '\[-?[0-9]+(,-?[0-9]+){4,6}\]') THEN
        list_transform(string_split(trim(t_a, '[]'), ','), lambda x: TRY_CAST(x AS INTEGER))
      WHEN t_t = 'VARCHAR' AND regexp_full_match(t_s,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?') THEN
        [TRY_CAST(substr(t_s, 1, 4) AS INTEGER), TRY_CAST(substr(t_s, 6, 2) AS INTEGER),
         TRY_CAST(substr(t_s, 9, 2) AS INTEGER), TRY_CAST(substr(t_s, 12, 2) AS INTEGER),
         TRY_CAST(substr(t_s, 15, 2) AS INTEGER),
         CASE WHEN length(t_s) >= 19 THEN TRY_CAST(substr(t_s, 18, 2) AS INTEGER) ELSE 0 END,
         CASE WHEN length(t_s) >= 21
              THEN TRY_CAST(rpad(substr(t_s, 21), 9, '0') AS INTEGER) ELSE 0 END]
    END AS p
  FROM rb_fields
),
rb_typed AS (
  SELECT seq, received_at, body, j, top_t, sensor, v_t, v_s, t_t,
    CASE WHEN len(p) BETWEEN 5 AND 7
              AND list_bool_and(list_transform(p, lambda x: x IS NOT NULL))
              AND p[4] BETWEEN 0 AND 23 AND p[5] BETWEEN 0 AND 59
              AND coalesce(p[6], 0) BETWEEN 0 AND 59
              AND coalesce(p[7], 0) BETWEEN 0 AND 999999999
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d.%06d', p[1], p[2], p[3], p[4],
                              p[5], coalesce(p[6], 0), coalesce(p[7], 0) // 1000) AS TIMESTAMP)
    END AS ts_p,
    CASE WHEN v_t IS NULL OR v_t = 'NULL' THEN 0.0
         WHEN v_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(v_s AS DOUBLE)
         WHEN v_t = 'VARCHAR' AND regexp_full_match(trim(v_s),
              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity')
           THEN TRY_CAST(trim(v_s) AS DOUBLE)
    END AS v_p
  FROM rb_parts
),
readings_all AS (
  SELECT seq, received_at,
    CASE WHEN body IS NULL THEN 'null_payload'
         WHEN j IS NULL OR top_t <> 'OBJECT' THEN 'malformed_json'
         WHEN NOT (t_t IS NULL OR t_t = 'NULL') AND ts_p IS NULL THEN 'bad_timestamp'
         WHEN v_p IS NULL THEN 'bad_value'
    END AS reject_reason,
    sensor, ts_p, v_p
  FROM rb_typed
),
readings_parsed AS (
  SELECT seq, received_at,
         CASE WHEN reject_reason IS NULL THEN sensor END AS sensor_id,
         CASE WHEN reject_reason IS NULL THEN ts_p END AS ts,
         CASE WHEN reject_reason IS NULL THEN v_p END AS value,
         reject_reason
  FROM readings_all
),
readings_ok AS (
  SELECT seq, sensor_id, ts, value FROM readings_parsed WHERE reject_reason IS NULL
)"""

_ASSIGNMENTS = r"""
valid_assignments AS (
  SELECT seq, sensor_id, room_id FROM assignments
  WHERE sensor_id IS NOT NULL AND room_id IS NOT NULL
)"""

_ROUTED = r"""
attached AS (
  SELECT r.seq, r.sensor_id, r.ts, r.value, a.room_id
  FROM readings_ok r
  ASOF LEFT JOIN valid_assignments a ON r.sensor_id = a.sensor_id AND r.seq >= a.seq
),
routed AS (
  SELECT seq, room_id, sensor_id, ts, value FROM attached WHERE room_id IS NOT NULL
)"""

# Log records parsed by the same rules as a reading body.
_LOG = r"""
log_raw AS (
  SELECT "offset", "partition", timezone('UTC', "timestamp") AS log_time, key, value AS raw_value,
         value IS NULL AS null_value, try(decode(value)) AS txt
  FROM room_log
),
log_fields AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM log_raw
),
log_typed AS (
  SELECT "offset", "partition", log_time, key, raw_value, null_value, j,
         json_type(j) AS top_t,
         json_extract_string(j, '$.sensorId') AS sensor,
         json_type(j, '$.value') AS v_t,
         json_extract_string(j, '$.value') AS v_s,
         json_type(j, '$.timestamp') AS t_t,
         json_extract_string(j, '$.timestamp') AS t_s,
         CAST(json_extract(j, '$.timestamp') AS VARCHAR) AS t_a
  FROM log_fields
),
log_parts AS (
  SELECT *,
    CASE
      WHEN t_t = 'ARRAY' AND regexp_full_match(t_a, '\[-?[0-9]+(,-?[0-9]+){4,6}\]') THEN
        list_transform(string_split(trim(t_a, '[]'), ','), lambda x: TRY_CAST(x AS INTEGER))
      WHEN t_t = 'VARCHAR' AND regexp_full_match(t_s,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?') THEN
        [TRY_CAST(substr(t_s, 1, 4) AS INTEGER), TRY_CAST(substr(t_s, 6, 2) AS INTEGER),
         TRY_CAST(substr(t_s, 9, 2) AS INTEGER), TRY_CAST(substr(t_s, 12, 2) AS INTEGER),
         TRY_CAST(substr(t_s, 15, 2) AS INTEGER),
         CASE WHEN length(t_s) >= 19 THEN TRY_CAST(substr(t_s, 18, 2) AS INTEGER) ELSE 0 END,
         CASE WHEN length(t_s) >= 21
              THEN TRY_CAST(rpad(substr(t_s, 21), 9, '0') AS INTEGER) ELSE 0 END]
    END AS p
  FROM log_typed
),
log_all AS (
  SELECT "offset", "partition", log_time, key, raw_value, null_value, j, top_t, sensor, t_t,
    CASE WHEN len(p) BETWEEN 5 AND 7
              AND list_bool_and(list_transform(p, lambda x: x IS NOT NULL))
              AND p[4] BETWEEN 0 AND 23 AND p[5] BETWEEN 0 AND 59
              AND coalesce(p[6], 0) BETWEEN 0 AND 59
              AND coalesce(p[7], 0) BETWEEN 0 AND 999999999
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d.%06d', p[1], p[2], p[3], p[4],
                              p[5], coalesce(p[6], 0), coalesce(p[7], 0) // 1000) AS TIMESTAMP)
    END AS ts_p,
    CASE WHEN v_t IS NULL OR v_t = 'NULL' THEN 0.0
         WHEN v_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(v_s AS DOUBLE)
         WHEN v_t = 'VARCHAR' AND regexp_full_match(trim(v_s),
              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity')
           THEN TRY_CAST(trim(v_s) AS DOUBLE)
    END AS v_p
  FROM log_parts
),
log_parsed AS (
  SELECT "partition", "offset", log_time,
    CASE WHEN key IS NULL THEN 'null_key'
         WHEN null_value THEN 'null_payload'
         WHEN j IS NULL OR top_t <> 'OBJECT' THEN 'malformed_json'
         WHEN NOT (t_t IS NULL OR t_t = 'NULL') AND ts_p IS NULL THEN 'bad_timestamp'
         WHEN v_p IS NULL THEN 'bad_value'
    END AS reject_reason,
    try(decode(key)) AS room, sensor, ts_p, v_p, key AS raw_key, raw_value
  FROM log_all
),
log_ok AS (
  SELECT "partition", "offset", log_time, room AS room_id, sensor AS sensor_id,
         ts_p AS ts, v_p AS value
  FROM log_parsed WHERE reject_reason IS NULL
)"""

_ROOMS = r"""
rooms_raw AS (
  SELECT seq, body, CASE WHEN json_valid(body) THEN body END AS j FROM room_bodies
),
rooms_parsed AS (
  SELECT seq,
    CASE WHEN body IS NULL OR json_type(j) = 'NULL' THEN 'null_payload'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
    END AS reject_reason,
    json_extract_string(j, '$.id') AS rid,
    json_extract_string(j, '$.description') AS descr
  FROM rooms_raw
),
room_registry AS (
  SELECT rid AS room_id, arg_max_null(descr, seq) AS description, max(seq) AS seq
  FROM rooms_parsed WHERE reject_reason IS NULL
  GROUP BY rid
)"""

_MEASUREMENTS = r"""
meas_distinct AS (
  SELECT DISTINCT seq, id, value, received_at FROM measurements
),
meas_parsed AS (
  SELECT seq, id AS sensor_id, received_at,
    CASE WHEN id IS NULL THEN 'missing_id'
         WHEN value IS NULL OR NOT regexp_full_match(value,
              '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|-?infinity))\s*')
           THEN 'bad_value'
    END AS reject_reason,
    value AS txt
  FROM meas_distinct
),
meas_typed AS (
  SELECT seq, sensor_id, received_at, reject_reason,
         CASE WHEN reject_reason IS NULL THEN TRY_CAST(trim(txt, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS value
  FROM meas_parsed
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


INGEST_READINGS = _with(_READINGS) + """
SELECT seq, sensor_id, ts, value, reject_reason FROM readings_parsed"""

INGEST_MEASUREMENTS = _with(_MEASUREMENTS) + """
SELECT seq, sensor_id, value, reject_reason FROM meas_typed"""

INGEST_ASSIGNMENTS = _with(_ASSIGNMENTS) + """
SELECT seq, sensor_id, room_id FROM valid_assignments"""

INGEST_ROOMS = _with(_ROOMS) + """
SELECT seq,
       CASE WHEN reject_reason IS NULL THEN rid END AS room_id,
       CASE WHEN reject_reason IS NULL THEN descr END AS description,
       reject_reason
FROM rooms_parsed"""

UNPACK_ROOM_LOG = _with(_LOG) + """
SELECT "partition", "offset", log_time,
       CASE WHEN reject_reason IS NULL THEN room END AS room_id,
       CASE WHEN reject_reason IS NULL THEN sensor END AS sensor_id,
       CASE WHEN reject_reason IS NULL THEN ts_p END AS ts,
       CASE WHEN reject_reason IS NULL THEN v_p END AS value,
       reject_reason
FROM log_parsed"""

ATTACH_ROOM = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """
SELECT seq, sensor_id, ts, value, room_id FROM attached"""

ROUTED_READINGS = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """
SELECT seq, room_id, sensor_id, ts, value FROM routed"""

DROPPED_READINGS = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """
SELECT d.seq, d.sensor_id, d.ts, d.value,
       CASE WHEN d.sensor_id IS NULL THEN 'no_sensor_id'
            WHEN EXISTS (SELECT 1 FROM valid_assignments a
                         WHERE a.sensor_id = d.sensor_id AND a.seq > d.seq)
              THEN 'not_yet_assigned'
            ELSE 'never_assigned' END AS reason
FROM attached d WHERE d.room_id IS NULL"""

UNASSIGNED_SENSORS = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """
SELECT d.sensor_id, count(*) AS n_dropped,
       (SELECT min(a.seq) FROM valid_assignments a WHERE a.sensor_id = d.sensor_id)
         AS first_assigned_seq
FROM attached d WHERE d.room_id IS NULL AND d.sensor_id IS NOT NULL
GROUP BY d.sensor_id"""

ROUTED_ROOM_AVERAGES = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """
SELECT room_id, avg(value) AS avg_value, count(*) AS n_readings FROM routed GROUP BY room_id"""

ROUTED_ROOM_VALUE_HISTORY = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """
SELECT room_id, list(value ORDER BY seq) AS "values", count(*) AS n_readings
FROM routed GROUP BY room_id"""

ROUTED_RUNNING_ROOM_AVERAGE = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """
SELECT seq, room_id, sensor_id, value,
       count(*) OVER w AS n_so_far, avg(value) OVER w AS running_avg
FROM routed
WINDOW w AS (PARTITION BY room_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ROOM_SENSOR_BREAKDOWN = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """
SELECT room_id, sensor_id, count(*) AS n_readings, avg(value) AS avg_value
FROM routed GROUP BY room_id, sensor_id"""

ROOM_AVERAGES = _with(_LOG) + """
SELECT room_id, avg(value) AS avg_value, count(*) AS n_records FROM log_ok GROUP BY room_id"""

ROOM_VALUE_HISTORY = _with(_LOG) + """
SELECT room_id, list(value ORDER BY "offset", "partition") AS "values", count(*) AS n_records
FROM log_ok GROUP BY room_id"""

RUNNING_ROOM_AVERAGE = _with(_LOG) + """
SELECT "partition", "offset", room_id, value,
       count(*) OVER w AS n_so_far, avg(value) OVER w AS running_avg
FROM log_ok
WINDOW w AS (PARTITION BY room_id ORDER BY "offset", "partition"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

AVERAGE_FOR_ROOM = _with(_LOG) + """,
keys AS (SELECT DISTINCT arg AS room_id FROM lookups WHERE endpoint = '/average' AND arg IS NOT NULL),
means AS (SELECT room_id, avg(value) AS avg_value, count(*) AS n FROM log_ok GROUP BY room_id)
SELECT k.room_id, m.avg_value, coalesce(m.n, 0) AS n_records
FROM keys k LEFT JOIN means m ON k.room_id = m.room_id"""

CURRENT_ASSIGNMENTS = _with(_ASSIGNMENTS) + """
SELECT sensor_id, arg_max(room_id, seq) AS room_id, max(seq) AS seq
FROM valid_assignments GROUP BY sensor_id"""

ROOM_FOR_SENSOR = _with(_READINGS, _ASSIGNMENTS) + """,
sensors AS (
  SELECT sensor_id FROM readings_ok WHERE sensor_id IS NOT NULL
  UNION SELECT sensor_id FROM assignments WHERE sensor_id IS NOT NULL
  UNION SELECT arg FROM lookups WHERE endpoint = '/roomForSensor' AND arg IS NOT NULL
),
cur AS (SELECT sensor_id, arg_max(room_id, seq) AS room_id FROM valid_assignments GROUP BY sensor_id)
SELECT s.sensor_id, coalesce(c.room_id, 'unknown') AS room_id
FROM sensors s LEFT JOIN cur c ON s.sensor_id = c.sensor_id"""

LOOKUP_ROOMS = _with(_ASSIGNMENTS, _LOG, _ROOMS) + """,
keys AS (SELECT room_id FROM valid_assignments UNION SELECT room_id FROM log_ok)
SELECT k.room_id, r.room_id IS NOT NULL AS found, r.description
FROM keys k LEFT JOIN room_registry r ON k.room_id = r.room_id
WHERE k.room_id IS NOT NULL"""

UNREGISTERED_ROOMS = _with(_ASSIGNMENTS, _LOG, _ROOMS) + """,
keys AS (SELECT room_id FROM valid_assignments UNION SELECT room_id FROM log_ok)
SELECT k.room_id,
       (SELECT count(*) FROM valid_assignments a WHERE a.room_id = k.room_id) AS n_assignments,
       (SELECT count(*) FROM log_ok l WHERE l.room_id = k.room_id) AS n_records
FROM keys k
WHERE k.room_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM room_registry r WHERE r.room_id = k.room_id)"""

ROOMS_WITHOUT_DATA = _with(_LOG, _ROOMS) + """
SELECT room_id, description FROM room_registry r
WHERE room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM log_ok l WHERE l.room_id = r.room_id)"""

ROOM_AVERAGE_REPORT = _with(_LOG, _ROOMS) + """,
means AS (SELECT room_id, avg(value) AS avg_value, count(*) AS n FROM log_ok GROUP BY room_id),
reg AS (SELECT room_id, description FROM room_registry WHERE room_id IS NOT NULL)
SELECT coalesce(r.room_id, m.room_id) AS room_id, r.room_id IS NOT NULL AS registered,
       r.description, m.avg_value, coalesce(m.n, 0) AS n_records
FROM reg r FULL OUTER JOIN means m ON r.room_id = m.room_id"""

REJECT_SUMMARY = _with(_MEASUREMENTS, _READINGS, _ROOMS, _LOG) + """
SELECT 'measurements' AS source, reject_reason AS reason, count(*) AS n_rows
FROM meas_typed WHERE reject_reason IS NOT NULL GROUP BY reject_reason
UNION ALL
SELECT 'reading_bodies', reject_reason, count(*) FROM readings_parsed
WHERE reject_reason IS NOT NULL GROUP BY reject_reason
UNION ALL
SELECT 'assignments', 'missing_id', count(*) FROM assignments
WHERE sensor_id IS NULL OR room_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'room_bodies', reject_reason, count(*) FROM rooms_parsed
WHERE reject_reason IS NOT NULL GROUP BY reject_reason
UNION ALL
SELECT 'room_log', reject_reason, count(*) FROM log_parsed
WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""

ROUTED_VS_LOG_RECONCILIATION = _with(_READINGS, _ASSIGNMENTS, _ROUTED, _LOG) + """,
r AS (SELECT room_id, count(*) AS n, avg(value) AS a FROM routed GROUP BY room_id),
l AS (SELECT room_id, count(*) AS n, avg(value) AS a FROM log_ok GROUP BY room_id)
SELECT coalesce(r.room_id, l.room_id) AS room_id, coalesce(r.n, 0) AS n_routed,
       coalesce(l.n, 0) AS n_logged, coalesce(l.n, 0) - coalesce(r.n, 0) AS difference,
       r.a AS routed_avg, l.a AS logged_avg
FROM r FULL OUTER JOIN l ON r.room_id = l.room_id"""

SENSOR_MOVES = _with(_ASSIGNMENTS) + """,
prev AS (
  SELECT seq, sensor_id, room_id,
         lag(room_id) OVER (PARTITION BY sensor_id ORDER BY seq) AS from_room
  FROM valid_assignments
)
SELECT seq, sensor_id, from_room, room_id AS to_room FROM prev
WHERE from_room IS DISTINCT FROM room_id"""

VACATED_ROOMS = _with(_ASSIGNMENTS) + """,
cur AS (SELECT sensor_id, arg_max(room_id, seq) AS room_id FROM valid_assignments GROUP BY sensor_id)
SELECT room_id, count(DISTINCT sensor_id) AS n_sensors_ever FROM valid_assignments v
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.room_id = v.room_id)
GROUP BY room_id"""

ASSIGNMENT_REGISTRY_SYNC = _with(_ASSIGNMENTS) + """,
cur AS (SELECT sensor_id, arg_max(room_id, seq) AS room_id FROM valid_assignments GROUP BY sensor_id),
rooms AS (SELECT DISTINCT room_id FROM valid_assignments)
SELECT r.room_id,
       coalesce((SELECT list(c.sensor_id ORDER BY c.sensor_id) FROM cur c
                 WHERE c.room_id = r.room_id), []) AS sensor_ids
FROM rooms r"""

ROOM_REGISTRY_SYNC = _with(_ROOMS) + """
SELECT room_id, description, seq FROM room_registry"""

SENSOR_ROOM_LOOKUP_SERVICE = _with(_ASSIGNMENTS) + """,
asks AS (SELECT seq, arg FROM lookups WHERE endpoint = '/roomForSensor' AND arg IS NOT NULL)
SELECT q.seq, q.arg AS sensor_id, coalesce(a.room_id, 'unknown') AS room_id
FROM asks q ASOF LEFT JOIN valid_assignments a ON q.arg = a.sensor_id AND q.seq > a.seq"""

ROOM_AVERAGE_LOOKUP_SERVICE = _with(_LOG) + """,
asks AS (
  SELECT seq, arg, (epoch_us(received_at) // 5000000) * 5000000 AS cutoff
  FROM lookups WHERE endpoint = '/average' AND arg IS NOT NULL
)
SELECT q.seq, q.arg AS room_id, avg(l.value) AS avg_value, count(l.value) AS n_records
FROM asks q LEFT JOIN log_ok l ON l.room_id = q.arg AND epoch_us(l.log_time) <= q.cutoff
GROUP BY q.seq, q.arg"""

KEY_BY_ROOM_ROUTED = ROUTED_READINGS

MEASUREMENT_INTAKE = _with(_MEASUREMENTS) + """
SELECT seq, sensor_id, received_at AS ts, value FROM meas_typed WHERE reject_reason IS NULL"""

MEASUREMENT_ROOM_AVERAGES = _with(_MEASUREMENTS, _ASSIGNMENTS) + """,
readings AS (SELECT seq, sensor_id, value FROM meas_typed WHERE reject_reason IS NULL),
routed AS (
  SELECT r.value, a.room_id FROM readings r
  ASOF JOIN valid_assignments a ON r.sensor_id = a.sensor_id AND r.seq >= a.seq
)
SELECT room_id, avg(value) AS avg_value, count(*) AS n_readings FROM routed GROUP BY room_id"""

STREAM_DROPPED_READINGS = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """
SELECT seq, sensor_id, ts, value,
       CASE WHEN sensor_id IS NULL THEN 'no_sensor_id' ELSE 'unassigned' END AS reason
FROM attached WHERE room_id IS NULL"""

LOG_QUARANTINE = _with(_LOG) + """
SELECT "partition", "offset", log_time, reject_reason, raw_key, raw_value
FROM log_parsed WHERE reject_reason IS NOT NULL"""

READING_ARRIVAL_LAG = _with(_READINGS) + """,
timed AS (
  SELECT sensor_id, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS lag
  FROM readings_parsed
  WHERE reject_reason IS NULL AND sensor_id IS NOT NULL AND ts IS NOT NULL
)
SELECT sensor_id, count(*) AS n_timed, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS n_late, count(*) FILTER (WHERE lag < 0) AS n_ahead
FROM timed GROUP BY sensor_id"""

RETRIED_READINGS = _with(_READINGS) + """,
per_body AS (
  SELECT b.body, p.sensor_id, count(*) AS n
  FROM readings_parsed p JOIN reading_bodies b ON p.seq = b.seq
  WHERE p.reject_reason IS NULL AND p.sensor_id IS NOT NULL
  GROUP BY b.body, p.sensor_id
)
SELECT sensor_id, sum(n) AS n_readings, sum(n - 1) AS n_retries FROM per_body GROUP BY sensor_id"""

LOG_PRODUCER_RETRIES = _with(_LOG) + """,
prev AS (
  SELECT "partition", "offset", reject_reason, room,
         raw_key IS NOT DISTINCT FROM lag(raw_key) OVER w
           AND raw_value IS NOT DISTINCT FROM lag(raw_value) OVER w
           AND lag("offset") OVER w IS NOT NULL AS repeat
  FROM log_parsed
  WINDOW w AS (PARTITION BY "partition" ORDER BY "offset")
)
SELECT room AS room_id, count(*) AS n_records, count(*) FILTER (WHERE repeat) AS n_repeats
FROM prev WHERE reject_reason IS NULL GROUP BY room"""

SENSOR_SILENCE = _with(_READINGS) + """,
arrivals AS (
  SELECT sensor_id, received_at,
         lag(received_at) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev
  FROM readings_parsed WHERE reject_reason IS NULL AND sensor_id IS NOT NULL
)
SELECT sensor_id, count(*) AS n_readings, min(received_at) AS first_arrival,
       max(received_at) AS last_arrival,
       max((epoch_us(received_at) - epoch_us(prev)) / 1000000.0) AS longest_gap_seconds
FROM arrivals GROUP BY sensor_id"""

ROOM_ACTIVITY_BY_HOUR = _with(_READINGS, _ASSIGNMENTS) + """,
routed AS (
  SELECT r.sensor_id, r.received_at, r.value, a.room_id
  FROM (SELECT * FROM readings_parsed WHERE reject_reason IS NULL) r
  ASOF JOIN valid_assignments a ON r.sensor_id = a.sensor_id AND r.seq >= a.seq
)
SELECT room_id, date_trunc('hour', received_at) AS hour, count(*) AS n_readings,
       count(DISTINCT sensor_id) AS n_sensors, avg(value) AS avg_value
FROM routed GROUP BY room_id, date_trunc('hour', received_at)"""

ROOM_REGISTRY_CHANGES = _with(_ROOMS) + """,
ordered AS (
  SELECT seq, rid, descr,
         lag(descr) OVER w AS prev_descr, lag(seq) OVER w AS prev_seq
  FROM rooms_parsed WHERE reject_reason IS NULL
  WINDOW w AS (PARTITION BY rid ORDER BY seq)
)
SELECT seq, rid AS room_id, prev_descr AS from_description, descr AS to_description,
       prev_seq IS NULL AS is_new
FROM ordered WHERE prev_seq IS NULL OR prev_descr IS DISTINCT FROM descr"""

SENSOR_STINTS = _with(_READINGS, _ASSIGNMENTS) + """,
prev AS (
  SELECT seq, sensor_id, room_id,
         lag(room_id) OVER (PARTITION BY sensor_id ORDER BY seq) AS from_room
  FROM valid_assignments
),
moves AS (SELECT seq, sensor_id, room_id FROM prev WHERE from_room IS DISTINCT FROM room_id),
stays AS (
  SELECT r.sensor_id, m.room_id, m.seq AS since_seq, r.value
  FROM readings_ok r
  ASOF JOIN moves m ON r.sensor_id = m.sensor_id AND r.seq >= m.seq
)
SELECT sensor_id, room_id, since_seq, count(*) AS n_readings, avg(value) AS avg_value
FROM stays GROUP BY sensor_id, room_id, since_seq"""

ROOM_OCCUPANCY_TIMELINE = _with(_ASSIGNMENTS) + """,
prev AS (
  SELECT seq, sensor_id, room_id,
         lag(room_id) OVER (PARTITION BY sensor_id ORDER BY seq) AS from_room
  FROM valid_assignments
),
moves AS (SELECT seq, from_room, room_id FROM prev WHERE from_room IS DISTINCT FROM room_id),
changes AS (
  SELECT room_id, seq, 1 AS change FROM moves
  UNION ALL
  SELECT from_room, seq, -1 FROM moves WHERE from_room IS NOT NULL
)
SELECT room_id, seq, change,
       sum(change) OVER (PARTITION BY room_id ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_sensors
FROM changes"""

REPUBLISH_ROOM_LOG = _with(_LOG) + """
SELECT p."partition", p."offset", l.key, l.value,
       list_concat(list_filter(coalesce(l.headers, []), lambda h: h.key IS DISTINCT FROM '__TypeId__'),
                   [{'key': '__TypeId__', 'value': encode('org.example.telemetry.SensorData')}]) AS headers
FROM log_ok p JOIN room_log l ON p."partition" = l."partition" AND p."offset" = l."offset\""""

BACKFILL_DROPPED_READINGS = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """,
firsts AS (SELECT sensor_id, min(seq) AS since, arg_min(room_id, seq) AS room_id FROM valid_assignments GROUP BY 1)
SELECT a.seq, f.room_id, a.sensor_id, a.ts, a.value
FROM attached a JOIN firsts f ON a.sensor_id = f.sensor_id AND f.since > a.seq"""

RESTATED_ROOM_AVERAGES = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """,
moves AS (
  SELECT sensor_id, received_at, arg_max(room_id, seq) AS room_id FROM assignments
  WHERE sensor_id IS NOT NULL AND room_id IS NOT NULL GROUP BY 1, 2
),
measured AS (
  SELECT seq, sensor_id, value, CASE WHEN ts <= received_at THEN ts ELSE received_at END AS at
  FROM readings_parsed WHERE reject_reason IS NULL
),
restated AS (
  SELECT m.value, v.room_id FROM measured m
  ASOF JOIN moves v ON m.sensor_id = v.sensor_id AND m.at >= v.received_at
),
r AS (SELECT room_id, count(*) AS n, avg(value) AS a FROM routed GROUP BY 1),
s AS (SELECT room_id, count(*) AS n, avg(value) AS a FROM restated GROUP BY 1)
SELECT coalesce(r.room_id, s.room_id) AS room_id, coalesce(r.n, 0) AS n_routed, r.a AS routed_avg,
       coalesce(s.n, 0) AS n_restated, s.a AS restated_avg
FROM r FULL OUTER JOIN s ON r.room_id = s.room_id"""

ROOM_DATA_GAPS = _with(_ASSIGNMENTS, _LOG) + """,
moves AS (
  SELECT a.received_at AS moment, a.room_id,
         lag(a.room_id) OVER (PARTITION BY a.sensor_id ORDER BY a.received_at, a.seq) AS from_room
  FROM assignments a JOIN valid_assignments v ON a.seq = v.seq
),
events AS (
  SELECT room_id, moment, 1 AS change, false AS logged FROM moves WHERE room_id IS DISTINCT FROM from_room
  UNION ALL
  SELECT from_room, moment, -1, false FROM moves WHERE from_room IS NOT NULL AND room_id <> from_room
  UNION ALL
  SELECT room_id, log_time, 0, true FROM log_ok
),
moments AS (SELECT room_id, moment, sum(change) AS change, bool_or(logged) AS logged FROM events GROUP BY 1, 2),
sensors AS (SELECT *, sum(change) OVER (PARTITION BY room_id ORDER BY moment) AS n FROM moments),
bounds AS (SELECT * FROM sensors WHERE logged OR (n > 0) <> (n - change > 0)),
gaps AS (SELECT *, lead(moment) OVER (PARTITION BY room_id ORDER BY moment) AS until FROM bounds),
data AS (SELECT greatest((SELECT max(received_at) FROM assignments),
                         (SELECT max(timezone('UTC', "timestamp")) FROM room_log)) AS until)
SELECT room_id, moment AS gap_start, gaps.until AS gap_end FROM gaps, data
WHERE n > 0 AND coalesce(gaps.until, data.until) - moment >= INTERVAL 6 HOURS"""

OUTLIER_READINGS = _with(_READINGS, _ASSIGNMENTS, _ROUTED) + """,
finite AS (SELECT sensor_id, value FROM readings_ok WHERE sensor_id IS NOT NULL AND isfinite(value)),
usual AS (SELECT sensor_id, median(value) AS m, count(*) AS n FROM finite GROUP BY 1),
spread AS (SELECT sensor_id, median(abs(value - m)) AS d FROM finite JOIN usual USING (sensor_id) GROUP BY 1),
scored AS (
  SELECT a.seq, a.sensor_id, a.room_id, a.value, n,
         CASE WHEN NOT isfinite(a.value) THEN NULL
              WHEN d > 0 THEN 0.6745 * abs(a.value - m) / d
              WHEN a.value <> m THEN 'Infinity'::DOUBLE ELSE 0 END AS score
  FROM attached a LEFT JOIN usual u ON a.sensor_id = u.sensor_id LEFT JOIN spread s ON a.sensor_id = s.sensor_id
  WHERE a.sensor_id IS NOT NULL
)
SELECT seq, sensor_id, room_id, value, score FROM scored WHERE NOT isfinite(value) OR (n >= 10 AND score > 3.5)"""

ID_VARIANTS = _with(_READINGS, _ASSIGNMENTS, _LOG, _ROOMS) + r""",
ids AS (
  SELECT 'sensor' AS kind, sensor_id AS id, 0 AS a, 1 AS r FROM readings_ok WHERE sensor_id IS NOT NULL
  UNION ALL SELECT 'sensor', sensor_id, 1, 0 FROM valid_assignments
  UNION ALL SELECT 'room', room_id, 1, 0 FROM valid_assignments
  UNION ALL SELECT 'room', room_id, 0, 1 FROM log_ok
  UNION ALL SELECT 'room', room_id, 0, 0 FROM room_registry WHERE room_id IS NOT NULL
),
counted AS (
  SELECT kind, lower(regexp_replace(id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS common_id, id,
         sum(a)::BIGINT AS n_assignments, sum(r)::BIGINT AS n_readings
  FROM ids GROUP BY ALL
)
SELECT * FROM counted e
WHERE (SELECT count(*) FROM counted o WHERE o.kind = e.kind AND o.common_id = e.common_id) > 1"""
