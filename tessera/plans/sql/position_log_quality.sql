-- Valid, missing, unavailable and malformed values per station and log column.
WITH ev AS (
  SELECT station, timestamp, mmsi, latitude, longitude, speedoverground, courseoverground, heading, status,
    CASE
      WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
        THEN TRY_CAST(timestamp AS TIMESTAMP)
      WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}')
        THEN TRY_CAST(replace(left(timestamp, length(timestamp) - 6), 'T', ' ') AS TIMESTAMP)
             - to_minutes(CAST(
                 (CASE WHEN substr(timestamp, length(timestamp) - 5, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(timestamp, length(timestamp) - 4, 2) AS INTEGER) * 60
                    + CAST(right(timestamp, 2) AS INTEGER)) AS BIGINT))
    END AS event_time
  FROM vessel_positions
), entries AS (
  SELECT station, event_time, unnest(['timestamp', 'mmsi', 'latitude', 'longitude', 'speedoverground', 'courseoverground', 'heading', 'status']) AS column_name,
    unnest([timestamp, mmsi, latitude, longitude, speedoverground, courseoverground, heading, status]) AS value
  FROM ev
), trimmed AS (
  SELECT *, regexp_replace(value, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS t FROM entries
), numbers AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS n FROM trimmed
), classed AS (
  SELECT station, column_name, CASE
    WHEN value IS NULL OR t = '' THEN 'missing'
    WHEN n = CASE column_name WHEN 'latitude' THEN 91 WHEN 'longitude' THEN 181 WHEN 'speedoverground' THEN 102.3
      WHEN 'courseoverground' THEN 360 WHEN 'heading' THEN 511 END THEN 'unavailable'
    WHEN CASE column_name
      WHEN 'timestamp' THEN event_time IS NOT NULL
      WHEN 'mmsi' THEN regexp_full_match(value, '[0-9]{9}')
      WHEN 'latitude' THEN n BETWEEN -90 AND 90
      WHEN 'longitude' THEN n BETWEEN -180 AND 180
      WHEN 'speedoverground' THEN n >= 0 AND n < 102.3
      WHEN 'status' THEN regexp_full_match(t, '[0-9]+') AND n <= 15
      ELSE n >= 0 AND n < 360 END THEN 'valid'
    ELSE 'malformed' END AS class
  FROM numbers
)
SELECT station, column_name, count(*) FILTER (class = 'valid') AS n_valid, count(*) FILTER (class = 'missing') AS n_missing,
  count(*) FILTER (class = 'unavailable') AS n_unavailable, count(*) FILTER (class = 'malformed') AS n_malformed
FROM classed GROUP BY ALL
