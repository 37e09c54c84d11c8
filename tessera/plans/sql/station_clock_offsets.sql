-- Median time difference of the reports that two stations logged of the same vessel.
WITH ev AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
        THEN TRY_CAST(timestamp AS TIMESTAMP)
      WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}')
        THEN TRY_CAST(replace(left(timestamp, length(timestamp) - 6), 'T', ' ') AS TIMESTAMP)
             - to_minutes(CAST(
                 (CASE WHEN substr(timestamp, length(timestamp) - 5, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(timestamp, length(timestamp) - 4, 2) AS INTEGER) * 60
                    + CAST(right(timestamp, 2) AS INTEGER)) AS BIGINT))
    END AS event_time,
    regexp_replace(station, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS station_t
  FROM vessel_positions
), reports AS (
  SELECT DISTINCT mmsi, event_time, CAST(station_t AS BIGINT) AS station FROM ev
  WHERE regexp_full_match(mmsi, '[0-9]{9}') AND event_time IS NOT NULL
    AND regexp_full_match(station_t, '[+-]?[0-9]+') AND TRY_CAST(station_t AS BIGINT) IS NOT NULL
), met AS (
  SELECT a.station AS station_a, b.station AS station_b, epoch_us(b.event_time) - epoch_us(a.event_time) AS away,
    row_number() OVER (PARTITION BY a.mmsi, a.event_time, a.station, b.station
                       ORDER BY abs(epoch_us(b.event_time) - epoch_us(a.event_time)), b.event_time) AS place
  FROM reports a JOIN reports b ON a.mmsi = b.mmsi AND a.station < b.station
    AND b.event_time BETWEEN a.event_time - INTERVAL 60 SECOND AND a.event_time + INTERVAL 60 SECOND
)
SELECT station_a, station_b, count(*) AS n_matched, median(away / 1e6) AS median_offset
FROM met WHERE place = 1 GROUP BY 1, 2
