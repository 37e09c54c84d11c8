-- Reports whose heading and course read as numbers of at most 360, measures typed.
WITH trimmed AS (
  SELECT seq, timestamp, station, mmsi, latitude, longitude, status,
    regexp_replace(speedoverground, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS sog_t,
    regexp_replace(courseoverground, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS cog_t,
    regexp_replace(heading, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS hdg_t,
    regexp_replace(station, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS station_t
  FROM vessel_positions
), typed AS (
  SELECT seq, timestamp, station, mmsi, latitude, longitude, status,
    CASE WHEN regexp_full_match(sog_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(sog_t AS DOUBLE)) THEN TRY_CAST(sog_t AS DOUBLE) END AS speedoverground,
    CASE WHEN regexp_full_match(cog_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(cog_t AS DOUBLE)) THEN TRY_CAST(cog_t AS DOUBLE) END AS courseoverground,
    CASE WHEN regexp_full_match(hdg_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(hdg_t AS DOUBLE)) THEN TRY_CAST(hdg_t AS DOUBLE) END AS heading,
    CASE WHEN regexp_full_match(station_t, '[+-]?[0-9]+') THEN TRY_CAST(station_t AS BIGINT) END AS station_no,
    CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(substr(timestamp, 1, 10) AS DATE) END AS date_text
  FROM trimmed
), clean AS (
  SELECT * FROM typed WHERE heading <= 360 AND courseoverground <= 360
)
SELECT seq, timestamp, station, mmsi, latitude, longitude, speedoverground, courseoverground, heading, status
FROM clean
