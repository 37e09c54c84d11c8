-- Jaccard index of the vessel sets of station pairs.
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
), typed AS (
  SELECT seq, timestamp, event_time, mmsi, status,
    CASE WHEN regexp_full_match(station_t, '[+-]?[0-9]+') THEN TRY_CAST(station_t AS BIGINT) END AS station_no,
    CASE WHEN regexp_full_match(regexp_replace(latitude, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(regexp_replace(latitude, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(latitude, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE) END AS lat_n,
    CASE WHEN regexp_full_match(regexp_replace(longitude, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(regexp_replace(longitude, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(longitude, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE) END AS lon_n,
    CASE WHEN regexp_full_match(regexp_replace(speedoverground, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(regexp_replace(speedoverground, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(speedoverground, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE) END AS sog_n,
    CASE WHEN regexp_full_match(regexp_replace(courseoverground, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(regexp_replace(courseoverground, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(courseoverground, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE) END AS cog_n,
    CASE WHEN regexp_full_match(regexp_replace(heading, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(regexp_replace(heading, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(heading, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE) END AS hdg_n
  FROM ev
), points_in AS (
  SELECT seq, event_time, mmsi, station_no AS station, status,
    CASE WHEN lat_n BETWEEN -90 AND 90 THEN lat_n END AS latitude,
    CASE WHEN lon_n BETWEEN -180 AND 180 THEN lon_n END AS longitude,
    CASE WHEN sog_n >= 0 AND sog_n < 102.3 THEN sog_n END AS sog,
    CASE WHEN cog_n >= 0 AND cog_n < 360 THEN cog_n END AS cog,
    CASE WHEN hdg_n >= 0 AND hdg_n < 360 THEN hdg_n END AS heading
  FROM typed
  WHERE regexp_full_match(mmsi, '[0-9]{9}') AND event_time IS NOT NULL
), tp AS (
  SELECT mmsi, event_time, seq, station, latitude, longitude, sog, cog, heading, status FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi, event_time ORDER BY seq) AS rn
    FROM points_in WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  ) WHERE rn = 1
), legs AS (
  SELECT *,
    lag(event_time) OVER w AS prev_t, lag(status) OVER w AS prev_status, lag(sog) OVER w AS prev_sog,
    2 * 6371.0 * asin(sqrt(least(greatest(
      pow(sin(radians(latitude - lag(latitude) OVER w) / 2), 2)
      + cos(radians(lag(latitude) OVER w)) * cos(radians(latitude))
        * pow(sin(radians(longitude - lag(longitude) OVER w) / 2), 2), 0), 1))) AS leg_km
  FROM tp WINDOW w AS (PARTITION BY mmsi ORDER BY event_time)
), seen AS (
  SELECT DISTINCT station_no AS station, mmsi FROM typed
  WHERE station_no IS NOT NULL AND regexp_full_match(mmsi, '[0-9]{9}')
), n AS (SELECT station, count(*) AS n FROM seen GROUP BY 1),
both_ AS (
  SELECT a.station AS station_a, b.station AS station_b, count(*) AS n_both
  FROM seen a JOIN seen b ON a.mmsi = b.mmsi AND a.station < b.station GROUP BY 1, 2
)
SELECT station_a, station_b, na.n AS n_a, nb.n AS n_b, n_both,
  n_both / (na.n + nb.n - n_both) AS jaccard
FROM both_ JOIN n na ON na.station = station_a JOIN n nb ON nb.station = station_b
