-- One row per distinct report text with copy and station counts.
SELECT min(seq) AS seq, timestamp, arg_min(struct_pack(s := station), seq).s AS station, mmsi, latitude, longitude,
  speedoverground, courseoverground, heading, status, count(*) AS n_copies, count(DISTINCT station) AS n_stations
FROM vessel_positions
GROUP BY timestamp, mmsi, latitude, longitude, speedoverground, courseoverground, heading, status
