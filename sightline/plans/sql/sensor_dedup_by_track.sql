-- The earliest observation of each sensor track; rows without a track pass through.
SELECT site_oid, sensor_oid, track_oid, object_label, observed_at_ms, sensor_kind, confidence
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY track_oid
    ORDER BY observed_at_ms ASC NULLS LAST, sensor_oid ASC NULLS LAST, site_oid ASC NULLS LAST,
             object_label ASC NULLS LAST, confidence DESC NULLS LAST, sensor_kind ASC NULLS LAST) AS rn
  FROM sensor_events WHERE track_oid IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT site_oid, sensor_oid, track_oid, object_label, observed_at_ms, sensor_kind, confidence
FROM sensor_events WHERE track_oid IS NULL
