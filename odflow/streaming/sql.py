"""DuckDB reference SQL for testing the streaming jobs' output after all pings are processed."""

from odflow.jobs.sql import MUNICIPAL_BAND_OD_NETWORK
from odflow.operators.sql import BASICS

STREAM_PING_LANDING = f"""{BASICS}
SELECT date, count(*) AS n_rows, count(DISTINCT caid) AS n_devices,
    min(utc_timestamp) AS first_time, max(utc_timestamp) AS last_time
FROM (SELECT DISTINCT * FROM p) GROUP BY date"""

STREAM_MUNICIPAL_NETWORK = MUNICIPAL_BAND_OD_NETWORK

STREAM_ENDPOINT_FLOWS = f"{BASICS} SELECT * FROM flows"

STREAM_AREA_PRESENCE = f"""{BASICS}
SELECT area, (floor(utc_timestamp / 900)::BIGINT - k) * 900 AS window_start,
    count(DISTINCT caid) AS n_devices
FROM p JOIN areas USING (cvegeo), range(4) quarters(k) WHERE caid IS NOT NULL GROUP BY ALL"""

STREAM_DEVICE_SESSIONS = f"""{BASICS},
cuts AS (
    SELECT *, utc_timestamp - lag(utc_timestamp) OVER (PARTITION BY caid ORDER BY utc_timestamp)
        > 1800 AS cut
    FROM located
),
numbered AS (
    SELECT *, count(*) FILTER (cut) OVER (PARTITION BY caid ORDER BY utc_timestamp) AS session
    FROM cuts
)
SELECT caid, min(utc_timestamp) AS start_time, max(utc_timestamp) AS end_time,
    first(mun ORDER BY utc_timestamp, mun) AS source,
    last(mun ORDER BY utc_timestamp, mun) AS target, count(*) AS n_pings
FROM numbered GROUP BY caid, session"""

STREAM_SURGE_ALERTS = f"""{BASICS},
hours AS (
    SELECT mun AS municipality, floor(utc_timestamp / 3600)::BIGINT * 3600 AS hour_start,
        count(DISTINCT caid) AS n_devices
    FROM located GROUP BY ALL
)
SELECT later.*, earlier.n_devices AS previous_devices
FROM hours later JOIN hours earlier USING (municipality)
WHERE later.hour_start = earlier.hour_start + 86400
    AND later.n_devices >= greatest(3, 2 * earlier.n_devices)"""
