"""DuckDB reference queries for testing the network variants, diagnostics and individual steps."""

from odflow.operators.sql import BASICS, band_sql, network_sql

STUDY_AREA_NETWORKS = f"""{BASICS},
tagged AS (SELECT * FROM p JOIN areas USING (cvegeo))
SELECT area, date, band_no, source, target, w FROM {network_sql("tagged", "cvegeo", "area, date")}"""

SLIDING_WINDOW_NETWORKS = f"""{BASICS},
windowed AS (
    SELECT listed.*, h::INT AS start_hour
    FROM listed JOIN range(20) hours(h) ON sec BETWEEN h * 3600 AND (h + 4) * 3600
)
SELECT date, start_hour, source, target, w
FROM {network_sql("windowed", "cvegeo", "date, start_hour", banded=False)}"""

LOCAL_DAY_NETWORK = f"""{BASICS},
clocks AS (
    SELECT caid, utc_timestamp, mun,
        timezone('America/Mexico_City', to_timestamp(utc_timestamp)) AS clock
    FROM p
),
refiled AS (
    SELECT *, clock::DATE AS date, {band_sql("epoch(clock::TIME)")} AS band_no FROM clocks
)
SELECT date, band_no, source, target, w FROM {network_sql("refiled", "mun")}"""

OVERNIGHT_MOVES = f"""{BASICS},
nights AS (
    SELECT date, mun AS source, lead(mun) OVER w AS target, lead(date) OVER w AS next_date,
        lead(utc_timestamp) OVER w - utc_timestamp AS gap
    FROM p WHERE caid IS NOT NULL AND sec BETWEEN 0 AND 86399
    WINDOW w AS (PARTITION BY caid ORDER BY utc_timestamp, mun NULLS LAST)
)
SELECT date, source, target, count(*) AS n_devices
FROM nights WHERE next_date = date + 1 AND gap > 300 AND source <> target GROUP BY ALL"""

REQUESTED_PINGS = f"""{BASICS},
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(run_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND run_date >= '0001' THEN try_cast(run_date AS DATE) END AS date,
        regexp_full_match(time_window,
            '([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]')
            AND time_window[:5] <= time_window[7:] AS good_window,
        epoch(try_cast(time_window[:5] AS TIME)) AS first_sec,
        epoch(try_cast(time_window[7:] AS TIME)) AS last_sec
    FROM window_requests
),
requested AS (
    SELECT request_id, dwell, caid, utc_timestamp, cvegeo
    FROM parsed JOIN areas USING (area) JOIN p USING (date, cvegeo)
    WHERE good_window AND dwell IS NOT NULL AND sec BETWEEN first_sec AND last_sec
)"""

WINDOW_REQUEST_CHECK = rf"""{REQUESTED_PINGS},
judged AS (
    SELECT *,
        CASE WHEN date IS NULL THEN 'bad_date'
            WHEN good_window IS NOT TRUE THEN 'bad_window'
            WHEN dwell IS NULL THEN 'bad_dwell'
            WHEN (area IN (SELECT area FROM areas)) IS NOT TRUE THEN 'no_zones'
            WHEN coalesce(n, 0) = 0 THEN 'no_devices' ELSE 'ok' END AS status,
        nullif(regexp_replace(suffix, '^\s+|\s+$', '', 'g'), '') AS tag
    FROM parsed
    LEFT JOIN (SELECT request_id, count(DISTINCT caid) AS n FROM requested GROUP BY ALL)
        USING (request_id)
)
SELECT request_id, status,
    CASE WHEN status IN ('ok', 'no_devices') THEN coalesce(n, 0) END AS total_caid,
    CASE WHEN status = 'ok' THEN
        translate(concat_ws('_', tag, 'od_cvegeo', run_date, time_window), '-:', '__') || '.csv'
    END AS file_name
FROM judged"""

DEVICE_ENDPOINTS = f"{BASICS} SELECT * FROM endpoints"

DEVICE_TRANSITIONS = f"""{BASICS}
SELECT date, caid, source, target, utc_timestamp, target_time, dwell_time, band_no
FROM zone_pairs WHERE source <> target"""

DAILY_DEVICE_TOTALS = f"""{BASICS}
SELECT date, total_caid AS all_devices,
    (SELECT count(DISTINCT caid) FROM listed WHERE date = totals.date) AS listed_devices,
    (SELECT count(DISTINCT caid) FROM morning WHERE date = totals.date) AS window_devices
FROM totals"""

NETWORK_SUMMARY = f"""{BASICS},
used AS (
    SELECT 'municipal' AS network, mun AS place, * FROM p
    UNION ALL SELECT 'zone', cvegeo, * FROM listed
),
days AS (SELECT network, date, count(DISTINCT caid) AS total_caid FROM used GROUP BY ALL)
SELECT network, date, band_no, total_caid,
    coalesce(sum(n_moves), 0)::BIGINT AS n_moves, count(source) AS n_edges
FROM (SELECT * FROM days, bands WHERE total_caid > 0)
LEFT JOIN {network_sql("used", "place", "network, date")} USING (network, date, band_no, total_caid)
GROUP BY ALL"""

MUNICIPAL_PRESENCE = f"""{BASICS}
SELECT date, band_no, mun AS municipality, count(DISTINCT caid) AS n_devices,
    count(DISTINCT caid) FILTER (mun NOT IN (source, target)) AS n_passing
FROM banded LEFT JOIN endpoints USING (date, band_no, caid) GROUP BY ALL"""

TRANSITION_FUNNEL = f"""{BASICS}
SELECT date,
    CASE WHEN target_time IS NULL THEN 'last_ping'
        WHEN source IS NULL OR target IS NULL THEN 'unlocated'
        WHEN source = target THEN 'same_place'
        WHEN dwell_time <= 300 THEN 'short_gap'
        WHEN band_no IS NULL THEN 'no_band' ELSE 'move' END AS outcome,
    count(*) AS n_pings
FROM municipal_pairs GROUP BY ALL"""

DWELL_THRESHOLD_SWEEP = f"""{BASICS}
SELECT date, dwell, count(*) FILTER (moved) AS n_moves,
    count(DISTINCT (source, target)) FILTER (moved) AS n_edges,
    count(DISTINCT caid) FILTER (moved) AS n_movers
FROM (
    SELECT *, source <> target AND dwell_time > dwell AS moved
    FROM municipal_pairs, unnest([0, 60, 300, 600, 1800, 3600]) choices(dwell)
) GROUP BY ALL"""

OD_METHOD_COMPARISON = f"""{BASICS}
SELECT date, band_no, source, target,
    count(*) FILTER (is_move) AS n_moves, count(*) FILTER (NOT is_move) AS peso
FROM (
    SELECT date, band_no, source, target, true AS is_move FROM municipal_moves
    UNION ALL SELECT date, band_no, source, target, false FROM endpoints
) WHERE band_no IS NOT NULL AND source <> target GROUP BY ALL"""

_PING = "date, caid, utc_timestamp"
_TRANSITION = f"{_PING}, source, target_time, target"

MUNICIPALITY_KEY = (
    f"{BASICS} SELECT {_PING}, cve_ent, cve_mun, mun AS cve_mun_full FROM p"
)

MUNICIPALITY_KEY_UNPADDED = f"""{BASICS}
SELECT {_PING}, cve_ent, cve_mun, cve_ent || mun[3:] AS legacy_key FROM p"""

EPOCH_TO_TIMESTAMP = (
    f"{BASICS} SELECT {_PING}, to_timestamp(utc_timestamp) AS ts FROM p"
)

PROJECT_PINGS = f"{BASICS} SELECT {_PING}, mun AS zone FROM p"

DROP_UNLOCATED = f"{PROJECT_PINGS} WHERE mun IS NOT NULL"

ASSIGN_BAND = f"""{BASICS}
SELECT {_PING}, mun AS zone, lower(band) AS band FROM banded JOIN bands USING (band_no)"""

FILTER_TIME_WINDOW = (
    f"{BASICS} SELECT {_PING}, cvegeo FROM p WHERE sec BETWEEN 21600 AND 36000"
)

FILTER_ZONES = f"{BASICS} SELECT {_PING}, cvegeo AS zone FROM listed"

_ONE_PING = f"""{BASICS}
SELECT date, lower(band) AS band, caid, utc_timestamp, mun AS zone
FROM banded JOIN bands USING (band_no)"""

FIRST_PING = f"""{_ONE_PING}
QUALIFY row_number() OVER (PARTITION BY date, band_no, caid ORDER BY utc_timestamp, mun) = 1"""

LAST_PING = f"""{_ONE_PING}
QUALIFY row_number() OVER (
    PARTITION BY date, band_no, caid ORDER BY utc_timestamp DESC, mun DESC) = 1"""

OBSERVED_ZONES = f"""{BASICS}
SELECT date, lower(band) AS band, mun AS zone FROM observed JOIN bands USING (band_no)"""

COUNT_ENDPOINT_FLOWS = f"""{BASICS}
SELECT date, lower(band) AS band, source, target, peso FROM flows JOIN bands USING (band_no)"""

ZONE_PAIRS = f"""{BASICS}
SELECT date, lower(band) AS band, source, target FROM matrix JOIN bands USING (band_no)"""

DENSIFY_MATRIX = f"""{BASICS}
SELECT date, lower(band) AS band, source, target, peso FROM matrix JOIN bands USING (band_no)"""

NEXT_PING = f"{BASICS} SELECT {_TRANSITION} FROM municipal_pairs"

DWELL_SECONDS = f"{BASICS} SELECT {_TRANSITION}, dwell_time FROM municipal_pairs"

FILTER_MOVES = f"{DWELL_SECONDS} WHERE source <> target"

FILTER_DWELL = f"{FILTER_MOVES} AND dwell_time > 300"

BAND_BY_DEPARTURE = f"""{BASICS}
SELECT {_TRANSITION}, dwell_time, band FROM municipal_moves JOIN bands USING (band_no)"""

COUNT_TRANSITIONS = f"""{BASICS}
SELECT date, band, source, target, count(*) AS n_moves
FROM municipal_moves JOIN bands USING (band_no) GROUP BY ALL"""

DAILY_DEVICES = f"{BASICS} SELECT * FROM totals"

WINDOW_DEVICES = f"""{BASICS}
SELECT date, count(DISTINCT caid) AS total_caid FROM morning GROUP BY date"""

ATTACH_DEVICE_TOTAL = f"""{BASICS}
SELECT date, band, source, target, n_moves, total_caid
FROM municipal_network JOIN bands USING (band_no)"""

PER_MILLION_WEIGHT = f"""{BASICS}
SELECT date, band, source, target, n_moves, total_caid, w
FROM municipal_network JOIN bands USING (band_no)"""

DATE_SPINE = f"""{BASICS}
SELECT date, strftime(date, '%Y') AS year, strftime(date, '%m') AS month,
    strftime(date, '%d') AS day
FROM calendar"""

SKIP_EMPTY_DAYS = f"{BASICS} SELECT date FROM active"

BAND_BOUNDS = f"""{BASICS}
SELECT date, band, epoch(date)::BIGINT + lo AS lo, epoch(date)::BIGINT + hi AS hi
FROM totals, bands JOIN (
    SELECT {band_sql("s")} AS band_no, min(s) AS lo, max(s) AS hi FROM range(86400) r(s) GROUP BY ALL
) USING (band_no)"""

OUTPUT_NAME = f"""{BASICS},
slices AS (SELECT date, strftime(date, '%Y_%m_%d') AS d, band FROM totals, bands)
SELECT date, 'matrix' AS product, lower(band) AS part,
    printf('red_municipal_%s_%s.csv', lower(band), d) AS file_name FROM slices
UNION SELECT date, 'window', '06:00-10:00', printf('od_cvegeo_%s_06_00_10_00.csv', d) FROM slices
UNION SELECT date, 'zone', band, printf('od_cvegeo_%s_%s.csv', d, band) FROM slices
UNION SELECT date, 'municipal', band, printf('od_municipio_all_%s_%s.csv', d, band) FROM slices"""
