"""DuckDB reference queries used to validate the Spark analytics jobs."""

from odflow.operators.sql import (
    BASICS,
    BASICS_WITH_LATE_PINGS,
    distance_km_sql,
    network_sql,
    most_frequent_place_sql,
)

MUNICIPALITY_KEY_CROSSWALK = f"""{BASICS}
SELECT cve_ent, cve_mun, mun AS cve_mun_full, cve_ent || mun[3:] AS legacy_key, nom_mun,
    count(*) AS n_pings
FROM p LEFT JOIN municipalities ON mun = municipalities.cve_mun_full
WHERE mun IS NOT NULL GROUP BY ALL"""

WEEKLY_OD_ROLLUP = f"""{BASICS}
SELECT week_start, level, source[:chars] AS source, target[:chars] AS target,
    count(*) AS n_moves, count(DISTINCT caid) AS n_devices
FROM zone_moves, (VALUES ('zone', -1), ('municipality', 5), ('state', 2)) levels(level, chars)
GROUP BY ALL"""

CORDON_FLOWS = f"""{BASICS},
sides AS (
    SELECT area, date, band_no, source IN zones AS leaves, target IN zones AS arrives
    FROM zone_moves, (SELECT area, list(cvegeo) AS zones FROM areas GROUP BY area)
)
SELECT area, date, band_no, count(*) FILTER (leaves AND arrives) AS n_internal,
    count(*) FILTER (NOT leaves) AS n_entering, count(*) FILTER (NOT arrives) AS n_leaving
FROM sides WHERE band_no IS NOT NULL AND (leaves OR arrives) GROUP BY ALL"""

MUNICIPAL_FLOW_BALANCE = f"""{BASICS},
counted AS (
    SELECT date, band_no, municipality, count(*) FILTER (source = target) AS n_staying,
        count(*) FILTER (target <> municipality) AS n_out,
        count(*) FILTER (source <> municipality) AS n_in
    FROM (SELECT *, unnest(list_distinct([source, target])) AS municipality FROM endpoints)
    GROUP BY ALL
)
SELECT *, n_in - n_out AS net, n_staying / nullif(n_staying + n_out, 0) AS containment
FROM counted"""

TOP_DESTINATIONS = f"""{BASICS},
edges AS (
    SELECT band_no, source, target, count(*) AS n_moves
    FROM zone_moves WHERE band_no IS NOT NULL GROUP BY ALL
)
SELECT band_no, source,
    (row_number() OVER (PARTITION BY band_no, source ORDER BY n_moves DESC, target))::INT AS rank,
    target, n_moves, n_moves / sum(n_moves) OVER (PARTITION BY band_no, source) AS share
FROM edges QUALIFY rank <= 5"""

TIDAL_CORRIDORS = f"""{BASICS},
counted AS (
    SELECT least(source, target) AS mun_a, greatest(source, target) AS mun_b,
        count(*) FILTER (band_no = 2 AND source < target) AS morning_ab,
        count(*) FILTER (band_no = 2 AND source > target) AS morning_ba,
        count(*) FILTER (band_no = 5 AND source < target) AS evening_ab,
        count(*) FILTER (band_no = 5 AND source > target) AS evening_ba
    FROM municipal_moves WHERE band_no IN (2, 5) GROUP BY ALL
)
SELECT *, (morning_ab - morning_ba + evening_ba - evening_ab)
    / (morning_ab + morning_ba + evening_ba + evening_ab) AS tide
FROM counted"""

TRAVEL_TIME_PERCENTILES = f"""{BASICS}
SELECT band_no, source, target, n AS n_moves, gaps[1] AS min_seconds,
    gaps[(n + 1) // 2] AS p50_seconds, gaps[(9 * n + 9) // 10] AS p90_seconds
FROM (
    SELECT band_no, source, target, count(*) AS n, list(dwell_time ORDER BY dwell_time) AS gaps
    FROM municipal_moves WHERE band_no IS NOT NULL GROUP BY ALL
)"""

MOVE_LENGTH_DISTRIBUTION = f"""{BASICS},
lengths AS (
    SELECT date, {distance_km_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
    FROM zone_moves
    LEFT JOIN census_zones a ON a.cvegeo = source LEFT JOIN census_zones b ON b.cvegeo = target
),
classed AS (
    SELECT *,
        coalesce(list_max([low FOR low IN [0, 1, 2, 5, 10, 20, 50, 100] IF low <= km]), -1)
            AS from_km
    FROM lengths
)
SELECT date, from_km, count(*) AS n_moves, sum(km) AS total_km FROM classed GROUP BY ALL"""

TYPICAL_DAY_NETWORK = f"""{BASICS},
days AS (
    SELECT date, if(isodow(date) > 5, 'weekend', 'weekday') AS day_type,
        count(*) OVER (PARTITION BY isodow(date) > 5) AS n_active
    FROM active
)
SELECT day_type, band_no, source, target, count(*) AS n_dates, sum(w / n_active) AS mean_w
FROM municipal_network JOIN days USING (date) GROUP BY ALL"""

MOBILITY_CHANGE_INDEX = f"""{BASICS},
rates AS (
    SELECT date, cve_ent, count(DISTINCT caid) AS n_devices,
        count(*) FILTER (source <> target AND dwell_time > 300) AS n_moves
    FROM municipal_pairs WHERE cve_ent IS NOT NULL GROUP BY ALL HAVING n_devices > 0
),
baseline AS (SELECT * FROM rates WHERE date < (SELECT min(date) + 7 FROM p) AND n_moves > 0)
SELECT r.*, 100 * (r.n_moves / r.n_devices) / (b.n_moves / b.n_devices) AS mobility_index
FROM rates r LEFT JOIN baseline b ON b.cve_ent = r.cve_ent AND isodow(b.date) = isodow(r.date)"""

FLOW_ANOMALIES = f"""{BASICS},
series AS (
    SELECT date, source, target, count(sec) AS n_moves
    FROM (SELECT * FROM active, (SELECT DISTINCT source, target FROM municipal_moves))
    LEFT JOIN municipal_moves USING (date, source, target) GROUP BY ALL
),
levels AS (
    SELECT *, quantile_disc(n_moves, 0.5) OVER (PARTITION BY source, target) AS usual FROM series
)
SELECT *, quantile_disc(abs(n_moves - usual), 0.5) OVER (PARTITION BY source, target) AS spread
FROM levels QUALIFY abs(n_moves - usual) >= 3 * greatest(spread, 1)"""

DAY_SIMILARITY = f"""{BASICS},
edges AS (SELECT date, source, target, count(*) AS n FROM zone_moves GROUP BY ALL),
norms AS (SELECT date, sqrt(sum(n * n)) AS norm FROM edges GROUP BY date),
products AS (
    SELECT a.date AS date_a, b.date AS date_b, count(*) AS shared, sum(a.n * b.n) AS dot
    FROM edges a JOIN edges b USING (source, target) GROUP BY ALL
)
SELECT a.date AS date_a, b.date AS date_b, coalesce(shared, 0) AS shared_edges,
    coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM norms a JOIN norms b ON a.date < b.date
LEFT JOIN products ON products.date_a = a.date AND products.date_b = b.date"""

DEVICE_ACTIVITY_SCREEN = f"""{BASICS},
days AS (SELECT caid, date, count(*) AS n FROM p WHERE caid IS NOT NULL GROUP BY ALL),
conflicts AS (
    SELECT caid FROM located GROUP BY caid, utc_timestamp HAVING count(DISTINCT mun) > 1
)
SELECT caid, sum(n)::BIGINT AS n_pings, count(*) AS n_dates,
    (SELECT count(DISTINCT mun) FROM located WHERE caid = days.caid) AS n_municipalities,
    (SELECT count(*) FROM conflicts WHERE caid = days.caid) AS n_conflicts,
    max(n) AS max_daily_pings, max(n) > 20 * (SELECT quantile_disc(n, 0.5) FROM days) AS suspect
FROM days GROUP BY caid"""

PANEL_RETENTION = f"""{BASICS},
devices AS (
    SELECT min(date) AS cohort_date, max(date) AS last_date, list(DISTINCT date) AS dates
    FROM p WHERE caid IS NOT NULL GROUP BY caid
)
SELECT cohort_date, (date - cohort_date)::INT AS days_since, count(*) AS cohort_size,
    count(*) FILTER (date IN dates) AS n_active, count(*) FILTER (last_date >= date) AS n_remaining
FROM devices JOIN calendar ON date >= cohort_date GROUP BY ALL"""

_POSITIONS = f"""{BASICS},
positioned AS (
    SELECT * FROM p WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND NOT (latitude = 0 AND longitude = 0)
)"""

POSITION_SPIKE_FILTER = f"""{_POSITIONS},
fixes AS (
    SELECT DISTINCT caid, utc_timestamp, latitude, longitude FROM positioned WHERE caid IS NOT NULL
),
hops AS (
    SELECT *,
        {distance_km_sql("lag(latitude) OVER w", "lag(longitude) OVER w", "latitude", "longitude")}
            AS km_in,
        {distance_km_sql("latitude", "longitude", "lead(latitude) OVER w", "lead(longitude) OVER w")}
            AS km_out,
        utc_timestamp - lag(utc_timestamp) OVER w AS gap_in,
        lead(utc_timestamp) OVER w - utc_timestamp AS gap_out
    FROM fixes WINDOW w AS (PARTITION BY caid ORDER BY utc_timestamp, latitude, longitude)
)
SELECT * EXCLUDE (gap_in, gap_out) FROM hops
WHERE km_in > greatest(1, 300 * gap_in / 3600) AND km_out > greatest(1, 300 * gap_out / 3600)"""

RADIUS_OF_GYRATION = f"""{_POSITIONS},
fixes AS (
    SELECT DISTINCT caid, week_start, utc_timestamp, latitude, longitude
    FROM positioned WHERE caid IS NOT NULL
),
distances AS (
    SELECT caid, week_start,
        {distance_km_sql("latitude", "longitude", "avg(latitude) OVER w", "avg(longitude) OVER w")} AS km
    FROM fixes WINDOW w AS (PARTITION BY caid, week_start)
)
SELECT caid, week_start, count(*) AS n_fixes,
    if(sqrt(avg(km * km)) < 0.001, 0, sqrt(avg(km * km))) AS radius_km
FROM distances GROUP BY ALL"""

GEOTAG_UNLOCATED_PINGS = f"""{_POSITIONS},
untagged AS (
    SELECT date, caid, utc_timestamp, latitude, longitude FROM positioned WHERE cvegeo IS NULL
),
edges AS (
    SELECT cvegeo, unnest(boundary[:-2]) AS a, unnest(boundary[2:]) AS b FROM census_zones
),
enclosing AS (
    SELECT latitude, longitude, cvegeo
    FROM (SELECT DISTINCT latitude, longitude FROM untagged)
    JOIN edges ON longitude >= least(a.lon, b.lon) AND longitude < greatest(a.lon, b.lon)
    WHERE latitude < a.lat + (longitude - a.lon) * (b.lat - a.lat) / nullif(b.lon - a.lon, 0)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT * FROM untagged
LEFT JOIN (SELECT latitude, longitude, min(cvegeo) AS cvegeo FROM enclosing GROUP BY ALL)
    USING (latitude, longitude)"""

_STAYS = f"""{BASICS},
cuts AS (
    SELECT *, (cvegeo = lag(cvegeo) OVER w AND utc_timestamp - lag(utc_timestamp) OVER w <= 43200)
        IS NOT TRUE AS cut
    FROM (SELECT DISTINCT caid, utc_timestamp, cvegeo FROM zoned WHERE caid IS NOT NULL)
    WINDOW w AS (PARTITION BY caid ORDER BY utc_timestamp, cvegeo)
),
pieces AS (
    SELECT *, sum(cut::INT) OVER (PARTITION BY caid ORDER BY utc_timestamp, cvegeo) AS piece
    FROM cuts
),
stays AS (
    SELECT caid, min(utc_timestamp) AS start_time, max(utc_timestamp) AS end_time, cvegeo,
        count(*) AS n_times
    FROM pieces GROUP BY caid, piece, cvegeo HAVING end_time - start_time > 300
)"""

STAY_EPISODES = f"{_STAYS} SELECT * FROM stays"

STAY_TO_STAY_TRIPS = f"""{_STAYS},
trips AS (
    SELECT epoch_ms(end_time * 1000)::DATE AS date, cvegeo AS source,
        lead(cvegeo) OVER w AS target, lead(start_time) OVER w - end_time AS seconds
    FROM stays WINDOW w AS (PARTITION BY caid ORDER BY start_time)
)
SELECT date, source, target, count(*) AS n_trips, avg(seconds) AS mean_seconds
FROM trips WHERE source <> target AND seconds <= 43200 GROUP BY ALL"""

FREQUENT_ROUTES = f"""{BASICS},
visits AS (
    SELECT * FROM located
    QUALIFY mun IS DISTINCT FROM lag(mun) OVER (PARTITION BY caid, date ORDER BY utc_timestamp, mun)
),
routes AS (
    SELECT caid, mun AS source, lead(mun) OVER w AS via, lead(mun, 2) OVER w AS target
    FROM visits WINDOW w AS (PARTITION BY caid, date ORDER BY utc_timestamp, mun)
)
SELECT source, via, target, count(*) AS n_occurrences, count(DISTINCT caid) AS n_devices
FROM routes WHERE target IS NOT NULL GROUP BY ALL HAVING n_devices >= 2"""

HOURLY_OCCUPANCY = f"""{BASICS},
covered AS (
    SELECT caid, mun, utc_timestamp, (floor(utc_timestamp / 3600)::BIGINT + k) * 3600 AS hour_time
    FROM located, range(6) hours(k) WHERE hour_time - utc_timestamp BETWEEN 0 AND 14399
)
SELECT hour_time, municipality, count(*) AS n_devices
FROM (
    SELECT hour_time, last(mun ORDER BY utc_timestamp, mun) AS municipality
    FROM covered GROUP BY hour_time, caid
) GROUP BY ALL"""

_HOMES = f"""{BASICS},
nights AS (SELECT * FROM p WHERE band_no IN (1, 6)),
homes AS (SELECT caid, place AS home FROM {most_frequent_place_sql("nights", "mun")})"""

PANEL_COVERAGE = f"""{_HOMES}
SELECT cve_mun_full, population, count(caid) AS n_residents,
    count(caid) * 1000 / nullif(population, 0) AS per_thousand
FROM municipalities LEFT JOIN homes ON home = cve_mun_full GROUP BY cve_mun_full, population"""

COMMUTING_MATRIX = f"""{_HOMES},
office AS (SELECT * FROM p WHERE band_no IN (3, 4) AND isodow(date) <= 5)
SELECT home, place AS workplace, count(*) AS n_devices,
    count(*) / sum(count(*)) OVER (PARTITION BY home) AS share
FROM homes JOIN {most_frequent_place_sql("office", "mun")} USING (caid) GROUP BY home, place"""

HOME_RELOCATIONS = f"""{_HOMES},
weekly AS {most_frequent_place_sql("nights", "mun", "caid, week_start")}
SELECT b.week_start, a.place AS old_home, b.place AS new_home, count(*) AS n_devices
FROM weekly a JOIN weekly b USING (caid)
WHERE b.week_start = a.week_start + 7 AND a.place <> b.place GROUP BY ALL"""

STAY_AT_HOME_SHARE = f"""{_HOMES},
days AS (
    SELECT date, caid, place[:5] AS municipality, bool_and(cvegeo = place) AS at_home
    FROM zoned JOIN {most_frequent_place_sql("nights", "cvegeo")} USING (caid) GROUP BY ALL
)
SELECT date, municipality, count(*) AS n_devices, count(*) FILTER (at_home) AS n_at_home,
    avg(at_home::INT) AS share
FROM days GROUP BY ALL"""

POPULATION_EXPANDED_FLOWS = f"""{_HOMES},
factors AS (
    SELECT date, caid, population / count(*) OVER (PARTITION BY date, home) AS factor
    FROM (SELECT DISTINCT date, caid FROM p) JOIN homes USING (caid)
    JOIN municipalities ON home = cve_mun_full WHERE population IS NOT NULL
)
SELECT date, source, target, count(*) AS n_moves, sum(factor) AS persons
FROM municipal_moves JOIN factors USING (date, caid) GROUP BY ALL"""

COLOCATION_MATRIX = f"""{_HOMES},
visits AS (
    SELECT DISTINCT cvegeo, floor(utc_timestamp / 3600) AS hour, caid, home
    FROM zoned JOIN homes USING (caid)
)
SELECT least(a.home, b.home) AS home_a, greatest(a.home, b.home) AS home_b,
    count(*) AS n_encounters
FROM visits a JOIN visits b USING (cvegeo, hour) WHERE a.caid < b.caid GROUP BY ALL"""

SUPPRESSED_OD_RELEASE = f"""{BASICS},
pools AS (
    SELECT date, band_no, source, 'other' AS target, sum(peso)::BIGINT AS pooled
    FROM flows WHERE peso < 5 GROUP BY ALL
)
SELECT * FROM flows WHERE peso >= 5
UNION ALL SELECT * FROM pools WHERE pooled >= 5
UNION ALL SELECT date, band_no, 'other', 'other', sum(pooled)::BIGINT
FROM pools WHERE pooled < 5 GROUP BY ALL HAVING sum(pooled) >= 5"""

APPROX_HEAVY_CORRIDORS = f"""{BASICS}
SELECT source, target, count(*) AS approx_moves FROM municipal_moves
GROUP BY ALL HAVING count(*) >= 0.002 * (SELECT count(*) FROM municipal_moves)"""

SCREENED_MUNICIPAL_NETWORK = f"""{BASICS},
trusted AS (FROM p SEMI JOIN (FROM ({DEVICE_ACTIVITY_SCREEN}) WHERE NOT suspect) USING (caid))
SELECT date, band_no, source, target, w FROM {network_sql("trusted", "mun")}"""

EDGE_WEIGHT_ERRORS = f"""{BASICS},
own AS (SELECT date, band_no, source, target, caid, count(*) AS n FROM municipal_moves GROUP BY ALL)
SELECT date, band_no, source, target, w,
    sqrt(sum(if(caid IS NULL, 0, n * n)) - sum(if(caid IS NULL, 0, n)) ** 2 / max(total_caid))
        * 1e6 / max(total_caid) AS standard_error,
    count(caid) AS n_movers, max(n) / sum(n) AS top_share
FROM municipal_network JOIN own USING (date, band_no, source, target) GROUP BY ALL"""

PING_ARRIVAL_DELAYS = """
WITH sent AS (
    SELECT make_date(year, month, day) AS sent_on, * FROM pings
    UNION ALL BY NAME SELECT delivered_at::DATE AS sent_on, * FROM late_pings
),
arrivals AS (
    SELECT min(sent_on) AS came, utc_timestamp FROM sent WHERE caid IS NOT NULL
    GROUP BY caid, utc_timestamp
    UNION ALL SELECT min(sent_on), utc_timestamp FROM sent WHERE caid IS NULL
    GROUP BY cve_ent, cve_mun, cvegeo, utc_timestamp
),
delays AS (
    SELECT to_timestamp(utc_timestamp)::DATE AS clock_date, (came - clock_date)::INT AS delay_days
    FROM arrivals
)
SELECT DISTINCT clock_date, delay_days,
    count(*) OVER (PARTITION BY clock_date, delay_days) AS n_pings,
    cume_dist() OVER (PARTITION BY clock_date ORDER BY delay_days) AS share_arrived
FROM delays"""

_CELLS = """
SELECT date, band_no, source, target, count(*) AS moves, 0 AS devices
FROM municipal_moves WHERE band_no IS NOT NULL GROUP BY ALL
UNION ALL SELECT date, 0, '', '', 0, total_caid FROM totals WHERE total_caid > 0"""

LATE_PING_IMPACT = f"""
SELECT date,
    coalesce(sum(a.devices), 0)::BIGINT AS devices_before,
    coalesce(sum(b.devices), 0)::BIGINT AS devices_after,
    coalesce(sum(a.moves), 0)::BIGINT AS moves_before,
    coalesce(sum(b.moves), 0)::BIGINT AS moves_after,
    count(*) FILTER (a.moves IS NULL AND b.moves > 0) AS n_added,
    count(*) FILTER (b.moves IS NULL) AS n_removed,
    count(*) FILTER (a.moves <> b.moves) AS n_changed
FROM ({BASICS} {_CELLS}) a
FULL JOIN ({BASICS_WITH_LATE_PINGS} {_CELLS}) b USING (date, band_no, source, target)
WHERE date IN (SELECT make_date(year, month, day) FROM late_pings) GROUP BY date"""

# Exact results used as ground truth for the approximate queries.

EXACT_ROLLING_DEVICES = f"""{BASICS},
seen AS (SELECT DISTINCT date, mun, caid FROM located)
SELECT days.date, mun AS municipality, count(DISTINCT caid) AS n_devices
FROM (SELECT DISTINCT date, mun FROM seen) days JOIN seen USING (mun)
WHERE days.date - seen.date BETWEEN 0 AND 6 GROUP BY ALL"""

EXACT_GAPS = f"""{BASICS}
SELECT date, dwell_time AS gap FROM municipal_pairs WHERE caid IS NOT NULL AND dwell_time > 0"""

EXACT_VISITOR_OVERLAP = f"""{BASICS},
visitors AS (
    SELECT *, count(*) OVER (PARTITION BY mun) AS n FROM (SELECT DISTINCT mun, caid FROM located)
)
SELECT a.mun AS mun_a, b.mun AS mun_b, count(*) / (a.n + b.n - count(*)) AS overlap
FROM visitors a JOIN visitors b USING (caid) WHERE a.mun < b.mun GROUP BY a.mun, b.mun, a.n, b.n"""

REIDENTIFICATION_RISK = f"""{BASICS},
places AS (
    SELECT level, caid, if(level = 'zone', cvegeo, mun) AS place, count(DISTINCT date) AS n_dates
    FROM p, (VALUES ('zone'), ('municipality')) levels(level)
    WHERE caid IS NOT NULL AND place IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT level, caid, list(place ORDER BY n_dates DESC, place) AS own FROM places GROUP BY ALL
),
crowds AS (
    SELECT level, n::INT AS n_places, count(*) OVER (PARTITION BY level, n, own[:n]) AS crowd
    FROM usual, range(1, 5) lengths(n)
)
SELECT level, n_places, count(*) AS n_devices, count(*) FILTER (crowd = 1) AS n_unique,
    count(*) FILTER (crowd < 5) AS n_below_five,
    list(crowd ORDER BY crowd)[(count(*) + 1) // 2] AS median_crowd
FROM crowds GROUP BY ALL"""

PROXIMITY_CONTACT_NETWORK = f"""{BASICS},
kept AS (
    FROM p WHERE caid IS NOT NULL AND latitude BETWEEN -90 AND 90
        AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
),
met AS (
    SELECT a.date, a.caid, count(DISTINCT b.caid) AS n, min(a.utc_timestamp) AS first_contact_time
    FROM kept a JOIN kept b ON a.date = b.date
    WHERE a.caid <> b.caid AND abs(a.utc_timestamp - b.utc_timestamp) <= 300
        AND {distance_km_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.1
    GROUP BY ALL
)
SELECT date, caid, coalesce(n, 0) AS n_contacts, first_contact_time
FROM (SELECT DISTINCT date, caid FROM kept) LEFT JOIN met USING (date, caid)"""

ZONE_CATCHMENTS = f"""{BASICS},
kept AS (FROM p SEMI JOIN census_zones USING (cvegeo) WHERE caid IS NOT NULL),
nights AS (FROM kept WHERE band_no IN (1, 6)),
visitors AS (
    SELECT z.cvegeo, place,
        {distance_km_sql("z.latitude", "z.longitude", "h.latitude", "h.longitude")} AS km
    FROM (SELECT DISTINCT caid, cvegeo FROM kept)
    JOIN {most_frequent_place_sql("nights", "cvegeo")} USING (caid)
    JOIN census_zones z USING (cvegeo) JOIN census_zones h ON h.cvegeo = place
    WHERE z.cvegeo <> place
)
SELECT cvegeo, count(*) AS n_visitors, count(DISTINCT place) AS n_home_zones,
    list(km ORDER BY km)[(count(*) + 1) // 2] AS p50_km,
    list(km ORDER BY km)[(9 * count(*) + 9) // 10] AS p90_km
FROM visitors GROUP BY ALL"""

ACTIVITY_HOTSPOTS = f"""{BASICS},
seen AS (SELECT DISTINCT band_no, cvegeo, caid, date FROM p WHERE caid IS NOT NULL),
visits AS (
    SELECT band_no, cvegeo, count(caid) AS n_visits
    FROM (SELECT band_no, cvegeo FROM bands, census_zones) LEFT JOIN seen USING (band_no, cvegeo)
    GROUP BY ALL
),
neighbours AS (
    SELECT a.cvegeo AS centre, b.cvegeo FROM census_zones a, census_zones b
    WHERE {distance_km_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 2
),
around AS (
    SELECT band_no, centre AS cvegeo, count(*) AS k, sum(n_visits)::BIGINT AS near_visits
    FROM neighbours JOIN visits USING (cvegeo) GROUP BY ALL
),
sums AS (
    SELECT band_no, count(*) AS n, sum(n_visits) AS t, sum(n_visits * n_visits) AS q
    FROM visits GROUP BY ALL
)
SELECT band_no, cvegeo, n_visits, k AS n_near, near_visits,
    if(k < n AND n * q > t * t,
        (n * near_visits - k * t) / sqrt((n * q - t * t) * k * (n - k) / (n - 1)), NULL) AS z_score
FROM visits JOIN around USING (band_no, cvegeo) JOIN sums USING (band_no)"""
