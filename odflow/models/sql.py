"""Matrix balancing and the models' inputs in plain SQL for DuckDB, to test the jobs against."""

from odflow.operators.sql import BASICS, distance_km_sql

OD_MATRIX_BALANCING = f"""{BASICS},
scaled AS (
    SELECT band_no, source, target, a.population AS of_source, b.population AS of_target,
        count(*) AS peso, count(*)::DOUBLE AS balanced, 0 AS step
    FROM endpoints
    JOIN municipalities a ON a.cve_mun_full = source
    JOIN municipalities b ON b.cve_mun_full = target
    WHERE a.population > 0 AND b.population > 0 GROUP BY ALL
    UNION ALL
    SELECT band_no, source, target, of_source, of_target, peso,
        balanced * if(step % 2 = 0, of_source, of_target)
            / sum(balanced) OVER (PARTITION BY band_no, if(step % 2 = 0, source, target)),
        step + 1
    FROM scaled WHERE step < 40
)
SELECT band_no, source, target, peso, balanced FROM scaled WHERE step = 40"""

GRAVITY_OBSERVATIONS = f"""{BASICS}
SELECT coalesce(n, 0) AS n_moves, a.population AS of_source, b.population AS of_target,
    {distance_km_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
FROM municipalities a
JOIN municipalities b ON (a.latitude, a.longitude) <> (b.latitude, b.longitude)
LEFT JOIN (SELECT source, target, count(*) AS n FROM municipal_moves GROUP BY ALL)
    ON source = a.cve_mun_full AND target = b.cve_mun_full
WHERE a.population > 0 AND b.population > 0"""

ENDPOINT_FLOWS_BETWEEN = f"{BASICS} SELECT * FROM flows WHERE source <> target"

HELD_OUT_MOVES = f"""{BASICS},
split AS (
    SELECT *, date > (SELECT max(date) - 7 FROM p) AS held_out
    FROM municipal_moves WHERE caid IS NOT NULL
),
commonest AS (
    SELECT source, target AS baseline FROM split WHERE NOT held_out GROUP BY source, target
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, target) = 1
)
SELECT date, caid, utc_timestamp, source, target, baseline
FROM split LEFT JOIN commonest USING (source) WHERE held_out"""

HELD_OUT_DEPARTURES = f"""{BASICS},
days AS (SELECT date, date >= max(date) OVER () - 6 AS held_out FROM active),
departures AS (SELECT * FROM municipal_moves JOIN days USING (date) WHERE band_no IS NOT NULL),
means AS (
    SELECT source, count(*) / (SELECT 6 * count(*) FROM days WHERE NOT held_out) AS baseline
    FROM departures WHERE NOT held_out GROUP BY source
)
SELECT date, band_no, source, count(target) AS actual, baseline
FROM (SELECT date, band_no, source, baseline FROM days, bands, means WHERE held_out)
LEFT JOIN departures USING (date, band_no, source) GROUP BY ALL"""

ZONE_VISITS = f"""{BASICS}
SELECT cvegeo, band_no, count(DISTINCT (date, caid)) AS n_visits
FROM zoned WHERE caid IS NOT NULL AND band_no IS NOT NULL GROUP BY ALL"""

ZONES_WITH_PINGS = """
SELECT cvegeo, count(*) AS n_pings, land_use
FROM census_zones JOIN pings USING (cvegeo) GROUP BY ALL"""
