"""DuckDB reference queries for the graph metrics, used to test the Spark jobs."""

from odflow.operators.sql import BASICS

ZONE_MOVES = f"""{BASICS}
SELECT date, band_no, source, target, utc_timestamp, target_time FROM zone_moves"""

_LINKS = f"""{BASICS},
links AS (
    SELECT source, target, quantile_disc(dwell_time, 0.5) AS seconds
    FROM municipal_moves GROUP BY ALL
)"""

MEDIAN_LINKS = f"{_LINKS} SELECT * FROM links"

DAILY_NETWORK_STRUCTURE = f"""{BASICS},
edges AS (SELECT DISTINCT date, source, target FROM zone_moves),
neighbours AS (SELECT * FROM edges UNION SELECT date, target, source FROM edges),
mutual AS (SELECT * FROM edges INTERSECT SELECT date, target, source FROM edges),
triangles AS (
    SELECT date, count(*) // 6 AS n
    FROM neighbours x JOIN neighbours y USING (date) JOIN neighbours z USING (date)
    WHERE x.target = y.source AND y.target = z.source AND z.target = x.source GROUP BY date
),
degrees AS (SELECT date, count(*) AS k FROM neighbours GROUP BY date, source)
SELECT date, count(*) AS n_zones,
    (SELECT count(*) FROM edges WHERE date = degrees.date) AS n_edges,
    (SELECT count(*) FROM mutual WHERE date = degrees.date) AS n_reciprocal,
    coalesce(n, 0) AS n_triangles,
    3 * coalesce(n, 0) / nullif(sum(k * (k - 1) / 2), 0) AS transitivity
FROM degrees LEFT JOIN triangles USING (date) GROUP BY date, n"""

ZONE_NETWORK_BACKBONE = f"""{BASICS}
SELECT *, least(
    pow(1 - n_moves / sum(n_moves) OVER leaving, count(*) OVER leaving - 1),
    pow(1 - n_moves / sum(n_moves) OVER arriving, count(*) OVER arriving - 1)) AS p_value
FROM (SELECT source, target, count(*) AS n_moves FROM zone_moves GROUP BY ALL)
WINDOW leaving AS (PARTITION BY source), arriving AS (PARTITION BY target)
QUALIFY p_value < 0.2"""

DAILY_ZONE_COMPONENTS = f"""{BASICS},
neighbours AS (
    SELECT date, source, target FROM zone_moves UNION SELECT date, target, source FROM zone_moves
),
reached(date, root, cvegeo) AS (
    SELECT date, source, source FROM neighbours
    UNION
    SELECT date, root, target FROM reached JOIN neighbours USING (date)
    WHERE source = cvegeo AND target > root
)
SELECT *, count(*) OVER (PARTITION BY date, component) AS n_zones
FROM (SELECT date, cvegeo, min(root) AS component FROM reached GROUP BY ALL)"""

DOMINANT_FLOW_REGIONS = f"""{BASICS},
ends AS (SELECT source, target FROM zone_moves UNION ALL SELECT target, source FROM zone_moves),
strengths AS (SELECT source AS cvegeo, count(*) AS strength FROM ends GROUP BY ALL),
parents AS (
    SELECT own.cvegeo, own.strength,
        if(other.strength > own.strength, other.cvegeo, NULL) AS parent
    FROM (SELECT source, target, count(*) AS link FROM ends GROUP BY ALL)
    JOIN strengths own ON own.cvegeo = source JOIN strengths other ON other.cvegeo = target
    QUALIFY row_number() OVER (
        PARTITION BY source ORDER BY link DESC, other.strength DESC, target) = 1
),
regions AS (
    SELECT *, cvegeo AS centre, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT parents.*, centre, depth + 1 FROM regions JOIN parents ON parents.parent = regions.cvegeo
)
SELECT * FROM regions"""

TEMPORAL_REACH = f"""{BASICS},
legs AS MATERIALIZED (SELECT date, source, target, utc_timestamp, target_time FROM zone_moves),
origins AS (
    SELECT date, source FROM legs GROUP BY date, source
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, source) = 1
),
chains(date, cvegeo, origin, arrival) AS (
    SELECT date, target, source, target_time FROM legs JOIN origins USING (date, source)
    UNION
    SELECT date, target, origin, target_time FROM chains JOIN legs USING (date)
    WHERE source = cvegeo AND utc_timestamp >= arrival
)
SELECT date, cvegeo, origin, min(arrival) AS arrival_time
FROM chains WHERE cvegeo <> origin GROUP BY ALL"""
