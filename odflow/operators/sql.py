"""Reference SQL for the library's core concepts, written for DuckDB.

Each package's `sql.py` builds on these fragments to define a naive reference implementation that is
not meant to scale. The tests compare the output of the Spark jobs against those queries.
"""


def band_sql(second: str) -> str:
    """Build an expression that maps a second of the day to its band number."""
    return f"""CASE WHEN {second} <= 0 OR {second} >= 86400 THEN NULL
        WHEN {second} <= 6 * 3600 THEN 1 WHEN {second} <= 10 * 3600 THEN 2
        WHEN {second} <= 14 * 3600 THEN 3 WHEN {second} <= 17 * 3600 THEN 4
        WHEN {second} <= 21 * 3600 THEN 5 ELSE 6 END"""


def consecutive_pairs_sql(table: str, zone_col: str, scope: str = "date") -> str:
    """Build a subquery that adds the device's next zone and timestamp to each row of `table`."""
    return f"""(
        SELECT *, {zone_col} AS source, lead({zone_col}) OVER w AS target,
            lead(utc_timestamp) OVER w AS target_time,
            lead(utc_timestamp) OVER w - utc_timestamp AS dwell_time
        FROM {table}
        WINDOW w AS (PARTITION BY {scope}, caid ORDER BY utc_timestamp, {zone_col} NULLS LAST))"""


def network_sql(
    table: str,
    zone_col: str,
    scope: str = "date",
    banded: bool = True,
    dwell: str = "300",
) -> str:
    """Build a subquery that computes n_moves, total_caid and w for each edge from `table`."""
    band = ", band_no" if banded else ""
    return f"""(
        SELECT {scope}{band}, source, target, count(*) AS n_moves, total_caid,
            count(*) * 1e6 / total_caid AS w
        FROM {consecutive_pairs_sql(table, zone_col, scope)}
        JOIN (SELECT {scope}, count(DISTINCT caid) AS total_caid FROM {table} GROUP BY ALL)
            USING ({scope})
        WHERE source <> target AND dwell_time > {dwell} AND total_caid > 0
            {"AND band_no IS NOT NULL" if banded else ""}
        GROUP BY {scope}{band}, source, target, total_caid)"""


def most_frequent_place_sql(table: str, zone_col: str, keys: str = "caid") -> str:
    """Build a subquery that selects, per `keys`, the zone seen on the most distinct dates."""
    return f"""(
        SELECT {keys}, {zone_col} AS place FROM {table}
        WHERE caid IS NOT NULL AND {zone_col} IS NOT NULL
        GROUP BY {keys}, {zone_col}
        QUALIFY row_number() OVER (
            PARTITION BY {keys} ORDER BY count(DISTINCT date) DESC, {zone_col}) = 1)"""


def distance_km_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build an expression for the great-circle (haversine) distance in kilometres."""
    return f"""2 * 6371 * asin(sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))"""


BASICS = f"""
WITH RECURSIVE
bands(band_no, band) AS (VALUES
    (1, 'Madrugada'), (2, 'Mañana'), (3, 'MedioDia'), (4, 'Tarde'), (5, 'Noche'), (6, 'MediaNoche')
),
p AS (
    SELECT *, make_date(year, month, day) AS date,
        lpad(cve_ent::VARCHAR, 2, '0') || lpad(cve_mun::VARCHAR, 3, '0') AS mun,
        utc_timestamp - epoch(date)::BIGINT AS sec,
        date_trunc('week', date)::DATE AS week_start,
        {band_sql("sec")} AS band_no
    FROM pings
),
located AS (SELECT * FROM p WHERE caid IS NOT NULL AND mun IS NOT NULL),
banded AS (SELECT * FROM p WHERE mun IS NOT NULL AND band_no IS NOT NULL),
zoned AS (SELECT * FROM p WHERE cvegeo IS NOT NULL),
listed AS (SELECT * FROM p WHERE cvegeo IN (SELECT cvegeo FROM zone_list WHERE cvegeo <> '')),
morning AS (SELECT * FROM listed WHERE sec BETWEEN 6 * 3600 AND 10 * 3600),
areas AS (SELECT DISTINCT area, cvegeo FROM zone_list WHERE area IS NOT NULL AND cvegeo <> ''),
totals AS (SELECT date, count(DISTINCT caid) AS total_caid FROM p GROUP BY date),
active AS (SELECT date FROM totals WHERE total_caid > 0),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM p
),
municipal_pairs AS {consecutive_pairs_sql("p", "mun")},
municipal_moves AS (SELECT * FROM municipal_pairs WHERE source <> target AND dwell_time > 300),
municipal_network AS {network_sql("p", "mun")},
zone_pairs AS {consecutive_pairs_sql("zoned", "cvegeo")},
zone_moves AS (SELECT * FROM zone_pairs WHERE source <> target AND dwell_time > 300),
endpoints AS (
    SELECT date, band_no, caid,
        first(mun ORDER BY utc_timestamp, mun) AS source,
        last(mun ORDER BY utc_timestamp, mun) AS target,
        min(utc_timestamp) AS first_time, max(utc_timestamp) AS last_time, count(*) AS n_pings
    FROM banded WHERE caid IS NOT NULL GROUP BY ALL
),
flows AS (SELECT date, band_no, source, target, count(*) AS peso FROM endpoints GROUP BY ALL),
observed AS (SELECT DISTINCT date, band_no, mun FROM banded),
matrix AS (
    SELECT date, band_no, source, target, coalesce(peso, 0) AS peso
    FROM (SELECT date, band_no, mun AS source FROM observed)
    JOIN (SELECT date, band_no, mun AS target FROM observed) USING (date, band_no)
    LEFT JOIN flows USING (date, band_no, source, target)
)"""

BASICS_WITH_LATE_PINGS = BASICS.replace(
    "FROM pings", "FROM (FROM pings UNION ALL BY NAME FROM late_pings)"
)
