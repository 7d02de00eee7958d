"""DuckDB reference queries used to test the jobs' outputs and reports."""

from odflow.operators.sql import BASICS, BASICS_WITH_LATE_PINGS, network_sql
from odflow.plans.sql import DENSIFY_MATRIX, REQUESTED_PINGS

ENDPOINT_OD_MATRIX = DENSIFY_MATRIX

WINDOW_OD_NETWORK = f"""{BASICS}
SELECT date, source, target, w FROM {network_sql("morning", "cvegeo", banded=False)}"""

ZONE_BAND_OD_NETWORK = f"""{BASICS}
SELECT date, band, source, target, w
FROM {network_sql("listed", "cvegeo")} JOIN bands USING (band_no)"""

MUNICIPAL_BAND_OD_NETWORK = f"""{BASICS}
SELECT date, band, source, target, w FROM municipal_network JOIN bands USING (band_no)"""

ENDPOINT_OD_BACKFILL = f"""{BASICS}
SELECT date, if(total_caid IS NULL, 'missing', 'ok') AS status,
    if(total_caid IS NULL, 0, 6) AS n_files,
    count(peso) AS n_rows, coalesce(sum(peso), 0)::BIGINT AS total_peso
FROM calendar LEFT JOIN totals USING (date) LEFT JOIN matrix USING (date) GROUP BY ALL"""

NETWORK_EXPORT_RESUME = f"""{BASICS}
SELECT date, band,
    printf('nacional_od_municipio_all_%s_%s.csv', strftime(date, '%Y_%m_%d'), band) AS file_name,
    count(w) AS n_edges
FROM (SELECT * FROM active, bands) LEFT JOIN municipal_network USING (date, band_no) GROUP BY ALL"""

LATE_DAY_RERUN = f"""{BASICS_WITH_LATE_PINGS}
SELECT date, band, source, target, w,
    date IN (SELECT make_date(year, month, day) FROM late_pings) AS rerun
FROM municipal_network JOIN bands USING (band_no)"""

LATE_PING_UPSERT = """
WITH winners AS (
    SELECT * FROM late_pings WHERE caid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day, caid, utc_timestamp
        ORDER BY delivered_at DESC, cvegeo DESC NULLS LAST, cve_ent DESC NULLS LAST,
            cve_mun DESC NULLS LAST) = 1
)
SELECT make_date(year, month, day) AS date, caid, utc_timestamp, cve_ent, cve_mun, cvegeo,
    delivered_at
FROM (
    FROM pings ANTI JOIN winners USING (year, month, day, caid, utc_timestamp)
    UNION ALL BY NAME FROM winners
)"""

WINDOW_REQUEST_NETWORKS = f"""{REQUESTED_PINGS}
SELECT request_id, source, target, w
FROM {network_sql("requested", "cvegeo", "request_id", banded=False, dwell="dwell")}"""

PING_ARCHIVE_LOAD = f"""{BASICS},
different AS (SELECT date, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM p) GROUP BY date)
SELECT date, count(sec) AS n_rows, count(sec) - coalesce(max(n_distinct), 0) AS n_repeats,
    count(sec) FILTER (caid IS NULL) AS n_no_caid,
    count(sec) FILTER (mun IS NULL) AS n_no_municipality,
    count(sec) FILTER (cvegeo IS NULL) AS n_no_zone,
    count(sec) FILTER (cvegeo[:5] <> mun) AS n_mismatch,
    count(sec) FILTER (sec < 0 OR sec >= 86400) AS n_other_day,
    count(sec) FILTER (sec = 0) AS n_midnight
FROM calendar LEFT JOIN p USING (date) LEFT JOIN different USING (date) GROUP BY date"""

ZONE_LIST_AUDIT = f"""{BASICS}
SELECT cvegeo, n_entries, cvegeo IN (SELECT cvegeo FROM census_zones) AS in_catalogue,
    count(date) AS n_pings, count(DISTINCT caid) AS n_devices, count(DISTINCT date) AS n_dates
FROM (SELECT cvegeo, count(*) AS n_entries FROM zone_list WHERE cvegeo <> '' GROUP BY cvegeo)
LEFT JOIN p USING (cvegeo) GROUP BY cvegeo, n_entries"""

LOAD_ZONE_LIST = f"SELECT cvegeo, n_pings FROM ({ZONE_LIST_AUDIT})"

SCAN_DATE_RANGE = (
    f"{BASICS} SELECT date, caid, utc_timestamp, cve_ent, cve_mun, cvegeo FROM p"
)

SCAN_DAY = SCAN_DATE_RANGE

WRITE_MATRIX_CSV = f"""{BASICS}
SELECT date, lower(band) AS band,
    printf('red_municipal_%s_%s.csv', lower(band), strftime(date, '%Y_%m_%d')) AS file_name,
    count(peso) AS n_rows
FROM (SELECT * FROM totals, bands) LEFT JOIN matrix USING (date, band_no) GROUP BY ALL"""

WRITE_BAND_CSV = (
    f"SELECT date, band, file_name, n_edges AS n_rows FROM ({NETWORK_EXPORT_RESUME})"
)

WRITE_WINDOW_CSV = f"""{BASICS}
SELECT date, '06:00-10:00' AS band,
    strftime(date, 'od_cvegeo_%Y_%m_%d_06_00_10_00.csv') AS file_name, count(w) AS n_rows
FROM (SELECT DISTINCT date FROM morning WHERE caid IS NOT NULL)
LEFT JOIN {network_sql("morning", "cvegeo", banded=False)} USING (date) GROUP BY ALL"""
