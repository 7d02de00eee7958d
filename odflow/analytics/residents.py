"""Home and workplace inference, and residence-based metrics.

A device's home is the location where it is seen at night on the most distinct dates. Its workplace
is inferred the same way from weekday office hours. Counting dates rather than pings prevents one
high-volume night from dominating the result. Ties are broken by the smallest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.clock import (
    BANDS,
    HOUR,
    ClockRange,
    floor_time,
    is_weekend,
    second_of_day,
    week_start,
)
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.functions.keys import municipality_of
from odflow.operators.gram import column_products
from odflow.operators.pings import (
    drop_anonymous,
    located_device_tracks,
    municipal_tracks,
    decode_zone_ids,
    zone_tracks,
)
from odflow.operators.skew import DeviceSkew, join_by_device, measure_skew
from odflow.operators.tally import attach_device_total, tally
from odflow.operators.transitions import (
    DWELL_SECONDS,
    is_last_ping,
    is_move,
    moves_and_last_pings,
)

OFFICE_HOURS = ClockRange("office hours", "10:00:01", "17:00:00")


def at_night() -> Column:
    """Return whether a ping falls in the first or last time band of its date."""
    second = second_of_day()
    return BANDS[0].contains(second) | BANDS[-1].contains(second)


def _most_frequent(condition: Column | None = None) -> Column:
    """Aggregate to a struct containing the `zone` with the highest `n_dates`.

    If `condition` is given, only matching rows are considered.
    """
    sort_key = F.struct((-F.col("n_dates")).alias("order"), "zone")
    return F.min(sort_key if condition is None else F.when(condition, sort_key))


def _count_dates_per_zone(tracks: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    grouped = with_device(tracks).groupBy(
        *DEVICE_FINGERPRINT_COLUMNS, *group_keys, "zone"
    )
    return decode_zone_ids(
        grouped.agg(F.count_distinct("date").alias("n_dates")), ["zone"]
    )


def infer_homes(tracks: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Infer `home` per device fingerprint and `group_keys` from tracks with a device and a zone."""
    nights = _count_dates_per_zone(tracks.filter(at_night()), group_keys)
    return nights.groupBy(*DEVICE_FINGERPRINT_COLUMNS, *group_keys).agg(
        _most_frequent()["zone"].alias("home")
    )


def home_municipalities(pings: DataFrame) -> DataFrame:
    """Infer the `home` municipality of each device with at least one located night-time ping."""
    return infer_homes(located_device_tracks(pings))


def panel_coverage(pings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute resident devices per thousand inhabitants for each row of `municipalities`."""
    residents = (
        home_municipalities(pings).groupBy(F.col("home").alias("cve_mun_full")).count()
    )
    return (
        municipalities.join(residents, "cve_mun_full", "left")
        .select(
            "cve_mun_full",
            "population",
            F.coalesce("count", F.lit(0)).alias("n_residents"),
        )
        .withColumn(
            "per_thousand", F.try_divide(F.col("n_residents") * 1000, "population")
        )
    )


def commuting_matrix(pings: DataFrame) -> DataFrame:
    """Count devices by home and work municipality, with each pair's share of the home total."""
    is_work_time = OFFICE_HOURS.contains(second_of_day()) & ~is_weekend()
    is_night = F.col("night")
    tracks = (
        located_device_tracks(pings)
        .withColumn("night", at_night())
        .filter(is_night | is_work_time)
    )
    share = F.col("n_devices") / F.sum("n_devices").over(Window.partitionBy("home"))
    return (
        _count_dates_per_zone(tracks, ["night"])
        .groupBy(*DEVICE_FINGERPRINT_COLUMNS)
        .agg(
            _most_frequent(is_night)["zone"].alias("home"),
            _most_frequent(~is_night)["zone"].alias("workplace"),
        )
        .dropna()
        .groupBy("home", "workplace")
        .agg(F.count("*").alias("n_devices"))
        .withColumn("share", share)
    )


def home_relocations(pings: DataFrame) -> DataFrame:
    """Count devices whose home municipality changed from the previous week."""
    tracks = located_device_tracks(pings).withColumn("week_start", week_start())
    device_window = Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS).orderBy(
        "week_start"
    )
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(device_window)) == 7
    )
    return (
        infer_homes(tracks, ["week_start"])
        .withColumn(
            "old_home", F.when(is_consecutive_week, F.lag("home").over(device_window))
        )
        .filter(F.col("old_home") != F.col("home"))
        .groupBy("week_start", "old_home", F.col("home").alias("new_home"))
        .agg(F.count("*").alias("n_devices"))
    )


def stay_at_home_share(pings: DataFrame) -> DataFrame:
    """Compute each municipality's daily share of resident devices seen only in their home zone."""
    # Pre-aggregate to one row per device, date and zone, regardless of ping volume.
    visits = (
        with_device(zone_tracks(drop_anonymous(pings)))
        .groupBy(*DEVICE_FINGERPRINT_COLUMNS, "date", "zone")
        .agg(F.max(at_night()).alias("night"))
        .repartition(*DEVICE_FINGERPRINT_COLUMNS)
    )
    n_nights = F.count_if("night").over(
        Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS, "zone")
    )
    home = _most_frequent(F.col("night")).over(
        Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS)
    )
    return (
        visits.withColumn("n_dates", n_nights)
        .withColumn("home", home["zone"])
        .dropna(subset="home")
        .groupBy(*DEVICE_FINGERPRINT_COLUMNS, "date", "home")
        .agg(F.every(F.col("zone") == F.col("home")).alias("at_home"))
        .groupBy("date", municipality_of("home").alias("municipality"))
        .agg(F.count("*").alias("n_devices"), F.count_if("at_home").alias("n_at_home"))
        .withColumn("share", F.col("n_at_home") / F.col("n_devices"))
    )


def population_expanded_flows(
    pings: DataFrame, municipalities: DataFrame, dwell: int = DWELL_SECONDS
) -> DataFrame:
    """Scale daily municipal moves to population-level estimates in `persons`.

    Each device is weighted by its home municipality's population divided by the number of that
    municipality's resident devices active on the date. Devices whose home has no known population
    are excluded.
    """
    group_keys = ["date", "home"]
    transitions = moves_and_last_pings(
        municipal_tracks(drop_anonymous(pings)), dwell=dwell
    )
    with_home = transitions.join(
        home_municipalities(pings), list(DEVICE_FINGERPRINT_COLUMNS)
    )
    counts = tally(with_home, group_keys, is_move(dwell), is_last_ping())
    populations = municipalities.select(
        F.col("cve_mun_full").alias("home"), "population"
    ).dropna()
    weighted_moves = F.col("n_moves") * (F.col("population") / F.col("total_caid"))
    return (
        attach_device_total(
            counts.counts(), counts.totals().join(populations, "home"), group_keys
        )
        .groupBy("date", "source", "target")
        .agg(F.sum("n_moves").alias("n_moves"), F.sum(weighted_moves).alias("persons"))
    )


def colocation_matrix(pings: DataFrame, skew: DeviceSkew | None = None) -> DataFrame:
    """Count encounters between residents of each municipality pair, with `home_a` <= `home_b`.

    Two devices have one encounter for each hour and census zone in which both are seen. Device
    pairs are never materialised: a zone-hour with m residents of one municipality and n of another
    contributes m * n encounters between them, and n * (n - 1) / 2 within the latter.
    """
    hour = floor_time(F.col("utc_timestamp"), HOUR).alias("hour")
    tracks = with_device(zone_tracks(drop_anonymous(pings)))
    visits = tracks.select(*DEVICE_FINGERPRINT_COLUMNS, "zone", hour).distinct()
    n = F.col("count")
    occupancy = (
        join_by_device(visits, home_municipalities(pings), skew or measure_skew(pings))
        .groupBy("zone", "hour", "home")
        .count()
    )
    cross_home = column_products(occupancy, ["zone", "hour"], "home", n, diagonal=False)
    same_home = (
        occupancy.filter(n > 1)
        .groupBy("home")
        .agg(F.sum(F.shiftright(n * (n - 1), 1)).alias("n"))
    )
    encounters = cross_home.select("a", "b", "dot").union(
        same_home.select("home", "home", "n")
    )
    return encounters.toDF("home_a", "home_b", "n_encounters")
