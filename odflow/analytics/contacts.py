"""Contact networks based on spatiotemporal proximity of devices, e.g. for exposure studies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS, with_device
from odflow.functions.geo import has_position
from odflow.operators.pings import drop_anonymous
from odflow.operators.proximity import join_nearby
from odflow.workspace import checkpoint_and_release

# Time slots per join period. The last slot of each period is also replicated into the next period.
SLOTS_PER_PERIOD = 6


def _filter_positioned_pings(pings: DataFrame) -> DataFrame:
    return drop_anonymous(pings).filter(has_position())


def _select_device_dates(pings: DataFrame) -> DataFrame:
    return _filter_positioned_pings(pings).select("date", "caid")


def contact_network(
    pings: DataFrame,
    metres: float = 100,
    seconds: int = 300,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return one row per date and contact pair, with `caid_a` < `caid_b`.

    Two devices are contacts if they have pings on the same date at most `metres` and `seconds`
    apart. `first_time_a` and `first_time_b` are the timestamps of each device's earliest such ping.

    Pings are grouped by device, position and time slot of length `seconds` before the join, so
    duplicate pings and stationary devices do not cause join fan-out. Devices are shuffled as
    fingerprints, and ids are joined back onto the final pairs only. Pass `seen`, a table of each
    `date` and `caid` with a position, to avoid rescanning the pings for the ids.
    """
    slots_df = _group_pings_by_slot(
        with_device(_filter_positioned_pings(pings)), seconds
    )
    # Release the slot shuffle files: they dominate disk usage and the id lookup does not need them.
    pairs_df = checkpoint_and_release(_find_contact_pairs(slots_df, metres, seconds))
    seen = _select_device_dates(pings) if seen is None else seen
    ids_df = with_device(seen.select("caid").distinct())
    for side in "ab":
        join_keys = [f"{name}_{side}" for name in DEVICE_FINGERPRINT_COLUMNS]
        pairs_df = pairs_df.join(ids_df.toDF(f"caid_{side}", *join_keys), join_keys)
    endpoints = F.sort_array(_pair_endpoints())
    return pairs_df.select(
        "date",
        *(endpoints[i]["caid"].alias(f"caid_{side}") for i, side in enumerate("ab")),
        *(
            endpoints[i]["time"].alias(f"first_time_{side}")
            for i, side in enumerate("ab")
        ),
    )


def _group_pings_by_slot(pings: DataFrame, seconds: int) -> DataFrame:
    """Collect sorted `times` per device, position and time slot, with one row per join `period`."""
    slot = F.floor(F.col("utc_timestamp") / max(seconds, 1)).alias("slot")
    grouped = pings.groupBy(
        *DEVICE_FINGERPRINT_COLUMNS, "date", slot, "latitude", "longitude"
    )
    grouped = grouped.agg(F.sort_array(F.collect_set("utc_timestamp")).alias("times"))
    periods = F.sequence(
        *(F.floor((F.col("slot") + offset) / SLOTS_PER_PERIOD) for offset in (0, 1))
    )
    return grouped.withColumn("period", F.explode(periods)).drop("slot")


def _find_contact_pairs(slots_df: DataFrame, metres: float, seconds: int) -> DataFrame:
    """Return distinct pairs per date, with each device's fingerprint and first contact time."""

    def first_contact_time(times_col: str, other_times_col: str) -> Column:
        # The other device's pings share one slot, so their match intervals merge into one range.
        earliest = F.array_min(other_times_col) - seconds
        latest = F.array_max(other_times_col) + seconds
        return F.array_min(
            F.filter(times_col, lambda time: time.between(earliest, latest))
        )

    is_close_in_time = F.array_min("other_times") - F.array_max("times") <= seconds
    is_close_in_time &= F.array_min("times") - F.array_max("other_times") <= seconds
    is_ordered = F.expr("device < other_device")
    is_ordered |= F.expr("device = other_device and device_check < other_device_check")
    pairs_df = join_nearby(
        slots_df,
        slots_df,
        metres / 1000,
        ["date", "period"],
        is_ordered & is_close_in_time,
    )
    return pairs_df.groupBy(
        *(F.col(name).alias(f"{name}_a") for name in DEVICE_FINGERPRINT_COLUMNS),
        *(
            F.col(f"other_{name}").alias(f"{name}_b")
            for name in DEVICE_FINGERPRINT_COLUMNS
        ),
        "date",
    ).agg(
        F.min(first_contact_time("times", "other_times")).alias("first_time_a"),
        F.min(first_contact_time("other_times", "times")).alias("first_time_b"),
    )


def _pair_endpoints() -> Column:
    """Build an array of structs with the `caid` and first contact `time` of each side of a pair."""
    endpoints = [
        F.struct(
            F.col(f"caid_{side}").alias("caid"),
            F.col(f"first_time_{side}").alias("time"),
        )
        for side in "ab"
    ]
    return F.array(*endpoints)


def contacts_per_device(
    pings: DataFrame, network: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Return `n_contacts` and `first_contact_time` for each date and `caid` with a position.

    Pass `seen`, a table of those dates and ids, to avoid scanning the pings.
    """
    seen = _select_device_dates(pings) if seen is None else seen
    contacts_df = network.select("date", F.inline(_pair_endpoints()))
    all_devices_df = contacts_df.unionByName(seen, allowMissingColumns=True)
    return all_devices_df.groupBy("date", "caid").agg(
        F.count("time").alias("n_contacts"), F.min("time").alias("first_contact_time")
    )


def write_contact_network(
    pings: DataFrame, output_path: str, **thresholds
) -> DataFrame:
    """Write `contact_network` to a new date-partitioned table and return `contacts_per_device`."""
    device_dates_df = checkpoint_and_release(_select_device_dates(pings).distinct())
    network_df = contact_network(pings, seen=device_dates_df, **thresholds)
    network_df.hint("rebalance", "date").write.parquet(output_path, partitionBy="date")
    written_df = pings.sparkSession.read.schema(network_df.schema).parquet(output_path)
    return contacts_per_device(pings, written_df, device_dates_df)
