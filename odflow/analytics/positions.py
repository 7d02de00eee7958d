"""Raw coordinate analysis: position outlier removal and radius of gyration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.filesystem import Folder
from odflow.functions.clock import HOUR, week_start
from odflow.functions.fingerprints import (
    DEVICE_FINGERPRINT_COLUMNS,
    with_device,
    without_caid,
)
from odflow.functions.geo import great_circle_km, has_position
from odflow.operators.membership import (
    MAYBE_MATCH_COLUMN,
    anti_join_keys,
    flag_possible_matches,
)
from odflow.operators.pings import drop_anonymous
from odflow.operators.skew import DeviceSkew, join_by_device, measure_skew
from odflow.operators.trajectories import with_next
from odflow.sinks.archive import append_pings, append_unmarked
from odflow.workspace import checkpoint

FIX_COLUMNS = ("caid", "utc_timestamp", "latitude", "longitude")
MIN_RADIUS_KM = 0.001


def position_spikes(
    pings: DataFrame,
    max_kmh: float = 300.0,
    min_km: float = 1.0,
    load: DeviceSkew | None = None,
    named: bool = True,
) -> DataFrame:
    """Find position fixes whose inbound and outbound speeds both exceed `max_kmh`.

    Displacements of up to `min_km` are ignored as positioning noise. Each fix is evaluated once,
    against its original neighbours. Returns the fix columns, `km_in` and `km_out`. If `named` is
    false, the device fingerprint replaces `caid`, which avoids a scan to look up the ids.
    """
    lead_columns = {name: f"next_{name}" for name in FIX_COLUMNS[1:]}
    km = great_circle_km("latitude", "longitude", "next_latitude", "next_longitude")
    seconds = F.col("next_utc_timestamp") - F.col("utc_timestamp")
    exceeds_max_speed = (km > min_km) & (km > max_kmh * seconds / HOUR)
    # Duplicate fixes are zero distance apart, so there is no need to deduplicate first.
    fixes_df = drop_anonymous(pings).filter(has_position())
    load = load or measure_skew(pings)
    jumps_df = with_next(
        without_caid(fixes_df), [], lead_columns, load, exceeds_max_speed
    )

    null_km = F.lit(None).cast("double")
    start_fix = F.struct(
        *lead_columns, null_km.alias("km_in"), F.col("km").alias("km_out")
    )
    end_columns = [
        F.col(lead_name).alias(name) for name, lead_name in lead_columns.items()
    ]
    end_fix = F.struct(
        *end_columns, F.col("km").alias("km_in"), null_km.alias("km_out")
    )
    spikes_df = (
        jumps_df.withColumn("km", km)
        .select(*DEVICE_FINGERPRINT_COLUMNS, F.inline(F.array(start_fix, end_fix)))
        .groupBy(*DEVICE_FINGERPRINT_COLUMNS, *lead_columns)
        .agg(F.max("km_in").alias("km_in"), F.max("km_out").alias("km_out"))
        .dropna(subset=["km_in", "km_out"])
    )
    return (
        _with_device_ids(spikes_df, fixes_df.select("caid").distinct(), load)
        if named
        else spikes_df
    )


def _with_device_ids(
    spikes_df: DataFrame, ids_df: DataFrame, load: DeviceSkew
) -> DataFrame:
    return join_by_device(spikes_df, with_device(ids_df), load).select(
        *FIX_COLUMNS, "km_in", "km_out"
    )


def _key_by_fix(pings: DataFrame) -> DataFrame:
    """Nest each row in a `ping` struct, keyed by its fix columns and device fingerprint."""
    return with_device(pings.select(*FIX_COLUMNS, F.struct("*").alias("ping")))


def remove_position_spikes(
    pings: DataFrame, root: str, load: DeviceSkew | None = None, **thresholds
) -> DataFrame:
    """Write all pings except the `position_spikes` to a new archive, and return the spikes.

    The initial write stages candidate spikes separately. Only those rows are reread, to append the
    false positives and to look up the device ids of the spikes.
    """
    if Folder(pings.sparkSession, root).exists():
        raise FileExistsError(f"{root} exists already")
    load = load or measure_skew(pings)
    spikes_df = checkpoint(position_spikes(pings, load=load, named=False, **thresholds))
    keys_df = spikes_df.select(*DEVICE_FINGERPRINT_COLUMNS, *FIX_COLUMNS[1:])
    n_keys = spikes_df.count()
    flagged_df = flag_possible_matches(_key_by_fix(pings), keys_df, n_keys)
    with append_unmarked(
        flagged_df.select("ping.*", MAYBE_MATCH_COLUMN), MAYBE_MATCH_COLUMN, root
    ) as candidates_df:
        false_positives_df = anti_join_keys(
            _key_by_fix(candidates_df), keys_df, n_keys, all_doubtful=True
        )
        append_pings(false_positives_df.select("ping.*"), root)
        return _with_device_ids(
            spikes_df, checkpoint(candidates_df.select("caid").distinct()), load
        )


def radius_of_gyration(pings: DataFrame, load: DeviceSkew | None = None) -> DataFrame:
    """Compute the RMS distance of distinct fixes from their centroid, per device and week."""
    load = load or measure_skew(pings)
    group_keys = ["caid", "week_start"]
    salt = F.coalesce(load.segment(), F.lit(0))
    fixes_df = (
        with_device(drop_anonymous(pings))
        .filter(has_position())
        .select(*FIX_COLUMNS, week_start().alias("week_start"), salt.alias("part"))
    )
    # All steps below reuse one shuffle by device and week, salted by minute for skewed devices.
    fixes_df = (
        (fixes_df.distinct() if load.has_bursts else fixes_df)
        .repartition(*group_keys, "part")
        .distinct()
    )

    def weekly_mean(column: str) -> Column:
        window = Window.partitionBy(*group_keys)
        return F.sum(F.sum(column)).over(window) / F.sum(F.count("*")).over(window)

    centroids_df = fixes_df.groupBy(*group_keys, "part").agg(
        weekly_mean("latitude").alias("centre_lat"),
        weekly_mean("longitude").alias("centre_lon"),
    )
    km = great_circle_km("latitude", "longitude", "centre_lat", "centre_lon")
    radius = F.sqrt(F.avg(F.pow(km, 2)))
    return (
        fixes_df.join(centroids_df.hint("shuffle_hash"), [*group_keys, "part"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_fixes"),
            F.when(radius < MIN_RADIUS_KM, 0.0).otherwise(radius).alias("radius_km"),
        )
    )
