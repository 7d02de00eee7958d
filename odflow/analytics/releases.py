"""Privacy-protected origin-destination matrices for external release."""

from __future__ import annotations

import math
import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.clock import DAY, second_of_day
from odflow.functions.draws import conceal_secret, keyed_uniform_draw
from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS
from odflow.operators.endpoints import count_endpoint_flows, hashed_device_endpoints
from odflow.operators.pings import SLICE_KEYS, located_device_tracks, decode_zone_ids
from odflow.sources.tables import create_small_df
from odflow.workspace import checkpoint

POOLED_LABEL = "other"


def suppress_small_cells(flows: DataFrame, min_devices: int = 5) -> DataFrame:
    """Pool or suppress endpoint flow cells with fewer than `min_devices` devices.

    Each source's small cells are pooled under the target `other`. Pools still below the threshold
    are then merged under the source `other`. Only that final pool can be suppressed.
    """
    meets_threshold = F.col("peso") >= min_devices
    for od_col in ("target", "source"):
        flows = (
            flows.withColumn(
                od_col, F.when(meets_threshold, F.col(od_col)).otherwise(POOLED_LABEL)
            )
            .groupBy(*SLICE_KEYS, "source", "target")
            .agg(F.sum("peso").alias("peso"))
        )
    return flows.filter(meets_threshold)


@dataclass(frozen=True)
class PrivacyBudget:
    """A differential privacy budget of (`epsilon`, `delta`) per device-day.

    A device contributes to at most `max_days` days of a release, so its total privacy loss is
    bounded by `max_days` times this budget. `epsilon` is split evenly between selecting the
    corridors to publish and adding noise to their daily counts.
    """

    epsilon: float = 1.0
    delta: float = 1e-5
    max_days: int = 14

    def __post_init__(self) -> None:
        if self.epsilon <= 0 or not 0 < self.delta < 0.5 or self.max_days < 1:
            raise ValueError(
                "a budget needs epsilon > 0, 0 < delta < 0.5 and max_days >= 1"
            )

    @property
    def decay(self) -> float:
        """The probability ratio P(k + 1) / P(k) of the geometric noise, for k >= 0."""
        return math.exp(-self.epsilon / 2)

    @property
    def threshold(self) -> int:
        """The smallest noisy count that a single device reaches with probability <= delta."""
        return 1 + math.ceil(math.log(self.delta * (1 + self.decay), self.decay))

    @property
    def noise_sd(self) -> float:
        """The standard deviation of the noise added to each count."""
        return math.sqrt(2 * self.decay) / (1 - self.decay)

    def noise(self, secret: Column, *cell_keys: str) -> Column:
        """Return deterministic two-sided geometric noise seeded by `secret` and `cell_keys`."""
        positive_draw, negative_draw = (
            F.floor(
                F.log(
                    self.decay,
                    keyed_uniform_draw(secret, F.lit(side), *map(F.col, cell_keys)),
                )
            )
            for side in ("up", "down")
        )
        return positive_draw - negative_draw


def bounded_contributions(pings: DataFrame, max_days: int, secret: Column) -> DataFrame:
    """Limit each device to one cell per day, on at most `max_days` randomly sampled days.

    The cell's source and target are the device's first and last municipality of the day.
    """
    tracks = located_device_tracks(pings).filter(second_of_day().between(0, DAY - 1))
    draw = keyed_uniform_draw(secret, F.lit("day"), F.col("device"), F.col("date"))
    rank = F.row_number().over(
        Window.partitionBy(*DEVICE_FINGERPRINT_COLUMNS).orderBy("draw", "date")
    )
    device_days = (
        hashed_device_endpoints(tracks, ["date"])
        .withColumn("draw", draw)
        .withColumn("turn", rank)
    )
    sampled = device_days.filter(F.col("turn") <= max_days)
    return decode_zone_ids(
        sampled.select("date", *DEVICE_FINGERPRINT_COLUMNS, "source", "target")
    )


def private_od_release(
    pings: DataFrame, budget: PrivacyBudget = PrivacyBudget(), secret: str | None = None
) -> DataFrame:
    """Build differentially private daily origin-destination matrices.

    The output columns are `date`, `source`, `target`, `noisy_devices` and `noise_sd`.

    The presence of a cell could itself identify an individual, so a corridor is published only if
    its noisy distinct device count over the whole period reaches the budget's threshold. Selected
    corridors appear on every date, even without traffic. All other corridors are pooled as `other`.
    The date range is assumed to be public. Negative noisy counts are clamped to 0.

    The noise is derived from `secret`, so a retried task cannot leak a second draw. A new secret is
    generated for each release unless one is given. It never appears in Spark plans or event logs.
    """
    secret_col = conceal_secret(pings.sparkSession, secret or secrets.token_hex(32))
    od_keys = ["source", "target"]
    cell_keys = ["date", "source", "target"]
    device_days = checkpoint(bounded_contributions(pings, budget.max_days, secret_col))
    corridors = device_days.groupBy(*od_keys).agg(
        F.count_distinct(*DEVICE_FINGERPRINT_COLUMNS).alias("n")
    )
    selected = corridors.filter(
        F.col("n") + budget.noise(secret_col, *od_keys) >= budget.threshold
    )

    flows = (
        count_endpoint_flows(device_days, ["date"])
        .join(selected, od_keys, "left")
        .withColumns(
            {
                key: F.when(F.col("n").isNull(), POOLED_LABEL).otherwise(F.col(key))
                for key in od_keys
            }
        )
        .groupBy(*cell_keys)
        .agg(F.sum("peso").alias("peso"))
    )
    pooled = create_small_df(
        pings.sparkSession,
        [(POOLED_LABEL, POOLED_LABEL)],
        "source string, target string",
    )
    noisy_count = F.greatest(
        F.coalesce("peso", F.lit(0)) + budget.noise(secret_col, *cell_keys), F.lit(0)
    )
    return (
        selected.select(*od_keys)
        .union(pooled)
        .withColumn(
            "dates", pings.agg(F.sequence(F.min("date"), F.max("date"))).scalar()
        )
        .withColumn("date", F.explode("dates"))
        .join(flows, cell_keys, "left")
        .select(
            *cell_keys,
            noisy_count.alias("noisy_devices"),
            F.lit(budget.noise_sd).alias("noise_sd"),
        )
    )
