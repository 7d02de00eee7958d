"""Models that predict a held-out final week from the preceding days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.clock import explode_bands, is_weekend
from odflow.operators.pings import SLICE_KEYS, drop_anonymous, municipal_tracks
from odflow.operators.tally import Tally
from odflow.operators.transitions import DWELL_SECONDS, is_move, pair_with_next_ping
from odflow.workspace import checkpoint

MOVE_COLUMNS = ("date", "caid", "utc_timestamp", "source", "target")
DAY_TYPE_AND_BAND = ["weekend", "band_no"]
HELD_OUT_DAYS = 7
# Weight that a move from A to B contributes to the device's reverse transition, B to A.
REVERSE_MOVE_WEIGHT = 0.5
# Weight of the all-device prior, as a pseudo-count of a device's own moves.
GLOBAL_PRIOR_WEIGHT = 1.0
# Weight of the national profile prior, as a pseudo-count of a municipality's own departures.
PROFILE_PRIOR_WEIGHT = 10.0


def _most_likely_target(
    candidates: DataFrame, keys: Sequence[str], score: Column, alias: str
) -> DataFrame:
    return candidates.groupBy(*keys).agg(
        F.min(F.struct(-score, "target"))["target"].alias(alias)
    )


def _weighted_transitions(moves: DataFrame) -> DataFrame:
    """Expand each device move into a forward transition and a reverse one with a lower `weight`."""
    forward = F.struct("source", "target", F.lit(1.0).alias("weight"))
    reverse = F.struct(
        F.col("target").alias("source"),
        F.col("source").alias("target"),
        F.lit(REVERSE_MOVE_WEIGHT).alias("weight"),
    )
    return moves.select("caid", F.inline(F.array(forward, reverse)))


def predict_next_municipality(
    pings: DataFrame, held_out_days: int = HELD_OUT_DAYS, dwell: int = DWELL_SECONDS
) -> DataFrame:
    """Return each held-out move of an identified device with its `predicted` target.

    The model is a per-device Markov chain smoothed towards the global chain, since people mostly
    repeat and reverse their own trips. A device with no history at the source falls back to that
    source's most common target, and an unseen source to the most common target overall.
    """
    held_out = F.datediff(pings.agg(F.max("date")).scalar(), "date") < held_out_days
    moves = pair_with_next_ping(
        municipal_tracks(drop_anonymous(pings)), keep=is_move(dwell)
    )
    moves = checkpoint(moves.select(*MOVE_COLUMNS, held_out.alias("held_out")))

    training = _weighted_transitions(moves.filter("not held_out"))
    weight = F.sum("weight").alias("weight")
    device_weights = training.groupBy("caid", "source", "target").agg(weight)
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    global_weights = checkpoint(
        training.groupBy("source", "target").agg(weight).withColumn("share", share)
    )

    candidates = device_weights.join(
        global_weights.drop("weight"), ["source", "target"]
    )
    smoothed_score = F.col("weight") + GLOBAL_PRIOR_WEIGHT * F.col("share")
    by_device = _most_likely_target(
        candidates, ["caid", "source"], smoothed_score, "by_device"
    )
    # Small enough to broadcast: one row per municipality.
    by_source = F.broadcast(
        _most_likely_target(global_weights, ["source"], F.col("weight"), "by_source")
    )
    overall = _most_likely_target(
        global_weights.groupBy("target").agg(weight), [], F.col("weight"), "overall"
    )
    predicted = F.coalesce("by_device", "by_source", overall.scalar(), "source")
    return (
        moves.filter("held_out")
        .join(by_device, ["caid", "source"], "left")
        .join(by_source, "source", "left")
        .select(*MOVE_COLUMNS, predicted.alias("predicted"))
    )


def _national_history(days: DataFrame, training: DataFrame) -> DataFrame:
    """Return each held-out date and band with the total training departures in that band.

    `national` is the total over the `n_days` days of the same type (weekday or weekend), and
    `any_day` is the total over `all_days`.
    """
    n_days = (
        days.filter("not held_out").groupBy("weekend").agg(F.count("*").alias("n_days"))
    )
    day_type_totals = training.groupBy(*DAY_TYPE_AND_BAND).agg(
        F.sum("actual").alias("national")
    )
    band_totals = training.groupBy("band_no").agg(F.sum("actual").alias("any_day"))
    return (
        days.filter("held_out")
        .select("date", "weekend", explode_bands())
        .join(n_days, "weekend", "left")
        .join(day_type_totals, DAY_TYPE_AND_BAND, "left")
        .join(band_totals, "band_no", "left")
        .withColumn("all_days", n_days.agg(F.sum("n_days")).scalar())
        .fillna(0)
    )


def forecast_departures(tally: Tally, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Return the `actual` and `forecast` departures per source and band for the held-out days.

    The baseline is a source's share of all training departures times the national mean for the
    band and day type. It is then adjusted by the source's own history, which gains weight as it
    grows. Only days with devices count, and only sources with a training move get a forecast.
    """
    tally = tally.computed()
    days = tally.totals().select("date", is_weekend().alias("weekend"))
    held_out = F.datediff(days.agg(F.max("date")).scalar(), "date") < held_out_days
    # The day and slice tables are small: they grow only with the number of dates.
    days = F.broadcast(checkpoint(days.withColumn("held_out", held_out)))
    departures = (
        tally.counts()
        .groupBy(*SLICE_KEYS, "source")
        .agg(F.sum("n_moves").alias("actual"))
    )
    training = departures.join(days.filter("not held_out"), "date")

    slices = _national_history(days, training)
    source_history = training.groupBy("source", *DAY_TYPE_AND_BAND).agg(
        F.sum("actual").alias("own")
    )
    source_totals = source_history.groupBy("source").agg(F.sum("own").alias("total"))
    share = F.col("total") / source_totals.agg(F.sum("total")).scalar()
    expected = F.col("share") * F.col("national")
    correction = (F.col("own") + PROFILE_PRIOR_WEIGHT) / (
        expected + PROFILE_PRIOR_WEIGHT
    )
    forecast = F.when(
        F.col("n_days") > 0, expected * correction / F.col("n_days")
    ).otherwise(F.col("share") * F.col("any_day") / F.col("all_days"))
    return (
        source_totals.withColumn("share", share)
        .withColumn(
            "slices", slices.agg(F.collect_list(F.struct(*slices.columns))).scalar()
        )
        .select("source", "share", F.inline("slices"))
        .join(source_history, ["source", *DAY_TYPE_AND_BAND], "left")
        .join(departures, [*SLICE_KEYS, "source"], "left")
        .fillna(0, ["own", "actual"])
        .select(*SLICE_KEYS, "source", "actual", forecast.alias("forecast"))
    )
