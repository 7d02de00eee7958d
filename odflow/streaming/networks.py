"""Update the municipal networks incrementally, correcting for late-arriving pings.

A ping that falls between two earlier ones can retract a move as well as add one, which Spark's
streaming aggregations cannot express. These jobs keep a log of processed data instead. For the
devices in a batch, they compute daily counts before and after the batch and apply the delta to the
stored counts. Pings from other devices are not shuffled or sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odflow.functions.fingerprints import DEVICE_FINGERPRINT_COLUMNS
from odflow.operators.endpoints import (
    count_endpoint_flows,
    hashed_device_endpoints,
    merge_endpoints,
)
from odflow.operators.pings import (
    SLICE_KEYS,
    assign_band,
    label_bands,
    located_device_tracks,
    municipal_tracks,
    decode_zone_ids,
)
from odflow.operators.tally import Tally
from odflow.operators.transitions import (
    DWELL_SECONDS,
    link_time_buckets,
    time_bucket_endpoints,
)
from odflow.plans.networks import tally_by_band
from odflow.sources.tables import read_if_present, with_date
from odflow.streaming.runner import start_foreach_batch
from odflow.streaming.tables import (
    DEVICE_SCHEMA,
    ENDPOINTS_SCHEMA,
    BatchLog,
    ResultTable,
    repartition_by_date,
)

CELL_KEYS = (*SLICE_KEYS, "source", "target")

_CELL_SCHEMA = "date date, band_no int, source string, target string"
_SEGMENTS_SCHEMA = f"date date, {DEVICE_SCHEMA}, stretch bigint, {ENDPOINTS_SCHEMA}"
_COUNTS_SCHEMA = f"{_CELL_SCHEMA}, n_moves bigint, total_caid bigint"
_NETWORK_SCHEMA = "date date, band string, source string, target string, w double"
_BAND_ENDPOINTS_SCHEMA = f"date date, band_no int, {DEVICE_SCHEMA}, {ENDPOINTS_SCHEMA}"
_FLOWS_SCHEMA = f"{_CELL_SCHEMA}, peso bigint"


def _append_and_get_snapshots(
    log: BatchLog, rows: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch to `log` and return its device-days before (`sign` -1) and after (1) it."""
    entries = log.read(log.append(rows, batch_id))
    is_new = F.col("batch") == batch_id
    if batch_id > 0:
        # Half the fingerprint is enough as a join key: false matches contribute a zero delta.
        changed_devices = (
            entries.filter(is_new).select("date", "device_check").distinct()
        )
        entries = entries.join(changed_devices, changed_devices.columns, "left_semi")
    signs = F.when(is_new, F.lit([1])).otherwise(F.lit([-1, 1]))
    # The log has few entries per device and day, so one shuffle on these keys serves all later steps.
    return entries.repartition("date", "device_check").withColumn(
        "sign", F.explode(signs)
    )


def _sum_cell_counts(
    rows: DataFrame, count_cols: Sequence[str], sign: str = "1"
) -> DataFrame:
    """Sum `count_cols` per cell, multiplied by `sign`, and drop cells where every sum is zero."""
    sums = rows.groupBy(*CELL_KEYS).agg(
        *(F.expr(f"sum({sign} * {c}) as {c}") for c in count_cols)
    )
    return sums.filter(" or ".join(f"{c} != 0" for c in count_cols))


def _compute_count_deltas(
    signed_counts: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Compute a batch's net change to `count_cols` for each cell."""
    return repartition_by_date(_sum_cell_counts(signed_counts, count_cols, "sign"))


def _create_endpoints_log(
    spark: SparkSession, path: str, schema: str, period_col: str
) -> BatchLog:
    keys = [*DEVICE_FINGERPRINT_COLUMNS, "date", period_col]
    return BatchLog(
        spark,
        path,
        schema,
        lambda endpoints: repartition_by_date(merge_endpoints(endpoints, keys)),
    )


def _create_change_log(
    spark: SparkSession, path: str, schema: str, count_cols: Sequence[str]
) -> BatchLog:
    return BatchLog(
        spark,
        path,
        schema,
        lambda deltas: repartition_by_date(_sum_cell_counts(deltas, count_cols)),
    )


def start_municipal_network(
    pings: DataFrame, store: str, every: str | None = None, dwell: int = DWELL_SECONDS
) -> StreamingQuery:
    """Start a query that maintains the banded network of municipal moves per million devices."""
    keys = ["date", "sign"]
    count_cols = ["n_moves", "total_caid"]
    endpoints_log = _create_endpoints_log(
        pings.sparkSession, f"{store}/stretches", _SEGMENTS_SCHEMA, "stretch"
    )
    change_log = _create_change_log(
        pings.sparkSession, f"{store}/changes", _COUNTS_SCHEMA, count_cols
    )
    network_table = ResultTable(pings.sparkSession, f"{store}/network")

    def process_batch(tracks: DataFrame, batch_id: int) -> None:
        snapshots = _append_and_get_snapshots(
            endpoints_log, time_bucket_endpoints(tracks, ["date"], dwell), batch_id
        )
        endpoints = merge_endpoints(
            snapshots, [*DEVICE_FINGERPRINT_COLUMNS, *keys, "stretch"]
        )
        signed_counts = tally_by_band(
            decode_zone_ids(link_time_buckets(endpoints, keys, dwell)), keys
        )
        days = change_log.append(
            _compute_count_deltas(signed_counts.rows, count_cols), batch_id
        )
        totals = Tally(
            _sum_cell_counts(change_log.read(days), count_cols), ("date",), ("band_no",)
        )
        network_table.replace_days(label_bands(totals.network()), days)

    job_key = f"municipal-network,dwell={dwell}"
    return start_foreach_batch(
        municipal_tracks(with_date(pings)), store, job_key, process_batch, every
    )


def municipal_network(spark: SparkSession, store: str) -> DataFrame:
    """Read the network written by `start_municipal_network`."""
    return read_if_present(spark, f"{store}/network", _NETWORK_SCHEMA)


def start_endpoint_flows(
    pings: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains device counts by first and last municipality.

    Only each batch's endpoints are logged.
    """
    keys, count_cols = [*SLICE_KEYS, "sign"], ["peso"]
    endpoints_log = _create_endpoints_log(
        pings.sparkSession, f"{store}/endpoints", _BAND_ENDPOINTS_SCHEMA, "band_no"
    )
    change_log = _create_change_log(
        pings.sparkSession, f"{store}/changes", _FLOWS_SCHEMA, count_cols
    )
    flows_table = ResultTable(pings.sparkSession, f"{store}/flows")

    def process_batch(tracks: DataFrame, batch_id: int) -> None:
        snapshots = _append_and_get_snapshots(
            endpoints_log, hashed_device_endpoints(tracks), batch_id
        )
        signed_counts = count_endpoint_flows(
            merge_endpoints(snapshots, [*DEVICE_FINGERPRINT_COLUMNS, *keys]), keys
        )
        days = change_log.append(
            _compute_count_deltas(signed_counts, count_cols), batch_id
        )
        flows_table.replace_days(
            _sum_cell_counts(change_log.read(days), count_cols), days
        )

    banded_tracks = assign_band(located_device_tracks(with_date(pings)))
    return start_foreach_batch(
        banded_tracks, store, "endpoint-flows", process_batch, every
    )


def endpoint_flows(spark: SparkSession, store: str) -> DataFrame:
    """Read the flows written by `start_endpoint_flows`."""
    return read_if_present(spark, f"{store}/flows", _FLOWS_SCHEMA)
