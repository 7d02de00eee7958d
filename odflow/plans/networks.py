"""The four standard origin-destination (OD) networks.

Dates and bands are grouping keys, so a date range runs as a single query plan. The networks use
similar steps but apply them in different orders, which changes the results:

============================  =================  ==================  ==========================
network                       edge               time filter         normalized by
============================  =================  ==================  ==========================
`endpoint_od_matrix`          first to last ping before pairing      nothing
`window_od_network`           ping to next ping  before pairing      devices in window and list
`zone_band_od_network`        ping to next ping  on departure time   devices in day and list
`municipal_band_od_network`   ping to next ping  on departure time   all devices of the day
============================  =================  ==================  ==========================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from odflow.functions.clock import (
    BANDS,
    MATRIX_BANDS,
    MORNING_PEAK,
    UTC,
    Bands,
    ClockRange,
)
from odflow.functions.keys import (
    municipality_key_unpadded,
    municipality_number,
    unpadded_key,
)
from odflow.operators.endpoints import count_endpoint_flows, hashed_device_endpoints
from odflow.operators.matrix import densify_matrix, observed_zones, sparse_rows
from odflow.operators.pings import (
    assign_band,
    drop_unlocated,
    filter_time_window,
    in_some_band,
    is_integral,
    label_bands,
    municipal_tracks,
    project_pings,
    with_band,
)
from odflow.operators.tally import Tally, tally
from odflow.operators.transitions import (
    DWELL_SECONDS,
    is_last_ping,
    is_move,
    listed_moves_and_last_pings,
    moves_and_last_pings,
)


def endpoint_rows(
    pings: DataFrame, bands: Bands = MATRIX_BANDS, tz: str = UTC, pad_state: bool = True
) -> DataFrame:
    """Build sparse endpoint matrices with one row per date, band and observed municipality."""
    located = drop_unlocated(pings)
    # A string state code may already have a leading zero, which a numeric cast would drop.
    use_string_key = not pad_state and not is_integral(pings, "cve_ent")
    key = municipality_key_unpadded() if use_string_key else municipality_number()
    banded = assign_band(project_pings(located, key), bands, tz)
    zones = observed_zones(banded)
    flows = count_endpoint_flows(hashed_device_endpoints(banded))
    if not pad_state and not use_string_key:
        zones = zones.withColumn("zone", unpadded_key("zone"))
        flows = flows.withColumns(
            {column: unpadded_key(column) for column in ("source", "target")}
        )
    return sparse_rows(zones, flows)


def endpoint_od_matrix(
    pings: DataFrame, bands: Bands = MATRIX_BANDS, tz: str = UTC, pad_state: bool = True
) -> DataFrame:
    """Count devices (`peso`) by first and last municipality per date and band, including zeros.

    Devices with a single ping or a round trip count on the diagonal. `pad_state=False` produces
    legacy keys, which keep the state code as formatted in the input pings.
    """
    return label_bands(
        densify_matrix(endpoint_rows(pings, bands, tz, pad_state)), bands
    )


def tally_by_band(
    transitions: DataFrame,
    group_keys: Sequence[str],
    bands: Bands = BANDS,
    tz: str = UTC,
) -> Tally:
    """Count moves by departure band, and devices by their last ping regardless of its band."""
    is_in_band = in_some_band(transitions, bands, tz)
    return tally(
        with_band(transitions, bands, tz),
        group_keys,
        is_in_band,
        is_last_ping(),
        ["band_no"],
    )


def municipal_tally(
    pings: DataFrame, dwell: int = DWELL_SECONDS, bands: Bands = BANDS, tz: str = UTC
) -> Tally:
    """Compute the move and device counts for `municipal_band_od_network`."""
    transitions = moves_and_last_pings(municipal_tracks(pings), dwell=dwell)
    return tally_by_band(transitions, ["date"], bands, tz)


def daily_municipal_tally(pings: DataFrame, dwell: int = DWELL_SECONDS) -> Tally:
    """Count municipal moves and devices per date, regardless of time of day."""
    transitions = moves_and_last_pings(municipal_tracks(pings), dwell=dwell)
    return tally(transitions, ["date"], is_move(dwell), is_last_ping())


def municipal_band_od_network(
    pings: DataFrame, dwell: int = DWELL_SECONDS, bands: Bands = BANDS, tz: str = UTC
) -> DataFrame:
    """Compute moves between municipalities by date and band, per million daily devices.

    An unlocated ping prevents a move between the pings before and after it, but its device still
    counts toward the total.
    """
    return label_bands(municipal_tally(pings, dwell, bands, tz).network(), bands)


def zone_tally(
    pings: DataFrame,
    zone_list: DataFrame,
    dwell: int = DWELL_SECONDS,
    bands: Bands = BANDS,
    tz: str = UTC,
) -> Tally:
    """Compute the move and device counts for `zone_band_od_network`."""
    transitions = listed_moves_and_last_pings(pings, zone_list, dwell=dwell)
    return tally_by_band(transitions, ["date"], bands, tz)


def zone_band_od_network(
    pings: DataFrame,
    zone_list: DataFrame,
    dwell: int = DWELL_SECONDS,
    bands: Bands = BANDS,
    tz: str = UTC,
) -> DataFrame:
    """Compute moves between listed zones by date and band, per million daily devices in them.

    Pings are filtered before pairing, so A -> unlisted zone -> B counts as a move from A to B.
    """
    return label_bands(zone_tally(pings, zone_list, dwell, bands, tz).network(), bands)


def window_od_network(
    pings: DataFrame,
    zone_list: DataFrame,
    window: ClockRange = MORNING_PEAK,
    dwell: int = DWELL_SECONDS,
    tz: str = UTC,
) -> DataFrame:
    """Compute moves between listed zones per million devices, using only pings within `window`."""
    window_pings = filter_time_window(pings, window, tz)
    return (
        zone_tally(window_pings, zone_list, dwell, [window], tz)
        .network()
        .drop("band_no")
    )
