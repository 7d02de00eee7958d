"""Process a queue of custom-window requests and write the results as CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.naming import WINDOW_FILES, output_name
from odflow.plans.requests import (
    parse_requests,
    build_request_networks,
    get_request_status,
    count_request_moves,
)
from odflow.sinks.csv_files import publish_slices
from odflow.workspace import checkpoint

MAX_FILE_NAME_LENGTH = 240
SUFFIX_DROPPED = "suffix_dropped"


@dataclass(frozen=True)
class ServedRequests:
    """The status `report` (request_id, status, total_caid, file_name) and the written `edges`."""

    report: DataFrame
    edges: DataFrame


def serve_requests(
    requests: DataFrame, zone_list: DataFrame, pings: DataFrame, output: str
) -> ServedRequests:
    """Write a network for each valid request that matches devices; others are only reported.

    File names include neither area nor dwell time, so they can collide across requests. Each
    request is therefore written to its own `request_<id>` directory. If a suffix makes the file
    name invalid (e.g. it is too long or contains a slash), the request is served without it and
    gets the status `suffix_dropped`.
    """
    parsed = parse_requests(requests, zone_list)
    counts = count_request_moves(pings, zone_list, parsed).computed()
    name = output_name(
        WINDOW_FILES, F.col("date"), F.col("time_window"), F.col("suffix")
    )
    is_valid_name = ~name.rlike(r"[/\\\p{Cntrl}]") & (
        F.octet_length(name) <= MAX_FILE_NAME_LENGTH
    )
    path = F.concat(F.lit("request_"), "request_id", F.lit("/"), "file_name")
    sanitized = parsed.withColumn("suffix", F.when(is_valid_name, F.col("suffix")))
    status = F.when((F.col("status") == "ok") & F.col("renamed"), SUFFIX_DROPPED)
    report = checkpoint(
        get_request_status(sanitized, counts.totals())
        .join(
            parsed.select("request_id", (~is_valid_name).alias("renamed")), "request_id"
        )
        .withColumns({"status": status.otherwise(F.col("status")), "file_name": path})
        .drop("renamed")
    )
    edges = build_request_networks(parsed, counts)
    publish_slices(
        edges, report.dropna(subset="file_name"), ["request_id"], WINDOW_FILES, output
    )
    return ServedRequests(report, edges)
