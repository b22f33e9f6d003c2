"""Normalize ingested FortiGate and PAN-OS traffic logs into one typed session log table for analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from moatlog.functions.sql import case, is_in, case_when, switch
from moatlog.functions.text import field, integer
from moatlog.operators.frames import derive
from moatlog.operators.lookups import lookup_protocol_number
from moatlog.operators.parsing import prepare_field_lookups
from moatlog.sources.tables import SESSION_LOGS_SCHEMA

TRAFFIC_DATASETS = ("fgt.traffic", "panos.TRAFFIC")

_ENVELOPE_COLUMNS = {
    "log_id": "line_id",
    "ts": "event_time",
    "received_at": "received_at",
}

# Session log columns use the FortiGate field names, except for these two.
_FGT_FIELDS = {"srcuser": "user", "srcgroup": "group"}

# Maps session log columns to PAN-OS fields, where an equivalent exists.
_PANOS_FIELDS = {
    "devname": "device_name",
    "vd": "vsys",
    "policyname": "rule",
    "sessionid": "sessionid",
    "srcip": "src",
    "srcport": "sport",
    "srcintf": "inbound_if",
    "dstip": "dst",
    "dstport": "dport",
    "dstintf": "outbound_if",
    "transip": "natsrc",
    "transport": "natsport",
    "tranip": "natdst",
    "tranport": "natdport",
    "app": "app",
    "appcat": "category_of_app",
    "srcuser": "srcuser",
    "srcgroup": "dynusergroup_name",
    "dstuser": "dstuser",
    "srcname": "src_host",
    "mastersrcmac": "src_mac",
    "duration": "elapsed",
    "sentbyte": "bytes_sent",
    "rcvdbyte": "bytes_received",
    "sentpkt": "pkts_sent",
    "rcvdpkt": "pkts_received",
}
_PANOS_EXPRESSIONS = {
    # PAN-OS logs only traffic forwarded under a policy, and has several actions that all deny a session.
    "subtype": "'forward'",
    "policytype": "'policy'",
    "action": case(
        [
            (f"{field('action')} = 'allow'", "'accept'"),
            (f"{field('action')} IS NOT NULL", "'deny'"),
        ]
    ),
}


def to_session_logs(
    logs: DataFrame, protocols_df: DataFrame | None, *extra_cols: str
) -> DataFrame:
    """Convert the parsed lines or stored events in ``TRAFFIC_DATASETS`` to session logs.

    Returns ``listener``, the ``SESSION_LOGS_SCHEMA`` columns and ``extra_cols``. PAN-OS reports transport
    protocols by name, so ``proto`` is null for its logs unless ``protocols_df`` is given.
    """
    if "received_at" not in logs.columns:
        logs = derive(logs, received_at="event.created")
    schema = StructType.fromDDL(SESSION_LOGS_SCHEMA)
    column_exprs = {}
    fgt_keys = {name: _FGT_FIELDS.get(name, name) for name in schema.names}
    traffic_df = logs.filter(is_in("dataset", TRAFFIC_DATASETS))
    prepared_df, get_field = prepare_field_lookups(
        traffic_df, [*fgt_keys.values(), *_PANOS_FIELDS.values()]
    )
    panos_exprs = {
        name: get_field(key) for name, key in _PANOS_FIELDS.items()
    } | _PANOS_EXPRESSIONS
    for column in schema:
        raw_expr = switch(
            "listener",
            {"fgt": get_field(fgt_keys[column.name])},
            panos_exprs.get(column.name, "NULL"),
        )
        column_exprs[column.name] = (
            integer(raw_expr) if column.dataType == LongType() else raw_expr
        )
    typed_df = derive(
        prepared_df,
        **(column_exprs | _ENVELOPE_COLUMNS),
        transport_name=case_when("listener = 'panos'", get_field("proto")),
    )
    enriched_df = (
        typed_df
        if protocols_df is None
        else lookup_protocol_number(typed_df, protocols_df, "transport_name", "proto")
    )
    return enriched_df.select("listener", *schema.names, *extra_cols)
