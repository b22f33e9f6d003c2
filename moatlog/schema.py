"""The common event schema, in which each field has the same type across all products.

Names follow the Elastic Common Schema. While an event is being built its fields are flat columns,
such as ``source_nat_ip`` for ``source.nat.ip``; ``nest_columns`` converts them to structs at the end.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame

from moatlog.functions.sql import identifier, case_when, struct

TEXT = "STRING"
LONG = "BIGINT"
TIME = "TIMESTAMP"
BOOLEAN = "BOOLEAN"
STRING_ARRAY = "ARRAY<STRING>"
_STRING_MAP = "MAP<STRING, STRING>"

type Tree = Mapping[str, str | Tree]


def _string_fields(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), TEXT)


_NAME_FIELDS = _string_fields("name")
_DOMAIN_FIELDS = _string_fields("top_level_domain registered_domain subdomain")
_LOCATION_FIELDS = {
    "geo": {
        **_string_fields("country_iso_code country_name city_name"),
        "location": {"lat": "DOUBLE", "lon": "DOUBLE"},
    },
    "as": {"number": LONG, "organization": _NAME_FIELDS},
}
_RISK_FIELDS = {"static_score": LONG, "static_level": TEXT}
_ENDPOINT_FIELDS = {
    **_string_fields("ip mac address domain ip_type locality"),
    "port": LONG,
    "bytes": LONG,
    "packets": LONG,
    "is_internal": BOOLEAN,
    "nat": {"ip": TEXT, "port": LONG, "locality": TEXT, **_LOCATION_FIELDS},
    "user": {
        "name": STRING_ARRAY,
        "id": TEXT,
        "email": TEXT,
        "group": {"name": STRING_ARRAY},
    },
    "risk": _RISK_FIELDS,
    **_LOCATION_FIELDS,
}

EVENT_SCHEMA: Tree = {
    "listener": TEXT,
    "line_id": LONG,
    "event_time": TIME,
    "message": TEXT,
    "tags": STRING_ARRAY,
    # All vendor fields as received, so that unmapped fields are preserved.
    "fields": _STRING_MAP,
    # Vendor fields parsed as arrays or timestamps, and values extracted from inside other fields.
    "field_lists": "MAP<STRING, ARRAY<STRING>>",
    "field_times": "MAP<STRING, TIMESTAMP>",
    "details": _STRING_MAP,
    "data_stream": _string_fields("type dataset namespace"),
    # Low-cardinality labels. Files are sorted by them, so selectors can skip whole row groups.
    "stream": _string_fields(
        "hostname appname device_name virtual_domain log_type subtype policytype logid direction"
    ),
    "log": {
        **_string_fields("level logger"),
        "source": _string_fields("address"),
        "syslog": {
            **_string_fields("version hostname appname procid msgid"),
            "priority": LONG,
            "facility": _NAME_FIELDS,
            "severity": _NAME_FIELDS,
        },
    },
    "observer": {
        **_string_fields("vendor product type name hostname ip serial_number"),
        "ingress": {"interface": _NAME_FIELDS, "zone": _NAME_FIELDS},
        "egress": {"interface": _NAME_FIELDS, "zone": _NAME_FIELDS},
    },
    "event": {
        **_string_fields(
            "original code id message_id action kind category reason reference description provider"
        ),
        **_string_fields("time_source timezone hour_of_day day_of_week week_of_year"),
        "type": STRING_ARRAY,
        "sequence": LONG,
        "duration": LONG,
        "risk_score": LONG,
        **dict.fromkeys(("created", "ingested", "start", "end"), TIME),
    },
    "source": _ENDPOINT_FIELDS,
    "destination": _ENDPOINT_FIELDS,
    "network": {
        **_string_fields(
            "transport transport_port protocol protocol_category application direction community_id type vrf"
        ),
        **dict.fromkeys(("bytes", "packets", "iana_number"), LONG),
    },
    "rule": _string_fields("id name id_name uuid ruleset comment category description"),
    "session": _string_fields("id"),
    "related": {"ip": STRING_ARRAY, "user": STRING_ARRAY},
    "url": {
        **_string_fields(
            "original full scheme username host domain path query fragment"
        ),
        "port": LONG,
        **_DOMAIN_FIELDS,
    },
    "dns": {
        "id": TEXT,
        "question": {**_string_fields("name type class"), **_DOMAIN_FIELDS},
        "resolved_ip": STRING_ARRAY,
    },
    "http": {
        "version": TEXT,
        "request": {
            **_string_fields("id method referrer mime_type"),
            "bytes": LONG,
            "duration": LONG,
        },
        "response": {
            "mime_type": TEXT,
            "status_code": LONG,
            "bytes": LONG,
            "duration": LONG,
        },
    },
    "tls": {
        **_string_fields("version cipher"),
        "client": _string_fields("issuer server_name"),
        "server": _string_fields("issuer"),
    },
    "x509": {"subject": _string_fields("common_name")},
    "user_agent": {
        **_string_fields("original name version"),
        "os": _string_fields("name version"),
        "device": _string_fields("type"),
    },
    "file": {
        **_string_fields("name path directory extension type"),
        "size": LONG,
        "hash": _string_fields("md5 sha1 sha256"),
    },
    "email": {
        **_string_fields("subject x_mailer direction message_id local_id"),
        **dict.fromkeys(("from", "sender", "to"), _string_fields("address")),
    },
    "host": {
        **_string_fields("name hostname domain ip type vendor"),
        "mac": STRING_ARRAY,
        "os": _string_fields("name full version family"),
        "user": {"name": TEXT, "group": _NAME_FIELDS},
        "risk": _RISK_FIELDS,
    },
    "process": {
        **_string_fields("name executable type command_line"),
        "pid": LONG,
        "hash": _string_fields("md5"),
    },
    "user": {"name": TEXT, "group": _NAME_FIELDS},
    "agent": _string_fields("version serial_number"),
    "organization": _string_fields("id name"),
    "error": _string_fields("code message"),
    "threat": {"name": TEXT, "tactic": _NAME_FIELDS},
    "vulnerability": _string_fields("id severity category reference description"),
}


def _leaves(tree: Tree, prefix: str = "") -> Iterator[tuple[str, str]]:
    for name, node in tree.items():
        if isinstance(node, str):
            yield prefix + name, node
        else:
            yield from _leaves(node, f"{prefix}{name}.")


def _fields_to_ddl(tree: Tree) -> str:
    types = (
        node if isinstance(node, str) else f"STRUCT<{_fields_to_ddl(node)}>"
        for node in tree.values()
    )
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in zip(tree, types)
    )


FIELD_TYPES = dict(_leaves(EVENT_SCHEMA))
EVENT_DDL = _fields_to_ddl(EVENT_SCHEMA)


def flat_name(path: str) -> str:
    return path.replace(".", "_")


def _members(tree: Tree, columns: Collection[str], prefix: str = "") -> dict[str, str]:
    field_exprs = {}
    for name, node in tree.items():
        if isinstance(node, str):
            if prefix + name in columns:
                field_exprs[name] = f"CAST({prefix + name} AS {node})"
        elif children := _members(node, columns, f"{prefix}{name}_"):
            leaves = (flat_name(path) for path, _ in _leaves(node, f"{prefix}{name}."))
            any_non_null = " OR ".join(
                f"{leaf} IS NOT NULL" for leaf in leaves if leaf in columns
            )
            field_exprs[name] = case_when(any_non_null, struct(children))
    return field_exprs


def nest_columns(
    flat_df: DataFrame, passthrough_columns: Collection[str] = ()
) -> DataFrame:
    """Nest flat columns into the common schema, dropping any others not listed in ``passthrough_columns``.

    A struct is null if all of its fields are null. Fields missing from ``flat_df`` are omitted rather
    than stored as nulls, because the log store reads every file with the full schema.
    """
    field_exprs = _members(EVENT_SCHEMA, set(flat_df.columns))
    return flat_df.selectExpr(
        *(f"{expr} AS {identifier(name)}" for name, expr in field_exprs.items()),
        *passthrough_columns,
    )
