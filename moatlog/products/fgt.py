"""Field mappings for the key/value firewall. The ``type`` field routes lines to traffic, UTM or system event logs."""

from __future__ import annotations

from moatlog.functions.network import rule_label
from moatlog.functions.sql import first_non_null, label, is_in, case_when
from moatlog.functions.text import (
    field,
    array_of_non_null,
    compact_array,
    split_and_trim,
)
from moatlog.functions.times import parse_epoch_timestamp
from moatlog.operators.details import http_details
from moatlog.products.mapping import (
    BOTH_ADDRESSES,
    SERVICE_KEY,
    Product,
    Source,
    Sql,
    sum_counters,
    constant,
    duration,
    list_fields,
)

LOG_TYPES = ("traffic", "utm", "event")
ROUTED_PRODUCTS = tuple(f"fgt_{log_type}" for log_type in LOG_TYPES)

# UTM subtypes (inspection engines) grouped by event category, and UTM actions grouped by outcome.
UTM_CATEGORIES = {
    "malware": ("virus",),
    "web": ("webfilter", "waf"),
    "intrusion_detection": ("ips",),
    "certificate": ("ssl",),
    "file": ("dlp", "filefilter", "cifs"),
    "email": ("emailfilter",),
}
UTM_OUTCOMES = {
    "allowed": ("pass", "detected", "passthrough", "permit", "monitored"),
    "denied": ("block", "blocked", "dropped"),
}


def _field_in(key: str, *values: str) -> str:
    return is_in(field(key), values)


def _detail_field(key: str) -> str:
    return field(key, of="details")


def _field_array(*keys: str) -> str:
    return f"array({', '.join(map(field, keys))})"


# Common schema field to source vendor fields: first for all routes, then for traffic and UTM, then per route.
_BASE_MAPPING = {
    "stream.virtual_domain": "vd",
    "stream.log_type": "type",
    "stream.subtype": "subtype",
    "stream.policytype": "policytype",
    "log.level": "level",
    "observer.hostname": "devname",
    "observer.serial_number": "devid",
    "event.code": "logid",
    "event.message_id": Sql(
        case_when(f"length({field('logid')}) >= 6", f"right({field('logid')}, 6)")
    ),
    "event.action": "action",
    "event.start": Sql(parse_epoch_timestamp(field("eventtime"))),
    "event.timezone": Sql("timezone"),
}

_CONNECTION_MAPPING = {
    **_BASE_MAPPING,
    "event.kind": Sql(f"IF({field('crscore')} IS NULL, 'event', 'alert')"),
    "event.risk_score": "crscore",
    "event.duration": duration("duration"),
    "source.mac": "srcmac",
    "source.domain": "srcdomain",
    "source.bytes": "sentbyte",
    "source.user.name": "user unauthuser",
    "source.user.group.name": "group unauthusersource",
    "source.risk.static_score": "crscore",
    "source.risk.static_level": "crlevel",
    "destination.bytes": "rcvdbyte",
    "observer.ingress.zone.name": "srczone",
    "observer.egress.zone.name": "dstzone",
    "network.iana_number": "proto",
    "network.transport_port": SERVICE_KEY,
    "network.bytes": sum_counters("sentbyte", "rcvdbyte"),
    "network.application": "app",
    "network.vrf": "vrf",
    "rule.ruleset": "policytype",
    "rule.uuid": "poluuid",
    "url.original": "url",
    "url.domain": "hostname",
}

_TRAFFIC_EVENT_TYPES = (
    "'connection'",
    f"IF({_field_in('action', 'deny')} OR {_field_in('utmaction', 'block')}, 'denied', 'allowed')",
    f"IF({_field_in('action', 'start')}, 'start', 'end')",
    case_when(_field_in("action", "dns", "ip-conn"), "'error'"),
    case_when(f"{field('app')} IS NOT NULL", "'protocol'"),
)

_TRAFFIC_MAPPING = {
    **_CONNECTION_MAPPING,
    "stream.logid": "logid",
    "event.category": constant("network"),
    "event.type": Sql(f"array_compact(array({', '.join(_TRAFFIC_EVENT_TYPES)}))"),
    "source.ip": "srcip",
    "source.port": "srcport",
    "source.address": "srcname",
    "source.packets": "sentpkt",
    "source.nat.ip": "transip",
    "source.nat.port": "transport",
    "source.user.email": "collectedemail",
    "destination.ip": "dstip",
    "destination.port": "dstport",
    "destination.mac": "dstmac",
    "destination.address": "dstname",
    "destination.packets": "rcvdpkt",
    "destination.nat.ip": "tranip",
    "destination.nat.port": "tranport",
    "destination.user.name": "dstuser dstunauthuser",
    "destination.user.email": "dstcollectedemail",
    "destination.user.group.name": "dstunauthusersource",
    "observer.ingress.interface.name": "srcintf",
    "observer.egress.interface.name": "dstintf",
    "network.protocol": "service",
    "network.packets": sum_counters("sentpkt", "rcvdpkt"),
    "rule.id": "policyid",
    "rule.name": "policyname",
    "rule.id_name": lambda settings: rule_label(
        field("policyid"), field("policyname"), settings.unnamed_rule
    ),
    "rule.comment": "comment",
    "session.id": "sessionid",
    "related.ip": "srcip dstip transip tranip srcremote tunneldstip tunnelsrcip vipincomingip",
    "related.user": "user unauthuser dstuser dstunauthuser",
    "http.request.method": "httpmethod",
    "http.request.referrer": "referralurl",
    "http.response.status_code": "statuscode",
    "user_agent.original": "agent",
    "host.ip": "srcip",
    "host.name": "srcname",
    "host.mac": "mastersrcmac",
    "host.type": "devtype",
    "host.vendor": "srchwvendor",
    "host.os.name": "osname",
    "host.os.version": "srcswversion",
    "host.os.family": "srcfamily",
    "host.user.name": "user unauthuser",
    "host.user.group.name": "group unauthusersource",
    "host.risk.static_score": "crscore",
    "host.risk.static_level": "crlevel",
}

_DNS_ANSWERS = split_and_trim(field("ipaddr"))
_UTM_ADDRESSES = (
    _field_array("srcip", "dstip", "botnetip"),
    f"coalesce({_DNS_ANSWERS}, array())",
    _field_array("locip", "remip", "trueclntip"),
)

# VoIP logs use underscores in some keys, and tunnel logs use local/remote instead of source/destination.
_UTM_MAPPING = {
    **_CONNECTION_MAPPING,
    "field_lists": list_fields("ipaddr", "seq"),
    "event.id": "eventid event_id",
    "event.category": Sql(label(field("subtype"), UTM_CATEGORIES)),
    "event.type": Sql(
        array_of_non_null("'connection'", label(field("action"), UTM_OUTCOMES))
    ),
    "event.reason": "reason",
    "event.reference": "ref",
    "source.ip": "srcip locip",
    "source.port": "srcport src_port locport",
    "destination.ip": "dstip remip",
    "destination.port": "dstport dst_port remport",
    "destination.domain": "sni scertcname hostname",
    "destination.user.name": "dstuser",
    "observer.ingress.interface.name": "srcintf src_int",
    "observer.egress.interface.name": "dstintf dst_int",
    "network.protocol": "service voip_proto",
    "rule.id": "policyid policy_id",
    "rule.name": "applist",
    "session.id": "sessionid session_id",
    "related.ip": Sql(compact_array(f"concat({', '.join(_UTM_ADDRESSES)})")),
    "related.user": "user unauthuser dstuser",
    "dns.id": "xid",
    "dns.question.name": "qname",
    "dns.question.type": "qtype",
    "dns.question.class": "qclass",
    "dns.resolved_ip": Sql(_DNS_ANSWERS),
    "http.request.method": Sql(
        first_non_null(field("httpmethod"), _detail_field("Method"))
    ),
    "http.request.referrer": Sql(_detail_field("Referer")),
    "http.request.mime_type": Sql(_detail_field("Request_Content_Type")),
    "http.response.mime_type": Sql(_detail_field("Response_Content_Type")),
    "tls.version": "tlsver",
    "tls.client.issuer": "ccertissuer",
    "tls.client.server_name": "sni scertcname",
    "tls.server.issuer": "scertissuer",
    "user_agent.original": Sql(
        first_non_null(_detail_field("User_Agent"), field("agent"))
    ),
    "file.name": "filename",
    "file.extension": "filetype",
    "file.size": "filesize",
    "file.hash.sha1": "filehash",
    "error.code": "errorcode",
    "error.message": "error",
    "threat.name": "attack virus",
}

_EVENT_MAPPING = {
    **_BASE_MAPPING,
    "field_lists": list_fields("seq"),
    "event.duration": duration("duration", "sess_duration"),
    "event.reason": "reason",
    "source.ip": Sql(
        first_non_null(
            field("srcip"), case_when(_field_in("subtype", "vpn"), field("remip"))
        )
    ),
    "source.port": "srcport",
    "source.mac": "srcmac source_mac",
    "source.address": "saddr",
    "source.bytes": "sentbyte",
    "destination.ip": "dstip",
    "destination.port": "dstport",
    "destination.address": "daddr dst_host",
    "destination.bytes": "rcvdbyte",
    "network.iana_number": "proto",
    "network.protocol": "service",
    # Few system logs describe a connection, so the service key is set only when a destination port is present.
    "network.transport_port": Sql(
        f"concat(coalesce(network_transport, ''), '/', {field('dstport')})"
    ),
    "network.bytes": sum_counters("sentbyte", "rcvdbyte"),
    "network.direction": "direction dir",
    "rule.id": "policyid",
    "related.ip": BOTH_ADDRESSES,
    "related.user": "user",
    "url.original": "url",
    "url.domain": "hostname",
    "user_agent.original": "agent",
    "file.name": "filename file",
    "file.size": "filesize",
    "user.name": "user",
    "user.group.name": "group",
    "error.code": "error_num",
    "error.message": "error",
}


def _make_routed_product(
    log_type: str, sources: dict[str, Source], **options
) -> Product:
    markers = (f'type="{log_type}', f"type={log_type}")
    return Product(
        f"fgt_{log_type}",
        "fgt",
        sources,
        route=_field_in("type", log_type),
        markers=markers,
        **options,
    )


PRODUCTS = (
    _make_routed_product("traffic", _TRAFFIC_MAPPING, is_flow=True),
    _make_routed_product(
        "utm", _UTM_MAPPING, details=http_details(field("rawdata")), is_flow=True
    ),
    _make_routed_product("event", _EVENT_MAPPING),
    Product(
        "fgt_unmatched",
        "fgt",
        _BASE_MAPPING,
        route=f"{_field_in('type', *LOG_TYPES)} IS NOT TRUE",
    ),
)


def route_name(log_type: str) -> str:
    """Return a SQL expression that maps a log type to its route name, or to ``unmatched`` if unrecognised."""
    return f"IF({is_in(log_type, LOG_TYPES)}, {log_type}, 'unmatched')"
