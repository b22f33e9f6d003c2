"""Field mapping for PAN-OS firewall CSV logs. All log types share field names, so they use a single mapping."""

from __future__ import annotations

from moatlog.functions.sql import is_in, case_when
from moatlog.functions.text import field
from moatlog.products.mapping import SERVICE_KEY, Product, Sql, duration, list_fields

# Threat subtypes whose 'misc' field contains a file name.
FILE_SUBTYPES = ("file", "virus", "wildfire-virus", "wildfire")

# Maps common schema fields to vendor fields. The firewall reports byte and packet totals, so they are not summed here.
_PANOS_MAPPING = {
    "field_lists": list_fields("characteristic_of_app"),
    "stream.device_name": "device_name",
    "stream.virtual_domain": "vsys",
    "stream.log_type": "type",
    "stream.subtype": "subtype",
    "observer.serial_number": "serial",
    "observer.ingress.interface.name": "inbound_if",
    "observer.ingress.zone.name": "from",
    "observer.egress.interface.name": "outbound_if",
    "observer.egress.zone.name": "to",
    "event.action": "action",
    "event.sequence": "seqno",
    "event.duration": duration("elapsed"),
    "source.ip": "src",
    "source.port": "sport",
    "source.mac": "src_mac",
    "source.bytes": "bytes_sent",
    "source.packets": "pkts_sent",
    "source.nat.ip": "natsrc",
    "source.nat.port": "natsport",
    "source.user.name": "srcuser",
    "source.user.group.name": "dynusergroup_name",
    "destination.ip": "dst",
    "destination.port": "dport",
    "destination.mac": "dst_mac",
    "destination.bytes": "bytes_received",
    "destination.packets": "pkts_received",
    "destination.nat.ip": "natdst",
    "destination.nat.port": "natdport",
    "destination.user.name": "dstuser",
    "network.bytes": "bytes",
    "network.packets": "packets",
    "network.transport": Sql(f"lower({field('proto')})"),
    "network.transport_port": SERVICE_KEY,
    "network.application": "app",
    "rule.name": "rule",
    "rule.uuid": "rule_uuid",
    "session.id": "sessionid",
    "related.ip": "src dst natsrc natdst",
    "related.user": "srcuser dstuser",
    "url.original": Sql(case_when(f"{field('subtype')} = 'url'", field("misc"))),
    "http.request.method": "http_method",
    "http.request.referrer": "referer",
    "http.response.mime_type": "contenttype",
    "user_agent.original": "user_agent",
    "file.name": Sql(case_when(is_in(field("subtype"), FILE_SUBTYPES), field("misc"))),
    "file.type": "filetype",
    "file.hash.sha256": "filedigest",
    "threat.name": "threatid",
}

PRODUCTS = (Product("panos", "panos", _PANOS_MAPPING, is_flow=True),)
