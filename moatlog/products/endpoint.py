"""Software on hosts: endpoint detection, endpoint alerts and the endpoint agent."""

from __future__ import annotations

from moatlog.functions.addresses import extract_address
from moatlog.functions.text import field, array_of_non_null, split_and_trim
from moatlog.functions.times import parse_timestamp
from moatlog.operators.details import audit_details, labelled_values
from moatlog.products.mapping import (
    BOTH_ADDRESSES,
    Product,
    Sql,
    constant,
    converted_fields,
    list_fields,
)

# EDR fields containing comma-separated lists or timestamps, and the timestamp format.
EDR_LIST_FIELDS = (
    "RulesList",
    "MACAddress",
    "MITREtechniques",
    "Target",
    "Commandline",
    "RemediationProcesses",
    "RemediationFiles",
    "StackHashes",
    "StackCertificates",
)
EDR_TIME_FIELDS = ("FirstSeen", "LastSeen", "DateandTime", "Date")
EDR_TIME_PATTERN = "dd-MMM-yyyy, HH:mm:ss"

# One mapping per product, from common schema field to source vendor fields.
_DETECTION_MAPPING = {
    "field_lists": list_fields(*EDR_LIST_FIELDS),
    "field_times": converted_fields(
        {
            key: parse_timestamp(field(key), [EDR_TIME_PATTERN])
            for key in EDR_TIME_FIELDS
        }
    ),
    "stream.log_type": "MessageType",
    "event.id": "EventID",
    "event.action": "Action",
    "source.ip": Sql(extract_address(field("SourceIP"))),
    "destination.ip": Sql(extract_address(field("Destination"))),
    "rule.name": "RulesList",
    "related.ip": BOTH_ADDRESSES,
    "host.ip": Sql(extract_address(field("SourceIP"))),
    "host.name": "DeviceName",
    "host.mac": Sql(split_and_trim(field("MACAddress"))),
    "host.os.name": "OperatingSystem",
    "host.user.name": "Users",
    "process.name": "ProcessName",
    "process.executable": "ProcessPath",
    "process.type": "ProcessType",
    "process.command_line": "Commandline",
    "process.hash.md5": "ProcessHash",
    "organization.id": "OrganizationID",
    "organization.name": "Organization",
}

_ALERT_MAPPING = {
    "log.level": "severity",
    "event.code": "deviceEventClassId",
    "event.kind": constant("alert"),
    "event.action": "act",
    "source.ip": "src",
    "source.port": "spt",
    "related.ip": "src",
    "file.path": "filePath",
    "file.hash.sha256": "fileHash",
    "host.ip": "src",
    "host.name": "shost",
    "host.user.name": "suser",
    "threat.name": "name",
    "threat.tactic.name": "mitreTactic",
}

_AGENT_MAPPING = {
    "stream.log_type": "type",
    "log.level": "level",
    "observer.hostname": "devname emshostname",
    "observer.serial_number": "emsserial",
    "event.id": "id",
    "event.timezone": "tz",
    "source.address": "srcip",
    "source.ip": Sql(extract_address(field("srcip"))),
    "source.port": "srcport",
    "source.bytes": "sentbyte",
    "destination.address": "dstip",
    "destination.ip": Sql(extract_address(field("dstip"))),
    "destination.port": "dstport",
    "destination.bytes": "rcvdbyte",
    "destination.domain": "remotename",
    "network.iana_number": "proto",
    "network.protocol": "service",
    "network.direction": "direction",
    "rule.name": "usingpolicy",
    "session.id": "sessionid",
    "related.ip": Sql(
        array_of_non_null("source_ip", "destination_ip", field("deviceip"))
    ),
    "related.user": "user",
    "url.full": "url",
    "url.domain": "remotename",
    "file.path": "file",
    "host.ip": "deviceip",
    "host.mac": "devicemac",
    "host.hostname": "hostname",
    "host.domain": "pcdomain",
    "host.os.full": "os",
    "host.user.name": "user",
    "process.executable": "processname srcname",
    "agent.version": "fctver",
    "agent.serial_number": "fctsn",
    "error.code": "error_code",
    "vulnerability.id": "vulnid",
    "vulnerability.severity": "vulnseverity",
    "vulnerability.category": "vulncat",
    "vulnerability.reference": "vulnref",
    "vulnerability.description": "vulnname",
}

PRODUCTS = (
    Product(
        "edr", "edr", _DETECTION_MAPPING, details=audit_details(field("Description"))
    ),
    Product("xdr", "xdr", _ALERT_MAPPING, details=labelled_values()),
    Product("agent", "agent", _AGENT_MAPPING),
)
