"""Appliances in the path of one kind of traffic: mail, web firewalls, load balancers and file scans."""

from __future__ import annotations

from moatlog.functions.addresses import extract_address
from moatlog.functions.sql import first_non_null, case_when
from moatlog.functions.text import field
from moatlog.operators.details import smtp_details
from moatlog.products.mapping import (
    BOTH_ADDRESSES,
    Product,
    Sql,
    coalesce_address,
    list_fields,
)

# Each mapping below maps common schema fields to the vendor fields of one product.
_MAIL_MAPPING = {
    "field_lists": list_fields("disposition", separator=";"),
    "stream.log_type": "type",
    "stream.subtype": "subtype",
    "observer.serial_number": "device_id",
    "event.code": "log_id",
    "event.timezone": Sql("timezone"),
    "source.ip": Sql(extract_address(field("client_ip"))),
    "source.domain": "client_name",
    "destination.ip": Sql(extract_address(field("dst_ip"))),
    "related.ip": BOTH_ADDRESSES,
    # 'hfrom' is the From header; 'from' is the envelope sender.
    "email.from.address": "hfrom",
    "email.sender.address": "from",
    "email.to.address": "to",
    "email.subject": "subject",
    "email.x_mailer": "mailer",
    "email.direction": "direction",
    "email.message_id": "message_id",
    "email.local_id": "session_id",
}

_WEB_REQUEST_MAPPING = {
    "stream.log_type": "type",
    "stream.subtype": "subtype",
    "observer.serial_number": "device_id",
    "event.code": "log_id",
    "event.action": "action",
    "source.ip": "src",
    "source.port": "src_port",
    "destination.ip": "dst",
    "destination.port": "dst_port",
    "destination.address": "http_host",
    "destination.domain": "http_host",
    "network.transport": "proto",
    "network.protocol": "service",
    "related.ip": BOTH_ADDRESSES,
    "url.domain": "http_host",
    "http.version": "http_version",
    "http.request.id": "http_session_id",
    "http.request.method": "http_method",
    "http.request.referrer": "http_refer",
    "http.request.bytes": "http_request_bytes",
    "http.request.duration": "http_request_time",
    "http.response.status_code": "http_retcode",
    "http.response.bytes": "http_response_bytes",
    "http.response.duration": "http_response_time",
    "tls.cipher": "cipher_suite",
    "x509.subject.common_name": "x509_cert_subject",
    "user_agent.original": "http_agent",
}

_WAF_JSON_MAPPING = {
    **_WEB_REQUEST_MAPPING,
    "rule.name": "policy",
    "url.original": "http_url",
    "user.name": "user_name",
}

_WAF_CLOUD_MAPPING = {
    **_WAF_JSON_MAPPING,
    "stream.log_type": "cat",
    "source.ip": "src_ip",
}


def _attack_field(*keys: str) -> Sql:
    return Sql(case_when(f"{field('type')} = 'attack'", field(*keys)))


_WAF_KV_MAPPING = {
    **_WEB_REQUEST_MAPPING,
    "event.sequence": "msg_id",
    "event.timezone": Sql("timezone"),
    "source.ip": coalesce_address("src"),
    "destination.ip": coalesce_address("dst"),
    "rule.id": _attack_field("signature_id"),
    "rule.name": _attack_field("sub_type"),
    "rule.ruleset": "policy",
    "rule.category": _attack_field("main_type"),
    "rule.description": _attack_field("signature_subclass", "msg"),
    "url.path": "http_url",
    "user.name": "user",
    "vulnerability.id": Sql(
        first_non_null(_attack_field("signature_id"), field("signature_cve_id"))
    ),
    "vulnerability.severity": "threat_level",
}

_LOAD_BALANCER_MAPPING = {
    "stream.log_type": "type",
    "stream.subtype": "subtype",
    "log.level": "pri",
    "log.syslog.severity.name": "pri",
    "observer.hostname": "devname",
    "observer.serial_number": "device_id",
    "source.ip": "src",
    "source.port": "src_port",
    "destination.ip": "dst",
    "destination.port": "dst_port",
    "network.iana_number": "proto",
    "rule.name": "policy",
    "related.ip": BOTH_ADDRESSES,
    "dns.question.name": "fqdn",
    "dns.resolved_ip": "resip",
}

# 'cip' and 'cport' refer to the client (source); 'sip' and 'sport' refer to the server (destination).
_SANDBOX_MAPPING = {
    "stream.log_type": "type",
    "log.level": "level",
    "observer.name": "devname devhost",
    "observer.serial_number": "device_id devid",
    "event.code": "logid",
    "event.action": "action",
    "event.provider": "rsrc",
    "event.start": "stime scanstart",
    "event.end": "etime scanend scaned",
    "event.timezone": Sql("timezone"),
    "source.ip": coalesce_address("srcip", "cip"),
    "source.port": "srcport cport",
    "source.user.id": "sid",
    "source.user.name": "unauthuser susr suser",
    "destination.ip": coalesce_address("sip", "dstip"),
    "destination.port": "sport dstport",
    "network.protocol": "service proto",
    "network.type": "ip",
    "related.ip": BOTH_ADDRESSES,
    "url.original": "url",
    "url.domain": "hostname",
    "file.name": "fname",
    "file.path": "filepath",
    "file.directory": "sharename",
    "file.extension": "ftype",
    "file.size": "sizebin",
    "file.hash.md5": "md5",
    "file.hash.sha1": "sha1",
    "file.hash.sha256": "sha256",
    "host.name": "host",
    "process.pid": "pid",
    "user.name": "user",
    "error.message": "error",
}

PRODUCTS = (
    Product(
        "mail",
        "mail",
        _MAIL_MAPPING,
        details=case_when(f"{field('subtype')} = 'smtp'", smtp_details(field("msg"))),
    ),
    Product("waf_json", "waf_json", _WAF_JSON_MAPPING, is_flow=True),
    Product("waf_cloud", "waf_cloud", _WAF_CLOUD_MAPPING),
    Product(
        "waf_kv",
        "waf_kv",
        _WAF_KV_MAPPING,
        labels={"event.description": ("waf_attack", _attack_field("log_id"))},
    ),
    Product("adc", "adc", _LOAD_BALANCER_MAPPING),
    Product("sandbox", "sandbox", _SANDBOX_MAPPING),
)
