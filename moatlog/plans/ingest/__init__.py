"""Plans for ingesting each product into the log store. Each plan returns the main fields of the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.text import field, integer
from moatlog.functions.times import utc_date
from moatlog.jobs.ingest import IngestJob
from moatlog.jobs.load_report import LoadReport
from moatlog.operators.frames import materialize, select
from moatlog.operators.lookups import Lookups
from moatlog.operators.parsing import LISTENERS
from moatlog.operators.skew import lookup
from moatlog.plans.inputs import ingested, ingest_and_read_events
from moatlog.products import DEVICE_PRODUCTS, PRODUCTS
from moatlog.products.mapping import UNKNOWN
from moatlog.schema import flat_name
from moatlog.settings import IngestSettings
from moatlog.sources.landing import text_feeds
from moatlog.sources.log_store import LogStore
from moatlog.sources.storage import resolve_output_dir

_FGT_LOOKUPS = ("ip_protocols", "public_suffixes", "agent_rules")


def _flat_column_mapping(*paths: str) -> dict[str, str]:
    return {flat_name(path): path for path in paths}


def ingest_fgt_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest FGT traffic logs, with NAT, users, byte and packet totals, direction and rule label."""
    return select(
        ingest_and_read_events(
            spark, data_dir, output_dir, ["fgt_traffic"], _FGT_LOOKUPS
        ),
        **_flat_column_mapping("line_id", "event_time", "event.code", "session.id"),
        **_flat_column_mapping(
            "source.ip", "source.port", "source.nat.ip", "source.nat.port"
        ),
        source_users="source.user.name",
        **_flat_column_mapping(
            "destination.ip",
            "destination.port",
            "destination.nat.ip",
            "destination.nat.port",
        ),
        ingress_interface="observer.ingress.interface.name",
        egress_interface="observer.egress.interface.name",
        direction="network.direction",
        protocol="network.protocol",
        application="network.application",
        transport_port="network.transport_port",
        **_flat_column_mapping("network.bytes", "network.packets"),
        duration_ns="event.duration",
        risk_score="event.risk_score",
        rule_label="rule.id_name",
        related_ips="related.ip",
    )


def ingest_fgt_utm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest FGT UTM (threat inspection) logs, with DNS, TLS and file details."""
    return select(
        ingest_and_read_events(spark, data_dir, output_dir, ["fgt_utm"], _FGT_LOOKUPS),
        "line_id",
        "event_time",
        "stream.subtype",
        "event.action",
        **_flat_column_mapping(
            "source.ip", "source.port", "destination.ip", "destination.port"
        ),
        ingress_interface="observer.ingress.interface.name",
        egress_interface="observer.egress.interface.name",
        direction="network.direction",
        transport="network.transport",
        protocol="network.protocol",
        **_flat_column_mapping("rule.id", "session.id"),
        risk_score="source.risk.static_score",
        dns_name="dns.question.name",
        dns_type="dns.question.type",
        dns_registered_domain="dns.question.registered_domain",
        resolved_ips="dns.resolved_ip",
        tls_server_name="tls.client.server_name",
        **_flat_column_mapping("tls.version", "file.name", "file.size"),
        file_sha1="file.hash.sha1",
        url_original="url.original",
        related_ips="related.ip",
    )


def ingest_fgt_event(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest FGT system, user and VPN event logs."""
    return select(
        ingest_and_read_events(
            spark, data_dir, output_dir, ["fgt_event"], ["ip_protocols", "agent_rules"]
        ),
        **_flat_column_mapping("line_id", "event_time", "event.code"),
        subtype="stream.subtype",
        action="event.action",
        user_name="user.name",
        user_group="user.group.name",
        **_flat_column_mapping(
            "source.ip", "source.port", "source.address", "source.mac", "source.bytes"
        ),
        **_flat_column_mapping(
            "destination.ip",
            "destination.port",
            "destination.address",
            "destination.bytes",
        ),
        transport_port="network.transport_port",
        duration_ns="event.duration",
        **_flat_column_mapping("file.name", "file.size"),
        seq_list="field_lists['seq']",
    )


def ingest_fgt_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all FGT logs using the device timestamp as event time, for relays with unreliable syslog headers."""
    settings = IngestSettings(
        device_clock=True, unnamed_rule="NoRuleName", keep_original=True
    )
    return select(
        ingest_and_read_events(spark, data_dir, output_dir, ["fgt"], settings=settings),
        **_flat_column_mapping("line_id", "event_time", "event.start"),
        timezone="event.timezone",
        timezone_defaulted=f"{field('tz')} IS NULL",
        clock_failed="event.time_source = 'received'",
        **{
            name: f"event.{name}"
            for name in ("hour_of_day", "day_of_week", "week_of_year", "message_id")
        },
        rule_label="rule.id_name",
        serial_number="observer.serial_number",
        hostname=field("devname"),
        log_level="log.level",
    )


def ingest_panos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest PAN-OS CSV logs of all log types, including unknown ones."""
    return select(
        ingest_and_read_events(
            spark,
            data_dir,
            output_dir,
            ["panos"],
            ["field_catalog", "ip_protocols", "agent_rules"],
        ),
        "line_id",
        "event_time",
        "stream.log_type",
        "stream.subtype",
        "event.action",
        **_flat_column_mapping(
            "source.ip", "source.port", "source.nat.ip", "source.nat.port"
        ),
        source_user="get(source.user.name, 0)",
        **_flat_column_mapping(
            "source.bytes",
            "destination.ip",
            "destination.port",
            "destination.nat.ip",
            "destination.nat.port",
        ),
        **_flat_column_mapping("destination.bytes", "network.bytes", "network.packets"),
        ingress_zone="observer.ingress.zone.name",
        egress_zone="observer.egress.zone.name",
        **{
            name: f"network.{name}"
            for name in ("direction", "application", "transport", "iana_number")
        },
        transport_port="network.transport_port",
        duration_ns="event.duration",
        **_flat_column_mapping("rule.name", "session.id", "file.name"),
        file_sha256="file.hash.sha256",
        url_original="url.original",
        app_traits="field_lists['characteristic_of_app']",
    )


def ingest_edr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest EDR events and audit logs, with process, host, organization, list and timestamp fields."""
    return select(
        ingest_and_read_events(spark, data_dir, output_dir, ["edr"]),
        "line_id",
        "event_time",
        "data_stream.dataset",
        **_flat_column_mapping("source.ip", "destination.ip", "host.name"),
        user_name="host.user.name",
        os_name="host.os.name",
        **_flat_column_mapping("process.name", "process.executable"),
        process_md5="process.hash.md5",
        organization="organization.name",
        organization_id="organization.id",
        hit_count=integer(field("Count")),
        rules="field_lists['RulesList']",
        macs="host.mac",
        techniques="field_lists['MITREtechniques']",
        first_seen="field_times['FirstSeen']",
        last_seen="field_times['LastSeen']",
    )


def ingest_mail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest mail gateway logs, with sender, recipient, client address and dispositions."""
    return select(
        ingest_and_read_events(spark, data_dir, output_dir, ["mail"]),
        "line_id",
        "event_time",
        "data_stream.dataset",
        priority="CAST(log.syslog.priority AS INT)",
        **{
            f"{role}_address": f"email.{role}.address"
            for role in ("from", "sender", "to")
        },
        subject="email.subject",
        x_mailer="email.x_mailer",
        email_direction="email.direction",
        message_id="email.message_id",
        local_id="email.local_id",
        **_flat_column_mapping("source.domain", "source.ip", "destination.ip"),
        serial_number="observer.serial_number",
        dispositions="field_lists['disposition']",
    )


_WEB_REQUEST_COLUMNS = {
    **_flat_column_mapping(
        "source.ip",
        "source.port",
        "destination.ip",
        "destination.port",
        "url.domain",
        "url.original",
    ),
    "method": "http.request.method",
    "status_code": "http.response.status_code",
    "request_bytes": "http.request.bytes",
    "response_bytes": "http.response.bytes",
    "response_duration": "http.response.duration",
    "transport": "network.transport",
    "protocol": "network.protocol",
    "user_name": "user.name",
    "user_agent": "user_agent.original",
    **_flat_column_mapping("tls.cipher", "rule.name", "event.code"),
    "serial_number": "observer.serial_number",
}


def ingest_waf_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest WAF JSON logs as HTTP events, with registered domain and client country."""
    return select(
        ingest_and_read_events(
            spark,
            data_dir,
            output_dir,
            ["waf_json"],
            ["public_suffixes", "geo_ranges", "agent_rules"],
        ),
        "line_id",
        "event_time",
        "data_stream.dataset",
        **_WEB_REQUEST_COLUMNS,
        registered_domain="url.registered_domain",
        source_country="source.geo.country_iso_code",
    )


def ingest_waf_cloud(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest cloud WAF key/value logs as HTTP events, with the client's browser."""
    return select(
        ingest_and_read_events(
            spark, data_dir, output_dir, ["waf_cloud"], ["agent_rules"]
        ),
        "line_id",
        "event_time",
        "log.syslog.hostname",
        category="stream.log_type",
        **_WEB_REQUEST_COLUMNS,
        browser="user_agent.name",
    )


def ingest_waf_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest legacy WAF key/value logs, enriching attack events with rule, vulnerability and description."""
    return select(
        ingest_and_read_events(
            spark, data_dir, output_dir, ["waf_kv"], ["code_labels"]
        ),
        "line_id",
        "event_time",
        "stream.log_type",
        **_flat_column_mapping("event.code", "event.sequence"),
        action="event.action",
        **_flat_column_mapping("source.ip", "source.port", "destination.ip"),
        ruleset="rule.ruleset",
        **_flat_column_mapping("url.domain", "url.path"),
        method="http.request.method",
        status_code="http.response.status_code",
        **_flat_column_mapping(
            "user.name", "rule.id", "rule.category", "rule.name", "rule.description"
        ),
        attack_description="event.description",
        **_flat_column_mapping("vulnerability.id", "vulnerability.severity"),
    )


def ingest_xdr_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest XDR alerts in Common Event Format (CEF), with host, user, file, tactic and action."""
    return select(
        ingest_and_read_events(spark, data_dir, output_dir, ["xdr"]),
        "line_id",
        "event_time",
        "log.syslog.hostname",
        class_id="event.code",
        alert_name="threat.name",
        severity="log.level",
        **_flat_column_mapping("source.ip", "source.port", "host.name"),
        user_name="host.user.name",
        file_path="file.path",
        file_sha256="file.hash.sha256",
        tactic="threat.tactic.name",
        action="event.action",
    )


def ingest_endpoint_agent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The endpoint agent's traffic and vulnerability logs."""
    return select(
        ingest_and_read_events(
            spark, data_dir, output_dir, ["agent"], ["public_suffixes"]
        ),
        "line_id",
        "event_time",
        "data_stream.dataset",
        observer_hostname=field("devname", "emshostname"),
        **_flat_column_mapping("agent.version", "host.ip"),
        host_name="host.hostname",
        host_os="host.os.full",
        user_name="host.user.name",
        **_flat_column_mapping(
            "source.address", "source.ip", "source.port", "source.bytes"
        ),
        **_flat_column_mapping(
            "destination.address",
            "destination.ip",
            "destination.port",
            "destination.bytes",
            "destination.domain",
        ),
        registered_domain="url.registered_domain",
        direction="network.direction",
        **_flat_column_mapping(
            "process.executable",
            "vulnerability.id",
            "vulnerability.severity",
            "vulnerability.description",
        ),
        related_ips="related.ip",
    )


def ingest_load_balancer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest load balancer and DNS logs, with the queried registered domain and source and destination countries."""
    return select(
        ingest_and_read_events(
            spark, data_dir, output_dir, ["adc"], ["public_suffixes", "geo_ranges"]
        ),
        "line_id",
        "event_time",
        "data_stream.dataset",
        priority="CAST(log.syslog.priority AS INT)",
        serial_number="observer.serial_number",
        severity="log.level",
        **_flat_column_mapping("source.ip", "source.port"),
        source_country="source.geo.country_iso_code",
        **_flat_column_mapping("destination.ip", "destination.port"),
        destination_country="destination.geo.country_iso_code",
        iana_number="network.iana_number",
        rule_name="rule.name",
        dns_name="dns.question.name",
        dns_registered_domain="dns.question.registered_domain",
        resolved_ip="get(dns.resolved_ip, 0)",
    )


def ingest_sandbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest sandbox file scan logs, normalizing alternative field names, with hashes and scan times."""
    return select(
        ingest_and_read_events(spark, data_dir, output_dir, ["sandbox"]),
        "line_id",
        "event_time",
        "observer.serial_number",
        event_code="event.code",
        action="event.action",
        **_flat_column_mapping("source.ip", "source.port"),
        source_user="get(source.user.name, 0)",
        **_flat_column_mapping(
            "destination.ip",
            "destination.port",
            "file.name",
            "file.extension",
            "file.size",
        ),
        file_md5="file.hash.md5",
        file_sha256="file.hash.sha256",
        scan_start="event.start",
        scan_end="event.end",
    )


def ingest_all_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all device products into one store with a common schema, using all lookup tables."""
    return select(
        ingest_and_read_events(
            spark, data_dir, output_dir, DEVICE_PRODUCTS, Lookups.names()
        ),
        "listener",
        "line_id",
        "data_stream.dataset",
        "event_time",
        "event_date",
        observer_type="observer.type",
        hostname="log.syslog.hostname",
        sender="log.source.address",
        message="message",
        field_count="size(fields)",
    )


def ingest_text_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Ingest the plain text files in ``text_feeds/listener=<name>`` and join each line to its file's load report."""
    store = LogStore(spark, resolve_output_dir(spark, "logs", output_dir))
    feeds = text_feeds(spark, data_dir)
    if products := [
        feed.listener if feed.listener in LISTENERS else UNKNOWN for feed in feeds
    ]:
        IngestJob(
            spark,
            products,
            feeds,
            store.root,
            Lookups.load(spark, lookup_dir or data_dir, *Lookups.names()),
        ).run()
    lines = select(
        store.read().filter("origin.byte_offset IS NOT NULL"),
        "origin.file",
        "listener",
        f"{utc_date('event.created')} AS file_date",
        "origin.byte_offset",
        "data_stream.dataset",
        "event_time",
        "message",
        tags="coalesce(tags, array())",
    )
    file_totals = select(
        LoadReport(store).totals("file"),
        "file",
        file_lines="lines",
        file_tagged="tagged",
    )
    return lookup(lines, materialize(file_totals), "file", "byte_offset").drop("file")


def load_failure_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all new lines and return parse failure counts per sender from the recorded load reports."""
    store = ingested(spark, data_dir, output_dir, list(PRODUCTS), Lookups.names())
    return LoadReport(store).totals("listener", "peer").drop("clock_failed")
