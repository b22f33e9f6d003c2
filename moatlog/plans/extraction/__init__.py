"""Plans for extracting headers, vendor fields and nested values from raw lines, and reporting parse failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions import syslog
from moatlog.functions.text import field
from moatlog.jobs.catalog_table import CatalogTable
from moatlog.jobs.ingest import quarantine_failures
from moatlog.operators import catalog, details
from moatlog.operators.frames import derive, select
from moatlog.operators.parsing import (
    decode_envelope,
    explode_fields,
    filter_by_log_type,
)
from moatlog.operators.session_logs import to_session_logs
from moatlog.plans.inputs import read_parsed_lines, read_product_lines, read_raw_lines
from moatlog.products.fgt import ROUTED_PRODUCTS
from moatlog.schema import flat_name
from moatlog.sources.storage import resolve_output_dir, new_run_dir
from moatlog.sources.tables import read_table


def decode_syslog_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into syslog header fields and payload, regardless of header format."""
    return select(
        decode_envelope(read_raw_lines(spark, data_dir)),
        "listener",
        "line_id",
        "header_form",
        "priority",
        facility=syslog.facility("priority"),
        severity=syslog.severity_name("priority"),
        **{
            name: name
            for name in (
                "header_time",
                "hostname",
                "appname",
                "procid",
                "msgid",
                "message",
            )
        },
    )


def extract_fgt_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each FGT key/value line into one row per field, including unknown fields."""
    return explode_fields(read_parsed_lines(spark, data_dir, "fgt"), "line_id")


def extract_panos_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each PAN-OS CSV line into one row per field, named using the schema of its log type."""
    field_rows = explode_fields(
        derive(read_parsed_lines(spark, data_dir, "panos"), log_type=field("type")),
        "line_id",
        "log_type",
    )
    return field_rows.select("line_id", "field_name", "log_type", "field_value")


def extract_session_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert FGT and PAN-OS traffic lines to the typed session logs used by rollups, dashboards and detections."""
    lines = filter_by_log_type(
        read_parsed_lines(spark, data_dir, "fgt", "panos"), "traffic", "TRAFFIC"
    )
    return to_session_logs(lines, read_table(spark, data_dir, "ip_protocols"))


def extract_http_rawdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract HTTP request details from the raw data nested in each FGT UTM log."""
    columns = {
        "method": "http.request.method",
        "user_agent": "user_agent.original",
        "referrer": "http.request.referrer",
        "request_mime_type": "http.request.mime_type",
        "response_mime_type": "http.response.mime_type",
    }
    threats = read_product_lines(spark, data_dir, ["fgt_utm"], *columns.values())
    return select(
        threats, "line_id", **{name: flat_name(path) for name, path in columns.items()}
    )


def extract_smtp_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract SMTP log fields, merged with the delivery details parsed from each message."""
    smtp = details.merge_smtp_details(
        read_parsed_lines(spark, data_dir, "mail").filter(
            f"{field('subtype')} = 'smtp'"
        )
    )
    field_rows = explode_fields(smtp, "line_id", "details")
    return derive(field_rows, from_detail="map_contains_key(details, field_name)").drop(
        "details"
    )


def resolve_cef_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The custom slots of endpoint alerts, under the names that their labels declare."""
    alerts = read_parsed_lines(spark, data_dir, "xdr")
    custom_fields = alerts.selectExpr(
        "*", f"explode({details.slots_by_label()}) AS (field_name, slot)"
    )
    return select(
        custom_fields, "line_id", "field_name", "slot", field_value="fields[slot]"
    )


def extract_edr_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user and action details from free-text EDR audit log descriptions."""
    audits = read_product_lines(spark, data_dir, ["edr"]).filter(
        f"{field('Description')} IS NOT NULL"
    )
    audit_columns = {name: field(name, of="details") for name in details.AUDIT_FIELDS}
    return select(
        audits,
        "line_id",
        pattern_no="CAST(details['pattern_no'] AS INT)",
        **audit_columns,
    )


def tag_collector_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of each internal collector log line: tenant, source type and its metadata."""
    labelled = details.add_collector_labels(
        read_parsed_lines(spark, data_dir, "collector")
    )
    return labelled.selectExpr("line_id", "explode(labels) AS (label, label_value)")


def merge_field_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    versions_dir: str | None = None,
) -> DataFrame:
    """Merge all FGT firmware versions into one stored, typed field catalog; the latest version takes precedence.

    Versions are loaded from the CSV folders in ``versions_dir`` if given, else from ``field_catalog``.
    """
    table = CatalogTable(spark, resolve_output_dir(spark, "catalog", output_dir))
    if versions_dir:
        table.merge_csv_folders(versions_dir)
    else:
        table.merge_version(
            read_table(spark, data_dir, "field_catalog").filter("product = 'fgt'")
        )
    return table.fields()


def type_fields_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast FGT fields to the types declared in the latest field catalog."""
    lines = derive(
        read_product_lines(spark, data_dir, ROUTED_PRODUCTS), log_type=field("type")
    )
    field_catalog = read_table(spark, data_dir, "field_catalog").filter(
        "product = 'fgt'"
    )
    typed = catalog.cast_fields(
        explode_fields(lines, "line_id", "log_type"), field_catalog
    )
    return typed.select(
        "line_id",
        "field_name",
        "field_type",
        "string_value",
        "long_value",
        "ip_value",
        "malformed",
    )


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute FGT and PAN-OS field fill rates, including unused catalog fields and fields missing from the catalog."""
    lines = derive(
        read_product_lines(spark, data_dir, [*ROUTED_PRODUCTS, "panos"]),
        product="listener",
        log_type=field("type"),
    )
    return catalog.profile_fields(
        explode_fields(lines, "product", "log_type"),
        read_table(spark, data_dir, "field_catalog"),
    )


def parse_failure_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count parse failures and defaulted values per sender, and quarantine the affected lines in a new subdirectory."""
    return quarantine_failures(
        read_parsed_lines(spark, data_dir), new_run_dir(spark, "quarantine", output_dir)
    )
