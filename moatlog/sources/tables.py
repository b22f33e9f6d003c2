"""Input tables and their declared schemas. Each is stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The firewall's inspection engines. Session logs store each engine's hit count in 'count<engine>'.
ENGINES = (
    "app",
    "web",
    "ips",
    "av",
    "ssl",
    "cifs",
    "dlp",
    "dns",
    "email",
    "waf",
    "ff",
    "ssh",
)

RAW_LINES_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, peer STRING, value STRING"
MIXED_RAW_LINES_SCHEMA = f"{RAW_LINES_SCHEMA}, listener STRING"

SESSION_LOGS_SCHEMA = """
    log_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, tz STRING, devname STRING, vd STRING,
    logid STRING, subtype STRING, policytype STRING, policyid BIGINT, policyname STRING, sessionid BIGINT,
    srcip STRING, srcport BIGINT, srcintf STRING, dstip STRING, dstport BIGINT, dstintf STRING,
    transip STRING, transport BIGINT, tranip STRING, tranport BIGINT, proto BIGINT,
    service STRING, app STRING, appcat STRING, action STRING, utmaction STRING,
    srcuser STRING, unauthuser STRING, srcgroup STRING, dstuser STRING,
    srcname STRING, mastersrcmac STRING, osname STRING, srcswversion STRING, srcfamily STRING, devtype STRING,
    srchwvendor STRING, dsthwvendor STRING, srcinetsvc STRING, dstinetsvc STRING,
    srcreputation BIGINT, dstreputation BIGINT, crscore BIGINT, crlevel STRING,
    duration BIGINT, sentbyte BIGINT, rcvdbyte BIGINT, sentpkt BIGINT, rcvdpkt BIGINT,
""" + ", ".join(f"count{engine} BIGINT" for engine in ENGINES)

SCHEMAS = {
    "fgt_syslog": RAW_LINES_SCHEMA,
    "panos_syslog": RAW_LINES_SCHEMA,
    "appliance_syslog": MIXED_RAW_LINES_SCHEMA,
    "fw_traffic": SESSION_LOGS_SCHEMA,
    "assets": "asset_id BIGINT, cidr STRING, asset_role STRING, critical BOOLEAN",
    "analyst_verdicts": "verdict_id BIGINT, srcip STRING, activity_date DATE, verdict STRING, decided_at TIMESTAMP",
    "geo_ranges": (
        "cidr STRING, country_iso_code STRING, country_name STRING, city STRING,"
        " lat DOUBLE, lon DOUBLE, asn BIGINT, as_org STRING"
    ),
    "ip_protocols": "proto BIGINT, keyword STRING",
    "code_labels": "code_set STRING, code STRING, label STRING",
    "public_suffixes": "suffix_rule STRING",
    "agent_rules": "priority BIGINT, kind STRING, regex STRING, label STRING",
    "field_catalog": (
        "product STRING, log_type STRING, fw_version STRING, ordinal BIGINT, field_name STRING, data_type STRING"
    ),
}

# RFC 4180 quoting. Whitespace is preserved, and empty strings are distinguished from nulls.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lookup_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained lookup table. A header or type mismatch fails the job."""
    return spark.read.csv(
        path,
        schema=schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        **_CSV_OPTIONS,
    )


def write_lookup_csv(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write a lookup table to a new directory, in the format that ``read_lookup_csv`` expects."""
    df.write.partitionBy(*partition_columns).csv(path, **_CSV_OPTIONS)
