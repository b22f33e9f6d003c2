"""Parse syslog headers: RFC 5424, RFC 3164, a bare ``<PRI>``, or no header."""

from __future__ import annotations

from moatlog.functions.sql import case, case_when, quote
from moatlog.functions.times import MONTHS, parse_rfc3339_timestamp, utc_date

# RFC 5424 severity and facility keywords, indexed by numeric code.
SEVERITIES = ("emerg", "alert", "crit", "err", "warning", "notice", "info", "debug")
FACILITIES = (
    "kern",
    "user",
    "mail",
    "daemon",
    "auth",
    "syslog",
    "lpr",
    "news",
    "uucp",
    "cron",
    "authpriv",
    "ftp",
    "ntp",
    "audit",
    "alert",
    "clockd",
    *(f"local{number}" for number in range(8)),
)

_PRIORITY = r"<(?:1[0-8]\d|19[01]|0?\d?\d)>"
_STRUCTURED_DATA = r"(?:-|(?:\[(?:[^\]\\]++|\\.)*+\])++)"
_RFC5424 = rf"1 (?:[^ ]++ ){{5}}{_STRUCTURED_DATA}"
_RFC3164 = rf"(?:{'|'.join(MONTHS)}) [ 1-9]\d \d\d:\d\d:\d\d [^ ]++"
_HEADER = rf"^{_PRIORITY}(?s:(?:{_RFC5424}|{_RFC3164})(?: |\z))?"


def header(line: str) -> str:
    """Extract the syslog header from a line. Returns an empty string if there is no header."""
    return f"regexp_extract({line}, {quote(_HEADER)}, 0)"


def payload(line: str, header_text: str) -> str:
    return case_when(
        f"octet_length({line}) > octet_length({header_text})",
        f"substr({line}, length({header_text}) + 1)",
    )


def tokenize_header(header_text: str) -> str:
    """Split the header on spaces, after converting a space-padded RFC 3164 day to a zero-padded one."""
    return f"split(replace({header_text}, '  ', ' 0'), ' ', 7)"


def parse_header_tokens(tokens: str, received_at: str) -> dict[str, str]:
    """Parse header fields from the output of ``tokenize_header``. Fields that are absent or '-' are null.

    RFC 3164 timestamps have no year or time zone, so they are parsed as UTC using the year of ``received_at``.
    """
    token_at = [f"get({tokens}, {position})" for position in range(6)]
    is_5424 = f"size({tokens}) = 7"
    is_3164 = f"size({tokens}) IN (4, 5)"
    month = f"array_position(array({', '.join(map(quote, MONTHS))}), right({token_at[0]}, 3))"
    year = f"year({utc_date(received_at)})"
    time_3164 = f"try_cast(concat({year}, '-', {month}, '-', {token_at[1]}, 'T', {token_at[2]}, 'Z') AS TIMESTAMP)"
    format_branches = [
        (is_5424, "'rfc5424'"),
        (is_3164, "'rfc3164'"),
        (f"{token_at[0]} <> ''", "'bare'"),
    ]
    return {
        "header_form": case(format_branches, "'none'"),
        "priority": case_when(
            f"{token_at[0]} <> ''",
            f"try_cast(substr(substring_index({token_at[0]}, '>', 1), 2) AS INT)",
        ),
        "header_time": case(
            [(is_5424, parse_rfc3339_timestamp(token_at[1])), (is_3164, time_3164)]
        ),
        "hostname": case(
            [
                (f"{is_format} AND {token_at[i]} <> '-'", token_at[i])
                for is_format, i in ((is_5424, 2), (is_3164, 3))
            ]
        ),
        "appname": case_when(f"{is_5424} AND {token_at[3]} <> '-'", token_at[3]),
        "procid": case_when(f"{is_5424} AND {token_at[4]} <> '-'", token_at[4]),
        "msgid": case_when(f"{is_5424} AND {token_at[5]} <> '-'", token_at[5]),
    }


def facility(priority: str) -> str:
    return f"shiftright({priority}, 3)"


def facility_name(priority: str) -> str:
    return f"get(array({', '.join(map(quote, FACILITIES))}), {facility(priority)})"


def severity_name(priority: str) -> str:
    return f"get(array({', '.join(map(quote, SEVERITIES))}), {priority} & 7)"
