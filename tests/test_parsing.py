"""Tests for header, payload and timestamp parsing. All lines are synthetic, and many are deliberately malformed."""

from datetime import UTC, date, datetime, timedelta

import pytest

from moatlog.functions import payloads, text, times
from moatlog.functions.agents import (
    UserAgentRule,
    agent_label,
    agent_version,
    matching_rules,
)
from moatlog.functions.domains import domain_parts
from moatlog.functions.sql import quote, struct
from moatlog.functions.web import extract_url_parts, tokenize_url
from moatlog.operators import details
from moatlog.operators.parsing import decode_envelope, parse_lines, tag_failures
from moatlog.settings import IngestSettings
from tests.support import START, evaluate_expression, make_lines_df, rows

LAYOUTS = {"TRAFFIC": ["time", "serial", "type", None, "rule", "serial_2"]}


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def select_by_line(df, *expressions):
    return [
        row[1] if len(expressions) == 1 else row[1:]
        for row in rows(df, "line_id", *expressions)
    ]


def check(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_decodes_syslog_header_formats(spark):
    cases = {
        "<189>1 2024-01-01T10:00:05.123456789+01:00 fw app 7 - - a  b ": (
            "rfc5424",
            189,
            utc(2024, 1, 1, 9, 0, 5, 123456),
            "fw",
            "a  b ",
        ),
        '<0>1 - - - - - [a x="1\\] 2"][b] [c] rest': (
            "rfc5424",
            0,
            None,
            None,
            "[c] rest",
        ),
        "<191>1 2024-02-30T10:00:00Z fw - - - -": ("rfc5424", 191, None, "fw", None),
        "<14>Feb  9 01:02:03 pa é,1": (
            "rfc3164",
            14,
            utc(2024, 2, 9, 1, 2, 3),
            "pa",
            "é,1",
        ),
        "<14>Feb 31 25:00:00 - x": ("rfc3164", 14, None, None, "x"),
        "<14>1 2024-01-01T10:00:05Z fw - - - [open": (
            "bare",
            14,
            None,
            None,
            "1 2024-01-01T10:00:05Z fw - - - [open",
        ),
        "<14>": ("bare", 14, None, None, None),
        "<192>too high": ("none", None, None, None, "<192>too high"),
        "": ("none", None, None, None, None),
    }
    decoded_df = decode_envelope(make_lines_df(spark, "fgt", cases))
    assert select_by_line(
        decoded_df, "header_form", "priority", "header_time", "hostname", "message"
    ) == list(cases.values())


EXPECTED_CEF_HEADER = dict(
    zip(payloads.CEF_HEADER, ["0", "V", "P", "1", "7", "a|b\\", "5"])
)
FIELD_CASES = {
    "fgt": {
        'a=1 b="x y=z" c= a=2 word =nameless': {"a": "2", "b": "x y=z"},
        'a=1 a="" A=k=v': {"A": "k=v"},
        r'q="say \"hi\" \\ \n" raw=a\"b': {"q": r'say "hi" \ \n', "raw": r"a\"b"},
        'a="ends in space " b="cut off c=1\\': {
            "a": "ends in space ",
            "b": "cut off c=1\\",
        },
        "no pairs at all": {},
        "": {},
    },
    "edr": {
        " Message Type : Audit ;Seen: 10:30; junk; : x;Empty: ; A:1;A:2": {
            "MessageType": "Audit",
            "Seen": "10:30",
            "A": "2",
        }
    },
    "adc": {"policy= pool a=b ,x,a b=1,c=1,c=": {"policy": "pool a=b", "a b": "1"}},
    "waf_json": {
        '{"a": 1, "a": "é\\n", "b": {"src": [1]}, "c": null, "d": true, "": 1, "e": ""}': {
            "a": "é\n",
            "b": '{"src":[1]}',
            "d": "true",
        },
        **dict.fromkeys(
            [
                '{"a": 1',
                '{"a": 1} junk',
                '{"a": 1},{"b": 2}',
                '[{"a": 1}]',
                "{'a': 1}",
                "7",
            ],
            {},
        ),
    },
    "xdr": {
        r"CEF:0|V|P|1|7|a\|b\\|5|act=x y\=z | w path=C:\\new\q\nend gone=": {
            **EXPECTED_CEF_HEADER,
            "act": "x y=z | w",
            "path": "C:\\new\\q\nend",
        },
        r"CEF:0|V|P|1|7|a\|b\\|5|": EXPECTED_CEF_HEADER,
        "CEF:0|V|P|1|7|cut off|5": {},
    },
    "panos": {
        't,1,TRAFFIC,dropped,"a, ""b""",2,surplus': {
            "time": "t",
            "serial": "1",
            "type": "TRAFFIC",
            "rule": 'a, "b"',
            "serial_2": "2",
        },
        'extra,,1,TRAFFIC,,"open, to the end': {
            "serial": "1",
            "type": "TRAFFIC",
            "rule": "open, to the end",
        },
        ', 5" ,TRAFFIC': {"serial": ' 5" ', "type": "TRAFFIC"},
        "t,1,traffic": {},
        "t": {},
    },
    "unheard_of": {"a=1": {}},
}


@pytest.mark.parametrize("listener", FIELD_CASES)
def test_parses_payload_fields(spark, listener):
    cases = FIELD_CASES[listener]
    assert select_by_line(
        parse_lines(make_lines_df(spark, listener, cases), [listener], LAYOUTS),
        "fields",
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("listener", "start", "repeated", "end"),
    [
        ("fgt", '<1>1 - - - - - - a="', 'x\\"', '" rule=end'),
        ("fgt", "<1>1 - - - - - ", "[a\\]]", " rule=end"),
        ("fgt", "", "rule=1 ", "rule=end"),
        ("edr", "a:", "x y", ";rule:end"),
        ("xdr", "CEF:0|V|P|1|7|n|5|a=", "x\\= ", "rule=end"),
        ("panos", '"', 'x""', '",1,TRAFFIC,,end'),
    ],
)
def test_very_long_lines_are_fully_parsed(spark, listener, start, repeated, end):
    lines = make_lines_df(spark, listener, [start + repeated * 100_000 + end])
    assert select_by_line(
        parse_lines(lines, [listener], LAYOUTS), "fields['rule']"
    ) == ["end"]


def test_event_time_uses_first_valid_timestamp(spark):
    device_time = "date=2024-01-05 time=10:00:00"
    cases = {
        f"<1>1 2024-01-01T00:00:00Z fw - - - - {device_time}": (utc(2024, 1, 1), None),
        f"<1>1 2024-13-01T00:00:00Z fw - - - - {device_time}.250 tz=+0530": (
            utc(2024, 1, 5, 4, 30, 0, 250000),
            None,
        ),
        f"<1>{device_time}": (utc(2024, 1, 5, 15), ["default_timezone"]),
        f"<1>{device_time} tz=EST": (START, None),
        f"<1>{device_time} tz=+1801": (START, None),
        "<1>date=2023-02-29 time=10:00:00 timestamp=5": (START, None),
        "junk": (START, ["no_header", "no_fields"]),
    }
    assert select_by_line(
        tag_failures(parse_lines(make_lines_df(spark, "fgt", cases), ["fgt"])),
        "event_time",
        "tags",
    ) == list(cases.values())


def test_settings_override_header_time_and_timezone(spark):
    lines = make_lines_df(
        spark,
        "fgt",
        [
            "<1>1 2020-01-01T00:00:00Z relay - - - - date=2024-01-05 time=10:00:00 tz=+0900"
        ],
    )
    settings = IngestSettings(
        device_clock=True, force_offset=True, default_offset="+0100"
    )
    assert select_by_line(
        parse_lines(lines, ["fgt"], settings=settings), "event_time"
    ) == [utc(2024, 1, 5, 9)]


def test_parses_integers_strictly(spark):
    invalid_cases = dict.fromkeys(
        ["+1", " 1", "1\n", "1.0", "1e3", "٣", "", "-", str(2**63)]
    )
    check(
        spark,
        text.integer("text"),
        {"007": 7, str(-(2**63)): -(2**63), **invalid_cases},
    )


def test_split_and_trim_drops_empty_items(spark):
    check(
        spark,
        text.split_and_trim("text"),
        {" a b , ,c,a b,": ["a b", "c", "a b"], " , ": None, None: None},
    )


def test_quoted_literal_preserves_special_characters(spark):
    special_chars = "it's \\ ${env:HOME} ${jndi:x} \n é -- /*"
    assert evaluate_expression(spark, quote(special_chars), ["x"]) == [special_chars]


def test_parses_epoch_and_formatted_timestamps(spark):
    timestamp = utc(2022, 8, 23, 21, 19, 48)
    epoch_cases = {
        "1661289588": timestamp,
        "1661289588106771292": timestamp + timedelta(milliseconds=106),
        "166128958810": None,
        "-1": None,
    }
    check(spark, times.parse_epoch_timestamp("text"), epoch_cases)
    formatted_cases = {
        "23-Aug-2022, 21:19:48": timestamp,
        "2022-08-23T23:19:48+0200": timestamp,
        "2022-08-23T21:19Z": timestamp.replace(second=0),
        **dict.fromkeys(
            [
                "2022-08-23T21:19:48",
                "30-Feb-2022, 21:19:48",
                "23-Aug-2022, 21:19:4",
                "N/A",
            ]
        ),
    }
    check(
        spark, times.parse_timestamp("text", ["dd-MMM-yyyy, HH:mm:ss"]), formatted_cases
    )


def test_calendar_fields_match_strftime(spark):
    timestamps = [
        datetime.combine(date(year, 12, 28) + timedelta(days=n), datetime.min.time())
        for year in range(2016, 2025)
        for n in range(12)
    ]
    fields = times.calendar_fields(
        times.local_epoch_seconds("CAST(concat(text, 'Z') AS TIMESTAMP)", "'-0330'")
    )
    expected = {
        ts.isoformat(): (ts - timedelta(hours=3.5)).strftime("%H %A %W")
        for ts in timestamps
    }
    check(spark, f"concat_ws(' ', {', '.join(fields.values())})", expected)


def test_extracts_url_parts(spark):
    # The passwords are dummy test values.
    cases = {
        "HTTP://me:p@ss@My_Host:8080/a b?q=1?#f#g": [
            "http",
            "me",
            "my_host",
            8080,
            "/a b",
            "q=1?",
            "f#g",
        ],
        "svn+ssh://[::1]?x=/y@z": [
            "svn+ssh",
            None,
            "[::1]",
            None,
            None,
            "x=/y@z",
            None,
        ],
        "ftp://:secret@host:123456/#": [
            "ftp",
            None,
            "host:123456",
            None,
            "/",
            None,
            None,
        ],
        "/go?to=http://elsewhere.test/": [None] * 7,
    }
    actual = evaluate_expression(
        spark, struct(extract_url_parts(tokenize_url("text"))), cases
    )
    assert [list(parts.values()) for parts in actual] == list(cases.values())


def test_extracts_domain_parts(spark):
    cases = {
        "WWW.Shop.Éxample.CO.UK.": ["co.uk", "éxample.co.uk", "www.shop"],
        "co.uk": ["co.uk", None, None],
        "a.b.c.ck": ["c.ck", "b.c.ck", "a"],
        "a.www.ck": ["ck", "www.ck", "a"],
        "ck": ["ck", None, None],
        "shop.cdn.eu.cloud": ["cdn.eu.cloud", "shop.cdn.eu.cloud", None],
        "host.unlisted": ["unlisted", "host.unlisted", None],
        **dict.fromkeys(["10.0.0.1", "::1", "a..uk", ".uk", "a.uk..", ".", "", None]),
    }
    actual = evaluate_expression(
        spark,
        domain_parts("text", ["uk", "co.uk", "*.ck", "!www.ck", "cdn.*.cloud"]),
        cases,
    )
    assert [parts and list(parts.values()) for parts in actual] == list(cases.values())


def test_user_agent_uses_first_matching_rule_per_kind(spark):
    rules = [
        UserAgentRule("browser", r"Edge/(\d*)", "Edge"),
        UserAgentRule("browser", "Curl|Wget", "Tool"),
        UserAgentRule("os", "e", "E"),
    ]
    matched_rules = matching_rules("text", rules)
    label_and_version = f"array({agent_label(matched_rules, 'browser')}, {agent_version('text', matched_rules, 'browser')})"
    check(
        spark,
        label_and_version,
        {
            "Curl Edge/7 Edge/8": ["Edge", "7"],
            "Edge/": ["Edge", None],
            "Wget": ["Tool", None],
            "edge": [None, None],
        },
    )


def test_parses_nested_http_smtp_and_audit_details(spark):
    check(
        spark,
        details.http_details("text"),
        {" User-Agent = a=b |cut|User_Agent=c|Referer=": {"User_Agent": "c"}, None: {}},
    )
    smtp_cases = {
        "to=<a@b.test>, stat=Sent (ok, id=1), n=1, n=2, n=, from=<>, =x, a=1,b=2": {
            "to": "a@b.test",
            "stat": "Sent (ok, id=1)",
            "n": "2",
            "a": "1,b=2",
        }
    }
    check(spark, details.smtp_details("text"), smtp_cases)
    audit_cases = {
        'Rating was raised to "Bad" for event 7': {
            "pattern_no": "2",
            "action": "Rating was raised",
            "classification": "Bad",
            "event_id": "7",
        },
        "Note: Collector [a] [b] was enrolled and added to the system": {
            "pattern_no": "4",
            "action": "enrolled",
        },
        "event 7 was lower case": None,
    }
    check(spark, details.audit_details("text"), audit_cases)


def test_cef_custom_fields_are_keyed_by_label(spark):
    alert = (
        "CEF:0|V|P|1|7|n|5|cs1=a cs1Label=initiator CMD cs2=b cs3Label=unused"
        " fs1=c fs1Label=initiator_cmd cs4=d cs4Label=signatureState"
    )
    parsed_df = parse_lines(make_lines_df(spark, "xdr", [alert]), ["xdr"])
    assert select_by_line(parsed_df, details.labelled_values()) == [
        {"InitiatorCmd": "c", "cs2Label": "b", "SignatureState": "d"}
    ]


def test_only_scalar_metadata_values_become_labels(spark):
    cases = {
        '{"source_type": "file", "metadata": {"tenant": "a", "tenant": "b", "n": 3, "ok": false,'
        ' "s": "{}", "o": {}, "l": [], "z": null}}': {
            "tenant": "b",
            "source_type": "file",
            "n": "3",
            "ok": "false",
            "s": "{}",
        },
        '{"metadata": {"tenant": "a", "tenant": ""}}': {"tenant": "default"},
        '{"metadata": "{\\"tenant\\": \\"a\\"}"}': {"tenant": "default"},
        "junk": {"tenant": "default"},
    }
    parsed_df = parse_lines(make_lines_df(spark, "collector", cases), ["collector"])
    assert select_by_line(details.add_collector_labels(parsed_df), "labels") == list(
        cases.values()
    )
