"""Compare indexed searches with a full scan in pure Python, using synthetic log lines."""

import random
from dataclasses import replace
from ipaddress import IPv4Address, ip_address, ip_network

import pytest

from moatlog.jobs.compaction import compact
from moatlog.operators.filters import filter_text
from moatlog.search.address_index import AddressIndex
from moatlog.search.criteria import Search
from moatlog.search.store_search import search_store
from moatlog.search.text_index import TextIndex
from moatlog.sources.log_store import LogStore
from tests.support import at, rows

EVENT_SCHEMA = (
    "line_id BIGINT, event_time TIMESTAMP, message STRING, source STRUCT<ip: STRING>, destination STRUCT<ip: STRING>,"
    " data_stream STRUCT<dataset: STRING>, stream STRUCT<hostname: STRING>"
)


def event(
    line_id,
    message=None,
    source=None,
    destination=None,
    dataset="fgt.traffic",
    **time_offset,
):
    return (
        line_id,
        at(**time_offset),
        message,
        {"ip": source},
        {"ip": destination},
        {"dataset": dataset},
        None,
    )


def holds(message, term):
    return message is not None and term.encode().lower() in message.encode().lower()


TEXT_SEARCHES = {
    "case": Search(terms=["HOLD timer"]),
    "inside a word": Search(terms=["ogin-fai"]),
    "symbols": Search(terms=["a.*b (+x) \\d ${y} %_'"]),
    "only ASCII case": Search(terms=["PRüFUNG"]),
    "final sigma": Search(terms=["ΟΔΟΣ"]),
    "two characters": Search(terms=["請求"]),
    "two bytes": Search(terms=["zq"]),
    "all of": Search(terms=["alpha", "omega"], excluded_terms=["guest wifi"]),
    "none of": Search(excluded_terms=["e"]),
    "unseen": Search(terms=["never-sent"]),
}


EDGE_CASE_ADDRESSES = [
    None,
    "N/A",
    "10.0.2.011",
    "::ffff:10.0.2.11",
    "FD00::A",
    "fd00:0:0::a",
    "3fff:ff::1",
    "0.0.0.0",
    "::",
]
ADDRESS_SEARCHES = {
    "host": Search(addresses=["10.0.2.11", "fd00::000a"]),
    "from": Search(sources=["10.0.1.0/27"]),
    "to": Search(destinations=["244.0.0.0/7"]),
    "pair": Search(
        sources=["10.0.0.250 - 10.0.1.3"],
        destinations=["3fff::/24", "0.0.0.0/1"],
        start=at(hours=3),
    ),
    "all IPv4": Search(destinations=["0.0.0.0/0"], end=at(minutes=10)),
    "all IPv6": Search(sources=["::/0"]),
}


def is_in_networks(text, networks):
    try:
        address = ip_address(text)
    except ValueError:
        return False
    for network in networks:
        ip_range = (
            [ip_address(bound) for bound in network.split(" - ")]
            if " " in network
            else ip_network(network)
        )
        if (
            ip_range[0].version == address.version
            and ip_range[0] <= address <= ip_range[-1]
        ):
            return True
    return False


@pytest.fixture(scope="module")
def flows():
    rng = random.Random(2)

    def random_address(default_ip):
        return (
            rng.choice(EDGE_CASE_ADDRESSES)
            if rng.random() < 0.03
            else str(IPv4Address(default_ip))
        )

    def random_source():
        return random_address(
            0x0A00020B if rng.random() < 1 / 3 else 0x0A000000 + rng.randrange(1024)
        )

    return [
        event(
            n,
            None,
            random_source(),
            random_address(rng.getrandbits(32)),
            minutes=n % 1440,
        )
        for n in range(40_000)
    ]


def test_empty_store_can_be_indexed_and_searched(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    AddressIndex(store).arrange()
    TextIndex(store).update()
    assert search_store(store, ADDRESS_SEARCHES | TEXT_SEARCHES).events.count() == 0


@pytest.mark.parametrize(
    "given",
    [["10.0.0.9-10.0.0.1"], ["10.0.0.1-::1"], ["10.0.0.0/33"], ["host"], "10.0.0.1"],
)
def test_rejects_invalid_addresses(given):
    with pytest.raises(ValueError):
        Search(sources=given)
