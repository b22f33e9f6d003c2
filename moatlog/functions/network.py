"""Derive connection attributes from IP addresses, ports and protocols."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from moatlog.functions.addresses import in_cidrs, key_in_cidrs
from moatlog.functions.sql import (
    regex_extract,
    case,
    let,
    full_match,
    is_in,
    case_when,
    quote,
)

# Special-purpose CIDR blocks by address class. The first matching class takes precedence.
ADDRESS_CLASSES = {
    "private": ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fc00::/7"),
    "loopback": ("127.0.0.0/8", "::1/128"),
    "link_local": ("169.254.0.0/16", "fe80::/10"),
    "multicast": ("224.0.0.0/4", "ff00::/8"),
    "carrier_nat": ("100.64.0.0/10",),
    "documentation": (
        "192.0.0.0/24",
        "192.0.2.0/24",
        "198.51.100.0/24",
        "203.0.113.0/24",
        "2001:db8::/32",
    ),
    "reserved": ("240.0.0.0/4", "2001::/23", "4000::/2"),
    "discard": ("100::/64",),
    "6to4_tunnel": ("2002::/16",),
    "ipv4_mapped": ("::ffff:0:0/96",),
    "unspecified": ("::/128",),
    "ipv4_translated": ("::ffff:0:0:0/96",),
}

# Aliases accepted alongside CIDR blocks in a list of networks.
NAMED_NETWORKS = {
    **ADDRESS_CLASSES,
    "link_local_unicast": ADDRESS_CLASSES["link_local"],
    "link_local_multicast": ("224.0.0.0/24", "ff02::/16"),
}

# Networks considered internal at every site. LOCAL_NETWORKS excludes routed multicast and carrier-grade NAT.
INTERNAL_NETWORKS = ("private", "loopback", "link_local", "multicast", "carrier_nat")
LOCAL_NETWORKS = ("private", "loopback", "link_local_unicast", "link_local_multicast")

# Coarser, IPv4-only classes. All IPv6 addresses are classified as public.
PRIVATE_IPV4 = ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")
LOCALITIES = {
    "private": PRIVATE_IPV4,
    "loopback": ("127.0.0.0/8",),
    "link-local": ("169.254.0.0/16",),
    "multicast": ("224.0.0.0/4",),
}
NAT_LOCALITIES = {"private": PRIVATE_IPV4}

# Indexed by the two-bit value (source is internal, destination is internal).
DIRECTIONS = ("external", "inbound", "outbound", "internal")

# IP protocols, grouped by whether flows are identified by port or by message type.
PORT_PROTOCOLS = {"tcp": 6, "udp": 17, "sctp": 132}
ICMP_PROTOCOLS = (1, 58)
# ICMP and ICMPv6 (request, reply) type pairs used by Community ID. The echo pair must come first.
ICMP_PAIRS = {
    1: ((8, 0), (10, 9), (13, 14), (15, 16), (17, 18)),
    58: ((128, 129), (130, 131), (133, 134), (135, 136), (139, 140), (144, 145)),
}


def expand_networks(networks: Iterable[str]) -> list[str]:
    """Expand the aliases in ``networks`` to their CIDR blocks."""
    return [
        cidr for network in networks for cidr in NAMED_NETWORKS.get(network, (network,))
    ]


def classify_address(
    key: str, classes: Mapping[str, Iterable[str]] = ADDRESS_CLASSES
) -> str:
    """Return the first class that contains an address key, defaulting to 'public'. Returns null for a null key."""
    branches = [
        (key_in_cidrs("keyed", cidrs), quote(name)) for name, cidrs in classes.items()
    ]
    return let("keyed", key, case([("keyed IS NULL", "NULL"), *branches], "'public'"))


def is_internal(address: str, networks: Iterable[str] = INTERNAL_NETWORKS) -> str:
    return in_cidrs(address, expand_networks(networks))


def direction(source_is_internal: str, destination_is_internal: str) -> str:
    """Return the direction of a connection, or null if either flag is null."""
    position = f"1 + 2 * CAST({source_is_internal} AS INT) + CAST({destination_is_internal} AS INT)"
    return f"elt({position}, {', '.join(map(quote, DIRECTIONS))})"


def direction_from_keys(
    source_key: str, destination_key: str, networks: Iterable[str] = INTERNAL_NETWORKS
) -> str:
    """Return the direction between two address keys, treating ``networks`` (aliases or CIDR blocks) as internal."""
    cidrs = expand_networks(networks)
    return direction(
        *(
            let("keyed", key, key_in_cidrs("keyed", cidrs))
            for key in (source_key, destination_key)
        )
    )


def is_port(number: str) -> str:
    return f"({number} >= 0 AND {number} <= 65535)"


def community_id(
    source_key: str,
    source_port: str,
    destination_key: str,
    destination_port: str,
    protocol: str,
    seed: int = 0,
) -> str:
    """Compute the Community ID (version 1) flow hash, which is identical in both directions and across tools.

    Returns null for ICMP, which has no ports. Use ``icmp_community_id`` with the message type and code instead.
    """
    is_source_first = _endpoints_in_order(
        source_key, source_port, destination_key, destination_port
    )
    packed_ports = (
        f"IF({is_source_first}, shiftleft({source_port}, 16) | {destination_port},"
        f" shiftleft({destination_port}, 16) | {source_port})"
    )
    ports_hex = case(
        [
            (f"NOT {is_in(protocol, PORT_PROTOCOLS.values())}", "''"),
            (
                f"{is_port(source_port)} AND {is_port(destination_port)}",
                f"lpad(hex({packed_ports}), 8, '0')",
            ),
        ]
    )
    keys = f"{source_key}, {destination_key}"
    is_valid_flow = (
        f"length({source_key}) = length({destination_key})"
        f" AND {protocol} >= 0 AND {protocol} <= 255 AND NOT {is_in(protocol, ICMP_PROTOCOLS)}"
    )
    return case_when(
        is_valid_flow,
        _community_id_hash(
            seed, f"least({keys})", f"greatest({keys})", protocol, ports_hex
        ),
    )


def icmp_counterpart(protocol: str, message_type: str) -> str:
    """Map an ICMP request type to its reply type and vice versa. Returns null for one-way messages."""
    return case(
        (
            f"{protocol} = {protocol_number} AND {message_type} = {icmp_type}",
            str(counterpart_type),
        )
        for protocol_number, pairs in ICMP_PAIRS.items()
        for pair in pairs
        for icmp_type, counterpart_type in (pair, pair[::-1])
    )


def icmp_community_id(
    source_key: str,
    destination_key: str,
    protocol: str,
    message_type: str,
    code: str,
    seed: int = 0,
) -> str:
    """Compute the Community ID of an ICMP message. Returns null for other protocols or a type or code outside 0-255.

    A request and its reply share an ID. Other messages are treated as one-way flows, and their hash includes the code.
    """
    is_forward = f"answer IS NULL OR {_endpoints_in_order(source_key, message_type, destination_key, 'answer')}"
    forward_hash, reverse_hash = (
        _community_id_hash(
            seed,
            *keys,
            protocol,
            f"lpad(hex(shiftleft({first_port}, 16) | {second_port}), 8, '0')",
        )
        for *keys, first_port, second_port in (
            (source_key, destination_key, message_type, f"coalesce(answer, {code})"),
            (destination_key, source_key, "answer", message_type),
        )
    )
    in_range = " AND ".join(
        f"{value} >= 0 AND {value} <= 255" for value in (message_type, code)
    )
    is_valid_flow = f"length({source_key}) = length({destination_key}) AND {is_in(protocol, ICMP_PROTOCOLS)} AND {in_range}"
    flow_hash = let(
        "answer",
        icmp_counterpart(protocol, message_type),
        f"IF({is_forward}, {forward_hash}, {reverse_hash})",
    )
    return case_when(is_valid_flow, flow_hash)


def parse_icmp_service(protocol: str, service: str) -> dict[str, str]:
    """Parse ``icmp_type`` and ``icmp_code`` from a firewall service name such as 'PING' or 'icmp/3/1'."""
    is_ping = full_match(service, "(?i)ping6?")
    type_code_pattern = r"(?i)^icmp6?/(\d{1,3})/(\d{1,3})\z"
    echo_request = case(
        (f"{protocol} = {protocol_number}", str(pairs[0][0]))
        for protocol_number, pairs in ICMP_PAIRS.items()
    )
    return {
        "icmp_type": case(
            [(is_ping, echo_request)],
            f"try_cast({regex_extract(service, type_code_pattern, 1)} AS INT)",
        ),
        "icmp_code": case(
            [(is_ping, "0")],
            f"try_cast({regex_extract(service, type_code_pattern, 2)} AS INT)",
        ),
    }


def _endpoints_in_order(key: str, port: str, other_key: str, other_port: str) -> str:
    return f"{key} < {other_key} OR {key} = {other_key} AND {port} <= {other_port}"


def _community_id_hash(
    seed: int, first_key: str, second_key: str, protocol: str, ports_hex: str
) -> str:
    if not 0 <= seed <= 0xFFFF:
        raise ValueError(f"a Community ID seed has 16 bits, got {seed}")
    addresses = f"substr({first_key}, 2), substr({second_key}, 2)"
    flow_hex = f"concat('{seed:04X}', {addresses}, lpad(hex({protocol}), 2, '0'), '00', {ports_hex})"
    return f"concat('1:', base64(unhex(sha1(unhex({flow_hex})))))"


def transport_port(transport: str, port: str) -> str:
    """Build a service key such as 'tcp/443'. A missing part is left empty; returns null if both are missing."""
    return f"nullif(concat(coalesce({transport}, ''), '/', coalesce(CAST({port} AS STRING), '')), '/')"


def rule_label(rule_id: str, rule_name: str, default_name: str | None = None) -> str:
    """Format a rule as '<id> - <name>', leaving missing parts empty.

    If ``default_name`` is given, it replaces a null name, and a null ID produces a null label.
    """
    if default_name is None:
        return f"concat(coalesce(CAST({rule_id} AS STRING), ''), ' - ', coalesce({rule_name}, ''))"
    return f"concat(CAST({rule_id} AS STRING), ' - ', coalesce({rule_name}, {quote(default_name)}))"
