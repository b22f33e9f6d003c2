"""SQL expressions for IPv4 and IPv6 addresses, which have no native Spark type.

An address *key* is the IP version ('4' or '6') followed by the address as 8 or 32 uppercase hex digits.
Equivalent notations normalize to the same key, keys sort in address order, and a CIDR block maps to a
contiguous key range. ``::ffff:10.0.0.9`` is treated as IPv6 and does not match any IPv4 block.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Iterable
from itertools import groupby

from moatlog.functions.sql import (
    any_of,
    regex_extract,
    case,
    let,
    full_match,
    case_when,
    quote,
    struct,
    regex_replace,
)

IPNetwork = ipaddress.IPv4Network | ipaddress.IPv6Network

# Matches 0-255 without leading zeros. The first digit selects the branch, which avoids backtracking.
_OCTET = r"(?:1\d{0,2}|2(?:[0-4]\d?|5[0-5]?|[6-9])?|[3-9]\d?|0)"
_IPV4 = r"\.".join([_OCTET] * 4)
_HEXTET = r"\p{XDigit}{1,4}+"
_COMPRESSION_LOOKAHEAD = rf"(?!(?::*+{_HEXTET}){{7}}(?:\.|:++{_HEXTET}))"
_IPV6 = (
    rf"(?:{_HEXTET}:){{6}}(?:{_IPV4}|{_HEXTET}:{_HEXTET})"
    rf"|{_COMPRESSION_LOOKAHEAD}(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?::(?:(?:{_HEXTET}:){{0,6}}(?:{_IPV4}|{_HEXTET}))?"
)
_IPV4_KEY_BASE = 4 << 32
_HEX_DIGITS = "0123456789ABCDEF"


def is_ipv4(address: str) -> str:
    return full_match(address, _IPV4)


def is_ipv6(address: str) -> str:
    return full_match(address, _IPV6)


def is_address(address: str) -> str:
    return full_match(address, f"{_IPV4}|{_IPV6}")


def extract_address(text: str) -> str:
    """Extract the first standalone IP address from free text. An IPv4 address may be followed by a port."""
    token_char = "[A-Za-z0-9.:]"
    return regex_extract(
        text,
        rf"(?<!{token_char})({_IPV4}(?=(?::\d++)?(?!{token_char}))|(?:{_IPV6})(?!{token_char}))",
    )


def _ipv4_key(address: str) -> str:
    octets = [
        f"substring_index(substring_index({address}, '.', {count}), '.', -1)"
        for count in (2, 3)
    ]
    octets = [
        f"substring_index({address}, '.', 1)",
        *octets,
        f"substring_index({address}, '.', -1)",
    ]
    shifted = (
        f"shiftleft(try_cast({octet} AS BIGINT), {bits})"
        for octet, bits in zip(octets, (24, 16, 8, 0))
    )
    return f"hex({_IPV4_KEY_BASE} | {' | '.join(shifted)})"


def _expand_ipv6_hextets(address: str) -> str:
    """Expand each hextet to four hex digits, preserving case. With a dotted IPv4 suffix, only the first six are valid."""
    separator_count = rf"regexp_count({address}, ':|\\..*')"
    expanded = f"replace({address}, '::', repeat(':', 9 - {separator_count}))"
    return regex_replace(
        f"replace(concat(':', {expanded}), ':', ':0000')", r":\w*(\w{4})", "$1"
    )


def _ipv6_to_hex(address: str) -> str:
    ipv4_hex = f"substr({_ipv4_key(f"substring_index({address}, ':', -1)")}, 2)"
    has_ipv4_suffix = f"contains({address}, '.')"
    return f"concat(left({_expand_ipv6_hextets(address)}, IF({has_ipv4_suffix}, 24, 32)), IF({has_ipv4_suffix}, {ipv4_hex}, ''))"


def address_key(address: str) -> str:
    """Return the key for an address, or null if the address is invalid."""
    ipv6_key = let(
        "other",
        address,
        case_when(
            is_ipv6("other"), f"concat('6', hex(unhex({_ipv6_to_hex('other')})))"
        ),
    )
    return case(
        [
            (is_ipv4(address), _ipv4_key(address)),
            (f"contains({address}, ':')", ipv6_key),
        ]
    )


def pack_key(key: str) -> str:
    """Pack a key into 5 or 17 bytes, which preserves sort order and halves its size."""
    return f"unhex(concat('0', {key}))"


def parse_packed_range(range_spec: str) -> tuple[bytes, bytes]:
    """Return the first and last packed keys of an address, CIDR block or 'first-last' range.

    Raises ``ValueError`` if the input is invalid.
    """
    if "-" in range_spec:
        first, last = (
            ipaddress.ip_address(bound.strip()) for bound in range_spec.split("-", 1)
        )
    else:
        block = ipaddress.ip_network(range_spec, strict=False)
        first, last = block[0], block[-1]
    if first.version != last.version or first > last:
        raise ValueError(f"{range_spec!r} is no range of addresses")
    return bytes([first.version]) + first.packed, bytes([last.version]) + last.packed


def parse_cidrs(cidrs: Iterable[str], version: int) -> list[IPNetwork]:
    """Return the CIDR blocks of one IP version, merging overlaps. Raises ``ValueError`` for an invalid CIDR."""
    blocks = [ipaddress.ip_network(cidr, strict=False) for cidr in cidrs]
    return list(
        ipaddress.collapse_addresses(
            block for block in blocks if block.version == version
        )
    )


def _key_in_cidr(key: str, block: IPNetwork) -> str:
    first, last = (
        f"{block.version}{bound.packed.hex().upper()}"
        for bound in (block[0], block[-1])
    )
    if block.prefixlen % 4 == 0:
        return f"startswith({key}, '{first[: 1 + block.prefixlen // 4]}')"
    return f"{key} >= '{first}' AND {key} <= '{last}'"


def key_in_cidrs(key: str, cidrs: Iterable[str]) -> str:
    """Check whether a key column falls in any of the CIDR blocks. Returns null for a null key."""
    cidrs = list(cidrs)
    if not cidrs:
        return case_when(f"{key} IS NOT NULL", "FALSE")
    return any_of(
        _key_in_cidr(key, block)
        for version in (4, 6)
        for block in parse_cidrs(cidrs, version)
    )


def _number_range_regex(low: int, high: int) -> str:
    """Build a regex for the integers from ``low`` to ``high`` inclusive, e.g. ``(?:1[6-9]|2[0-9]|3[0-1])``."""
    if low == high:
        return str(low)
    tens_groups = (
        [*numbers]
        for _, numbers in groupby(range(low, high + 1), lambda number: number // 10)
    )
    return (
        "(?:"
        + "|".join(
            f"{group[0] // 10 or ''}[{group[0] % 10}-{group[-1] % 10}]"
            for group in tens_groups
        )
        + ")"
    )


def _ipv4_prefix_regex(block: IPNetwork) -> str:
    """Build a regex for the prefix of valid IPv4 addresses in a CIDR block."""
    bounds = list(zip(block.network_address.packed, block.broadcast_address.packed))[
        : -(-block.prefixlen // 8)
    ]
    return r"\.".join(_number_range_regex(low, high) for low, high in bounds) + (
        r"\." if 0 < len(bounds) < 4 else r"\b"
    )


def _ipv6_prefix_regex(block: IPNetwork) -> str:
    """Build a regex for the prefix of a CIDR block's IPv6 addresses in 32-digit hex form, e.g. ``fe[89ab]``."""
    alphabet = "0123456789abcdef"
    bounds = list(
        zip(block.network_address.packed.hex(), block.broadcast_address.packed.hex())
    )
    digit_ranges = (
        alphabet[int(low, 16) : int(high, 16) + 1]
        for low, high in bounds[: -(-block.prefixlen // 4)]
    )
    return "".join(
        digits if len(digits) == 1 else f"[{digits}]" for digits in digit_ranges
    )


def in_cidrs(address: str, cidrs: Iterable[str]) -> str:
    """Check whether an address falls in any of the CIDR blocks. Returns null for an invalid address.

    IPv4 strings are matched directly, which is cheaper than computing a key just for this check.
    """
    cidrs = list(cidrs)
    ipv4 = parse_cidrs(cidrs, 4)
    ipv6 = parse_cidrs(cidrs, 6)
    ipv6_hex = (
        _ipv6_to_hex(address)
        if any(block.prefixlen > 96 for block in ipv6)
        else _expand_ipv6_hextets(address)
    )
    in_ipv4 = (
        full_match(address, f"(?={'|'.join(map(_ipv4_prefix_regex, ipv4))}){_IPV4}")
        if ipv4
        else "FALSE"
    )
    in_ipv6 = (
        f"{ipv6_hex} RLIKE {quote('^(?i:' + '|'.join(map(_ipv6_prefix_regex, ipv6)) + ')')}"
        if ipv6
        else "FALSE"
    )
    return case(
        [(in_ipv4, "TRUE"), (is_ipv4(address), "FALSE"), (is_ipv6(address), in_ipv6)]
    )


def cidr_address(cidr: str) -> str:
    return f"substring_index({cidr}, '/', 1)"


def cidr_prefix_length(cidr: str) -> str:
    """Extract the prefix length from 'address/length' without validating it against the IP version."""
    prefix_length = regex_extract(cidr, r"^[^/]*/(\d{1,3})\z")
    return f"try_cast({prefix_length} AS INT)"


def cidr_bounds(key: str, prefix_length: str) -> tuple[str, str]:
    """Return the first and last keys of the CIDR block with the given prefix length that contains ``key``."""
    fixed_digit_count = f"1 + shiftright({prefix_length}, 2)"
    partial_digit = (
        f"instr('123456789ABCDEF', substr({key}, {fixed_digit_count} + 1, 1))"
    )
    host_mask = f"shiftright(15, {prefix_length} & 3)"
    first, last = (
        f"rpad(concat(left({key}, {fixed_digit_count}), hex({boundary_digit})), length({key}), '{pad_char}')"
        for boundary_digit, pad_char in (
            (f"{partial_digit} & ~{host_mask}", "0"),
            (f"{partial_digit} | {host_mask}", "F"),
        )
    )
    return first, last


def _adjacent_key(key: str, alphabet: str) -> str:
    """Increment a key with carry, using the digit order in ``alphabet``. A reversed alphabet decrements it."""
    next_digit = f"substr('{alphabet}', instr('{alphabet}', right(stem, 1)) + 1, 1)"
    padded = f"rpad(concat(left(stem, length(stem) - 1), {next_digit}), length({key}), '{alphabet[0]}')"
    return let("stem", f"trim(TRAILING '{alphabet[-1]}' FROM {key})", padded)


def next_key(key: str) -> str:
    """Return the key of the next address. On overflow, the result sorts after every key of that IP version."""
    return _adjacent_key(key, _HEX_DIGITS)


def previous_key(key: str) -> str:
    return _adjacent_key(key, _HEX_DIGITS[::-1])


def key_to_address(key: str) -> str:
    """Convert a key back to an address string. IPv6 addresses are fully expanded."""
    octets = ", ".join(
        f"conv(substr({key}, {pos}, 2), 16, 10)" for pos in range(2, 10, 2)
    )
    hextets = ", ".join(f"substr({key}, {pos}, 4)" for pos in range(2, 34, 4))
    return f"IF(startswith({key}, '4'), concat_ws('.', {octets}), lower(concat_ws(':', {hextets})))"


def range_to_cidrs(first_key: str, last_key: str) -> str:
    """Return the minimal sorted array of CIDR blocks that exactly covers a key range.

    Each block is a struct of its first ``key`` and prefix ``length``. The algorithm takes the blocks that contain
    the address just before or just after the range, and keeps their siblings that fall within the range.
    """
    key_prefix = "left(outside, shiftright(length + 3, 2))"
    bit_mask = "shiftright(8, (length + 3) & 3)"
    flipped_digit = f"(instr('{_HEX_DIGITS[1:]}', substr(outside, shiftright(length + 7, 2), 1)) ^ {bit_mask})"
    start, end = (
        f"rpad(concat({key_prefix}, hex({digit})), length(outside), '{pad_char}')"
        for digit, pad_char in (
            (f"{flipped_digit} & -{bit_mask}", "0"),
            (f"{flipped_digit} | ({bit_mask} - 1)", "F"),
        )
    )

    def sibling_blocks(adjacent_key: str, trim_digit: str) -> str:
        lengths = f"sequence(greatest(4 * shared - 4, 0), 4 * length(trim(TRAILING '{trim_digit}' FROM outside)) - 4)"
        valid_lengths = f"filter({lengths}, length -> {start} >= {first_key} AND {end} <= {last_key})"
        return let(
            "outside",
            adjacent_key,
            f"transform({valid_lengths}, length -> {struct({'key': start, 'length': 'length'})})",
        )

    adjacent_keys = struct(
        {"before": previous_key(first_key), "after": next_key(last_key)}
    )
    common_prefix_length = f"size(filter(sequence(1, length({first_key})), n -> left(ends.before, n) = left(ends.after, n)))"
    blocks = f"sort_array(concat({sibling_blocks('ends.before', 'F')}, {sibling_blocks('ends.after', '0')}))"
    return let("ends", adjacent_keys, let("shared", common_prefix_length, blocks))


def ipv4_network(address: str, prefix_length: int = 24) -> str:
    """Return the network of an IPv4 address in CIDR notation, e.g. '10.1.2.0/24', or null for any other input."""
    mask = ipaddress.IPv4Network(f"0.0.0.0/{prefix_length}").netmask.packed
    full_octet_count = prefix_length // 8
    octets = (
        [f"substring_index({address}, '.', {full_octet_count})"]
        if full_octet_count
        else []
    )
    for position, octet_mask in enumerate(
        mask[full_octet_count:], start=full_octet_count + 1
    ):
        masked = f"CAST(try_cast(split_part({address}, '.', {position}) AS INT) & {octet_mask} AS STRING)"
        octets.append(masked if octet_mask else "'0'")
    return case_when(
        is_ipv4(address),
        f"concat(concat_ws('.', {', '.join(octets)}), '/{prefix_length}')",
    )
