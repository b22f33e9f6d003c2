"""Site-specific ingest configuration."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from moatlog.functions.addresses import parse_cidrs
from moatlog.functions.network import INTERNAL_NETWORKS, expand_networks
from moatlog.functions.times import OFFSET_PATTERN


@dataclass(frozen=True)
class IngestSettings:
    """Ingest settings, validated on construction so that invalid values fail before anything is written.

    Attributes:
        internal_networks: CIDR blocks to treat as internal in addition to the private ranges.
        default_offset: The UTC offset for device timestamps that have no time zone.
        force_offset: Use ``default_offset`` even if the line has a time zone, for relays that rewrite timestamps.
        device_clock: Ignore header timestamps and use the device's own date and time fields.
        unnamed_rule: The placeholder for a missing rule name in rule labels.
        keep_original: Store the full raw line alongside its payload.
        typed_fields: Also store each catalogued vendor field as a column of its declared type.
        community_seed: The Community ID flow hash seed, which must match across all tools that compare flows.
        namespace: The data stream namespace, which separates tenants or environments in exports.
        vendors: The device vendor for each listener, added to its events; defaults to a short code.
        models: The product name for each listener, added to its events; defaults to the listener name.
    """

    internal_networks: Sequence[str] = ()
    default_offset: str = "-0500"
    force_offset: bool = False
    device_clock: bool = False
    unnamed_rule: str | None = None
    keep_original: bool = False
    typed_fields: bool = False
    community_seed: int = 0
    namespace: str = "default"
    vendors: Mapping[str, str] = field(default_factory=dict)
    models: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        parse_cidrs(self.inside_blocks, version=4)
        if not re.fullmatch(OFFSET_PATTERN, self.default_offset, re.ASCII):
            raise ValueError(
                f"default_offset must look like -0500, got {self.default_offset!r}"
            )
        if not 0 <= self.community_seed <= 0xFFFF:
            raise ValueError(f"community_seed has 16 bits, got {self.community_seed}")
        if not re.fullmatch(r"[a-z0-9_]+", self.namespace):
            raise ValueError(
                f"namespace may hold only a-z, 0-9 and _, got {self.namespace!r}"
            )

    @property
    def inside_blocks(self) -> list[str]:
        return expand_networks([*INTERNAL_NETWORKS, *self.internal_networks])


DEFAULT_SETTINGS = IngestSettings()
