"""Per-product mappings from vendor fields to the common schema."""

from __future__ import annotations

from collections.abc import Iterable

from moatlog.products import endpoint, fgt, gateways, panos
from moatlog.products.mapping import UNKNOWN, Product

PRODUCTS = {
    product.name: product
    for module in (fgt, panos, gateways, endpoint)
    for product in module.PRODUCTS
}
PRODUCTS[UNKNOWN] = Product(UNKNOWN, UNKNOWN, {})
# Products whose logs come from devices. Excludes the collectors' internal logs.
DEVICE_PRODUCTS = tuple(PRODUCTS)
PRODUCTS["collector"] = Product("collector", "collector", {})

# Vendor abbreviation and device type for each listener.
VENDORS = {
    **dict.fromkeys(
        (
            "fgt",
            "edr",
            "mail",
            "waf_json",
            "waf_cloud",
            "waf_kv",
            "agent",
            "adc",
            "sandbox",
        ),
        "ftnt",
    ),
    **dict.fromkeys(("panos", "xdr"), "panw"),
}
DEVICE_TYPES = {
    **dict.fromkeys(("fgt", "panos"), "firewall"),
    **dict.fromkeys(("waf_json", "waf_cloud", "waf_kv"), "waf"),
    "mail": "antispam",
    "xdr": "EDR",
}


def select_products(names: Iterable[str]) -> list[Product]:
    """Return the products with the given names. A listener name selects all of that listener's products."""
    names = set(names)
    valid_names = {
        name
        for product in PRODUCTS.values()
        for name in (product.name, product.listener)
    }
    if unknown_names := names - valid_names:
        raise ValueError(
            f"unknown products {sorted(unknown_names)}; choose from {sorted(valid_names)}"
        )
    return [
        product
        for product in PRODUCTS.values()
        if {product.name, product.listener} & names
    ]
