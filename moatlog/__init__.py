"""Analytics for firewall and security-appliance logs, built on native Spark operators."""

__version__ = "0.1.0"
