"""Column expressions for parsing and validating client IP addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def has_address(column: str = "ip_address") -> Column:
    """Return true if the address is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def client_address(column: str = "ip_address") -> Column:
    """Return the first entry of a comma-separated forwarding chain, trimmed of spaces."""
    return F.trim(F.substring_index(column, ",", 1))


def is_ipv4(address: Column) -> Column:
    """Return true for a dotted-decimal IPv4 address: four octets (0-255) without leading zeros."""
    return address.rlike(_IPV4_PATTERN)


def ipv4_subnet(address: Column) -> Column:
    """Return the /24 subnet of an IPv4 address, such as ``10.1.2.0/24``."""
    return F.concat(F.substring_index(address, ".", 3), F.lit(".0/24"))
