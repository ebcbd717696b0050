"""Convert IPv4 addresses and CIDR ranges to integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_CIDR_PATTERN = rf"^{_ADDRESS}/(?:3[0-2]|[12]?[0-9])\z"


def ipv4_number(address: Column) -> Column:
    """Return an IPv4 address's 32-bit value, or null if malformed, padded or zero-prefixed."""
    octets = F.split(address, r"\.").cast("array<bigint>")
    address_int = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    return F.when(address.rlike(rf"^{_ADDRESS}\z"), address_int)


def range_length(cidr: Column) -> Column:
    """Return the prefix length n of a CIDR range a.b.c.d/n, or null if the range is invalid."""
    return F.when(
        cidr.rlike(_CIDR_PATTERN), F.substring_index(cidr, "/", -1).try_cast("int")
    )


def cidr_to_number(cidr: Column) -> Column:
    """Return the 32-bit value of the address part of a CIDR range a.b.c.d/n."""
    return ipv4_number(F.substring_index(cidr, "/", 1))


def network_prefix(address_int: Column, prefix_length: Column) -> Column:
    """Return the first `prefix_length` bits, which all addresses in a CIDR range share."""
    return F.call_function("shiftright", address_int, 32 - prefix_length)
