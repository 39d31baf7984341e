"""IP address parsing: IPv4 numbers and sortable keys for IPv4 and IPv6."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dotted quad of one to three decimal digits per octet; range checked apart.
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"
HEX_GROUP_PATTERN = r"^[0-9A-Fa-f]{1,4}$"


def ipv4_to_num(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid dotted IPv4, else NULL."""
    octets = F.split(ip, r"\.")
    parts = [F.get(octets, i).cast("bigint") for i in range(4)]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ip.rlike(IPV4_PATTERN) & in_range, number)


def _all_hex_groups(groups: Column) -> Column:
    return F.forall(groups, lambda g: g.rlike(HEX_GROUP_PATTERN))


def ipv6_groups(ip: Column) -> Column:
    """The eight 16-bit groups of a valid IPv6 text, '::' expanded; else NULL.

    Accepts the full form of eight groups, the compressed form with one '::'
    standing for one or more zero groups, and a dotted IPv4 address in place
    of the last two groups.
    """
    tail = F.regexp_extract(ip, r":([0-9]+\.[0-9.]+)$", 1)
    number = ipv4_to_num(tail)
    as_groups = F.concat(F.lower(F.hex(F.shiftright(number, 16))), F.lit(":"),
                         F.lower(F.hex(number.bitwiseAND(F.lit(65535)))))
    ip = F.when(number.isNull(), ip).otherwise(
        F.concat(F.substring(ip, F.lit(1), F.length(ip) - F.length(tail)), as_groups))
    halves = F.split(ip, "::", -1)
    left = F.get(halves, 0)
    right = F.get(halves, 1)
    left_groups = F.when(left == "", F.array().cast("array<string>")).otherwise(F.split(left, ":", -1))
    right_groups = F.when(right == "", F.array().cast("array<string>")).otherwise(F.split(right, ":", -1))
    n_given = F.size(left_groups) + F.size(right_groups)
    compressed = F.concat(left_groups, F.array_repeat(F.lit("0"), F.greatest(F.lit(8) - n_given, F.lit(0))),
                          right_groups)
    full = F.split(ip, ":", -1)
    return (F.when((F.size(halves) == 2) & (n_given <= 7)
                   & _all_hex_groups(left_groups) & _all_hex_groups(right_groups), compressed)
            .when((F.size(halves) == 1) & (F.size(full) == 8) & _all_hex_groups(full), full))


def ip_version(ip: Column) -> Column:
    """4 for a valid IPv4 text, 6 for a valid IPv6 text, else NULL."""
    return (F.when(ipv4_to_num(ip).isNotNull(), F.lit(4))
            .when(ipv6_groups(ip).isNotNull(), F.lit(6)))


def ip_sort_key(ip: Column) -> Column:
    """Lower-case hex of the address: 8 digits for IPv4, 32 for IPv6."""
    v4 = ipv4_to_num(ip)
    v6 = ipv6_groups(ip)
    return (F.when(v4.isNotNull(), F.lpad(F.lower(F.hex(v4)), 8, "0"))
            .when(v6.isNotNull(),
                  F.array_join(F.transform(v6, lambda g: F.lpad(F.lower(g), 4, "0")), "")))
