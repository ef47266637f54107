"""Parsers for seed codes (`W01`, `X16a`) and slot names (`R1X6`, `R6CH`)."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

from tipoff.functions.text import parse_double

# Bracket regions, ordered by the overall rank of their top seeds.
REGIONS = ("Y", "Z", "W", "X")


def parse_seed_number(seed_code: str = "seed_code") -> Column:
    """Parse the seed number by stripping non-numeric characters, e.g. 16 for `W16a`."""
    return parse_double(regexp_replace(seed_code, "[^0-9.-]", ""))


def parse_slot_round(slot: str = "slot") -> Column:
    """Parse the round digit after a slot's leading `R`. Any other slot is a play-in (round 0)."""
    return expr(f"IF({slot} RLIKE '^R[0-9]', CAST(substr({slot}, 2, 1) AS INT), 0)")


def region_number(region: str = "region") -> Column:
    """Return the region's 1-based index in `REGIONS`, or null for an unknown region."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {index}" for index, code in enumerate(REGIONS, 1)
    )
    return expr(f"CASE {region} {when_clauses} END")


def region_seed(seed_code: str = "seed_code") -> Column:
    """Parse the two digits after the region letter as an integer, or null if they are missing."""
    digits = f"substr({seed_code}, 2, 2)"
    return expr(f"IF({digits} RLIKE '[0-9][0-9]', CAST({digits} AS INT), NULL)")


def snake_position(seed: str, region_num: str) -> Column:
    """Return the overall rank in snake order: regions ascend for odd seeds and descend for even."""
    n_regions = len(REGIONS)
    rank_in_seed = f"IF({seed} % 2 = 1, {region_num}, {n_regions} + 1 - {region_num})"
    return expr(f"({seed} - 1) * {n_regions} + {rank_in_seed}")
