"""Tournament bracket structure: how seeds and slots are linked, independent of game results.

Each slot has two sides. A side references a seed code or, if no seed matches, an earlier-round slot
whose winner advances to it. Round numbers are single digits, so a bracket has at most ten rounds.
"""

from pyspark.sql import DataFrame

from tipoff.core.relational import (
    aggregate,
    find_violations,
    no_broadcast,
    allow_skew_join,
    union_all,
)
from tipoff.functions.codes import parse_slot_round
from tipoff.sources.schemas import TOURNAMENT_KEY

# Maps each slot side's column prefix to its `seed_name` value.
SIDES = {"strong": "StrongSeed", "weak": "WeakSeed"}


def with_round(slots: DataFrame) -> DataFrame:
    """Add a `round` column parsed from the slot code."""
    return slots.withColumn("round", parse_slot_round())


def collect_round_numbers(slots: DataFrame) -> list[int]:
    """Collect the distinct round numbers (at most ten) in ascending order."""
    return sorted(
        row[0] for row in slots.select(parse_slot_round()).distinct().collect()
    )


def get_final_rounds(slots: DataFrame) -> DataFrame:
    """Return each tournament's `final_round` and `final_slot` (that round's first slot by name)."""
    return allow_skew_join(
        aggregate(
            with_round(slots),
            TOURNAMENT_KEY,
            "max(round) AS final_round",
            "min_by(slot, struct(-round, slot)) AS final_slot",
        )
    )


def explode_sides(slots: DataFrame, **suffixes: str) -> DataFrame:
    """Unpivot slots to one row per side (`seed_name`); `name="x"` adds `<side>_x` as `name`."""
    stack_args = ", ".join(
        ", ".join(
            [f"'{seed_name}'", *(f"{side}_{suffix}" for suffix in suffixes.values())]
        )
        for side, seed_name in SIDES.items()
    )
    return slots.selectExpr(
        "*", f"stack(2, {stack_args}) AS (seed_name, {', '.join(suffixes)})"
    )


def get_slot_sides(slots: DataFrame) -> DataFrame:
    """Return one row per slot and side, with the `seed_code` that the side references."""
    sides = explode_sides(with_round(slots), seed_code="seed")
    return sides.selectExpr(*TOURNAMENT_KEY, "slot", "seed_name", "seed_code", "round")


def get_slot_entries(slots: DataFrame, seedings: DataFrame) -> DataFrame:
    """Return `get_slot_sides` rows with the `team_id` seeded directly into each side, if any."""
    entries = get_slot_sides(slots).join(
        no_broadcast(seedings), [*TOURNAMENT_KEY, "seed_code"], "left"
    )
    return entries.selectExpr(
        *TOURNAMENT_KEY, "slot", "seed_name", "seed_code", "team_id", "round"
    )


def paths_to_final(slots: DataFrame, seedings: DataFrame) -> DataFrame:
    """Return the slots on each seeded team's path to the final, numbered from 1 by `game_no`."""
    sides = get_slot_sides(slots)
    paths = seedings.join(
        no_broadcast(sides), [*TOURNAMENT_KEY, "seed_code"]
    ).selectExpr(
        *seedings.columns, "slot", "round", "array(struct(slot, round)) AS path"
    )
    next_slots = sides.selectExpr(
        *TOURNAMENT_KEY, "seed_code AS slot", "slot AS next_slot", "round AS next_round"
    )
    for _ in collect_round_numbers(slots)[1:]:
        paths = paths.join(
            no_broadcast(next_slots), [*TOURNAMENT_KEY, "slot"], "left"
        ).selectExpr(
            *seedings.columns,
            "IF(next_round > round, next_slot, NULL) AS slot",
            "next_round AS round",
            "IF(next_round > round,"
            " array_append(path, struct(next_slot AS slot, next_round AS round)), path) AS path",
        )
    steps = paths.selectExpr(*seedings.columns, "posexplode(path) AS (passed, step)")
    return aggregate(
        steps.selectExpr("*", "step.*"),
        [*TOURNAMENT_KEY, "seed_code", "slot", "team_id", "round"],
        "min(passed) + 1 AS game_no",
    )


def find_slot_reference_errors(slots: DataFrame, seedings: DataFrame) -> DataFrame:
    """Find seed and slot codes that would leave a bracket unresolved or let a team advance twice.

    `unknown_source`: a side references neither a seed nor an earlier slot. `used_twice`: multiple
    sides reference the code. `unused`: a seed, or a slot before the final round, is never
    referenced. `team_twice`: the seed's team has more than one seed.
    """
    team_key = [*TOURNAMENT_KEY, "team_id"]
    seed_counts = allow_skew_join(
        aggregate(seedings, team_key, "count(1) AS seeds_held")
    )
    seeds = seedings.join(no_broadcast(seed_counts), team_key)
    occurrences = union_all(
        [
            seeds.selectExpr(*TOURNAMENT_KEY, "seed_code AS code", "seeds_held"),
            with_round(slots).selectExpr(
                *TOURNAMENT_KEY, "slot AS code", "round AS played_in"
            ),
            get_slot_sides(slots).selectExpr(
                *TOURNAMENT_KEY, "seed_code AS code", "round AS needed_in"
            ),
        ]
    )
    code_stats = aggregate(
        occurrences,
        [*TOURNAMENT_KEY, "code"],
        "coalesce(max(seeds_held), 0) AS seeds_held",
        "max(played_in) AS played_in",
        "min(needed_in) AS needed_in",
        "count(needed_in) AS n_uses",
    )
    return find_violations(
        code_stats.join(no_broadcast(get_final_rounds(slots)), TOURNAMENT_KEY, "left"),
        unknown_source="n_uses > 0 AND seeds_held = 0 AND (played_in < needed_in) IS NOT TRUE",
        used_twice="n_uses > 1",
        unused="n_uses = 0 AND (seeds_held > 0 OR played_in < final_round)",
        team_twice="seeds_held > 1",
    ).selectExpr(*TOURNAMENT_KEY, "problem", "code")
