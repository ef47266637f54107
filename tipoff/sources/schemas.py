"""Declared schemas of the source tables, as column names mapped to Spark SQL types."""

from collections.abc import Mapping

# Field goals, three-pointers and free throws, each made and attempted.
SHOT_COUNTS = ("fgm", "fga", "fgm3", "fga3", "ftm", "fta")

# Shot counts plus offensive and defensive rebounds, assists, turnovers, steals, blocks and fouls.
BOX_SCORE = (*SHOT_COUNTS, "or", "dr", "ast", "to", "stl", "blk", "pf")

# Null marker in CSV files, in addition to an empty field.
MISSING_TEXT = "NA"

# The columns that identify a tournament.
TOURNAMENT_KEY = ["league_id", "season"]

GAME_SCHEMA = {
    "game_id": "bigint",
    "league_id": "bigint",
    "season": "bigint",
    "day_num": "bigint",
    "w_team_id": "bigint",
    "w_score": "bigint",
    "l_team_id": "bigint",
    "l_score": "bigint",
    "w_loc": "string",
    "num_ot": "bigint",
    **{f"{side}_{statistic}": "bigint" for side in "wl" for statistic in BOX_SCORE},
}

# A game missing any of these cannot be assigned to a season or a team.
REQUIRED_GAME_COLUMNS = (
    "game_id",
    "league_id",
    "season",
    "day_num",
    "w_team_id",
    "l_team_id",
)

GAME_REPORT_SCHEMA = {**GAME_SCHEMA, "received_at": "timestamp_ntz"}

SCHEMAS = {
    "regular_games": GAME_REPORT_SCHEMA,
    "tourney_games": GAME_REPORT_SCHEMA,
    "teams": {
        "team_id": "bigint",
        "league_id": "bigint",
        "team_name": "string",
        "first_d1_season": "bigint",
        "last_d1_season": "bigint",
    },
    "seasons": {
        "season": "bigint",
        "day_zero": "string",
        "region_w": "string",
        "region_x": "string",
        "region_y": "string",
        "region_z": "string",
    },
    "tourney_seedings": {
        "league_id": "bigint",
        "season": "bigint",
        "seed_code": "string",
        "team_id": "bigint",
    },
    "tourney_slots": {
        "league_id": "bigint",
        "season": "bigint",
        "slot": "string",
        "strong_seed": "string",
        "weak_seed": "string",
    },
    "candidate_pairs": {
        "pair_id": "string",
        "pred": "double",
        "stage": "bigint",
        "league_id": "bigint",
    },
    "submissions": {
        "submission_id": "bigint",
        "league_id": "bigint",
        "season": "bigint",
        "header_line": "string",
        "note": "string",
    },
    "forecasts": {
        "submission_id": "bigint",
        "pair_id": "string",
        "pred": "double",
        "sent_at": "timestamp_ntz",
    },
    "matchup_requests": {
        "request_id": "bigint",
        "submission_id": "bigint",
        "team_a": "string",
        "team_b": "string",
    },
    "slot_requests": {
        "request_id": "bigint",
        "submission_id": "bigint",
        "slot_pattern": "string",
        "region_code": "string",
        "seed_suffix": "string",
    },
    "inbox_files": {
        "file_id": "bigint",
        "league_id": "bigint",
        "file_name": "string",
        "file_text": "string",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}" for name, data_type in schema.items()
    )
