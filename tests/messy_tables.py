"""Small random source tables with a high density of data quality issues.

All names, ids and file contents are synthetic and intentionally malformed. Values are sampled from
small pools, so that ties, duplicates, name collisions and invalid bracket references are common.
"""

import itertools
import math
import random
from datetime import datetime, timedelta

from tests.support import make_game, game_line
from tipoff.sources.schemas import GAME_SCHEMA, REQUIRED_GAME_COLUMNS

TEAM_IDS = [-3, 7, 8, 9, 10, 11, 99, 100, 101, 1000]
TEAM_NAMES = [
    "Oak",
    "Oak",
    "oak",
    "O'a's A&M",
    "",
    " \t",
    None,
    "Élan \U0001f3c0",
    "St Ann’s",
    "Elm",
]
TOURNAMENTS = [(1, 2018), (1, 2021), (2, 2018), (2, 2021), (2, 2022), (3, 2021)]
PROBABILITIES = [0.1, 0.2, 0.3, 0.45, 0.6, 0.7, 0.8, 0.9] * 4
EDGE_CASE_PROBABILITIES = [0.0, 0.5, 1.0, -0.2, 55.0, None, math.nan, math.inf]
EDGE_CASE_IDS = [
    "2021",
    "2021_7",
    "2021_8_7",
    "2021_7_7",
    " 2021_7_8",
    "2021_07_8",
    "2021_7_8_v2",
] + [
    "2021_+7_ 9 ",
    "2021_7_tbd",
    "2021_7_8\n",
    "2021_7_99999999999999999999",
    "",
]

VALID_BRACKET = [
    ("W02", "W02a", "W02b"),
    ("R1W1", "W01", "W02"),
    ("R1X1", "X01", "X02"),
    ("R1Y1", "Y01", "Y02"),
    ("R1Z1", "Z01", "Z02"),
    ("R2WX", "R1W1", "R1X1"),
    ("R2YZ", "R1Y1", "R1Z1"),
    ("R3CH", "R2WX", "R2YZ"),
]
SEED_CODES = ["W01", "W02a", "W02b", "X01", "X02", "Y01", "Y02", "Z01", "Z02"]
EDGE_CASE_SEED_CODES = ["Z", "W02", "R1X1", "X1.5", "Y-2", "Z1-2", "."]
EDGE_CASE_SLOTS = ["R3AA", "R2", "R1x9", "R0Q", "r2WX", "R7ZZ", "X01", "RW"]


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2022, 1, 30, 12) + timedelta(hours=12 * rng.randrange(8))


def _make_game_reports(rng: random.Random, count: int) -> list[dict]:
    reports = {}
    for _ in range(count):
        league, season = rng.choice(TOURNAMENTS)
        teams = rng.choices(TEAM_IDS[: 9 if season == 2018 else 10], k=2)
        report = make_game(
            rng.randrange(count), *teams, league_id=league, season=season
        )
        report.update(day_num=rng.randrange(6), received_at=_random_timestamp(rng))
        for column in GAME_SCHEMA:
            if column not in REQUIRED_GAME_COLUMNS:
                report[column] = rng.randrange(-2, 90) if rng.random() > 0.01 else None
        report["w_loc"] = rng.choice(["H", "H", "A", "N", "h", "N ", "", " ", None])
        reports[report["game_id"], report["received_at"]] = report
    unique_reports = list(reports.values())
    return unique_reports + rng.choices(unique_reports, k=count // 10)


def _make_brackets(rng: random.Random) -> tuple[list, list]:
    slots, seedings = [], []
    for i, tournament in enumerate(TOURNAMENTS):
        bracket, team_by_seed = list(VALID_BRACKET), dict(
            zip(SEED_CODES, rng.sample(TEAM_IDS, 9))
        )
        if i % 2:
            codes = [
                *SEED_CODES,
                *EDGE_CASE_SEED_CODES,
                *EDGE_CASE_SLOTS,
                *(3 * [slot[0] for slot in bracket]),
            ]
            bracket += [
                (slot, *rng.choices(codes, k=2))
                for slot in rng.sample(EDGE_CASE_SLOTS, 5)
            ]
            team_by_seed.update(
                {
                    code: rng.choice(TEAM_IDS)
                    for code in rng.sample(EDGE_CASE_SEED_CODES, 3)
                }
            )
        if i == 3:
            del team_by_seed[rng.choice(SEED_CODES)]
        slots += [(*tournament, *slot) for slot in bracket]
        seedings += [(*tournament, code, team) for code, team in team_by_seed.items()]
    return slots, seedings


def _make_contest_tables(rng: random.Random) -> tuple[list, list, list]:
    def make_pair_ids(season):
        return [
            f"{season}_{low}_{high}"
            for low, high in itertools.combinations(TEAM_IDS, 2)
        ]

    candidate_ids = [*make_pair_ids(2018), *make_pair_ids(2021), *EDGE_CASE_IDS]
    pairs = [
        (pair, rng.choice([0.5, None]), rng.choice([1, 2]), rng.choice([1, 2]))
        for pair in candidate_ids
    ]
    pairs += [('2021_"a, b"\\', 0.5, 2, 1), ("2021_\r\n", 0.5, 1, 1)]

    submissions, forecasts = [], []
    for submission_id, (league, season) in enumerate(
        [*TOURNAMENTS, *TOURNAMENTS, (9, 2020)]
    ):
        submissions.append(
            (
                submission_id,
                league,
                season,
                rng.choice(["ID,Pred", "id,pred", None]),
                None,
            )
        )
        submitted_ids = (
            [*make_pair_ids(season), *rng.choices(candidate_ids, k=30), *EDGE_CASE_IDS]
            if submission_id != 4
            else []
        )
        probabilities = PROBABILITIES + EDGE_CASE_PROBABILITIES * (submission_id % 2)
        forecasts += [
            (submission_id, pair, rng.choice(probabilities), _random_timestamp(rng))
            for pair in submitted_ids
        ]
        forecasts += [
            (submission_id, f"{season}_{team}_{team}", 0.7, _random_timestamp(rng))
            for team in TEAM_IDS
        ]
    template_ids = [
        pair for pair, _, _, league in pairs if league == 1 and pair.startswith("2021_")
    ]
    for submission_id, header in [(50, "ID,Pred"), (51, "Pred,ID")]:
        submissions.append((submission_id, 1, 2021, header, "exact"))
        forecasts += [
            (
                submission_id,
                pair,
                rng.choice(EDGE_CASE_PROBABILITIES),
                _random_timestamp(rng),
            )
            for pair in template_ids
        ]
    submissions += [
        (52, 9, 2020, "ID,Pred", "nothing due"),
        (53, 1, 2021, "ID,Pred", "nothing sent"),
    ]
    forecasts.append((404, "2021_7_8", 0.9, _random_timestamp(rng)))
    return pairs, submissions, forecasts


def _make_inbox_files(rng: random.Random, reports: list[dict]) -> list[tuple]:
    def make_messy_line(report: dict) -> str:
        fields = game_line({**report, "w_ast": rng.choice([report["w_ast"], 3])}).split(
            ","
        )
        fields = [
            rng.choice([field, "5"]) if field == "NA" else field for field in fields
        ]
        if rng.random() < 0.6:
            edge_case_values = [
                "",
                " NA ",
                '""',
                '"',
                ' "+4" ',
                '" 4"',
                "4.0",
                "4\t",
                "٤",
                "1,2",
                "9" * 19,
                "-007",
            ]
            fields[rng.randrange(12)] = rng.choice(edge_case_values)
        return ",".join(fields)

    header = ",".join(GAME_SCHEMA)
    files = []
    for first_line in [header] * 4 + [header + " ", "\n" + header, "\ufeff" + header]:
        lines = [
            first_line,
            *map(make_messy_line, rng.choices(reports[:40], k=20)),
            "",
            " ",
        ]
        files.append(
            (
                "games.csv",
                rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"]),
            )
        )
    files += [
        ("games.csv", ""),
        ("games.csv", f"{header}\n{game_line(reports[0])}\r"),
        ("games.csv.bak", f"{header}\n{game_line(reports[0])}"),
        ("GAMES.CSV", "a\n1"),
        ("empty.csv", ""),
        ("empty.csv", "\r\n\n"),
        (
            "towns.csv",
            '\n\nid, "name, full" ,Id,since,open\n1,"a ""b"", c",2.5,2020-02-29,TRUE\n',
        ),
        ("towns.csv", "open,id,Id,spare\r\nfalse,+2,3\r\n\r\nNA,,1e3,,surplus\r\n"),
        ("towns.csv", "id,never"),
        (
            "coaches.csv",
            "season,team_id,coach_name\n2021,99,Ash\n2021.0,99,Ash\n2021,x,ash\n,99",
        ),
        (
            "coaches.csv",
            "team_id,season,first_day_num,last_day_num,coach_name\n"
            + "".join(
                f"{report['w_team_id']},{report['season']},{first_day},{report['day_num']},Yew\n"
                for report, first_day in zip(
                    reports, ["NA", "1e0", "2.5", "3", "+02"] * 8
                )
            ),
        ),
        (
            "_ünï code/..%2F+.csv",
            "big,day,,x,x\n99999999999999999999,2021-02-29,1,.5,5.\n1,2021-01-01",
        ),
    ]
    return [(100 + i, 1, name, text) for i, (name, text) in enumerate(files)]


def make_messy_tables(seed: int) -> dict[str, list]:
    """Generate all source tables, satisfying only the key and non-null constraints."""
    rng = random.Random(seed)
    regular_games = _make_game_reports(rng, 150)
    slots, seedings = _make_brackets(rng)
    pairs, submissions, forecasts = _make_contest_tables(rng)
    start_dates = [
        "1/30/2022",
        " 01-28/2022 ",
        "2/30/2019",
        "TBD",
        None,
        "1/2/22",
        "12/31/2000\n",
    ]
    slot_patterns = ["R1_1", "R2__", "R2_X", "R3CH", "_02", "R9_1", "", None]
    return {
        "regular_games": regular_games,
        "tourney_games": _make_game_reports(rng, 500),
        "teams": [
            (team, rng.choice([1, 2, None]), name, 2001, rng.choice([2019, 2020, None]))
            for team, name in zip(
                [*TEAM_IDS[1:], 5, 6, 12], rng.sample(TEAM_NAMES, 10) + [None, ""]
            )
        ],
        "seasons": [
            (season, start_date, *rng.choices(TEAM_NAMES, k=4))
            for season, start_date in zip(
                [2021, 2022, 2019, 2010, 2011, 2012, 2013], start_dates
            )
        ],
        "tourney_seedings": seedings,
        "tourney_slots": slots,
        "candidate_pairs": pairs,
        "submissions": submissions,
        "forecasts": forecasts,
        "matchup_requests": [
            (
                request_id,
                rng.choice([0, 1, 2, 404]),
                *rng.choices([*TEAM_NAMES, "Nobody"], k=2),
            )
            for request_id in range(80)
        ],
        "slot_requests": [
            (
                request_id,
                rng.choice([0, 1, 3, 5, 404]),
                rng.choice(slot_patterns),
                rng.choice(["W", "X", "w", "$1\\", "R1", "", None]),
                rng.choice([None, None, None, "01", "02", "02a", "1", "W1", ""]),
            )
            for request_id in range(300)
        ],
        "inbox_files": _make_inbox_files(rng, regular_games),
    }
