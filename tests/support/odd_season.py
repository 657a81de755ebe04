"""Generate a small synthetic season full of edge cases and data quality issues.

Values are sampled from small domains so that ties, nulls, plays where both teams score and text that
almost matches the parsing rules occur in every combination.
"""

from datetime import date, timedelta
from random import Random

import pyarrow as pa

from tests.support.tables import (
    to_feather_bytes,
    make_landed_file,
    after_first_pull,
    make_scoreboard_page,
    make_play,
    to_arrow,
)

TEAMS = ["Owls", "owls", "Foxes", "Made Hill", "Élan", "", "Ａces", "\U0001f3c0 Club"]
PLAYERS = [
    "Ann",
    "ÉVA  Roy",
    "\tBo\xa0",
    "Amadeo",
    "Blockley",
    "Foulkes, Jr.",
    "Owls",
    "",
]
TEXT_TEMPLATES = [
    "{} made Layup.",
    "{} made Three Point Jumper.",
    "{} MADE JUMPER.",
    "{} made Free Throw.",
    "{} made  Free Throw.",
    "{} missed Dunk.",
    "{} missed Jumper.",
    "{} missed Three Point Jumper.",
    "{} missed Free Throw.",
    "{} Offensive Rebound.",
    "{} Offensive\xa0Rebound.",
    "{} Defensive Rebound.",
    "{} Defensive Rebound, then Offensive Rebound.",
    "{} Deadball Team Rebound.",
    "{} Turnover.",
    "{} turn over",
    "{} Steal.",
    "{} Block.",
    "Foul on {}.",
    "{} Timeout",
    "{} enters the game.",
    "End of 1st half",
    'Review:\n"' + "still looking; " * 300 + '" {} made Layup.',
    "",
    None,
    None,
]
DAYS = [date(2023, 9, 30), date(2023, 10, 1), date(2024, 3, 6), date(2024, 3, 7)] + [
    date(2024, 1, 1) + timedelta(days=offset) for offset in (0, 1, 30, 31, 32)
]
MALFORMED_IDS = [None, "", "TBD", "7e+01", "12,", "-3", "1 2", "١٢", "9" * 19]
GAME_IDS = [*range(1, 61), 2**16, 2**16 + 1, 2**40]


def generate_edge_case_season(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    plays = []
    for game_id in GAME_IDS[:-15] + GAME_IDS[-3:]:
        for minutes in rng.sample(
            [0, 29, 30, 59.999, 60, 90, 3000], rng.choice([1, 1, 2, 5])
        ):
            pull = _generate_pull(
                rng, game_id, pulled_at=after_first_pull(minutes=minutes)
            )
            plays += pull + rng.choices(pull, k=rng.randrange(4))
    rng.shuffle(plays)
    feed = [
        row
        for game_id in rng.sample(GAME_IDS, 40)
        for row in _generate_pull(rng, game_id)
    ]
    list_names = ["game_ids_prod.csv", "game_ids_2024-1-5.csv"] + [
        f"game_ids_2024-02-0{day}.csv" for day in (1, 2, 5)
    ]
    return {
        "plays": plays,
        "feed_plays": feed + rng.choices(feed, k=30),
        "landing_files": _generate_landing_files(rng),
        "scoreboards": [
            make_scoreboard_page(
                *(_random_id_text(rng) for _ in range(rng.randrange(12))),
                day=day,
                fetched_at=after_first_pull(hours=hour),
            )
            for day in DAYS
            for hour in rng.sample(range(9), 3)
        ]
        + [make_scoreboard_page() | {"game_ids": None}],
        "id_list_lines": [
            {"file_name": rng.choice(list_names), "line_text": _random_id_text(rng)}
            for _ in range(200)
        ]
        + [{"file_name": "game_ids_2024-02-03.csv", "line_text": None}],
        "teams": [
            {"team_id": team_id, "team": team} for team_id, team in enumerate(TEAMS[:4])
        ],
        "team_schedules": [
            {
                "team_id": rng.randrange(1, 6),
                "season": rng.choice(["2023-24", "2023-24", "2022-23"]),
                "game_id": rng.choice([None, 99, *GAME_IDS]),
            }
            for _ in range(150)
        ],
    }


def _random_id_text(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_IDS)
    return rng.choice(["{}", "{}", " {}\r", "00{}", "\t{}\n", "{}\xa0"]).format(
        rng.choice(GAME_IDS)
    )


def _generate_pull(rng: Random, game_id: int, **overrides) -> list[dict]:
    teams = TEAMS[:6] if game_id % 7 else TEAMS[6:]
    game_fields = {
        "game_id": game_id,
        "date": rng.choice(DAYS),
        "home": rng.choice(teams[:5]),
        "away": rng.choice(teams),
        "home_favored_by": rng.choice([None, -2.0, 0.0, 1.5]),
        "total_line": rng.choice([None, 10.0, 20.5]),
        "referees": rng.choice([None, "", "Kim / Lee//Kim", "Lee/\xa0Kim", " / "]),
        "arena": rng.choice([None, "Barn"]),
        "arena_location": rng.choice([None, "North"]),
    } | overrides
    num_plays = rng.choice([1, 3, 12, 30, 30])
    error_rate = rng.choice([0.0, 0.0, 0.05, 0.3])
    scores = {"home": 0.0, "away": 0.0}
    null_score_rate = rng.choice([0.0] * 8 + [error_rate, 1.0])
    rows = []
    for play_number in range(1, num_plays + 1):
        if rng.random() < error_rate / 5:
            game_fields |= {
                "date": rng.choice(DAYS),
                "arena": rng.choice([None, "Barn"]),
            }
        template = rng.choice(TEXT_TEMPLATES)
        side = rng.choice(["home", "away"] * 5 + [None, "", "HOME"])
        for scoring_side in scores:
            if (
                scoring_side == side
                and "made" in (template or "").lower()
                or rng.random() < error_rate
            ):
                scores[scoring_side] += rng.choice([-1, 1, 2, 3, 3, 5])
        secs_remaining = (
            2400 * (num_plays - play_number) // num_plays
            if rng.random() > error_rate
            else rng.choice([0, 40, 1200])
        )
        rows.append(
            make_play(
                play_number + 64 * (rng.random() < error_rate / 3),
                template and template.format(rng.choice(PLAYERS)),
                side,
                half=1
                + (2 * play_number > num_plays)
                + (rng.random() < error_rate / 3),
                secs_remaining=secs_remaining,
                play_length=rng.choice([None, -4, 0, 7, 7, 20]),
                **{
                    f"{name}_score": (
                        None if rng.random() < null_score_rate else scores[name]
                    )
                    for name in scores
                },
                possession_before=rng.choice(
                    [None, game_fields["home"], game_fields["away"]]
                ),
                possession_after=rng.choice(
                    [None, game_fields["home"], game_fields["away"]]
                ),
                shot_team=rng.choice([None, "Owls", ""]),
                shot_outcome=rng.choice([None, "made", "made", "missed", "MADE"]),
                shooter=rng.choice([None, *PLAYERS[:3]]),
                assist=rng.choice([None, *PLAYERS[:3]]),
                **{
                    name: rng.choice([None, True, False])
                    for name in ("foul", "three_pt", "free_throw")
                },
                **game_fields,
            )
        )
    return rows


def _generate_landing_files(rng: Random) -> list[dict]:
    """Generate well-formed landing files with varied names, plus deliberately corrupted ones."""
    files = []
    for file_index in range(30):
        game_ids = rng.sample(GAME_IDS[35:], rng.choice([1, 1, 1, 2]))
        rows = [row for game_id in game_ids for row in _generate_pull(rng, game_id)]
        table = to_arrow("feed_plays", rows + rows[: rng.randrange(3)])
        table = rng.choice(
            [
                table,
                table,
                table.drop_columns(["referees", "home_score"]),
                table.select(table.column_names[::-1]),
            ]
        )
        name_template = rng.choice(
            ["pbp_{}.{}.arrow", ".{}_{}", "pbp__{}-{}.arrow", "copy of {} ({})"]
        )
        content, minutes = to_feather_bytes(
            table, rng.choice([None, "lz4"])
        ), rng.choice([0, 3000, 4000])
        files.append(
            make_landed_file(
                name_template.format(game_ids[0], file_index),
                content,
                after_first_pull(minutes=minutes),
            )
        )
    valid_table = to_arrow(
        "feed_plays", [make_play(1, game_id=55), make_play(2, game_id=55)]
    )
    malformed_contents = [
        None,
        b"",
        b"<html>Not found</html>",
        to_feather_bytes(valid_table)[:-20],
        valid_table.slice(0, 0),
        valid_table.slice(0, 0).drop_columns("half"),
        valid_table.set_column(0, "game_id", pa.array(["55", "55"])),
        valid_table.append_column("attendance", pa.array([1, 2])),
        [make_play(1, game_id=56, home=None)],
        [make_play(1, game_id=57), make_play(1, None, game_id=57)],
    ]
    return files + [
        make_landed_file(f"pbp_{50 + n}.arrow", content, after_first_pull(days=9))
        for n, content in enumerate(malformed_contents)
    ]
