"""Test report queries on small datasets against manually calculated results."""

from datetime import date, timedelta
from typing import NamedTuple

import pytest

from courtflow.plans.catalog import QUERIES
from tests.support.compare import assert_same_rows, run_in_parallel, to_rows
from tests.support.tables import (
    FIRST_PULL,
    GAME_DAY,
    make_finished_game,
    make_game,
    make_invalid_game,
    make_landed_file,
    after_first_pull,
    make_scoreboard_page,
    make_play,
    write_tables,
)


class QueryExample(NamedTuple):
    """Expected rows for selected columns of a query, with an optional filter."""

    query: str
    columns: str
    rows: list[tuple]
    where: str = "true"


def offset_game_date(offset: int) -> date:
    return GAME_DAY + timedelta(days=offset)


def make_possession_fields(before: str | None, after: str | None) -> dict:
    return {"possession_before": before, "possession_after": after}


def make_shot_fields(
    outcome: str, shooter: str, assist: str | None = None, **shot_flags: bool
) -> dict:
    return {"shot_outcome": outcome, "shooter": shooter, "assist": assist, **shot_flags}


DIRTY_PULL = [
    make_play(
        1,
        "Ann  Lee\tOFFENSIVE REBOUND.",
        play_length=None,
        **make_possession_fields("Owls", "Owls")
    ),
    make_play(
        2, "Bo Defensive Rebound.", "away", **make_possession_fields("Owls", "Foxes")
    ),
    make_play(
        3,
        "Blockley made Dunk.",
        "away",
        away_score=2,
        shot_team="anything",
        **make_possession_fields("Foxes", None)
    ),
    make_play(4, None, None, home_score=None, away_score=2),
    make_play(
        5,
        "Foul on Ann, turn over",
        "AWAY",
        away_score=1,
        play_length=0,
        **make_possession_fields("Owls", "Owls")
    ),
    make_play(
        7,
        "Ann made Layup, offensive  rebound",
        secs_remaining=2355,
        play_length=5,
        **make_possession_fields("Owls", "Owls")
    )
    | {"date": offset_game_date(1), "home_score": 2, "away_score": 2},
]
EARLIER_PULL = [
    row | {"pulled_at": after_first_pull(microseconds=-1)}
    for row in (
        DIRTY_PULL[0],
        make_play(2, "Bo Offensive Rebound.", home_score=50),
        DIRTY_PULL[3],
        make_play(9),
    )
]
DIRTY_LOG_DATASET = {"plays": [*DIRTY_PULL, *EARLIER_PULL, DIRTY_PULL[0]]}, [
    QueryExample(
        "play_types",
        "play_id play_type paint_attempt paint_or_dunk",
        [
            (1, None, 0, 0),
            (2, None, 0, 0),
            (3, None, 0, 1),
            (4, None, 0, 0),
            (5, "Turnover", 0, 0),
            (7, None, 1, 1),
        ],
    ),
    QueryExample(
        "offensive_rebound_plays",
        "play_id description",
        [(1, "Ann  Lee\tOFFENSIVE REBOUND.")],
    ),
    QueryExample(
        "annotate_plays",
        "play_id possession_change possession_id offensive_rebound offensive_rebound_player defensive_rebound_player",
        [
            (1, 0, 0, 1, "ann  lee", ""),
            (2, 1, 1, 0, "", "bo"),
            (3, 1, 2, 0, "", ""),
            (4, 1, 3, 0, "", ""),
            (5, 0, 3, 0, "", ""),
            (7, 0, 3, 0, "", ""),
        ],
    ),
    QueryExample(
        "segment_plays",
        "play_id play_id2 play_start_time play_length_2 next_possession_team end_of_possession possession_start",
        [
            (1, 1, 2400, 10, "Foxes", 1, 1),
            (2, 2, 2390, 10, "Owls", 1, 0),
            (4, 3, 2370, 10, "Owls", 0, 1),
            (7, 4, 2360, 5, None, 1, None),
        ],
    ),
    QueryExample(
        "segment_possessions",
        "possession_no possession_team play_count start_time end_time seconds",
        [
            (1, "Owls", 1, 2400, 2390, 10),
            (2, "Foxes", 1, 2390, 2380, 10),
            (3, "Owls", 2, 2370, 2355, 15),
        ],
    ),
    QueryExample(
        "play_listing",
        "play_id action_team shot_team",
        [
            (2, "Foxes", None),
            (3, "Foxes", "Foxes"),
            (4, "Owls", None),
            (5, "Owls", None),
        ],
        where="play_id BETWEEN 2 AND 5",
    ),
    QueryExample(
        "top_plays", "row_no play_id", [(1, 1), (2, 2), (3, 3), (4, 4), (5, 7)]
    ),
    QueryExample(
        "play_quality_checks",
        "play_id rule",
        [(4, "no_text"), (4, "null_score"), (5, "bad_side"), (5, "score_fell")]
        + [(7, "clock_rose"), (7, "id_gap"), (7, "header_changed")],
    ),
    QueryExample(
        "text_score_check",
        "home_text_points away_text_points home_score away_score agrees",
        [(2, 2, 2, 2, True)],
    ),
    QueryExample(
        "repeated_load_audit",
        "stored_rows pulls current_rows stale_rows repeated_rows",
        [(11, 2, 6, 4, 1)],
    ),
    QueryExample(
        "pull_revisions",
        "pulled_at added removed changed unchanged",
        [(FIRST_PULL, 3, 1, 1, 2)],
    ),
    QueryExample(
        "profile_plays",
        "column_name non_null_rows null_rows games",
        [("game_id", 11, 0, 1), ("description", 9, 2, 1), ("arena", 0, 11, 0)],
        where="column_name IN ('game_id', 'description', 'arena')",
    ),
    QueryExample(
        "stream_load_monitor",
        "window_start stored_rows distinct_rows pulls games null_text_rows",
        [(after_first_pull(hours=-1), 4, 4, 1, 1, 1), (FIRST_PULL, 7, 6, 1, 1, 1)],
    ),
    QueryExample(
        "game_results",
        "date home_score away_score home_margin",
        [(offset_game_date(0), 0, 2, -2), (offset_game_date(1), 2, 2, 0)],
    ),
]

SIX_POSSESSIONS = make_game(
    ("Ann missed Jumper.", "home", 0, 0),
    ("Ann Offensive Rebound.", "home", 0, 0),
    ("Ann made Layup.", "home", 2, 0),
    ("Bo Turnover.", "away", 2, 0),
    ("Cy made Three Point Jumper.", "home", 5, 0),
    ("Bo missed Layup.", "away", 5, 0),
    ("Cy Defensive Rebound.", "home", 5, 0),
    ("Ann made Free Throw.", "home", 6, 0),
    ("Bo made Jumper.", "away", 6, 2),
    ("Official Timeout", None, 6, 2),
)
GAME_VALIDITY_DATASET = {
    "plays": SIX_POSSESSIONS + make_invalid_game(2, away="Hares")
}, [
    QueryExample(
        "game_summary", "game_id home_poss_score away_poss_points", [(1, 6, 2)]
    ),
    QueryExample(
        "lost_points",
        "game_id play_id reason home_points_play away_points_play",
        [(2, 2, "deadball", 2, 0)],
    ),
    QueryExample(
        "score_audit",
        "game_id possession_id home_score_calc away_score_calc home_gap away_gap",
        [(1, 1, 2, 0, 0, 0), (1, 2, 2, 0, 0, 0), (1, 3, 5, 0, 0, 0), (1, 4, 5, 0, 0, 0)]
        + [(1, 5, 6, 0, 0, 0), (1, 6, 6, 2, 0, 0), (2, 1, 0, 3, 2, 0)],
    ),
    QueryExample(
        "team_list", "team home_games away_games", [("Foxes", 0, 1), ("Owls", 1, 0)]
    ),
    QueryExample(
        "team_game_stats",
        "team possessions points seconds turnover shot_attempt made_shot free_throw_attempt defensive_rebound",
        [("Owls", 3, 6, 50, 0, 3, 2, 1, 0), ("Foxes", 3, 2, 40, 1, 2, 1, 0, 1)],
    ),
    QueryExample(
        "team_four_factors",
        "unit effective_fg turnover_rate offensive_rebound_rate free_throw_rate",
        [("offence", 5 / 6, 0, 1, 1 / 3), ("defence", 0.5, 1 / 3, 0, 0)],
        where="team = 'Owls'",
    ),
    QueryExample(
        "second_chance_points",
        "team possessions extended_possessions second_chance_points points_per_extended",
        [("Owls", 3, 1, 2, 2), ("Foxes", 3, 0, 0, None)],
    ),
    QueryExample(
        "points_off_turnovers",
        "team after_turnover points_off_turnovers mean_after_turnover mean_otherwise",
        [("Owls", 1, 3, 3, 1.5), ("Foxes", 0, 0, None, 2 / 3)],
    ),
    QueryExample(
        "possession_endings",
        "team ending share mean_points mean_seconds",
        [
            ("Owls", "paint_made", 1 / 3, 2, 30),
            ("Owls", "three_made", 1 / 3, 3, 10),
            ("Owls", "free_throws", 1 / 3, 1, 10),
            ("Foxes", "turnover", 1 / 3, 0, 10),
            ("Foxes", "paint_missed", 1 / 3, 0, 20),
            ("Foxes", "two_made", 1 / 3, 2, 10),
        ],
    ),
    QueryExample(
        "possession_method_comparison",
        "game_id by_view by_segments by_provider widest_gap",
        [(1, 6, 7, 10, 4), (2, 1, 2, 3, 2)],
    ),
    QueryExample(
        "outcome_events",
        "play_id event_no team outcome elapsed",
        [
            (1, 1, "Owls", "two_missed", None),
            (2, 2, "Owls", "clock_reset", 10),
            (3, 3, "Owls", "paint_made", 10),
            (4, 4, "Foxes", "turnover", 10),
            (5, 5, "Owls", "three_made", 10),
            (6, 6, "Foxes", "paint_missed", 10),
            (9, 7, "Foxes", "two_made", 30),
            (10, 8, None, "timeout", 10),
        ],
        where="game_id = 1",
    ),
]

TIMED_PLAYS = [
    make_play(1, "Turnover", "home", secs_remaining=100),
    make_play(2, "Turnover", "away", secs_remaining=100),
    make_play(3, "Turnover", "away", secs_remaining=90),
    make_play(4, "Turnover", None, secs_remaining=60),
    make_play(5, "Timeout", "home", secs_remaining=70),
    make_play(6, "Timeout", "home", secs_remaining=50, half=2),
]
TIMING_DATASET = {"plays": TIMED_PLAYS}, [
    QueryExample(
        "outcome_durations",
        "outcome events mean_seconds stddev_seconds p10 p50 p90",
        [
            ("turnover", 3, 40 / 3, (700 / 3) ** 0.5, 2.0, 10.0, 26.0),
            ("timeout", 1, 20.0, None, 20.0, 20.0, 20.0),
        ],
    ),
    QueryExample(
        "outcome_transitions",
        "to_outcome same_team transitions probability mean_elapsed",
        [
            ("turnover", False, 2, 0.5, 15),
            ("turnover", True, 1, 0.25, 10),
            ("timeout", False, 1, 0.25, None),
        ],
    ),
    QueryExample(
        "outcome_distribution",
        "team outcome events share league_share",
        [("Owls", "turnover", 1, 1 / 3, 0.6), ("Owls", "timeout", 2, 2 / 3, 0.4)]
        + [("Foxes", "turnover", 2, 1.0, 0.6), ("Foxes", "timeout", 0, 0.0, 0.4)],
        where="league_share > 0",
    ),
]

FOUR_GAMES = [
    *make_finished_game(
        1,
        10,
        3,
        home_favored_by=7,
        total_line=13,
        referees=" Kim / Lou/Kim/",
        arena="Nest",
        foul=True,
    ),
    *make_finished_game(
        2, 2, 8, date=offset_game_date(30), total_line=9, referees="Lou", arena="Nest"
    ),
    *make_finished_game(
        3,
        7,
        7,
        date=offset_game_date(31),
        home_favored_by=-2,
        total_line=20,
        referees="Max",
        away="Hares",
    ),
    make_play(
        4,
        "End of Game",
        None,
        game_id=3,
        date=offset_game_date(31),
        away="Hares",
        half=4,
    ),
    make_play(1, "Opening tip", None, game_id=4, home_score=None, away_score=None),
]
SEASON_DATASET = {"plays": FOUR_GAMES}, [
    QueryExample(
        "game_results",
        "game_id home_score away_score home_margin home_score_filled",
        [
            (1, 10, 3, 7, 10),
            (2, 2, 8, -6, 2),
            (3, 7, 7, 0, 7),
            (4, None, None, None, 0),
        ],
    ),
    QueryExample(
        "final_scores",
        "game_id home_margin overtimes home_favored_by",
        [(1, 7, 0, 7), (2, -6, 0, None), (3, 0, 2, -2)],
    ),
    QueryExample(
        "margin_summary",
        "games mean_margin median_home_score median_difference",
        [(4, 1 / 3, 7, 0)],
    ),
    QueryExample(
        "scoring_runs",
        "game_id side first_seq last_seq points",
        [(1, "home", 2, 2, 10), (2, "away", 3, 3, 8)],
    ),
    QueryExample(
        "game_flow",
        "game_id lead_changes times_tied biggest_home_lead biggest_away_lead",
        [(1, 0, 0, 10, 0), (2, 1, 0, 2, 6), (3, 0, 1, 7, 0)],
    ),
    QueryExample(
        "referee_fouls",
        "referee games fouls fouls_per_game home_foul_share",
        [
            ("Kim", 1, 3, 3.0, 1 / 3),
            ("Lou", 2, 3, 1.5, 1 / 3),
            ("Max", 1, 0, 0.0, None),
        ],
    ),
    QueryExample(
        "arena_home_advantage",
        "arena games home_win_rate mean_margin mean_over_line",
        [(None, 1, 0.0, 0.0, 2), ("Nest", 2, 0.5, 0.5, 0)],
    ),
    QueryExample(
        "betting_line_records",
        "team covers fails pushes mean_edge overs unders",
        [
            ("Owls", 1, 0, 1, 1, 1, 1),
            ("Foxes", 0, 0, 1, 0, 1, 0),
            ("Hares", 0, 1, 0, -2, 0, 1),
        ],
    ),
    QueryExample(
        "team_form",
        "game_id recent_games recent_points_per_possession rest_days",
        [(1, 0, None, None), (2, 1, 10, 30), (3, 1, 2, 1)],
        where="team = 'Owls'",
    ),
]

PLAYER_PLAYS = [
    (
        "Ann made Three Point Jumper. Assisted by Cy.",
        make_shot_fields("made", "Ann", "Cy", three_pt=True),
    ),
    (
        " ANN\xa0 made\nFree Throw. ",
        make_shot_fields("made", "Ann", three_pt=True, free_throw=True),
    ),
    ("Ann missed Layup. Assisted by Cy.", make_shot_fields("missed", "Ann", "Cy")),
    ("Cy made Dunk. Assisted by Owls.", make_shot_fields("made", "Cy", "Ann")),
    ("Ann Offensive Rebound.", make_shot_fields("made", "Cy", "ann")),
    ("Cy Defensive Rebound.", make_shot_fields("made", "Cy", "Zoe")),
    ("Owls Defensive Rebound.", make_shot_fields("MADE", "Cy")),
    ("Foul on Di Made Block.", {}),
    ("Cy Turn over.", {}),
    ("Cy Steal.", {}),
    ("Cy Block.", {"action_team": "away"}),
    ("Cy Block.", {"action_team": "HOME"}),
    ("Cy Block", {}),
]
PLAYER_DATASET = {
    "plays": [
        make_play(play_id, description, **fields)
        for play_id, (description, fields) in enumerate(PLAYER_PLAYS, 1)
    ]
    * 2
}, [
    QueryExample(
        "player_rebounds",
        "player offensive defensive total team_rank",
        [("ann", 1, 0, 1, 1), ("cy", 0, 1, 1, 1)],
    ),
    QueryExample(
        "player_shooting",
        "shooter two_attempts two_made three_made free_throw_made points effective_fg",
        [("Ann", 1, 0, 1, 1, 4, 0.75), ("Cy", 3, 3, 0, 0, 6, 1.0)],
    ),
    QueryExample(
        "assist_pairs",
        "pair_rank assist shooter baskets points",
        [(1, "Cy", "Ann", 1, 3), (2, "Ann", "Cy", 1, 2), (3, "Zoe", "Cy", 1, 2)],
    ),
    QueryExample(
        "player_box_scores",
        "team player points field_goal_attempts free_throw_attempts rebounds assists steals blocks turnovers fouls",
        [
            ("Owls", "ann", 4, 2, 1, 1, 0, 0, 0, 0, 0),
            ("Owls", "cy", 2, 1, 0, 1, 1, 1, 0, 1, 0),
            ("Owls", "di made block", 0, 0, 0, 0, 0, 0, 0, 0, 1),
            ("Foxes", "cy", 0, 0, 0, 0, 0, 0, 1, 0, 0),
        ],
    ),
]

SCHEDULE_ENTRIES = [
    (1, 1),
    (1, 1),
    (2, 1),
    (1, 2),
    (9, 2),
    (8, 2),
    (1, 3),
    (1, 4),
    (1, 5),
    (1, 6),
    (1, None),
]
SCHEDULE_TABLES = {
    "plays": make_finished_game(1)
    + make_invalid_game(2)
    + [
        make_play(1, game_id=3),
        make_play(1, game_id=3, pulled_at=after_first_pull(days=1)),
    ],
    "scoreboards": [
        make_scoreboard_page(1, 2, " 03 ", 4, 5, None, "TBD"),
        make_scoreboard_page(5, day=date(2024, 3, 6)),
        make_scoreboard_page(6, day=date(2024, 3, 7)),
    ],
    "landing_files": [
        make_landed_file("pbp_3.arrow", None),
        make_landed_file("pbp_4.arrow", None),
    ],
    "teams": [
        {"team_id": team_id, "team": team}
        for team_id, team in enumerate(("Owls", "Foxes", "Hares"), 1)
    ],
    "team_schedules": [
        {"team_id": team_id, "season": "2023-24", "game_id": game_id}
        for team_id, game_id in SCHEDULE_ENTRIES
    ]
    + [{"team_id": 2, "season": "2022-23", "game_id": 7}],
}
SCHEDULE_DATASET = SCHEDULE_TABLES, [
    QueryExample(
        "backlog_reasons",
        "game_id reason pulls days_waiting",
        [
            (2, "invalid", 1, 57),
            (3, "unfinished", 2, 57),
            (4, "landed", 0, 57),
            (5, "never_pulled", 0, 1),
        ],
    ),
    QueryExample(
        "daily_load_coverage",
        "game_date scheduled stored completed missing missing_to_date",
        [
            (offset_game_date(0), 4, 3, 1, 3, 3),
            (offset_game_date(1), 0, 0, 0, 0, 3),
            (date(2024, 3, 6), 1, 0, 0, 1, 4),
        ],
        where="scheduled > 0 OR game_date = '2024-01-11'",
    ),
    QueryExample(
        "schedule_reconciliation",
        "game_id on_scoreboard listing_teams stored agreed",
        [
            (1, True, 2, True, True),
            (2, True, 3, True, False),
            (6, True, 1, False, False),
            (7, False, 1, False, False),
        ],
        where="game_id NOT BETWEEN 3 AND 5",
    ),
    QueryExample(
        "team_season_games",
        "team game_id",
        [("Foxes", 1), *(("Owls", game_id) for game_id in range(1, 7))],
    ),
    QueryExample(
        "season_load_report",
        "run_date team listed due completed invalid unfinished landed never_pulled longest_wait",
        [
            (date(2023, 3, 3), "Owls", 0, 0, 0, 0, 0, 0, 0, None),
            (date(2023, 3, 3), "Foxes", 1, 0, 0, 0, 0, 0, 0, None),
            (date(2024, 3, 3), "Owls", 6, 5, 1, 1, 1, 1, 1, 53),
            (date(2024, 3, 3), "Foxes", 1, 1, 1, 0, 0, 0, 0, None),
            (date(2024, 3, 7), "Owls", 6, 5, 1, 1, 1, 1, 1, 57),
            (date(2024, 3, 7), "Foxes", 1, 1, 1, 0, 0, 0, 0, None),
        ],
        where="team != 'Hares'",
    ),
]

DATASETS = (
    DIRTY_LOG_DATASET,
    GAME_VALIDITY_DATASET,
    TIMING_DATASET,
    SEASON_DATASET,
    PLAYER_DATASET,
    SCHEDULE_DATASET,
)
EXAMPLES = {
    (example.query, dataset_index): example
    for dataset_index, (_, examples) in enumerate(DATASETS)
    for example in examples
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = [
        write_tables(tmp_path_factory.mktemp("example"), **tables)
        for tables, _ in DATASETS
    ]

    def run_example(query, dataset_index):
        example = EXAMPLES[query, dataset_index]
        return to_rows(
            QUERIES[query](spark, data_dirs[dataset_index])
            .filter(example.where)
            .select(example.columns.split())
        )

    return run_in_parallel(run_example, EXAMPLES)


@pytest.mark.parametrize(("query", "number"), EXAMPLES)
def test_query_returns_expected_rows(results, query, number):
    example = EXAMPLES[query, number]
    assert_same_rows(
        results[query, number].result(),
        [dict(zip(example.columns.split(), row)) for row in example.rows],
    )
