"""Test player box scores against a pure-Python play-by-play parser."""

import re
from collections import Counter, defaultdict

from courtflow.plans.teams import player_box_scores
from tests.support.compare import run_sql_definition, to_rows

STAT_BY_SUFFIX = {
    " offensive rebound.": "rebounds",
    " defensive rebound.": "rebounds",
    " turnover.": "turnovers",
    " turn over.": "turnovers",
    " steal.": "steals",
    " block.": "blocks",
}


def normalise_text(text):
    return " ".join(text.lower().split())


def parse_player_stats(text):
    if foul := re.fullmatch(r"foul on (.+)\.", text):
        yield foul[1], "fouls", 1
    elif shot := re.fullmatch(r"(.+?) (made|missed) (.+)", text):
        player, outcome, shot_type = shot.groups()
        yield player, (
            "free_throw_attempts"
            if "free throw" in shot_type
            else "field_goal_attempts"
        ), 1
        if outcome == "made":
            yield player, "points", (
                1
                if "free throw" in shot_type
                else 3 if "three point" in shot_type else 2
            )
            if " assisted by " in text and text.endswith("."):
                yield text.rpartition(" assisted by ")[2][:-1], "assists", 1
    else:
        yield from (
            (text.removesuffix(suffix), stat, 1)
            for suffix, stat in STAT_BY_SUFFIX.items()
            if text.endswith(suffix)
        )


def test_box_scores_match_reference_implementation(spark, data_dir):
    expected = defaultdict(Counter)
    for row in run_sql_definition(data_dir, "current_plays"):
        if row["description"] is not None and row["action_team"] in ("home", "away"):
            team = row[row["action_team"]]
            for player, stat, amount in parse_player_stats(
                normalise_text(row["description"])
            ):
                if player not in ("", normalise_text(team)):
                    expected[row["game_id"], team, player][stat] += amount
    box_scores = to_rows(player_box_scores(spark, data_dir))
    actual = {
        (record.pop("game_id"), record.pop("team"), record.pop("player")): Counter(
            record
        )
        for record in box_scores
    }
    assert len(actual) == len(box_scores) > 0 and actual == expected
