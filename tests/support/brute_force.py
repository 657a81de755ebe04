"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from courtflow.schemas import REQUIRED_PLAY_COLUMNS
from tests.support.tables import to_arrow

_FEED_SCHEMA = to_arrow("feed_plays", []).schema


def group_rows(
    rows: Iterable[dict], column: str = "game_id"
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def max_non_null(rows: list[dict], column: str):
    return max((row[column] for row in rows if row[column] is not None), default=None)


def judge_file(file: dict) -> tuple[dict, list[dict]]:
    """Return a file's validation result and, if it is valid, its deduplicated plays."""
    result = {
        "file_name": file["file_name"],
        "row_count": None,
        "missing_columns": None,
        "extra_columns": None,
    }
    try:
        table = pa.ipc.open_file(file["content"] or b"").read_all()
    except pa.ArrowInvalid:
        return result | {"status": "unreadable"}, []
    names = set(table.column_names)
    result |= {
        "row_count": len(table),
        "missing_columns": len(set(_FEED_SCHEMA.names) - names),
        "extra_columns": len(names - set(_FEED_SCHEMA.names)),
    }
    has_type_mismatch = any(
        field.name in names and table.schema.field(field.name).type != field.type
        for field in _FEED_SCHEMA
    )
    distinct_rows = {
        tuple(row.get(name) for name in _FEED_SCHEMA.names) for row in table.to_pylist()
    }
    plays = [dict(zip(_FEED_SCHEMA.names, values)) for values in distinct_rows]
    if has_type_mismatch or not names >= set(REQUIRED_PLAY_COLUMNS):
        return result | {"status": "bad_schema"}, []
    if not plays:
        return result | {"status": "no_rows"}, []
    has_nulls = any(
        row[name] is None for row in plays for name in REQUIRED_PLAY_COLUMNS
    )
    if has_nulls or len({(row["game_id"], row["play_id"]) for row in plays}) < len(
        plays
    ):
        return result | {"status": "bad_rows"}, []
    file_metadata = {"pulled_at": file["modified_at"], "file_name": file["file_name"]}
    return result | {"status": "ok"}, [row | file_metadata for row in plays]


def load_landed_games(files: list[dict]) -> dict[int, list[dict]]:
    """Return each game's plays from the latest valid file that contains the game."""
    games = {}
    for file in sorted(
        files, key=lambda file: (file["modified_at"], file["file_name"])
    ):
        games |= group_rows(judge_file(file)[1])
    return games


def flatten_plays(games: dict[int, list[dict]]) -> list[dict]:
    return [row for plays in games.values() for row in plays]


def ridge(
    observations: list[tuple[float, list[tuple]]],
    penalty: float = 5.0,
    free: tuple = (),
) -> dict:
    """Fit a ridge regression to ``(target, [(feature, weight), ...])`` observations using a dense matrix."""
    features = list({feature for _, terms in observations for feature, _ in terms})
    design = np.zeros((len(observations), len(features)))
    for row, (_, terms) in enumerate(observations):
        for feature, weight in terms:
            design[row, features.index(feature)] += weight
    penalties = np.diag([0 if feature in free else penalty for feature in features])
    coefficients = np.linalg.solve(
        design.T @ design + penalties, design.T @ [target for target, _ in observations]
    )
    return defaultdict(float, zip(features, coefficients.tolist()))


def compute_elo(games: list[dict]) -> list[dict]:
    """Compute the Elo rating history, updating ratings once per day."""
    ratings, history = defaultdict(lambda: 1500.0), []
    for day, daily_games in sorted(group_rows(games, "date").items()):
        deltas_by_team = defaultdict(list)
        for game in daily_games:
            expected = 1 / (
                1 + 10 ** ((ratings[game["away"]] - ratings[game["home"]]) / 400)
            )
            result = 0.5 if game["home_margin"] == 0 else float(game["home_margin"] > 0)
            deltas_by_team[game["home"]].append(20 * (result - expected))
            deltas_by_team[game["away"]].append(-20 * (result - expected))
        for team, deltas in deltas_by_team.items():
            rating_before, ratings[team] = ratings[team], ratings[team] + sum(deltas)
            record = {"team": team, "date": day, "games": len(deltas)}
            history.append(
                record | {"rating_before": rating_before, "rating_after": ratings[team]}
            )
    return history
