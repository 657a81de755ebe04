"""Registry of the predefined queries by subject and by name, used by the CLI."""

from courtflow.plans import (
    audits,
    backlog,
    games,
    loading,
    models,
    outcomes,
    plays,
    possession_view,
    streams,
    teams,
)

QUERIES_BY_SUBJECT = {
    "backlog": (
        backlog.master_game_ids,
        backlog.completed_games,
        backlog.landed_games,
        backlog.unloaded_games,
        backlog.unlanded_games,
        backlog.daily_load_coverage,
        backlog.backlog_reasons,
        backlog.id_list_changes,
        backlog.schedule_reconciliation,
        backlog.team_season_games,
        backlog.backlog_history,
        backlog.season_load_report,
    ),
    "loading": (
        loading.pull_listed_games,
        loading.check_landed_files,
        loading.load_landed_files,
        loading.current_plays,
        loading.merge_landed_games,
        loading.refresh_possessions,
        loading.daily_refresh,
        loading.daily_reports,
        loading.shared_play_table,
    ),
    "possession view": (
        possession_view.play_events,
        possession_view.play_scoring,
        possession_view.point_split,
        possession_view.lost_points,
        possession_view.possession_plays,
        possession_view.possessions_all,
        possession_view.invalid_games,
        possession_view.possessions,
        possession_view.score_audit,
        possession_view.game_summary,
    ),
    "plays": (
        plays.play_listing,
        plays.top_plays,
        plays.game_drilldown,
        plays.audit_game_sample,
        plays.play_types,
        plays.offensive_rebound_plays,
        plays.annotate_plays,
        plays.segment_plays,
        plays.segment_possessions,
        plays.possession_method_comparison,
    ),
    "audits": (
        audits.profile_plays,
        audits.repeated_load_audit,
        audits.pull_revisions,
        audits.play_quality_checks,
        audits.text_score_check,
        audits.approx_game_counts,
        audits.approx_heavy_games,
    ),
    "games": (
        games.game_results,
        games.final_scores,
        games.margin_summary,
        games.score_histogram,
        games.score_density_histogram,
        games.score_density,
        games.scoring_runs,
        games.game_flow,
        games.referee_fouls,
        games.arena_home_advantage,
    ),
    "teams": (
        teams.team_dim,
        teams.team_list,
        teams.team_game_stats,
        teams.team_efficiency,
        teams.team_four_factors,
        teams.team_form,
        teams.approx_possession_length_quantiles,
        teams.second_chance_points,
        teams.points_off_turnovers,
        teams.possession_endings,
        teams.team_standings,
        teams.betting_line_records,
        teams.schedule_components,
        teams.player_rebounds,
        teams.player_shooting,
        teams.player_box_scores,
        teams.assist_pairs,
    ),
    "outcomes": (
        outcomes.outcome_events,
        outcomes.outcome_distribution,
        outcomes.outcome_durations,
        outcomes.outcome_duration_density,
        outcomes.outcome_transitions,
        outcomes.shot_clock_reconstruction,
        outcomes.shot_clock_outcomes,
    ),
    "models": (
        models.adjusted_efficiency,
        models.adjusted_tempo,
        models.margin_ratings,
        models.elo_ratings,
        models.outcome_chain_values,
        models.team_style_clusters,
        models.outcome_model,
        models.elapsed_time_model,
        models.win_probability_model,
        models.game_margin_forecast,
        models.game_score_odds,
    ),
    "streams": (
        streams.stream_landed_files,
        streams.stream_possessions,
        streams.stream_game_scores,
        streams.stream_backlog,
        streams.stream_team_efficiency,
        streams.stream_load_monitor,
        streams.stream_retry_bursts,
    ),
}

QUERIES = {
    query.__name__: query
    for queries in QUERIES_BY_SUBJECT.values()
    for query in queries
}
