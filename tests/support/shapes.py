"""Expected output columns, data types and unique key for each job."""

from pyspark.sql import DataFrame

# Key columns are prefixed with an asterisk.
OUTPUT_SCHEMAS = {
    "all_sites_weekly_run": """*site string, *league_id bigint, *season int, *week_no int,
        *playoffs boolean, status string, row_count bigint, faulty_pages bigint""",
    "approx_outcome_ranges": """*site string, *pos string, *fpt_band bigint, forecast_count bigint,
        p10 double, p50 double, p90 double""",
    "approx_player_coverage": """*site string, *season int, row_count bigint, players bigint,
        player_weeks bigint""",
    "archived_forecast_rows": """*row_id bigint, site string, league_id bigint, season int,
        week_no int, scraped_at timestamp, player_name string, team string, opp string, pos string,
        pass_yd double, pass_td double, pass_int double, rush_yd double, rush_td double, rec double,
        rec_yd double, rec_td double, fpt double""",
    "box_csv_export": """*league_id bigint, *season int, *week_no int, *line_no int, game_id string,
        player_name string, player_id string, team string, pos string, pass_att string,
        pass_yd string, pass_td string, pass_int string, rush_att string, rush_yd string,
        rush_td string, rec_tgt string, rec string, rec_yd string, rec_td string, def_yd string,
        def_to string""",
    "box_score_reconciliation": """league_id bigint, season int, week_no int, game_id string,
        *page_id bigint, *team string, *stat string, team_total bigint, player_sum bigint,
        difference bigint""",
    "box_score_upsert": """*league_id bigint, *season int, *week_no int, *game_id string,
        *player_id string, row_id bigint, first_scraped_at timestamp, scraped_at timestamp,
        player_name string, team string, pos string, pass_att bigint, pass_yd bigint,
        pass_td bigint, pass_int bigint, rush_att bigint, rush_yd bigint, rush_td bigint,
        rec_tgt bigint, rec bigint, rec_yd bigint, rec_td bigint""",
    "box_stat_corrections": """*league_id bigint, *season int, *week_no int, *game_id string,
        *player_id string, *stat string, old_value bigint, new_value bigint,
        corrected_at timestamp""",
    "cell_links": """*page_id bigint, *table_no int, *row_no int, *cell_no int, player_id string,
        link_count int, link_text string, link_href string, name_text string, em_text string""",
    "consensus_projections": """*league_id bigint, *season int, *week_no int, *name_key string,
        *club string, pos string, site_count int, pass_yd double, pass_td double, pass_int double,
        rush_yd double, rush_td double, rec double, rec_yd double, rec_td double, fpt_mean double,
        fpt_median double, fpt_min double, fpt_max double, fpt_single double, fpt_bypos double,
        fpt_paged double, fpt_grid double""",
    "crawl_coverage": """*site string, *league_id bigint, *season int, *week_no int,
        *playoffs boolean, expected_pages bigint, present_pages bigint, failed_pages bigint,
        missing_pages bigint, last_fetched_at timestamp""",
    "drifted_label_mapping": """site string, layout_code string, labels array<string>, col_no int,
        page_label string, out_column string, change string, score double, row_count bigint""",
    "drifted_layout_repair": """*page_id bigint, site string, league_id bigint, season int,
        week_no int, *layout_code string, *row_no int, player_id string, player_name string,
        team string, pos string, *out_column string, page_label string, change string, score double,
        cell_text string, cell_number double, not_recovered string""",
    "extract_tables": """*page_id bigint, *table_no int, *row_no int, *col_no int, tag string,
        label string, cell_text string""",
    "first_row_header": """*page_id bigint, *table_no int, *row_no int, *col_no int, label string,
        cell_text string""",
    "flatten_headers": """*page_id bigint, *table_no int, level_count int, ragged boolean,
        labels array<string>, dotted_labels array<string>""",
    "forecast_quality_report": """*site string, *season int, input_rows bigint,
        repeated_rows bigint, no_name_rows bigint, no_club_rows bigint, no_fpt_rows bigint,
        usable_rows bigint, clashing_rows bigint""",
    "forecast_revision_history": """*site string, *league_id bigint, *season int, *week_no int,
        *name_key string, *club string, *version_no int, fpt double, valid_from timestamp,
        valid_to timestamp, ended_by string""",
    "fuzzy_player_matching": """*league_id bigint, *season int, *club string, *name_key string,
        matched_key string, player_id string, edits int""",
    "game_link_discovery": """league_id bigint, season int, week_no int, *index_page_id bigint,
        *summary_no int, games_listed int, game_url string, game_page_id bigint""",
    "grid_masked_row_counts": """*page_id bigint, league_id bigint, season int, week_no int,
        pos_code string, visible_rows int, masked_rows int, leading_names array<string>,
        misaligned boolean""",
    "grid_projections": """league_id bigint, season int, saved_week int, *page_id bigint,
        *row_no int, player_name string, team string, pos string, page_week int, opp string,
        pass_comp double, pass_att double, pass_comp_pct double, pass_yd double, pass_avg double,
        pass_td double, pass_int double, pass_rate double, rush_att double, rush_yd double,
        rush_avg double, rush_td double, fptpg double, fpt double, rec_tgt double, rec double,
        rec_yd double, rec_td double, off_fum double, off_fum_lost double, rec_pct double,
        rec_long double, rec_ypt double, rec_ypr double, fg_made double, fg_att double,
        fg_pct double, fg_long double, xp_made double, xp_att double, tkl_loss double,
        def_sack double, tkl_qbhit double, def_int double, def_fum_rec double, def_saf double,
        def_td double, ret_td double, def_pt double, tkl_solo double, tkl_ast double,
        def_sack_yd double, def_qbhit double, def_pd double, def_ff double""",
    "grid_season_backfill": """*league_id bigint, *season int, *saved_week int, row_count bigint,
        page_count bigint, fpt_sum double, run_no int""",
    "header_checks": """*page_id bigint, site string, *layout_code string, label_count int,
        exact_ok boolean, upper_ok boolean, contains_ok boolean, first_difference int""",
    "header_drift_history": """*site string, *layout_code string, *header_key string,
        fetch_count bigint, league_count bigint, first_seen timestamp, last_seen timestamp,
        accepted boolean""",
    "late_page_refresh": """*league_id bigint, *season int, *week_no int, rows_before bigint,
        rows_after bigint, fpt_after double, rebuilt boolean""",
    "learned_site_blend": """*pos string, train_count bigint, test_count bigint, intercept double,
        w_single double, w_bypos double, w_paged double, w_grid double, blend_rmse double,
        mean_rmse double""",
    "legacy_csv_import": """*file_id bigint, site string, league_id bigint, season int, week_no int,
        *record_no int, *col_no int, label string, cell_text string, cell_number double""",
    "legacy_schema_union": """*site string, *label string, column_no int, file_count bigint,
        value_count bigint, column_type string""",
    "loose_file_ingest": """*page_id bigint, league_id bigint, season int, week_no int,
        byte_count bigint, html_sha256 string, table_count int""",
    "named_weekly_export": """site string, *league_id bigint, season int, saved_week int,
        *file_name string, labels array<string>, record_count bigint, value_count bigint,
        number_sum double, first_fields array<string>""",
    "natural_outer_merge": """league_id bigint, season int, week_no int, game_id string,
        scraped_at timestamp, player_name string, player_id string, team string, pos string,
        pass_yd bigint, rush_yd bigint, rush_td bigint, rec_yd bigint""",
    "next_game_points_model": """*league_id bigint, *season int, *week_no int, *game_id string,
        *player_id string, history_games int, points double, predicted_points double""",
    "output_file_names": """*site string, *league_id bigint, *season int, *week_no int,
        *playoffs boolean, saved_week int, season_type int, file_name string, clashes boolean""",
    "page_change_history": """*league_id bigint, *url string, *version_no int, first_page_id bigint,
        valid_from timestamp, valid_to timestamp, fetch_count bigint""",
    "page_manifest": """*site string, *league_id bigint, *season int, *week_no int,
        *playoffs boolean, *url string, pos_code string, team_no int""",
    "page_offsets": """*league_id bigint, *season int, *week_no int, *playoffs boolean,
        *pos_code string, *page_offset int, total int, expected_rows int, page_id bigint""",
    "page_quarantine": """*page_id bigint, site string, league_id bigint, season int, week_no int,
        url string, fault string, detail string""",
    "page_scan": """*site string, *league_id bigint, *season int, *week_no int, *playoffs boolean,
        page_count bigint, current_pages bigint, fetch_count bigint, failed_fetches bigint,
        current_bytes bigint, superseded_bytes bigint""",
    "page_store_upsert": """*site string, *league_id bigint, *season int, *week_no int,
        *playoffs boolean, *url string, page_id bigint, fetched_at timestamp, html_sha256 string,
        fetch_count bigint""",
    "paged_list_audit": """*league_id bigint, *season int, *week_no int, *playoffs boolean,
        *pos_code string, total int, row_count bigint, players bigint, repeated_rows bigint,
        missing_players bigint""",
    "paged_projections": """league_id bigint, season int, week_no int, *page_id bigint, *row_no int,
        player_name string, pos string, team string, opp string, pass_yd double, pass_td double,
        pass_int double, rush_yd double, rush_td double, rec double, rec_yd double, rec_td double,
        ret_td double, fum_td double, two_pt double, fum_lost double, fpt double, xp_made double,
        fg_made_0_19 double, fg_made_20_29 double, fg_made_30_39 double, fg_made_40_49 double,
        fg_made_50_plus double, def_sack double, def_int double, def_fum_rec double, def_saf double,
        def_td double, def_2pt_ret double, def_pt double""",
    "player_career_history": """*league_id bigint, *season int, *week_no int, *player_id string,
        source string, player_name string, club string, pos string, pass_att bigint,
        pass_yd bigint, pass_td bigint, pass_int bigint, rush_att bigint, rush_yd bigint,
        rush_td bigint, rec_tgt bigint, rec bigint, rec_yd bigint, rec_td bigint, points double,
        career_weeks int, career_points double""",
    "player_id_matching": """*site string, *league_id bigint, *season int, *name_key string,
        *club string, forecast_weeks int, candidate_count int, status string, player_id string""",
    "player_name_clusters": """*league_id bigint, *club string, *name_key string,
        canonical_key string, row_count bigint, cluster_size bigint""",
    "player_positions": """league_id bigint, season int, week_no int, game_id string,
        *page_id bigint, *player_id string, pos string, side string, listings int""",
    "player_season_totals": """*league_id bigint, *season int, *player_id string,
        player_name string, games bigint, pass_att bigint, pass_yd bigint, pass_td bigint,
        pass_int bigint, rush_att bigint, rush_yd bigint, rush_td bigint, rec_tgt bigint,
        rec bigint, rec_yd bigint, rec_td bigint, points double, league_rank int""",
    "player_sections": """league_id bigint, season int, week_no int, game_id string,
        *page_id bigint, *section string, *row_no int, player_name string, player_id string,
        team string, *stat string, stat_value double""",
    "player_team_stints": """*league_id bigint, *player_id string, *stint_no int, club string,
        first_season int, first_week int, last_season int, last_week int, games bigint""",
    "player_tiers": """*league_id bigint, *season int, *week_no int, pos string, *name_key string,
        *club string, fpt double, tier int, tier_mean double""",
    "points_allowed_by_position": """*league_id bigint, *season int, *club string, *pos string,
        games bigint, player_rows bigint, points_allowed double, points_per_game double""",
    "position_imputation": """*league_id bigint, *season int, *week_no int, *game_id string,
        *player_id string, pos string, predicted_pos string, filled_pos string""",
    "position_projections": """league_id bigint, season int, week_no int, *page_id bigint,
        *row_no int, player_name string, team string, opp string, pos string, pass_comp double,
        pass_att double, pass_yd double, pass_td double, pass_int double, rush_att double,
        rush_yd double, rush_td double, fpt double, rec double, rec_yd double, rec_td double,
        fg_made_total double, fg_att double, xp_made double, xp_att double, def_sack double,
        def_fr double, def_int double, def_td double, def_yd double, def_pt double, def_tkl double,
        def_ast double, def_ff double, def_pd double""",
    "pregame_forecasts": """*site string, *league_id bigint, *season int, *week_no int,
        *name_key string, *club string, row_id bigint, scraped_at timestamp, results_at timestamp,
        fpt double, player_id string, points double""",
    "projected_vs_actual_yards": """*league_id bigint, *season int, *week_no int, *name_key string,
        *club string, projected_rows bigint, actual_rows bigint, projected_yd double,
        actual_yd double""",
    "rolling_player_form": """*league_id bigint, *season int, *week_no int, *game_id string,
        *player_id string, points double, recent_games int, recent_points double,
        recent_target_share double""",
    "salary_cap_lineups": """league_id bigint, season int, week_no int, *page_id bigint,
        candidate_count int, lineup_fpt double, lineup_salary bigint, row_nos array<int>,
        player_names array<string>""",
    "saved_crawl_publish": """*page_id bigint, site string, league_id bigint, season int,
        week_no int, playoffs boolean, url string, pos_code string, game_id string,
        fetched_at timestamp, fault string, row_count bigint""",
    "scrape_schedule_check": """*site string, *league_id bigint, *season int, *week_no int,
        *scraped_at timestamp, matchups bigint, confirmed bigint, suspect boolean""",
    "scraped_box_rows": """*row_id bigint, league_id bigint, season int, week_no int,
        game_id string, scraped_at timestamp, player_name string, player_id string, team string,
        pos string, pass_att bigint, pass_yd bigint, pass_td bigint, pass_int bigint,
        rush_att bigint, rush_yd bigint, rush_td bigint, rec_tgt bigint, rec bigint, rec_yd bigint,
        rec_td bigint, def_yd bigint, def_to bigint""",
    "scraped_forecast_rows": """*row_id bigint, site string, league_id bigint, season int,
        week_no int, scraped_at timestamp, player_name string, team string, opp string, pos string,
        pass_yd double, pass_td double, pass_int double, rush_yd double, rush_td double, rec double,
        rec_yd double, rec_td double, fpt double""",
    "select_elements": """*page_id bigint, *selector string, *match_no int, match_count int,
        element_text string, href string""",
    "similar_player_seasons": """*league_id bigint, *season int, *player_id string,
        *neighbor_no int, other_league_id bigint, other_season int, other_player_id string,
        distance double""",
    "single_table_projections": """league_id bigint, season int, week_no int, *page_id bigint,
        *row_no int, *col_no int, label string, column_type string, cell_text string,
        cell_number double""",
    "site_accuracy": """*site string, *season int, *pos string, forecast_count bigint,
        mean_fpt double, mean_points double, mae double, rmse double""",
    "site_agreement": """*season int, *site_a string, *site_b string, common_count bigint,
        only_a bigint, only_b bigint, mean_abs_gap double, correlation double""",
    "site_reliability_weights": """*season int, *site string, forecast_count bigint, mse double,
        weight double""",
    "site_scoring_rules": """*site string, *season int, forecast_count bigint, per_rec double,
        per_pass_td double, rmse double, runner_up_rmse double""",
    "stream_consensus": """*league_id bigint, *season int, *week_no int, *name_key string,
        *club string, site_count int, fpt_mean double, fpt_min double, fpt_max double,
        updated_at timestamp""",
    "stream_fetch_health": """*site string, *hour_start timestamp, fetch_count bigint,
        failed_count bigint, html_bytes bigint, largest_bytes bigint""",
    "stream_forecast_moves": """*site string, *league_id bigint, *season int, *week_no int,
        *name_key string, *club string, *scraped_at timestamp, previous_at timestamp,
        old_fpt double, new_fpt double, fpt_change double""",
    "stream_page_ingest": """*page_id bigint, site string, league_id bigint, season int,
        week_no int, fetched_at timestamp, status string, row_count int""",
    "stream_team_defense": """league_id bigint, season int, week_no int, game_id string,
        *page_id bigint, *team string, club string, def_1d bigint, def_yd bigint, def_to bigint,
        def_rush_yd bigint""",
    "stream_week_completeness": """*league_id bigint, *season int, *week_no int, *playoffs boolean,
        expected_pages bigint, received_pages bigint, completed_at timestamp""",
    "strict_week_publish": """*site string, *league_id bigint, *season int, *week_no int,
        *playoffs boolean, page_count bigint, faulty_pages bigint, published boolean,
        first_page_id bigint, first_fault string""",
    "table_schema_discovery": """*header_key string, *col_no int, label string, column_type string,
        table_count bigint, value_count bigint, missing_count bigint""",
    "team_defense": """league_id bigint, season int, week_no int, game_id string, *page_id bigint,
        club string, *team string, pos string, def_1d bigint, def_rush_att bigint,
        def_rush_yd bigint, def_rush_td bigint, def_pass_comp bigint, def_pass_att bigint,
        def_pass_yd_gross bigint, def_pass_td bigint, def_int bigint, def_sack double,
        def_sack_yd bigint, def_pass_yd_net bigint, def_yd bigint, def_fum bigint,
        def_fum_rec bigint, def_to bigint""",
    "team_game_totals": """league_id bigint, season int, week_no int, game_id string,
        *page_id bigint, *team string, *stat_label string, *piece_no int, piece_text string,
        piece_value bigint""",
    "team_lookup": """*row_id bigint, site string, team string, club string, opp string,
        opp_club string, status string""",
    "team_strength_ratings": """*league_id bigint, *season int, *club string, games bigint,
        offense_yd double, defense_yd double""",
    "typed_table": """*page_id bigint, *table_no int, *row_no int, *col_no int, label string,
        column_type string, cell_text string, cell_number double""",
    "unified_projections": """site string, league_id bigint, season int, saved_week int,
        *page_id bigint, *row_no int, player_name string, club string, pos string, *stat string,
        stat_value double""",
    "union_tables_by_label": """*page_id bigint, *table_no int, *row_no int, player_name string,
        team string, pass_yd bigint, pass_sack_yd bigint, pass_rate double, rush_yd bigint,
        rush_td bigint, rec_td bigint, other_labels array<string>, other_values array<string>""",
    "url_context_audit": """*page_id bigint, site string, url string, *param string,
        url_value string, context_value string""",
    "week_snapshot_replace": """*site string, *league_id bigint, *season int, *week_no int,
        scraped_at timestamp, row_count bigint, fpt_sum double, round_no int""",
    "weekly_box_scores": """league_id bigint, season int, week_no int, game_id string,
        page_id bigint, player_name string, player_id string, team string, pos string,
        pass_comp bigint, pass_att bigint, pass_yd bigint, pass_td bigint, pass_int bigint,
        pass_sack bigint, pass_sack_yd bigint, pass_long bigint, pass_rate double, rush_att bigint,
        rush_yd bigint, rush_td bigint, rush_long bigint, rec_tgt bigint, rec bigint, rec_yd bigint,
        rec_td bigint, rec_long bigint, off_fum bigint, off_fum_lost bigint, def_int bigint,
        def_int_yd bigint, def_int_td bigint, def_int_long bigint, def_pd bigint, def_sack double,
        tkl_total bigint, tkl_solo bigint, tkl_ast bigint, tkl_loss bigint, tkl_qbhit bigint,
        def_fum_rec bigint, def_fum_yd bigint, def_fum_td bigint, def_ff bigint, def_1d bigint,
        def_rush_att bigint, def_rush_yd bigint, def_rush_td bigint, def_pass_comp bigint,
        def_pass_att bigint, def_pass_yd_gross bigint, def_pass_td bigint, def_sack_yd bigint,
        def_pass_yd_net bigint, def_yd bigint, def_fum bigint, def_to bigint, xp_made bigint,
        xp_att bigint, fg_made bigint, fg_att bigint, punt bigint, punt_yd bigint, punt_avg double,
        punt_long bigint, kr bigint, kr_yd bigint, kr_avg double, kr_td bigint, kr_long bigint,
        pr bigint, pr_yd bigint, pr_avg double, pr_td bigint, pr_long bigint""",
    "weekly_output_rerun": """*site string, *league_id bigint, *season int, *out_week int,
        rerun boolean, records_before bigint, records_after bigint, sum_before double,
        sum_after double""",
    "weekly_position_ranks": """*league_id bigint, *season int, *week_no int, pos string,
        *name_key string, *club string, pos_rank int, site_count int, fpt double""",
}


def get_expected_columns(job) -> list[str]:
    return [name.lstrip("*") for name, _ in _parse_output_schema(job)]


def assert_schema_and_unique_keys(job, result_df: DataFrame) -> None:
    """Assert that the result matches the job's schema exactly and has no duplicate keys."""
    assert result_df.dtypes == [
        (name.lstrip("*"), dtype) for name, dtype in _parse_output_schema(job)
    ]
    if key_columns := [
        name[1:] for name, _ in _parse_output_schema(job) if name.startswith("*")
    ]:
        keys = result_df.select(*key_columns).collect()
        assert len(set(keys)) == len(keys)


def _parse_output_schema(job) -> list[list[str]]:
    return [column.split() for column in OUTPUT_SCHEMAS[job.__name__].split(",")]
