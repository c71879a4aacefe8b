"""Expected output schema of each query, which downstream consumers depend on."""

RESULT_SCHEMAS = {
    "net_transfers": "peer1 string, peer2 string, points_amount bigint",
    "point_balance": "peer string, points_change bigint",
    "point_balance_from_net": "peer string, points_change bigint",
    "point_balance_history": (
        "peer string, check_date date, earned bigint, paid bigint, balance bigint"
    ),
    "review_rings": "peer1 string, peer2 string, peer3 string, ring_points bigint",
    "activity_rollup": (
        "month_start date, block string, check_count bigint, active_peers bigint, "
        "succeeded_count bigint, total_xp bigint"
    ),
    "birthday_outcomes": "successful_percent bigint, failed_percent bigint",
    "birthday_outcomes_by_peer": (
        "successful_peers bigint, failed_peers bigint, successful_percent bigint, "
        "failed_percent bigint"
    ),
    "check_outcomes": (
        "check_id bigint, peer string, task string, check_date date, succeeded boolean, "
        "failed boolean, pending boolean"
    ),
    "cohort_retention": (
        "cohort_month date, months_since int, active_peers bigint, cohort_size bigint, "
        "retention double"
    ),
    "lucky_day_streaks": "lucky_day date, longest_run bigint",
    "lucky_days": "lucky_day date, good_awards bigint",
    "passed_two_not_third": "peer string",
    "peer_standings": (
        "peer string, total_xp bigint, xp_rank bigint, tasks_passed bigint, reviews_given bigint, "
        "points_change bigint, campus_days bigint"
    ),
    "peer_transcript": (
        "peer string, task string, attempts bigint, successes bigint, failures bigint, "
        "first_attempt_date date, first_success_date date, best_xp int"
    ),
    "top_task_per_day": "check_date date, task string, check_count bigint",
    "xp_awards": "peer string, task string, xp int",
    "xp_awards_successful": "peer string, task string, xp int",
    "xp_leaders": "peer string, xp bigint",
    "block_finishers": "peer string, finish_date date",
    "block_participation": (
        "started_block1 bigint, started_block2 bigint, started_both bigint, "
        "started_neither bigint"
    ),
    "block_participation_percent": (
        "only_block1_percent bigint, only_block2_percent bigint, both_percent bigint, "
        "neither_percent bigint"
    ),
    "block_progress": (
        "peer string, block string, tasks_in_block bigint, tasks_tried bigint, "
        "tasks_passed bigint"
    ),
    "path_to_task": "peer string, tasks_left bigint, xp_left bigint, next_task string",
    "prerequisite_depth": "task string, prev_count int",
    "prerequisite_skips": (
        "check_id bigint, peer string, task string, parent_task string, parent_passed_date date"
    ),
    "sql_report_calls": "block string, peer string, finish_date date",
    "task_funnel": (
        "task string, peers_eligible bigint, peers_tried bigint, peers_passed bigint, "
        "mean_attempts double"
    ),
    "unlocked_tasks": "peer string, task string, unlocked_date date, attempts bigint",
    "whole_block_finishers": "peer string, finish_date date",
    "attendance_streaks": (
        "peer string, campus_days bigint, longest_streak bigint, streak_start date"
    ),
    "campus_peak_occupancy": "visit_date date, peak_peers bigint, peak_time_s int",
    "campus_stays": (
        "entry_id bigint, exit_id bigint, peer string, visit_date date, time_s int, "
        "stay_seconds int"
    ),
    "early_arrivers": "peer string, early_entries bigint",
    "early_entries_by_birth_month": "month_name string, entries bigint, early_percent int",
    "early_entry_share": "month_name string, early_percent int",
    "frequent_break_takers": "peer string, breaks bigint",
    "frequent_leavers": "peer string, exits bigint",
    "reviews_off_campus": "p2p_id bigint, check_id bigint, peer string, last_exit_time_s int",
    "stayed_on_campus": "peer string",
    "stayed_until_last_exit": "peer string",
    "friend_circles": "peer string, circle string, circle_size bigint",
    "recommended_by_mutual_friends": "peer string, recommended_peer string, friend_count bigint",
    "recommended_reviewers": "peer string, recommended_peer string, votes bigint",
    "reviewer_reputation": "peer string, recommenders bigint, reputation double",
    "reviewer_scorecard": (
        "checking_peer string, reviews bigint, passed bigint, failed bigint, still_open bigint, "
        "overturned bigint, median_seconds double, recommenders bigint"
    ),
    "approx_block_overlap": (
        "block1 string, block2 string, started_either bigint, started_both bigint"
    ),
    "approx_campus_visitors": (
        "visit_date date, entries bigint, visitors_1d bigint, visitors_7d bigint, "
        "visitors_30d bigint"
    ),
    "approx_review_durations": (
        "task string, review_count bigint, p50_seconds int, p90_seconds int, p99_seconds int"
    ),
    "forecast_campus_visitors": "visit_date date, visitors bigint, forecast double",
    "learn_reviewer_suggestions": "peer string, place int, suggested_peer string, score double",
    "predict_check_failure": "check_id bigint, failed boolean, failure_probability double",
    "predict_dropout": "peer string, dropped_out boolean, dropout_probability double",
    "audit_attendance": "peer string, visit_date date, entries bigint, exits bigint",
    "audit_constraints": "table_name string, row_key string, column_name string, rule string",
    "audit_grader_gate": "verter_id bigint, check_id bigint, review_state string",
    "audit_ledger": (
        "checking_peer string, checked_peer string, review_count bigint, ledger_rows bigint, "
        "ledger_points bigint"
    ),
    "audit_stage_pairs": "check_id bigint, rule string",
    "audit_task_tree": "task string, rule string",
    "audit_unchecked_rows": "table_name string, row_key string, column_name string, rule string",
    "audit_xp": "xp_id bigint, check_id bigint, rule string",
    "domain_violations": "line_id bigint, table_name string, column_name string, rule string",
    "duplicate_keys": (
        "table_name string, row_key string, line_count bigint, is_stored boolean, "
        "first_line_id bigint"
    ),
    "malformed_lines": "line_id bigint, table_name string, reason string, column_name string",
    "null_violations": "line_id bigint, table_name string, column_name string",
    "orphan_references": (
        "line_id bigint, table_name string, column_name string, missing_key string"
    ),
    "admit_xp": "seq bigint, check_id bigint, xp_amount int, outcome string",
    "apply_point_transfers": (
        "id bigint, checking_peer string, checked_peer string, points_amount bigint, "
        "merge_result string"
    ),
    "apply_requests": "seq bigint, kind string, outcome string, check_id bigint",
    "assign_ids": "seq bigint, table_name string, new_id bigint",
    "record_gradings": "seq bigint, outcome string, check_id bigint",
    "record_gradings_latest_pass": "seq bigint, outcome string, check_id bigint",
    "record_reviews": "seq bigint, outcome string, check_id bigint",
    "repair_ledger": (
        "id bigint, checking_peer string, checked_peer string, old_amount bigint, "
        "new_amount bigint, action string"
    ),
    "submit_calls": "call_no bigint, kind string, outcome string, check_id bigint, check_date date",
    "backup_and_restore": (
        "table_name string, row_count bigint, null_fields bigint, text_chars bigint, "
        "id_counter bigint"
    ),
    "explain_refused_deliveries": (
        "delivery_id bigint, file_name string, line_no bigint, reason string, column_name string, "
        "is_first boolean"
    ),
    "export_all_tables": (
        "file_name string, header string, record_count bigint, record_bytes bigint"
    ),
    "export_checks_csv": "id bigint, line_text string",
    "import_badge_files": (
        "id bigint, delivery_id bigint, peer string, visit_date date, time_s int, state int"
    ),
    "import_deliveries": (
        "delivery_id bigint, table_name string, status string, lines_read bigint, "
        "rows_added bigint"
    ),
    "import_multiline_records": (
        "line_id bigint, table_name string, line_count bigint, outcome string, record_text string"
    ),
    "import_with_quarantine": "line_id bigint, table_name string, outcome string",
    "import_with_write_rules": (
        "delivery_id bigint, status string, rows_added bigint, points_paid bigint, "
        "xp_refused bigint"
    ),
    "load_apply_report": (
        "peer string, check_count bigint, succeeded_count bigint, total_xp bigint, "
        "points_change bigint"
    ),
    "replicate_changes": (
        "table_name string, row_key string, change_type string, old_record string, "
        "new_record string"
    ),
    "track_open_work": (
        "waits_for string, check_id bigint, checking_peer string, peer string, task string, "
        "check_date date"
    ),
    "publish_reports": "report string, row_count bigint",
    "merge_late_badges": (
        "peer string, visit_date date, entries bigint, exits bigint, unknown_swipes bigint, "
        "first_entry_s int, last_exit_s int"
    ),
    "stream_badge_files": (
        "id bigint, line_id bigint, peer string, visit_date date, time_s int, state int"
    ),
    "stream_campus_presence": (
        "peer string, is_inside boolean, last_date date, last_time_s int, swipes bigint"
    ),
    "stream_check_outcomes": (
        "check_id bigint, review_events bigint, grading_events bigint, succeeded boolean, "
        "failed boolean"
    ),
    "stream_ledger": (
        "checking_peer string, checked_peer string, points_amount bigint, last_check_date date"
    ),
    "stream_requests": "seq bigint, outcome string, check_id bigint, row_id bigint",
    "stream_top_task_per_day": "check_date date, task string, check_count bigint",
    "stream_xp": "seq bigint, check_id bigint, xp_amount int, peer string, outcome string",
}


def run_query(query, spark, data_dir, **options):
    """Run a query, assert that its output schema is as expected, and return the DataFrame."""
    result_df = query(spark, data_dir, **options)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_SCHEMAS[query.__name__]
    return result_df
