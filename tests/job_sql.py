"""Reference queries for every job whose result can be expressed in SQL."""

from swayline.plans import (
    audits,
    backfills,
    counter_sums,
    inspection,
    landed_files,
    late_ticks,
    learning,
    motion,
    person_streams,
    replays,
    result_files,
    window_tables,
)

SQL_BY_JOB = {
    audits.folder_delivery_audit: audits.DELIVERY_AUDIT_SQL,
    audits.upload_delay_report: audits.UPLOAD_DELAYS_SQL,
    audits.person_stream_quality: audits.STREAM_QUALITY_SQL,
    audits.sensor_fault_report: audits.SENSOR_FAULTS_SQL,
    audits.tick_counter_gaps: audits.COUNTER_GAPS_SQL,
    backfills.window_sum_all_numeric: backfills.NUMERIC_SUMS_SQL,
    backfills.sliding_sum_backfill: backfills.EVENT_TYPE_SUMS_SQL,
    backfills.magnitude_backfill: backfills.MAGNITUDES_SQL,
    counter_sums.tumbling_sum_job: counter_sums.TUMBLING_SUMS_SQL,
    counter_sums.sliding_sum_job: counter_sums.SLIDING_SUMS_SQL,
    counter_sums.concurrent_window_queries: counter_sums.QUERY_SUMMARIES_SQL,
    counter_sums.window_sum_restart: counter_sums.SOURCE_SUMS_SQL,
    counter_sums.deduplicated_tick_sums: counter_sums.DISTINCT_TICK_SUMS_SQL,
    counter_sums.numeric_sums_stream: counter_sums.SLIDING_NUMERIC_SUMS_SQL,
    inspection.readings_profile: inspection.READINGS_PROFILE_SQL,
    inspection.first_readings: inspection.FIRST_READINGS_SQL,
    inspection.distinct_pids: inspection.PIDS_BY_APPEARANCE_SQL,
    inspection.listed_person_readings: inspection.LISTED_READINGS_SQL,
    landed_files.typed_sensor_rows: landed_files.TYPED_LINES_SQL,
    landed_files.folder_magnitude_stream: landed_files.LINE_MAGNITUDES_SQL,
    landed_files.watched_folders_to_csv_job: landed_files.PUBLISHED_TOTALS_SQL,
    landed_files.magnitude_stream_restart: landed_files.FILE_TOTALS_SQL,
    landed_files.landed_window_magnitude: landed_files.LANDED_WINDOWS_SQL,
    landed_files.landed_line_quarantine: landed_files.REJECTED_LINES_SQL,
    landed_files.readings_upsert: landed_files.MERGED_READINGS_SQL,
    landed_files.corrected_window_refresh_job: landed_files.CORRECTED_WINDOWS_SQL,
    late_ticks.tumbling_update_changelog: late_ticks.UPDATE_CHANGELOG_SQL,
    late_ticks.sliding_sums_with_late_ticks: late_ticks.ACCEPTED_SLIDING_SUMS_SQL,
    late_ticks.closed_windows_append: late_ticks.CLOSED_WINDOWS_SQL,
    late_ticks.late_tick_quarantine: late_ticks.REJECTED_TICKS_SQL,
    late_ticks.trigger_progress_log: late_ticks.TRIGGER_PROGRESS_SQL,
    late_ticks.watermark_delay_tradeoff: late_ticks.DELAY_TRADEOFF_SQL,
    late_ticks.source_lateness_report: late_ticks.SOURCE_LATENESS_SQL,
    late_ticks.late_tick_repair_merge: late_ticks.REPAIRED_SUMS_SQL,
    learning.activity_level_clusters: learning.ACTIVITY_LEVELS_SQL,
    learning.sensor_offset_calibration: learning.SENSOR_OFFSETS_SQL,
    learning.next_window_forecast: learning.INTENSITY_FORECASTS_SQL,
    motion.daily_activity_summary: motion.DAILY_ACTIVITY_SQL,
    motion.smoothed_magnitude: motion.SMOOTHED_MAGNITUDES_SQL,
    motion.resampled_magnitude: motion.RESAMPLED_MAGNITUDES_SQL,
    motion.window_motion_features: motion.MOTION_FEATURES_SQL,
    motion.window_dominant_frequency: motion.DOMINANT_FREQUENCIES_SQL,
    person_streams.person_fanout_stream: person_streams.PERSON_TOTALS_SQL,
    person_streams.reading_dedup_stream: person_streams.FIRST_ARRIVALS_SQL,
    person_streams.person_sliding_magnitude: person_streams.SLIDING_MAGNITUDES_SQL,
    person_streams.cohort_window_magnitude: person_streams.COHORT_LEVELS_SQL,
    person_streams.recording_sessions: person_streams.SESSIONS_SQL,
    person_streams.latest_reading_per_person: person_streams.LATEST_READINGS_SQL,
    person_streams.impact_alerts: person_streams.IMPACT_ALERTS_SQL,
    person_streams.diary_tagged_stream: person_streams.TAGGED_READINGS_SQL,
    replays.two_person_magnitude_job: replays.TWO_PERSON_MAGNITUDES_SQL,
    replays.five_person_magnitude_job: replays.FIVE_PERSON_MAGNITUDES_SQL,
    replays.replay_by_column_job: replays.REPLAYED_ITEMS_SQL,
    replays.configured_runs_magnitude_job: replays.RUN_MAGNITUDES_SQL,
    replays.stream_setup_report: replays.STREAM_SETUP_SQL,
    replays.replay_batch_counts: replays.BATCH_COUNTS_SQL,
    replays.replay_batch_assignment: replays.BATCH_ASSIGNMENT_SQL,
    replays.replay_files_with_tail: replays.BATCH_FILES_SQL,
    result_files.compact_sink_files: result_files.RESULT_ROWS_SQL,
    result_files.sink_output_audit: result_files.RESULT_AUDIT_SQL,
    window_tables.export_result_tables: window_tables.FLAT_UPDATES_SQL,
    window_tables.window_table_upsert: window_tables.CURRENT_WINDOWS_SQL,
    window_tables.window_table_rollup: window_tables.PERIOD_TOTALS_SQL,
}
