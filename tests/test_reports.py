"""Every report with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from logweave.plans import game_archive, game_stream, geo, kpi, mobility, people, players, search, web, words
from logweave.streaming import game_events, provinces

CASES = [
    ("requests_by_province", geo.requests_by_province, geo.REQUESTS_BY_PROVINCE_SQL),
    ("requests_by_province_day", geo.requests_by_province_day, geo.REQUESTS_BY_PROVINCE_DAY_SQL),
    ("distinct_ips_by_province", geo.distinct_ips_by_province, geo.DISTINCT_IPS_BY_PROVINCE_SQL),
    ("top_client_ips", geo.top_client_ips, geo.TOP_CLIENT_IPS_SQL),
    ("status_mix_by_host", geo.status_mix_by_host, geo.STATUS_MIX_BY_HOST_SQL),
    ("hourly_requests", geo.hourly_requests, geo.HOURLY_REQUESTS_SQL),
    ("ip_rules_coverage", geo.ip_rules_coverage, geo.IP_RULES_COVERAGE_SQL),
    ("validate_ip_rules", geo.validate_ip_rules, geo.VALIDATE_IP_RULES_SQL),
    ("ip_province_lookup", geo.ip_province_lookup, geo.IP_PROVINCE_LOOKUP_SQL),
    ("lookup_outcomes", geo.lookup_outcomes, geo.LOOKUP_OUTCOMES_SQL),
    ("parse_game_log", kpi.parse_game_log_table, kpi.PARSE_GAME_LOG_SQL),
    ("daily_new_users", kpi.daily_new_users, kpi.DAILY_NEW_USERS_SQL),
    ("daily_active_users", kpi.daily_active_users, kpi.DAILY_ACTIVE_USERS_SQL),
    ("next_day_retention", kpi.next_day_retention, kpi.NEXT_DAY_RETENTION_SQL),
    ("daily_game_kpis", kpi.daily_game_kpis, kpi.DAILY_GAME_KPIS_SQL),
    ("day_n_retention", kpi.day_n_retention, kpi.DAY_N_RETENTION_SQL),
    ("events_per_code_per_day", kpi.events_per_code_per_day, kpi.EVENTS_PER_CODE_PER_DAY_SQL),
    ("rolling_7day_active_users", kpi.rolling_7day_active_users,
     kpi.ROLLING_7DAY_ACTIVE_USERS_SQL),
    ("player_first_seen", kpi.player_first_seen, kpi.PLAYER_FIRST_SEEN_SQL),
    ("top_dwell_stations", mobility.top_dwell_stations, mobility.TOP_DWELL_STATIONS_SQL),
    ("top_dwell_stations_packed", mobility.top_dwell_stations_packed,
     mobility.TOP_DWELL_STATIONS_PACKED_SQL),
    ("parse_station_log", mobility.parse_station_log_table, mobility.PARSE_STATION_LOG_SQL),
    ("load_stations", mobility.load_stations, mobility.LOAD_STATIONS_SQL),
    ("dwell_per_phone_station", mobility.dwell_per_phone_station,
     mobility.DWELL_PER_PHONE_STATION_SQL),
    ("unbalanced_station_pairs", mobility.unbalanced_station_pairs,
     mobility.UNBALANCED_STATION_PAIRS_SQL),
    ("phone_station_lists", mobility.phone_station_lists, mobility.PHONE_STATION_LISTS_SQL),
    ("station_usage", mobility.station_usage, mobility.STATION_USAGE_SQL),
    ("unknown_station_rows", mobility.unknown_station_rows, mobility.UNKNOWN_STATION_ROWS_SQL),
    ("parse_url_log", web.parse_url_log_table, web.PARSE_URL_LOG_SQL),
    ("top_urls_per_host", web.top_urls_per_host, web.TOP_URLS_PER_HOST_SQL),
    ("top_urls_per_prefix", web.top_urls_per_prefix, web.TOP_URLS_PER_PREFIX_SQL),
    ("top_urls_host_folders", web.top_urls_host_folders, web.TOP_URLS_PER_HOST_SQL),
    ("url_visits_per_host", web.url_visits_per_host, web.URL_VISITS_PER_HOST_SQL),
    ("top_urls_overall", web.top_urls_overall, web.TOP_URLS_OVERALL_SQL),
    ("host_url_lists", web.host_url_lists, web.HOST_URL_LISTS_SQL),
    ("daily_host_visits", web.daily_host_visits, web.DAILY_HOST_VISITS_SQL),
    ("decode_messages", words.decode_messages, words.DECODE_MESSAGES_SQL),
    ("score_leaderboard", people.score_leaderboard, people.SCORE_LEADERBOARD_SQL),
    ("oldest_people_reflected", people.oldest_people_reflected, people.OLDEST_PEOPLE_SQL),
    ("oldest_people_declared", people.oldest_people_declared, people.OLDEST_PEOPLE_SQL),
    ("load_people_table", people.load_people_table, people.LOAD_PEOPLE_TABLE_SQL),
    ("search_events_by_type", search.search_events_by_type, search.SEARCH_EVENTS_BY_TYPE_SQL),
    ("count_docs_by_event_type", search.count_docs_by_event_type,
     search.COUNT_DOCS_BY_EVENT_TYPE_SQL),
    ("load_index_docs", search.load_index_docs, search.LOAD_INDEX_DOCS_SQL),
    ("parse_game_stream", game_stream.parse_game_stream, game_stream.PARSE_GAME_STREAM_SQL),
    ("dedupe_game_stream", game_stream.dedupe_game_stream, game_stream.DEDUPE_GAME_STREAM_SQL),
    ("late_arrival_report", game_stream.late_arrival_report,
     game_stream.LATE_ARRIVAL_REPORT_SQL),
    ("daily_item_use", game_stream.daily_item_use, game_stream.DAILY_ITEM_USE_SQL),
    ("detect_item_bursts", game_stream.detect_item_bursts, game_stream.DETECT_ITEM_BURSTS_SQL),
    ("burst_alert_keys", game_stream.burst_alert_keys, game_stream.BURST_ALERT_KEYS_SQL),
    ("burst_offenders", game_stream.burst_offenders, game_stream.BURST_OFFENDERS_SQL),
    ("parse_access_log", geo.parse_access_log_table, geo.PARSE_ACCESS_LOG_SQL),
    ("stream_requests_by_province", provinces.stream_requests_by_province,
     geo.REQUESTS_BY_PROVINCE_SQL),
    ("running_event_code_counts", game_events.running_event_code_counts,
     game_events.RUNNING_EVENT_CODE_COUNTS_SQL),
    ("live_player_status", game_events.live_player_status, game_events.LIVE_PLAYER_STATUS_SQL),
    ("archive_game_log_by_day", game_archive.archive_game_log_by_day, game_archive.ARCHIVE_GAME_LOG_BY_DAY_SQL),
    ("daily_online_players", players.daily_online_players, players.DAILY_ONLINE_PLAYERS_SQL),
    ("daily_user_growth", players.daily_user_growth, players.DAILY_USER_GROWTH_SQL),
    ("registration_funnel", players.registration_funnel, players.REGISTRATION_FUNNEL_SQL),
    ("distant_login_alerts", players.distant_login_alerts, players.DISTANT_LOGIN_ALERTS_SQL),
    ("client_visits", geo.client_visits, geo.CLIENT_VISITS_SQL),
    ("station_flows", mobility.station_flows, mobility.STATION_FLOWS_SQL),
    ("station_hourly_load", mobility.station_hourly_load, mobility.STATION_HOURLY_LOAD_SQL),
    ("burst_offender_documents", search.burst_offender_documents, search.BURST_OFFENDER_DOCUMENTS_SQL),
    ("host_folder_lines", web.host_folder_lines, web.HOST_FOLDER_LINES_SQL),
]


# Clean tables legitimately give no rows for these.
MAY_BE_EMPTY = {"validate_ip_rules"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, tables_mid, name, job, sql):
    rows = assert_same(job(spark, tables_mid), sql, tables_mid)
    if name not in MAY_BE_EMPTY:
        assert sum(rows.values()) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_on_odd_rows(spark, name, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(job(spark, odd), sql, odd)
