"""Every job with a check query gives the same rows as that query in DuckDB."""

import pytest

from fixtrack.plans import analysis_jobs, contributor_jobs, issue_jobs, report_jobs, storage_jobs
from fixtrack.streaming import streams
from tests.helpers import duck_rows, rows

CASES = [
    (issue_jobs.filter_fixed, issue_jobs.FILTER_FIXED_SQL),
    (issue_jobs.normalize_issues, issue_jobs.NORMALIZE_ISSUES_SQL),
    (issue_jobs.split_rejects, issue_jobs.SPLIT_REJECTS_SQL),
    (issue_jobs.issue_dates, issue_jobs.ISSUE_DATES_SQL),
    (issue_jobs.coerce_usernames, issue_jobs.COERCE_USERNAMES_SQL),
    (issue_jobs.serialize_rows, issue_jobs.SERIALIZE_ROWS_SQL),
    (issue_jobs.filter_period, issue_jobs.FILTER_PERIOD_SQL),
    (issue_jobs.list_fixed_issues, issue_jobs.LIST_FIXED_ISSUES_SQL),
    (issue_jobs.extract_by_query, issue_jobs.EXTRACT_BY_QUERY_SQL),
    (issue_jobs.extract_by_saved_filter, issue_jobs.EXTRACT_BY_SAVED_FILTER_SQL),
    (issue_jobs.union_sources, issue_jobs.UNION_SOURCES_SQL),
    (issue_jobs.cap_per_source, issue_jobs.CAP_PER_SOURCE_SQL),
    (issue_jobs.load_audit, issue_jobs.LOAD_AUDIT_SQL),
    (issue_jobs.late_arrival_report, issue_jobs.LATE_ARRIVAL_REPORT_SQL),
    (issue_jobs.duplicate_fetch_report, issue_jobs.DUPLICATE_FETCH_REPORT_SQL),
    (issue_jobs.daily_fixes_with_lateness, issue_jobs.DAILY_FIXES_WITH_LATENESS_SQL),
    (contributor_jobs.distinct_assignees, contributor_jobs.DISTINCT_ASSIGNEES_SQL),
    (contributor_jobs.lookup_users, contributor_jobs.LOOKUP_USERS_SQL),
    (contributor_jobs.normalize_users, contributor_jobs.NORMALIZE_USERS_SQL),
    (contributor_jobs.email_domains, contributor_jobs.EMAIL_DOMAINS_SQL),
    (contributor_jobs.attribute_organizations, contributor_jobs.ATTRIBUTE_ORGANIZATIONS_SQL),
    (contributor_jobs.assign_org_by_domain, contributor_jobs.ASSIGN_ORG_BY_DOMAIN_SQL),
    (contributor_jobs.assign_org_by_name, contributor_jobs.ASSIGN_ORG_BY_NAME_SQL),
    (contributor_jobs.contributor_rows, contributor_jobs.BUILD_CONTRIBUTORS_SQL),
    (contributor_jobs.join_contributors, contributor_jobs.JOIN_CONTRIBUTORS_SQL),
    (contributor_jobs.unknown_assignees, contributor_jobs.UNKNOWN_ASSIGNEES_SQL),
    (contributor_jobs.invalid_contributor_emails, contributor_jobs.INVALID_CONTRIBUTOR_EMAILS_SQL),
    (contributor_jobs.log_totals_by_organization, contributor_jobs.LOG_TOTALS_BY_ORGANIZATION_SQL),
    (contributor_jobs.reconcile_log_with_tracker, contributor_jobs.RECONCILE_LOG_WITH_TRACKER_SQL),
    (report_jobs.contributor_totals, report_jobs.CONTRIBUTOR_TOTALS_SQL),
    (report_jobs.legacy_none_totals, report_jobs.LEGACY_NONE_TOTALS_SQL),
    (report_jobs.totals_by_project, report_jobs.TOTALS_BY_PROJECT_SQL),
    (report_jobs.totals_by_organization, report_jobs.TOTALS_BY_ORGANIZATION_SQL),
    (report_jobs.issues_per_contributor, report_jobs.ISSUES_PER_CONTRIBUTOR_SQL),
    (report_jobs.rank_contributors, report_jobs.RANK_CONTRIBUTORS_SQL),
    (report_jobs.top_contributors, report_jobs.TOP_CONTRIBUTORS_SQL),
    (report_jobs.organization_share, report_jobs.ORGANIZATION_SHARE_SQL),
    (report_jobs.unknown_assignee_impact, report_jobs.UNKNOWN_ASSIGNEE_IMPACT_SQL),
    (report_jobs.dashboard_snapshot_counts, report_jobs.DASHBOARD_SNAPSHOT_COUNTS_SQL),
    (analysis_jobs.time_to_fix_stats, analysis_jobs.TIME_TO_FIX_STATS_SQL),
    (analysis_jobs.slowest_fastest_fix, analysis_jobs.SLOWEST_FASTEST_FIX_SQL),
    (analysis_jobs.time_to_fix_histogram, analysis_jobs.TIME_TO_FIX_HISTOGRAM_SQL),
    (analysis_jobs.time_to_fix_quartiles, analysis_jobs.TIME_TO_FIX_QUARTILES_SQL),
    (analysis_jobs.rescale_days, analysis_jobs.RESCALE_DAYS_SQL),
    (analysis_jobs.assignee_first_seen_index, analysis_jobs.ASSIGNEE_FIRST_SEEN_INDEX_SQL),
    (analysis_jobs.stack_fixes_by_organization, analysis_jobs.STACK_FIXES_BY_ORGANIZATION_SQL),
    (analysis_jobs.nest_issues, analysis_jobs.NEST_ISSUES_SQL),
    (analysis_jobs.nest_rollup, analysis_jobs.NEST_ROLLUP_SQL),
    (analysis_jobs.flatten_rollup, analysis_jobs.FLATTEN_ROLLUP_SQL),
    (analysis_jobs.contributor_hierarchy, analysis_jobs.CONTRIBUTOR_HIERARCHY_SQL),
    (analysis_jobs.subtree_totals, analysis_jobs.SUBTREE_TOTALS_SQL),
    (analysis_jobs.collaboration_degree, analysis_jobs.COLLABORATION_DEGREE_SQL),
    (analysis_jobs.organization_link_rollup, analysis_jobs.ORGANIZATION_LINK_ROLLUP_SQL),
    (analysis_jobs.organization_matrix, analysis_jobs.ORGANIZATION_MATRIX_SQL),
    (analysis_jobs.monthly_fixes_by_project, analysis_jobs.MONTHLY_FIXES_BY_PROJECT_SQL),
    (analysis_jobs.contributor_activity_histogram, analysis_jobs.CONTRIBUTOR_ACTIVITY_HISTOGRAM_SQL),
    (analysis_jobs.contributor_tenure, analysis_jobs.CONTRIBUTOR_TENURE_SQL),
    (analysis_jobs.new_contributors_by_month, analysis_jobs.NEW_CONTRIBUTORS_BY_MONTH_SQL),
    (analysis_jobs.shared_contributors_between_projects, analysis_jobs.SHARED_CONTRIBUTORS_BETWEEN_PROJECTS_SQL),
    (analysis_jobs.quarterly_top_contributors, analysis_jobs.QUARTERLY_TOP_CONTRIBUTORS_SQL),
    (analysis_jobs.organization_share_by_month, analysis_jobs.ORGANIZATION_SHARE_BY_MONTH_SQL),
    (analysis_jobs.reporter_assignee_pairs, analysis_jobs.REPORTER_ASSIGNEE_PAIRS_SQL),
    (analysis_jobs.contributor_activity_by_organization, analysis_jobs.CONTRIBUTOR_ACTIVITY_BY_ORGANIZATION_SQL),
    (storage_jobs.read_staging, storage_jobs.READ_STAGING_SQL),
]

STORED = [
    (storage_jobs.ingest_fixed_issues, storage_jobs.INGEST_FIXED_ISSUES_SQL),
    (storage_jobs.append_issue_load, storage_jobs.APPEND_ISSUE_LOAD_SQL),
    (storage_jobs.build_contributors, storage_jobs.BUILD_CONTRIBUTORS_SQL),
    (storage_jobs.load_contributors, storage_jobs.LOAD_CONTRIBUTORS_SQL),
    (storage_jobs.add_column, storage_jobs.ADD_COLUMN_SQL),
    (storage_jobs.reattribute_organizations, storage_jobs.REATTRIBUTE_ORGANIZATIONS_SQL),
    (storage_jobs.load_contribution_log, storage_jobs.LOAD_CONTRIBUTION_LOG_SQL),
    (storage_jobs.dated_source_snapshots, storage_jobs.DATED_SOURCE_SNAPSHOTS_SQL),
    (storage_jobs.write_staging, storage_jobs.WRITE_STAGING_SQL),
    (storage_jobs.load_staged_batches, storage_jobs.LOAD_STAGED_BATCHES_SQL),
    (storage_jobs.nightly_refresh, storage_jobs.NIGHTLY_REFRESH_SQL),
    (storage_jobs.catalog_organization_report, storage_jobs.CATALOG_ORGANIZATION_REPORT_SQL),
    (streams.stream_issue_upserts, storage_jobs.INGEST_FIXED_ISSUES_SQL),
    (streams.stream_project_totals, report_jobs.TOTALS_BY_PROJECT_SQL),
    (streams.stream_contributor_lookup, storage_jobs.BUILD_CONTRIBUTORS_SQL),
    (streams.stream_daily_fixes, issue_jobs.DAILY_FIXES_WITH_LATENESS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert rows(job(spark, folder)) == duck_rows(folder, sql)


@pytest.mark.parametrize("job,sql", STORED, ids=[c[0].__name__ for c in STORED])
def test_stored_job_matches_sql(spark, data_root, store, job, sql):
    folder = f"{data_root}/odd"
    assert rows(job(spark, folder, store)) == duck_rows(folder, sql)
