"""Each query equals its independent SQL statement, run by DuckDB on the same tables."""

import pytest

from postalytics.plans import changes, departments, expected_sql as X, geography, people, quality, storage, streams
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (departments.clean_localities, X.CLEAN_LOCALITIES),
    (departments.split_coordinates, X.SPLIT_COORDINATES),
    (departments.department_native, X.DEPARTMENT_NATIVE),
    (departments.department_udf, X.DEPARTMENT_NATIVE),
    (departments.department_corrected_ranges, X.DEPARTMENT_CORRECTED),
    (departments.department_from_ranges, X.DEPARTMENT_FROM_RANGES),
    (departments.corsica_fold, X.CORSICA_FOLD),
    (departments.department_counts, X.DEPARTMENT_COUNTS),
    (departments.department_counts_merged, X.DEPARTMENT_COUNTS_MERGED),
    (departments.department_counts_corrected, X.DEPARTMENT_COUNTS_CORRECTED),
    (departments.department_counts_overseas, X.DEPARTMENT_COUNTS_OVERSEAS),
    (departments.department_ranking, X.DEPARTMENT_RANKING),
    (departments.top_departments, X.TOP_DEPARTMENTS),
    (departments.located_localities, X.LOCATED_LOCALITIES),
    (departments.department_seats, X.DEPARTMENT_SEATS),
    (departments.prefecture_anchor, X.PREFECTURE_ANCHOR),
    (departments.prefecture_distance, X.PREFECTURE_DISTANCE),
    (departments.distance_stats_exact, X.DISTANCE_STATS_EXACT),
    (departments.distance_stats_per_row, X.DISTANCE_STATS_PER_ROW),
    (departments.distance_stats_corsica_merged, X.DISTANCE_STATS_CORSICA_MERGED),
    (departments.distance_stats_located_only, X.DISTANCE_STATS_LOCATED_ONLY),
    (departments.great_circle_distance_stats, X.GREAT_CIRCLE_DISTANCE_STATS),
    (quality.coordinate_quality, X.COORDINATE_QUALITY),
    (quality.exact_duplicate_rows, X.EXACT_DUPLICATE_ROWS),
    (quality.dedup_localities, X.DEDUP_LOCALITIES),
    (quality.distinct_communes_per_department, X.DISTINCT_COMMUNES_PER_DEPARTMENT),
    (quality.insee_postal_mismatch, X.INSEE_POSTAL_MISMATCH),
    (quality.shared_postal_codes, X.SHARED_POSTAL_CODES),
    (quality.multi_postal_communes, X.MULTI_POSTAL_COMMUNES),
    (quality.sublocalities_per_commune, X.SUBLOCALITIES_PER_COMMUNE),
    (quality.postal_code_repair, X.POSTAL_CODE_REPAIR),
    (quality.extract_line_status, X.EXTRACT_LINE_QUARANTINE),
    (quality.locality_validation_rows, X.LOCALITY_VALIDATION),
    (people.people_department, X.PEOPLE_DEPARTMENT),
    (people.people_per_department, X.PEOPLE_PER_DEPARTMENT),
    (people.people_locality_match, X.PEOPLE_LOCALITY_MATCH),
    (people.people_unmatched_zip, X.PEOPLE_UNMATCHED_ZIP),
    (people.people_name_duplicates, X.PEOPLE_NAME_DUPLICATES),
    (changes.change_replay_dedup, X.CHANGE_REPLAY_DEDUP),
    (changes.late_changes, X.LATE_CHANGES),
    (changes.changes_per_delivery, X.CHANGES_PER_DELIVERY),
    (changes.most_changed_entries, X.MOST_CHANGED_ENTRIES),
    (changes.changes_current_state, X.CHANGES_CURRENT_STATE),
    (changes.change_history_validity, X.CHANGE_HISTORY_VALIDITY),
    (changes.department_seat_changes, X.DEPARTMENT_SEAT_CHANGES),
    (changes.commune_change_summary, X.COMMUNE_CHANGE_SUMMARY),
    (geography.department_bounding_boxes, X.DEPARTMENT_BOUNDING_BOXES),
    (geography.department_centroids, X.DEPARTMENT_CENTROIDS),
    (geography.centroid_distance_stats, X.CENTROID_DISTANCE_STATS),
    (geography.coordinate_outliers, X.COORDINATE_OUTLIERS),
    (geography.grid_cell_density, X.GRID_CELL_DENSITY),
    (geography.gps_fill_from_postal_code, X.GPS_FILL_FROM_POSTAL_CODE),
    (geography.commune_points, X.COMMUNE_POINTS),
    (geography.neighbour_counts, X.NEIGHBOUR_COUNTS),
    (storage.parquet_roundtrip, X.PARQUET_ROUNDTRIP),
    (storage.people_parquet_roundtrip, X.PEOPLE_ROUNDTRIP),
    (storage.people_managed_table, X.PEOPLE_ROUNDTRIP),
    (storage.ranking_csv_roundtrip, X.DEPARTMENT_COUNTS),
    (storage.ranking_single_csv, X.RANKING_SINGLE_CSV),
    (storage.refined_write_by_department, X.REFINED_WRITE_BY_DEPARTMENT),
    (storage.locality_validation, X.LOCALITY_VALIDATION),
    (storage.extract_line_quarantine, X.EXTRACT_LINE_QUARANTINE),
    (storage.full_locality_job, X.DISTANCE_STATS_EXACT),
    (storage.udf_rule_job, X.UDF_RULE_JOB),
    (storage.rule_agreement, X.RULE_AGREEMENT),
    (storage.department_summary_report, X.DEPARTMENT_SUMMARY_REPORT),
    (streams.streaming_department_counts, X.DEPARTMENT_COUNTS),
    (streams.streaming_distance_stats, X.DISTANCE_STATS_EXACT),
    (streams.streaming_change_apply, X.CHANGES_CURRENT_STATE),
    (streams.streaming_change_windows, X.STREAMING_CHANGE_WINDOWS),
    (streams.refined_upsert, X.REFINED_UPSERT),
]


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, request, scale, query, sql):
    data_dir = request.getfixturevalue(scale)
    df = query(spark, data_dir)
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
