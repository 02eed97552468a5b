"""Every job that has a SQL statement of its result is compared with DuckDB on the same tables.

Runs at the smallest scale and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from huegraph.plans import exposure_jobs, graphs, histograms, reports, text_jobs, upserts, zoom_jobs
from huegraph.streaming import jobs as stream_jobs

from .conftest import assert_same, oracle

CASES = [
    (exposure_jobs.image_histogram_drift, exposure_jobs.IMAGE_HISTOGRAM_DRIFT_SQL),
    (exposure_jobs.correct_exposure_drift, exposure_jobs.CORRECT_EXPOSURE_DRIFT_SQL),
    (histograms.color_histogram, histograms.COLOR_HISTOGRAM_SQL),
    (histograms.color_histogram_two_phase, histograms.COLOR_HISTOGRAM_SQL),
    (histograms.color_histogram_by_channel, histograms.COLOR_HISTOGRAM_SQL),
    (histograms.color_histogram_deduplicated, histograms.COLOR_HISTOGRAM_DEDUPLICATED_SQL),
    (histograms.flatten_histogram, histograms.COLOR_HISTOGRAM_SQL),
    (histograms.unpivot_channels, histograms.UNPIVOT_CHANNELS_SQL),
    (histograms.image_histograms, histograms.IMAGE_HISTOGRAMS_SQL),
    (histograms.occupied_bins, histograms.OCCUPIED_BINS_SQL),
    (histograms.write_histogram_files, histograms.WRITE_HISTOGRAM_FILES_SQL),
    (histograms.histogram_by_site_day, histograms.HISTOGRAM_BY_SITE_DAY_SQL),
    (histograms.cumulative_histogram, histograms.CUMULATIVE_HISTOGRAM_SQL),
    (histograms.channel_quantiles, histograms.CHANNEL_QUANTILES_SQL),
    (histograms.histogram_equalization_map, histograms.HISTOGRAM_EQUALIZATION_MAP_SQL),
    (histograms.image_channel_stats, histograms.IMAGE_CHANNEL_STATS_SQL),
    (histograms.joint_color_histogram, histograms.JOINT_COLOR_HISTOGRAM_SQL),
    (histograms.nest_histogram, histograms.NEST_HISTOGRAM_SQL),
    (histograms.otsu_threshold_per_image, histograms.OTSU_THRESHOLD_PER_IMAGE_SQL),
    (graphs.graph_component_sizes, graphs.GRAPH_COMPONENT_SIZES_SQL),
    (graphs.declared_component_sizes, graphs.DECLARED_COMPONENT_SIZES_SQL),
    (graphs.propagate_once, graphs.PROPAGATE_ONCE_SQL),
    (graphs.propagate_labels_resumable, graphs.PROPAGATE_LABELS_RESUMABLE_SQL),
    (graphs.label_changes_per_round, graphs.LABEL_CHANGES_PER_ROUND_SQL),
    (graphs.write_component_size_files, graphs.WRITE_COMPONENT_SIZE_FILES_SQL),
    (graphs.connected_components, graphs.CONNECTED_COMPONENTS_SQL),
    (graphs.five_round_label_errors, graphs.FIVE_ROUND_LABEL_ERRORS_SQL),
    (zoom_jobs.image_zoom_levels, zoom_jobs.IMAGE_ZOOM_LEVELS_SQL),
    (graphs.component_edge_counts, graphs.COMPONENT_EDGE_COUNTS_SQL),
    (graphs.largest_components, graphs.LARGEST_COMPONENTS_SQL),
    (graphs.component_size_distribution, graphs.COMPONENT_SIZE_DISTRIBUTION_SQL),
    (graphs.hop_distance_to_component_min, graphs.HOP_DISTANCE_TO_COMPONENT_MIN_SQL),
    (graphs.rounds_to_converge, graphs.ROUNDS_TO_CONVERGE_SQL),
    (graphs.adjacency_to_edges, graphs.ADJACENCY_TO_EDGES_SQL),
    (graphs.undirected_edges, graphs.UNDIRECTED_EDGES_SQL),
    (graphs.merge_duplicate_vertex_lines, graphs.MERGE_DUPLICATE_VERTEX_LINES_SQL),
    (graphs.vertex_degrees, graphs.VERTEX_DEGREES_SQL),
    (graphs.degree_distribution, graphs.DEGREE_DISTRIBUTION_SQL),
    (graphs.undeclared_vertices, graphs.UNDECLARED_VERTICES_SQL),
    (graphs.one_way_edges, graphs.ONE_WAY_EDGES_SQL),
    (graphs.graph_validation_report, graphs.GRAPH_VALIDATION_REPORT_SQL),
    (graphs.hub_vertices_top10, graphs.HUB_VERTICES_TOP10_SQL),
    (text_jobs.parse_pixel_lines_strict, text_jobs.PARSE_PIXEL_LINES_STRICT_SQL),
    (text_jobs.parse_pixel_lines_lenient, text_jobs.PARSE_PIXEL_LINES_LENIENT_SQL),
    (text_jobs.pixel_line_quarantine, text_jobs.PIXEL_LINE_QUARANTINE_SQL),
    (text_jobs.duplicate_pixel_files, text_jobs.DUPLICATE_PIXEL_FILES_SQL),
    (text_jobs.color_histogram_text_strict, text_jobs.COLOR_HISTOGRAM_TEXT_STRICT_SQL),
    (text_jobs.color_histogram_text_lenient, text_jobs.COLOR_HISTOGRAM_TEXT_LENIENT_SQL),
    (text_jobs.parse_adjacency_lines, text_jobs.PARSE_ADJACENCY_LINES_SQL),
    (text_jobs.graph_component_sizes_text, text_jobs.GRAPH_COMPONENT_SIZES_TEXT_SQL),
    (text_jobs.connected_components_text, text_jobs.CONNECTED_COMPONENTS_TEXT_SQL),
    (reports.merge_site_histograms, reports.MERGE_SITE_HISTOGRAMS_SQL),
    (reports.fleet_histogram, reports.FLEET_HISTOGRAM_SQL),
    (reports.site_report_versions, reports.SITE_REPORT_VERSIONS_SQL),
    (reports.site_channel_totals, reports.SITE_CHANNEL_TOTALS_SQL),
    (reports.current_edge_changes, reports.CURRENT_EDGE_CHANGES_SQL),
    (reports.apply_edge_log_to_adjacency, reports.APPLY_EDGE_LOG_TO_ADJACENCY_SQL),
    (reports.current_connected_components, reports.CURRENT_CONNECTED_COMPONENTS_SQL),
    (reports.late_pixel_rows_by_image, reports.LATE_PIXEL_ROWS_BY_IMAGE_SQL),
    (reports.dedupe_pixels, reports.DEDUPE_PIXELS_SQL),
    (reports.image_completeness, reports.IMAGE_COMPLETENESS_SQL),
    (reports.pixel_quality_by_image, reports.PIXEL_QUALITY_BY_IMAGE_SQL),
    (reports.distinct_colors_per_image, reports.DISTINCT_COLORS_PER_IMAGE_SQL),
    (reports.top_colors_per_image, reports.TOP_COLORS_PER_IMAGE_SQL),
    (stream_jobs.streaming_hourly_histogram, stream_jobs.STREAMING_HOURLY_HISTOGRAM_SQL),
    (stream_jobs.streaming_edge_changes_windowed, stream_jobs.STREAMING_EDGE_CHANGES_WINDOWED_SQL),
    (stream_jobs.streaming_component_sizes_adds_only, stream_jobs.STREAMING_COMPONENT_SIZES_ADDS_ONLY_SQL),
]

@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, folder):
    tables = f"{data_dir}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, tables), oracle(tables, sql))


def test_upsert_matches_sql(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert_same(upserts.upsert_image_histograms(spark, tables), oracle(tables, upserts.UPSERT_IMAGE_HISTOGRAMS_SQL))
