"""Declared schemas of the input tables and of the main intermediate shapes.

Inputs are read with these schemas rather than inferred, so a file with a
drifted type fails at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("camera", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("scene", T.StringType()),
])

PIXELS = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("red", T.IntegerType()),
    T.StructField("green", T.IntegerType()),
    T.StructField("blue", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PIXEL_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SITE_HISTOGRAMS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("period_start", T.TimestampType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("intensity", T.IntegerType()),
    T.StructField("n_pixels", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
])

ADJACENCY = T.StructType([
    T.StructField("vertex_id", T.LongType()),
    T.StructField("neighbors", T.ArrayType(T.LongType())),
])

ADJACENCY_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

EDGE_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

RESHOOTS = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("red", T.IntegerType()),
    T.StructField("green", T.IntegerType()),
    T.StructField("blue", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TABLES = {
    "images": IMAGES,
    "pixels": PIXELS,
    "pixel_lines": PIXEL_LINES,
    "site_histograms": SITE_HISTOGRAMS,
    "adjacency": ADJACENCY,
    "adjacency_lines": ADJACENCY_LINES,
    "edge_log": EDGE_LOG,
    "reshoots": RESHOOTS,
}

HISTOGRAM = T.StructType([
    T.StructField("channel", T.IntegerType()),
    T.StructField("intensity", T.IntegerType()),
    T.StructField("n_pixels", T.LongType()),
])

COMPONENT_SIZES = T.StructType([
    T.StructField("component", T.LongType()),
    T.StructField("n_vertices", T.LongType()),
])

LABELS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("component", T.LongType()),
])
