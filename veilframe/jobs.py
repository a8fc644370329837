"""Ready-to-run jobs over a folder of the service's stored tables.

Every function here takes a session and the folder holding the Parquet tables
(``video_sources``, ``frame_images``, ``box_detections``, ``polygon_payloads``,
``redaction_requests``, ``annotated_regions``) and returns a DataFrame.  Jobs that
publish artifacts (region tables, prediction files, masked videos, summaries, merged
tables) write them below a fresh folder under the session's ``spark.checkpoint.dir``
and return what they wrote, read back.  The operators they combine live in
:mod:`veilframe.operators`, :mod:`veilframe.plans`, :mod:`veilframe.sinks` and
:mod:`veilframe.sources`; call those directly to run on other inputs or outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators import audit, benchmark, boxes, masks, pixels, polygons, quality, records, reports, requests, stride
from veilframe.operators import tracks
from veilframe.operators.inference import (InkBoxModel, InkPolygonModel, detect_boxes,
                                           detect_polygons)
from veilframe.operators.learn import sensitive_region_classifier as _classifier
from veilframe.plans import incremental, polygon_run, redaction
from veilframe.session import scratch_path
from veilframe.sinks.writers import read_summary_csv, read_summary_json, write_summary_csv, \
    write_summary_json, write_predictions_jsonl
from veilframe.sources.tables import read_table
from veilframe.sources.video import probe_videos as _probe_videos


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- ingestion ----------------------------------------------------------------------

def ingest_box_results(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw box results and write one text region per kept box, plus quarantine."""
    out = scratch_path(spark, "box-regions")
    ingest = boxes.ingest_box_results(_t(spark, root, "box_detections"))
    ingest.regions.write.mode("errorifexists").parquet(f"{out}/regions")
    ingest.quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/regions")


def ingest_polygon_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Parse stored polygon payloads and write one region per polygon, plus quarantine."""
    out = scratch_path(spark, "polygon-regions")
    ingest = polygons.ingest_polygon_payloads(_t(spark, root, "polygon_payloads"))
    ingest.regions.write.mode("errorifexists").parquet(f"{out}/regions")
    ingest.quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/regions")


def box_result_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct results per model size and first failing check, to watch detector output quality."""
    return boxes.box_validation_report(_t(spark, root, "box_detections"))


def payload_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored payloads per model and first failing check, to watch stored result quality."""
    return polygons.payload_validation_report(_t(spark, root, "polygon_payloads"))


def class_census(spark: SparkSession, root: str) -> DataFrame:
    """Boxes and mean score per model size and class, showing how much non-text the box model reports."""
    return boxes.class_census(_t(spark, root, "box_detections"))


# --- videos and frames --------------------------------------------------------------

def probe_videos(spark: SparkSession, root: str) -> DataFrame:
    """Each registration's playback rate and frame size, with the fallbacks for bad headers."""
    return _probe_videos(_t(spark, root, "video_sources"))


def video_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded video's length in frames and seconds at its resolved rate."""
    return reports.video_durations(_t(spark, root, "video_sources"), _t(spark, root, "frame_images"))


def decoded_frame_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each video's decoded index range, and whether results exist beyond its last frame."""
    return reports.decoded_frame_sequences(_t(spark, root, "frame_images"),
                                           _t(spark, root, "box_detections"))


def container_size_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Videos whose header size differs from their decoded frames' size."""
    return reports.container_size_mismatch(_t(spark, root, "video_sources"),
                                           _t(spark, root, "frame_images"))


def undecoded_videos(spark: SparkSession, root: str) -> DataFrame:
    """Registered videos with no decoded frame, and the requests waiting on them."""
    return reports.undecoded_videos(_t(spark, root, "video_sources"), _t(spark, root, "frame_images"),
                                    _t(spark, root, "redaction_requests"))


def latest_video_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry merged day by day of registration into a table kept under the checkpoint folder."""
    return incremental.latest_video_registry_merged(
        spark, _t(spark, root, "video_sources"), scratch_path(spark, "registry"))


def load_still_images(spark: SparkSession, root: str) -> DataFrame:
    """Layout, decodability and transparency of every still image."""
    report, _ = pixels.load_still_images(_t(spark, root, "frame_images"))
    return report


def convert_frame_layout(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable frame in the layout used for masking (RGB, RGBA or grey)."""
    return pixels.convert_frame_layout(_t(spark, root, "frame_images"))


def detect_ink_regions(spark: SparkSession, root: str) -> DataFrame:
    """Bounds of dark ink per frame, from a stand-in detector called once per frame."""
    return pixels.detect_ink_regions(_t(spark, root, "frame_images"))


def detect_boxes_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Runs a box model (here the ink-bounds model) on every decodable frame and image."""
    frames = pixels.decodable_frames(_t(spark, root, "frame_images"))
    return detect_boxes(frames, InkBoxModel, model_size="medium", threshold=0.5)


def detect_polygons_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Runs a polygon model (here the ink-outline model) on every decodable frame and image."""
    frames = pixels.decodable_frames(_t(spark, root, "frame_images"))
    return detect_polygons(frames, InkPolygonModel, model_name="ink-outline", batch_size=1)


# --- predictions and masks ----------------------------------------------------------

def frame_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Prediction records per decoded video frame; also written as ordered JSONL."""
    regions = boxes.text_regions(_t(spark, root, "box_detections"), "medium")
    recs = records.frame_predictions(_t(spark, root, "video_sources"), _t(spark, root, "frame_images"),
                                     regions)
    out = scratch_path(spark, "frame-predictions")
    write_predictions_jsonl(recs, f"{out}/text_regions.jsonl", spark,
                            spark.sparkContext.defaultParallelism)
    return spark.read.schema(recs.schema).json(f"{out}/text_regions.jsonl")


def polygon_frame_records(spark: SparkSession, root: str) -> DataFrame:
    """Prediction records per frame covered by the polygon detector; frames with a bad payload are withheld and reported."""
    out = scratch_path(spark, "polygon-records")
    parsed = polygons.parse_payloads(_t(spark, root, "polygon_payloads"))
    recs, withheld = records.polygon_frame_records(parsed)
    withheld.write.mode("errorifexists").parquet(f"{out}/withheld")
    return recs


def mask_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Painted vertices of every medium text box: grown about its vertex mean, clamped to its frame."""
    regions = boxes.text_regions(_t(spark, root, "box_detections"), "medium")
    frames = masks.decoded_frames(_t(spark, root, "frame_images"))
    return masks.mask_vertices(masks.regions_on_frames(regions, frames),
                               ["result_id", "detection_index"], pixels=2.0, ratio=0.25)


def payload_mask_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Painted vertices of every polygon-detector region after growth and clamping."""
    regions = polygons.ingest_polygon_payloads(_t(spark, root, "polygon_payloads")).regions
    frames = masks.decoded_frames(_t(spark, root, "frame_images"))
    return (masks.mask_vertices(masks.regions_on_frames(regions, frames),
                                ["payload_id", "region_index"], pixels=2.0, ratio=0.25)
            .drop("painted"))


def paint_solid_masks(spark: SparkSession, root: str) -> DataFrame:
    """Every video frame with its medium text boxes painted black, and the masked pixel count."""
    return redaction.masked_video_frames(_t(spark, root, "frame_images"),
                                         _t(spark, root, "box_detections"), "black")


def masked_area_per_video(spark: SparkSession, root: str) -> DataFrame:
    """Share of each video's pixel positions covered by its clamped text boxes."""
    return masks.masked_area_for_videos(_t(spark, root, "frame_images"),
                                        _t(spark, root, "box_detections"))


def unmasked_annotation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per human annotation, how much of its area no mask covers."""
    return masks.unmasked_annotation_audit(_t(spark, root, "annotated_regions"),
                                           _t(spark, root, "frame_images"),
                                           _t(spark, root, "box_detections"))


def expansion_leak_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """Leaked sensitive annotations and masked area for several growth settings."""
    return masks.expansion_leak_tradeoff(_t(spark, root, "annotated_regions"),
                                         _t(spark, root, "frame_images"),
                                         _t(spark, root, "box_detections"))


def detection_stride_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """Model calls saved, and sensitive text left visible, if only every n-th frame is searched for text."""
    return stride.detection_stride_tradeoff(_t(spark, root, "annotated_regions"),
                                            _t(spark, root, "frame_images"),
                                            _t(spark, root, "box_detections"))


# --- end-to-end runs ----------------------------------------------------------------

def redact_videos(spark: SparkSession, root: str) -> DataFrame:
    """Full video run: masked videos, predictions, quarantine, then summaries."""
    return redaction.redact_videos(spark, _t(spark, root, "video_sources"), _t(spark, root, "frame_images"),
                                   _t(spark, root, "box_detections"),
                                   write_root=scratch_path(spark, "video-run"))


def polygon_redaction_run(spark: SparkSession, root: str) -> DataFrame:
    """A masked copy of every video for each polygon detector model, with painted and unpainted regions."""
    return polygon_run.redact_videos_by_polygons(spark, _t(spark, root, "video_sources"), _t(spark, root, "frame_images"),
                                                 _t(spark, root, "polygon_payloads"), write_root=scratch_path(spark, "polygon-run"))


def redact_stills(spark: SparkSession, root: str) -> DataFrame:
    """Masked still images with their region counts; undecodable images are reported."""
    return redaction.redact_stills(spark, _t(spark, root, "frame_images"), _t(spark, root, "box_detections"),
                                   write_to=scratch_path(spark, "still-run"))


def write_redacted_videos(spark: SparkSession, root: str) -> DataFrame:
    """Masked frames of every video encoded in ordered segments; one row per video."""
    return redaction.write_redacted_videos(spark, _t(spark, root, "video_sources"),
                                           _t(spark, root, "frame_images"),
                                           _t(spark, root, "box_detections"),
                                           write_root=scratch_path(spark, "encoded"))


def summary_json(spark: SparkSession, root: str) -> DataFrame:
    """Per-video run summaries written as JSON objects and read back."""
    summaries, _ = _summaries(spark, root)
    path = f"{scratch_path(spark, 'summaries')}/summary.json"
    write_summary_json(summaries, path, spark)
    return read_summary_json(spark, path).drop("video_id")


def summary_csv(spark: SparkSession, root: str) -> DataFrame:
    """Per-video run summaries written as CSV files (header and one line) and read back as text."""
    summaries, _ = _summaries(spark, root)
    path = f"{scratch_path(spark, 'summaries')}/summary.csv"
    write_summary_csv(summaries, path, spark)
    return read_summary_csv(spark, path)


def _summaries(spark: SparkSession, root: str):
    from veilframe.operators.summaries import video_summaries
    return video_summaries(_t(spark, root, "video_sources"), _t(spark, root, "frame_images"),
                           _t(spark, root, "box_detections"))


# --- requests -----------------------------------------------------------------------

def serve_redaction_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each request checked, its defaults and output paths resolved, accepted or rejected with a reason."""
    return requests.serve_redaction_requests(_t(spark, root, "redaction_requests"),
                                             _t(spark, root, "video_sources"))


def daily_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Requests per day and outcome, for service monitoring."""
    return requests.daily_request_outcomes(_t(spark, root, "redaction_requests"),
                                           _t(spark, root, "video_sources"))


def duplicate_output_stems(spark: SparkSession, root: str) -> DataFrame:
    """Output paths of one run that several videos would write."""
    return requests.duplicate_output_stems(_t(spark, root, "redaction_requests"),
                                           _t(spark, root, "video_sources"))


def run_workload_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Videos, frames and pixel positions each requested run will scan."""
    return requests.run_workload_estimate(_t(spark, root, "redaction_requests"),
                                          _t(spark, root, "video_sources"), _t(spark, root, "frame_images"))


def redact_requested_videos(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted request carried out with its own settings; one summary per request."""
    return redaction.redact_requested_videos(
        spark, _t(spark, root, "redaction_requests"), _t(spark, root, "video_sources"),
        _t(spark, root, "frame_images"), _t(spark, root, "box_detections"),
        write_root=scratch_path(spark, "request-runs"))


# --- reports over frames and results ------------------------------------------------

def frames_without_text(spark: SparkSession, root: str) -> DataFrame:
    """Per video, frames without a result and frames without a text region."""
    return reports.frames_without_text(_t(spark, root, "frame_images"), _t(spark, root, "box_detections"))


def border_regions_report(spark: SparkSession, root: str) -> DataFrame:
    """Per video, text boxes partly or wholly outside their decoded frame."""
    return reports.border_regions_report(_t(spark, root, "frame_images"), _t(spark, root, "box_detections"))


def redelivered_results(spark: SparkSession, root: str) -> DataFrame:
    """Results stored more than once, with their copy counts."""
    return reports.redelivered_results(_t(spark, root, "box_detections"))


def late_results_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per emission hour and model size, late results and the worst delay."""
    return reports.late_results_by_hour(_t(spark, root, "box_detections"))


def orphan_detections(spark: SparkSession, root: str) -> DataFrame:
    """Per path, results for frames that were never decoded."""
    return reports.orphan_detections(_t(spark, root, "box_detections"), _t(spark, root, "frame_images"))


def regions_per_frame_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per model size, how many frames carry 0, 1, 2, ... text regions."""
    return reports.regions_per_frame_histogram(_t(spark, root, "box_detections"))


def region_area_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Text-box areas per model size on a doubling scale."""
    return reports.region_area_histogram(_t(spark, root, "box_detections"))


def site_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day, decoded frames and their text regions."""
    return reports.site_daily_load(_t(spark, root, "frame_images"), _t(spark, root, "box_detections"))


def top_text_videos(spark: SparkSession, root: str) -> DataFrame:
    """The twenty videos with the most text regions per decoded frame."""
    return reports.top_text_videos(_t(spark, root, "frame_images"), _t(spark, root, "box_detections"))


def text_regions_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Frames and text regions per second of media time in each video."""
    return reports.text_regions_per_second(_t(spark, root, "video_sources"), _t(spark, root, "frame_images"),
                                           _t(spark, root, "box_detections"))


def confidence_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per model size, approximate p10, p50 and p90 of text-box scores."""
    return reports.confidence_quantiles(_t(spark, root, "box_detections"))


def result_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per model size, approximate p50, p95 and p99 of storage delay."""
    return reports.result_delay_quantiles(_t(spark, root, "box_detections"))


def distinct_text_frames_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Per site, an estimate of distinct frames with text."""
    return reports.distinct_text_frames_per_site(_t(spark, root, "box_detections"))


def upsert_frame_regions(spark: SparkSession, root: str) -> DataFrame:
    """Region table merged day by day of arrival into a table under the checkpoint folder."""
    return incremental.upsert_frame_regions(spark, _t(spark, root, "box_detections"),
                                            scratch_path(spark, "frame-regions"))


def incremental_video_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-video counts merged day by day of decoding into a table under the checkpoint folder."""
    return incremental.incremental_video_counts(spark, _t(spark, root, "frame_images"),
                                                _t(spark, root, "box_detections"),
                                                scratch_path(spark, "video-counts"))


# --- annotations and detector quality -----------------------------------------------

def annotation_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of annotations on one frame outlining the same text."""
    return quality.annotation_duplicates(_t(spark, root, "annotated_regions"))


def annotation_kind_census(spark: SparkSession, root: str) -> DataFrame:
    """Per kind of labelled text: annotations, frames, annotators, sensitive and short ones."""
    return reports.annotation_kind_census(_t(spark, root, "annotated_regions"))


def annotator_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per annotator and day: regions, frames, short outlines and unknown kinds."""
    return reports.annotator_throughput(_t(spark, root, "annotated_regions"))


def detection_recall_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Per model size and kind, how many annotations the detector found."""
    return quality.detection_recall_by_kind(_t(spark, root, "annotated_regions"),
                                            _t(spark, root, "box_detections"))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Kept boxes and found annotations for a range of score thresholds."""
    return quality.threshold_sweep(_t(spark, root, "annotated_regions"), _t(spark, root, "box_detections"))


def detector_size_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Small against medium box model on frames both processed, per path."""
    return quality.detector_size_agreement(_t(spark, root, "box_detections"))


def polygon_box_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Polygon detector against the medium box model on frames both processed, per model."""
    ingest = polygons.ingest_polygon_payloads(_t(spark, root, "polygon_payloads"))
    return quality.polygon_box_agreement(ingest.regions, ingest.parsed, _t(spark, root, "box_detections"))


def detector_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and average precision of every detector against the human annotations."""
    return benchmark.detector_benchmark(_t(spark, root, "annotated_regions"), _t(spark, root, "box_detections"),
                                        polygons.ingest_polygon_payloads(_t(spark, root, "polygon_payloads")))


def mask_rasterisation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of slanted text's bounding rectangle that its polygon mask leaves unpainted."""
    regions = polygons.ingest_polygon_payloads(_t(spark, root, "polygon_payloads")).regions
    return audit.uncovered_corners(regions, _t(spark, root, "frame_images"))


def residual_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """Frames and images on which text shows after masking; those that can't be audited are written aside."""
    left, skipped = audit.residual_text(_t(spark, root, "frame_images"), _t(spark, root, "box_detections"))
    skipped.write.parquet(f"{scratch_path(spark, 'text-audit')}/skipped")
    return left


def sensitive_region_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each held-out annotation must be masked, learnt from the labels."""
    return _classifier(_t(spark, root, "annotated_regions"))


# --- tracks -------------------------------------------------------------------------

def text_track_linking(spark: SparkSession, root: str) -> DataFrame:
    """Each text box with the head of its track across consecutive frames."""
    regions = boxes.text_regions(_t(spark, root, "box_detections"), "medium")
    return tracks.link_tracks(regions)


def track_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per text track: its span, members, frames and mean score."""
    regions = boxes.text_regions(_t(spark, root, "box_detections"), "medium")
    regions = regions.where(F.col("frame_index").isNotNull())
    links = tracks.link_tracks(regions)
    return tracks.track_summary(links, regions)


def fill_detection_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in boxes for text missed on one frame but found just before and after."""
    regions = boxes.text_regions(_t(spark, root, "box_detections"), "medium")
    decoded = _t(spark, root, "frame_images").where(F.col("frame_index").isNotNull())
    return tracks.fill_detection_gaps(regions, decoded)
