"""Following text through time: linking boxes across frames into tracks, and gap filling.

Boxes on consecutive frames of a video are linked when their IoU is at least 0.5; tracks
are the connected components of the links, however long the chain.  Components are
found with the alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): every round is two shuffles of the edge
list, it needs O(log^2 n) rounds in the worst case, and no vertex's neighbourhood is ever
gathered into one task beyond its own edge partition.  Lineage is cut every round with a
reliable checkpoint in the cluster's checkpoint folder.

Vertices are structs ``(frame_index, result_id, detection_index)``; struct order is the
track-head order, so a component's minimum vertex is its head.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.operators.spatial import iou_matches

NODE = ["frame_index", "result_id", "detection_index"]


def _node(prefix: str = "") -> F.Column:
    return F.struct(*(F.col(prefix + c).alias(c) for c in NODE))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = sym.groupBy("u").agg(F.min("v").alias("m"))
    linked = sym.join(m, "u")
    out = (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(m.select("u", F.col("m").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(vertex, root) for every vertex on an edge; root is the component's minimum.

    ``edges`` has comparable columns ``u`` and ``v``.  Converges when every edge points
    from a vertex to a root that itself points nowhere, and each vertex has one root.
    """
    e = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        # orient every edge as (vertex, smaller vertex) for the convergence test
        oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        # a vertex that is some edge's target and also has a parent, or has two parents
        roles = oriented.select(F.col("u").alias("x"), F.lit(1).alias("parents"), F.lit(0).alias("children")) \
            .unionByName(oriented.select(F.col("v").alias("x"), F.lit(0).alias("parents"), F.lit(1).alias("children")))
        unsettled = (roles.groupBy("x").agg(F.sum("parents").alias("p"), F.sum("children").alias("c"))
                     .where((F.col("p") > 1) | ((F.col("p") > 0) & (F.col("c") > 0))))
        if unsettled.limit(1).count() == 0:
            return oriented.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
    raise RuntimeError("connected components did not converge")


def link_tracks(regions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each region with its track head (track_result_id, track_detection_index).

    ``regions`` are text boxes with non-null frame_index.
    """
    r = regions.select("result_id", "detection_index", "image_path", "frame_index",
                       "x_min", "y_min", "x_max", "y_max").where(F.col("frame_index").isNotNull())
    cur = r.withColumn("fi", F.col("frame_index"))
    nxt = r.withColumn("fi", F.col("frame_index") - 1)
    pairs = iou_matches(cur, nxt, ["image_path", "fi"], threshold)
    edges = pairs.select(_node("a_").alias("u"), _node("b_").alias("v"))
    comp = connected_components(edges)
    heads = (r.join(comp.select(F.col("vertex.frame_index").alias("frame_index"),
                                F.col("vertex.result_id").alias("result_id"),
                                F.col("vertex.detection_index").alias("detection_index"),
                                "root"), NODE, "left")
             .withColumn("root", F.coalesce(F.col("root"), _node())))
    return heads.select("result_id", "detection_index", "image_path", "frame_index",
                        F.col("root.result_id").alias("track_result_id"),
                        F.col("root.detection_index").alias("track_detection_index"))


def track_summary(links: DataFrame, regions: DataFrame) -> DataFrame:
    """Per track: path, first and last frame, members, distinct frames, mean confidence."""
    conf = regions.select("result_id", "detection_index", "confidence")
    return (links.join(conf, ["result_id", "detection_index"])
            .groupBy("track_result_id", "track_detection_index")
            .agg(F.min("image_path").alias("image_path"),
                 F.min("frame_index").alias("first_frame"), F.max("frame_index").alias("last_frame"),
                 F.count(F.lit(1)).alias("regions"), F.countDistinct("frame_index").alias("frames"),
                 F.avg("confidence").alias("mean_confidence")))


def fill_detection_gaps(regions: DataFrame, decoded_video_frames: DataFrame,
                        threshold: float = 0.5) -> DataFrame:
    """Stand-in boxes for text found on frames f-1 and f+1 but missed on decoded frame f."""
    r = regions.select("result_id", "detection_index", "image_path", "frame_index",
                       "x_min", "y_min", "x_max", "y_max").where(F.col("frame_index").isNotNull())
    before = r.withColumn("frame_index", F.col("frame_index") + 1)   # A, keyed by f
    after = r.withColumn("frame_index", F.col("frame_index") - 1)    # B, keyed by f
    frames = decoded_video_frames.select("image_path", "frame_index").distinct()
    ab = iou_matches(before, after, ["image_path", "frame_index"], threshold) \
        .join(frames, ["image_path", "frame_index"], "left_semi")
    seen = (iou_matches(before, r, ["image_path", "frame_index"], threshold)
            .select("image_path", "frame_index", "a_result_id", "a_detection_index").distinct())
    gaps = ab.join(seen, ["image_path", "frame_index", "a_result_id", "a_detection_index"], "left_anti")
    mean = [((F.col("a_" + c) + F.col("b_" + c)) / 2).alias(c) for c in ("x_min", "y_min", "x_max", "y_max")]
    return gaps.select("image_path", "frame_index", "a_result_id", "a_detection_index",
                       "b_result_id", "b_detection_index", *mean)


# --- reference SQL (DuckDB dialect) over the stored tables, used to test the jobs ---

def _fill_gaps_sql() -> str:
    from veilframe.operators.boxes import BOX_CTES
    from veilframe.operators.quality import iou_sql
    return f"""WITH {BOX_CTES},
r AS (SELECT * FROM medium_regions WHERE frame_index IS NOT NULL),
f AS (SELECT DISTINCT image_path, frame_index FROM frame_images WHERE frame_index IS NOT NULL)
SELECT f.image_path, f.frame_index, a.result_id AS a_result_id, a.detection_index AS a_detection_index,
       b.result_id AS b_result_id, b.detection_index AS b_detection_index,
       (a.x_min + b.x_min) / 2 AS x_min, (a.y_min + b.y_min) / 2 AS y_min,
       (a.x_max + b.x_max) / 2 AS x_max, (a.y_max + b.y_max) / 2 AS y_max
FROM f JOIN r a ON a.image_path = f.image_path AND a.frame_index = f.frame_index - 1
JOIN r b ON b.image_path = f.image_path AND b.frame_index = f.frame_index + 1
WHERE {iou_sql('a', 'b')} >= 0.5 AND NOT EXISTS (
  SELECT 1 FROM r c WHERE c.image_path = f.image_path AND c.frame_index = f.frame_index
  AND {iou_sql('a', 'c')} >= 0.5)"""


FILL_DETECTION_GAPS_SQL = _fill_gaps_sql()


def _track_cte() -> str:
    from veilframe.operators.boxes import BOX_CTES
    from veilframe.operators.quality import iou_sql
    return f"""WITH RECURSIVE {BOX_CTES},
r AS (
  SELECT {{'f': frame_index, 'r': result_id, 'd': detection_index}} AS node, *
  FROM medium_regions WHERE frame_index IS NOT NULL
),
links AS (
  SELECT a.node AS u, b.node AS v FROM r a
  JOIN r b ON a.image_path = b.image_path AND b.frame_index = a.frame_index + 1
  WHERE {iou_sql('a', 'b')} >= 0.5
),
edges AS (SELECT u, v FROM links UNION SELECT v, u FROM links),
lab(node, label) USING KEY (node) AS (
  SELECT node, node FROM r
  UNION
  SELECT e.v, min(l.label) FROM lab l JOIN edges e ON e.u = l.node
  JOIN recurring.lab cur ON cur.node = e.v
  GROUP BY e.v HAVING min(l.label) < min(cur.label)
),
tracked AS (
  SELECT r.result_id, r.detection_index, r.image_path, r.frame_index, r.confidence,
         lab.label.r AS track_result_id, CAST(lab.label.d AS INTEGER) AS track_detection_index
  FROM r JOIN lab USING (node)
)"""


# Label propagation to the smallest (frame_index, result_id, detection_index) of each component.
TEXT_TRACK_LINKING_SQL = _track_cte() + """
SELECT result_id, detection_index, image_path, frame_index, track_result_id, track_detection_index FROM tracked"""

TRACK_SUMMARY_SQL = _track_cte() + """
SELECT track_result_id, track_detection_index, min(image_path) AS image_path, min(frame_index) AS first_frame,
       max(frame_index) AS last_frame, count(*) AS regions, count(DISTINCT frame_index) AS frames,
       avg(confidence) AS mean_confidence
FROM tracked GROUP BY track_result_id, track_detection_index"""
