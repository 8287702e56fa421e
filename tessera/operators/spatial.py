"""Spatial joins and overlays as equi-joins on grid cells and x-strips.

Catalyst has no spatial index: a bare geometric predicate becomes a nested
loop. Every operator here therefore has two equi-join stages:

1. **Candidates.** Bounding boxes are exploded into square grid cells and the
   two layers are joined on ``(cx, cy)``. A candidate pair is kept only in the
   cell holding the lower-left corner of the two boxes' overlap, so each pair
   appears once without a ``distinct``.
2. **Exact test.** Polygon boundaries become edge tables, each edge exploded
   into the vertical x-strips its x-range covers. Joining on ``(polygon, strip)``
   brings only the edges that can matter. Point-in-polygon is the signed count
   of edges above the point; the shared area of two polygons is the sum, over
   edge pairs with overlapping x-ranges, of the signed area under the lower
   edge (the trapezoid decomposition of each polygon's indicator function).

Rings are oriented from their signed area (shells counter-clockwise, holes
clockwise) before edges are signed, so input orientation does not matter.

Cells, edges and strips are many rows per geometry, but Spark judges their size by the
far smaller files they come from and would broadcast them. Their joins therefore ask for
a merge join, which keeps them on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as geo
from tessera.functions.common import bind

EPS = 1e-9


# ------------------------------------------------------------------ cells and boxes

def with_bounds(df: DataFrame, geom: str = "geom") -> DataFrame:
    minx, miny, maxx, maxy = geo.bounds(F.col(geom))
    return df.withColumn("min_x", minx).withColumn("min_y", miny).withColumn("max_x", maxx).withColumn("max_y", maxy)


def choose_cell_size(polygons: DataFrame, geom: str = "geom", factor: float = 1.0) -> float:
    """Grid cell size from the median bounding-box extent of a layer (one small aggregate)."""
    b = with_bounds(polygons.filter(F.col(geom).isNotNull()), geom)
    ext = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    row = b.agg(F.percentile_approx(ext, 0.5, 1000).alias("m")).first()
    size = row["m"] if row is not None and row["m"] else 1.0
    return float(size) * factor if size > 0 else 1.0


def explode_cells(df: DataFrame, cell: float, pad: float = 0.0) -> DataFrame:
    """One row per grid cell a (padded) bounding box covers."""
    c = F.lit(cell)
    xs = F.sequence(F.floor((F.col("min_x") - pad) / c), F.floor((F.col("max_x") + pad) / c))
    ys = F.sequence(F.floor((F.col("min_y") - pad) / c), F.floor((F.col("max_y") + pad) / c))
    return df.withColumn("cx", F.explode(xs)).withColumn("cy", F.explode(ys))


def candidate_pairs(left: DataFrame, right: DataFrame, left_id: str, right_id: str, cell: float,
                    pad: float = 0.0) -> DataFrame:
    """Pairs whose (padded) bounding boxes meet, each once: (left_id, right_id, overlap box).

    Both inputs carry ``min_x, min_y, max_x, max_y``; ``pad`` grows the left boxes.
    """
    lb = left.select(F.col(left_id).alias("_l"), (F.col("min_x") - pad).alias("min_x"),
                     (F.col("min_y") - pad).alias("min_y"), (F.col("max_x") + pad).alias("max_x"),
                     (F.col("max_y") + pad).alias("max_y"))
    rb = right.select(F.col(right_id).alias("_r"), "min_x", "min_y", "max_x", "max_y")
    lc = explode_cells(lb, cell).select("_l", "cx", "cy", *[F.col(c).alias("l_" + c) for c in
                                                             ("min_x", "min_y", "max_x", "max_y")])
    rc = explode_cells(rb, cell).select("_r", "cx", "cy", *[F.col(c).alias("r_" + c) for c in
                                                             ("min_x", "min_y", "max_x", "max_y")])
    j = lc.join(rc.hint("merge"), ["cx", "cy"], "inner")
    ox = F.greatest("l_min_x", "r_min_x")
    oy = F.greatest("l_min_y", "r_min_y")
    meet = (ox <= F.least("l_max_x", "r_max_x")) & (oy <= F.least("l_max_y", "r_max_y"))
    owner = (F.floor(ox / F.lit(cell)) == F.col("cx")) & (F.floor(oy / F.lit(cell)) == F.col("cy"))
    return j.filter(meet & owner).select(
        F.col("_l").alias(left_id), F.col("_r").alias(right_id),
        ox.alias("ov_min_x"), oy.alias("ov_min_y"),
        F.least("l_min_y", "r_min_y").alias("base_y"))


# ------------------------------------------------------------------ edge tables

def polygon_edges(df: DataFrame, id_col: str, geom: str = "geom") -> DataFrame:
    """Signed edges of every polygon ring: (id, part, ring, seq, x1, y1, x2, y2, sigma).

    ``sigma`` is +1 for an edge running towards -x on a correctly oriented ring
    (shell counter-clockwise, hole clockwise), -1 towards +x, 0 if vertical; ring
    orientation is corrected from the signed area.
    """
    g = geo.close_rings(F.col(geom))

    def ring_edges(r, pi, ri):
        sa = geo.ring_signed_area(r)
        factor = F.when(ri == 0, F.signum(sa)).otherwise(-F.signum(sa))
        return bind(factor, lambda turn: F.transform(
            F.sequence(F.lit(0), F.size(r) - 2),
            lambda i: F.struct(pi.alias("part"), ri.alias("ring"), i.alias("seq"),
                               r[i]["x"].alias("x1"), r[i]["y"].alias("y1"),
                               r[i + 1]["x"].alias("x2"), r[i + 1]["y"].alias("y2"),
                               (-F.signum(r[i + 1]["x"] - r[i]["x"]) * turn).alias("sigma"))))

    edges = F.flatten(F.transform(g["parts"], lambda p, pi: F.flatten(
        F.transform(p, lambda r, ri: F.when(F.size(r) >= 2, ring_edges(r, pi, ri))
                    .otherwise(F.array().cast("array<struct<part:int,ring:int,seq:int,x1:double,y1:double,"
                                              "x2:double,y2:double,sigma:double>>"))))))
    return df.filter(F.col(geom).isNotNull()).select(F.col(id_col), F.inline(edges))


def line_segments(df: DataFrame, id_col: str, geom: str = "geom") -> DataFrame:
    """Segments of every line part: (id, part, seq, x1, y1, x2, y2)."""
    g = F.col(geom)
    segs = F.flatten(F.transform(g["parts"], lambda p, pi: F.flatten(F.transform(
        p, lambda r: F.transform(F.sequence(F.lit(0), F.size(r) - 2), lambda i: F.struct(
            pi.alias("part"), i.alias("seq"), r[i]["x"].alias("x1"), r[i]["y"].alias("y1"),
            r[i + 1]["x"].alias("x2"), r[i + 1]["y"].alias("y2")))))))
    return df.filter(g.isNotNull()).select(F.col(id_col), F.inline(segs)).filter(F.col("x1").isNotNull())


def explode_strips(edges: DataFrame, strip: float, pad: float = 0.0) -> DataFrame:
    """One row per x-strip an edge's (padded) x-range covers."""
    s = F.lit(strip)
    lo = F.least("x1", "x2") - pad
    hi = F.greatest("x1", "x2") + pad
    return edges.withColumn("strip", F.explode(F.sequence(F.floor(lo / s), F.floor(hi / s))))


def segment_cells(segments: DataFrame, cell: float) -> DataFrame:
    """One row per grid cell a segment passes: its ``strip`` and ``cy``, with the segment's y-range there.

    A long slanting segment passes far fewer cells than its bounding box covers. The range
    from ``low`` to ``high`` is a hair wider than the segment, against rounding.
    """
    c, hair = F.lit(cell), F.lit(EPS * cell)
    lo, hi = F.least("x1", "x2"), F.greatest("x1", "x2")
    by_strip = segments.withColumn("strip", F.explode(F.sequence(F.floor(lo / c), F.floor(hi / c))))
    enter = _edge_y_at(F.greatest(lo, F.col("strip") * c - hair))
    leave = _edge_y_at(F.least(hi, (F.col("strip") + 1) * c + hair))
    upright = F.col("x1") == F.col("x2")
    enter, leave = F.when(upright, F.col("y1")).otherwise(enter), F.when(upright, F.col("y2")).otherwise(leave)
    return by_strip.withColumns({"low": F.least(enter, leave) - hair, "high": F.greatest(enter, leave) + hair}) \
        .withColumn("cy", F.explode(F.sequence(F.floor(F.col("low") / c), F.floor(F.col("high") / c))))


# ------------------------------------------------------------------ exact predicates

def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_intersect(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Closed segments AB and CD share a point (crossing, touching or collinear overlap)."""
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    boxes = (F.least(ax, bx) <= F.greatest(cx, dx)) & (F.least(cx, dx) <= F.greatest(ax, bx)) & \
            (F.least(ay, by) <= F.greatest(cy, dy)) & (F.least(cy, dy) <= F.greatest(ay, by))
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & boxes


def point_segment_distance(px, py, x1, y1, x2, y2) -> Column:
    dx = x2 - x1
    dy = y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / len2))) \
        .otherwise(F.lit(0.0))
    return F.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def _edge_y_at(x) -> Column:
    return F.col("y1") + (F.col("y2") - F.col("y1")) * (x - F.col("x1")) / (F.col("x2") - F.col("x1"))


def points_in_polygons(points: DataFrame, point_id: str, polygons: DataFrame, poly_id: str,
                       geom: str = "geom", distance: float = 0.0, cell: float | None = None) -> DataFrame:
    """(point_id, poly_id) for every point inside, on, or within ``distance`` of a polygon.

    ``points`` has ``px, py``; ``polygons`` has a geometry column. A point on a
    shared edge matches both polygons; a point inside a hole matches neither.
    """
    polys = with_bounds(polygons.filter(F.col(geom).isNotNull()), geom)
    cell = cell or choose_cell_size(polys, geom)
    pts = points.filter(F.col("px").isNotNull() & F.col("py").isNotNull()).select(
        point_id, "px", "py", F.col("px").alias("min_x"), F.col("py").alias("min_y"),
        F.col("px").alias("max_x"), F.col("py").alias("max_y"))
    cand = candidate_pairs(pts, polys, point_id, poly_id, cell, pad=distance) \
        .select(point_id, poly_id).join(pts.select(point_id, "px", "py").hint("merge"), point_id)
    edges = explode_strips(polygon_edges(polys, poly_id, geom), cell)
    strips = cand.withColumn("strip", F.explode(F.sequence(
        F.floor((F.col("px") - distance) / F.lit(cell)), F.floor((F.col("px") + distance) / F.lit(cell)))))
    j = strips.join(edges.hint("merge"), [poly_id, "strip"], "inner")
    own_strip = F.col("strip") == F.floor(F.col("px") / F.lit(cell))
    covers = (F.least("x1", "x2") <= F.col("px")) & (F.col("px") < F.greatest("x1", "x2"))
    above = F.when(own_strip & covers & (F.col("sigma") != 0) & (F.col("py") <= _edge_y_at(F.col("px"))),
                   F.col("sigma")).otherwise(F.lit(0.0))
    dist = point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    agg = j.groupBy(point_id, poly_id).agg(F.sum(above).alias("_wind"), F.min(dist).alias("_dist"))
    tol = max(distance, EPS * cell)
    return agg.filter((F.col("_wind") > 0.5) | (F.col("_dist") <= F.lit(tol))).select(point_id, poly_id)


def lines_touching_polygons(lines: DataFrame, line_id: str, polygons: DataFrame, poly_id: str,
                            line_geom: str = "geom", poly_geom: str = "geom",
                            cell: float | None = None) -> DataFrame:
    """(line_id, poly_id) for lines that meet a polygon: crossing, touching or inside."""
    polys = with_bounds(polygons.filter(F.col(poly_geom).isNotNull()), poly_geom)
    cell = cell or choose_cell_size(polys, poly_geom)
    ends = ["x1", "y1", "x2", "y2"]
    seg = F.struct(line_id, "part", "seq", *ends).alias("seg")
    runs = segment_cells(line_segments(lines, line_id, line_geom), cell).select(seg, "strip", "cy", "low", "high")
    first_y = F.floor(F.col("min_y") / F.lit(cell))
    boxes = explode_cells(polys.select(poly_id, "min_x", "min_y", "max_x", "max_y"), cell).withColumnRenamed("cx", "strip")
    sx1, sy1, sx2, sy2 = (F.col("seg")[c] for c in ends)
    # Of the cells that a segment and a box share in one strip, the lowest stands for the pair.
    lowest = F.col("cy") == F.greatest(F.floor(F.col("low") / F.lit(cell)), first_y)
    meet = ((F.col("low") <= F.col("max_y")) & (F.col("high") >= F.col("min_y"))
            & (F.least(sx1, sx2) <= F.col("max_x")) & (F.greatest(sx1, sx2) >= F.col("min_x")))
    in_box = sx1.between(F.col("min_x"), F.col("max_x")) & sy1.between(F.col("min_y"), F.col("max_y"))
    strips = runs.join(boxes.hint("merge"), ["strip", "cy"]).filter(lowest & meet) \
        .select("seg", poly_id, "strip", in_box.alias("_in_box"))
    edges = explode_strips(polygon_edges(polys, poly_id, poly_geom), cell)
    j = strips.join(edges.hint("merge"), [poly_id, "strip"], "inner")
    # A segment meets a polygon if it touches an edge, or if it lies inside (its start is inside).
    # The strip of its start has every edge above the start, so each strip decides by itself.
    hit = segments_intersect(sx1, sy1, sx2, sy2, *[F.col(c) for c in ends])
    start = F.col("_in_box") & (F.col("strip") == F.floor(sx1 / F.lit(cell)))
    covers = (F.least("x1", "x2") <= sx1) & (sx1 < F.greatest("x1", "x2"))
    above = F.when(start & covers & (F.col("sigma") != 0) & (sy1 <= _edge_y_at(sx1)), F.col("sigma")).otherwise(F.lit(0.0))
    near = start & (point_segment_distance(sx1, sy1, *[F.col(c) for c in ends]) <= F.lit(EPS * cell))
    met = j.groupBy(poly_id, "strip", "seg").agg(F.max(hit | near).alias("_touches"), F.sum(above).alias("_wind"))
    return met.filter(F.col("_touches") | (F.col("_wind") > 0.5)) \
        .select(F.col("seg")[line_id].alias(line_id), poly_id).distinct()


def _edge_sides(geom: Column) -> Column:
    """For polygons of one ring the lines a x + b y + c = 0 of their edges, positive inside; else NULL.

    A point on the inner side of every edge is inside the polygon, convex or not.
    """
    parts = geo.close_rings(geom)["parts"]
    ring = parts[0][0]
    turn = F.signum(geo.ring_signed_area(ring))

    def side(i):
        here, there = ring[i], ring[i + 1]
        a, b = (here["y"] - there["y"]) * turn, (there["x"] - here["x"]) * turn
        return F.struct(a.alias("a"), b.alias("b"), (-a * here["x"] - b * here["y"]).alias("c"))

    return F.when((F.size(parts) == 1) & (F.size(parts[0]) == 1) & (F.size(ring) > 3) & (turn != 0),
                  F.transform(F.sequence(F.lit(0), F.size(ring) - 2), side))


def overlay_pairs(left: DataFrame, left_id: str, right: DataFrame, right_id: str, geom: str = "geom",
                  cell: float | None = None) -> DataFrame:
    """Intersecting polygon pairs with the area they share: (left_id, right_id, piece_area, touches_only).

    Pairs whose closed regions only touch are kept with area 0. Holes are outside. A left
    polygon whose box lies within the right one shares its whole area; edges are only
    compared for the other pairs.
    """
    lp = with_bounds(left.filter(F.col(geom).isNotNull()), geom)
    rp = with_bounds(right.filter(F.col(geom).isNotNull()), geom)
    cell = cell or choose_cell_size(lp, geom)
    scale = F.lit(cell) * F.lit(cell) * F.lit(EPS)
    boxes = lp.select(left_id, "min_x", "min_y", "max_x", "max_y", geo.area(F.col(geom)).alias("_own"))
    within = F.forall("_sides", lambda e: e["a"] * F.when(e["a"] > 0, F.col("min_x")).otherwise(F.col("max_x"))
                      + e["b"] * F.when(e["b"] > 0, F.col("min_y")).otherwise(F.col("max_y")) + e["c"] >= 0)
    cand = candidate_pairs(lp, rp, left_id, right_id, cell).join(boxes.hint("merge"), left_id) \
        .join(rp.select(right_id, _edge_sides(F.col(geom)).alias("_sides")).hint("merge"), right_id) \
        .select(left_id, right_id, "base_y", F.when(F.coalesce(within, F.lit(False)) & (F.col("_own") > scale),
                                                    F.col("_own")).alias("_whole"))
    le = explode_strips(polygon_edges(lp, left_id, geom), cell).select(
        F.col(left_id).alias("_l"), F.col("strip"), *[F.col(c).alias("a" + c) for c in ("x1", "y1", "x2", "y2", "sigma")])
    re = explode_strips(polygon_edges(rp, right_id, geom), cell).select(
        F.col(right_id).alias("_r"), F.col("strip").alias("_s"), *[F.col(c).alias("b" + c) for c in ("x1", "y1", "x2", "y2", "sigma")])
    j = cand.join(le.hint("merge"), (F.col(left_id) == F.col("_l")) & F.col("_whole").isNull(), "left") \
        .join(re.hint("merge"), (F.col(right_id) == F.col("_r")) & (F.col("strip") == F.col("_s")), "left")
    b = F.col("base_y")
    s = F.lit(cell)
    xa = F.greatest(F.least("ax1", "ax2"), F.least("bx1", "bx2"), F.col("strip") * s)
    xb = F.least(F.greatest("ax1", "ax2"), F.greatest("bx1", "bx2"), (F.col("strip") + 1) * s)

    def y_at(p, x):
        x1, y1, x2, y2 = (F.col(p + c) for c in ("x1", "y1", "x2", "y2"))
        return y1 + (y2 - y1) * (x - x1) / (x2 - x1) - b

    fa, fb = y_at("a", xa), y_at("a", xb)
    ga, gb = y_at("b", xa), y_at("b", xb)
    da, db = fa - ga, fb - gb
    width = xb - xa
    t = da / (da - db)
    vc = fa + t * (fb - fa)
    cross_a_low = (fa + vc) / 2 * (t * width) + (vc + gb) / 2 * ((1 - t) * width)
    cross_b_low = (ga + vc) / 2 * (t * width) + (vc + fb) / 2 * ((1 - t) * width)
    integral = (F.when((da <= 0) & (db <= 0), (fa + fb) / 2 * width)
                .when((da >= 0) & (db >= 0), (ga + gb) / 2 * width)
                .when(da < 0, cross_a_low).otherwise(cross_b_low))
    valid = (F.col("asigma") != 0) & (F.col("bsigma") != 0) & (xb > xa)
    term = F.when(valid, F.col("asigma") * F.col("bsigma") * integral).otherwise(F.lit(0.0))
    hit = segments_intersect(F.col("ax1"), F.col("ay1"), F.col("ax2"), F.col("ay2"),
                             F.col("bx1"), F.col("by1"), F.col("bx2"), F.col("by2"))
    agg = j.groupBy(left_id, right_id).agg(
        F.coalesce(F.max("_whole"), F.sum(term)).alias("_area"), F.max(hit.cast("int")).alias("_hit"))
    area = F.when(F.abs(F.col("_area")) <= scale, F.lit(0.0)).otherwise(F.col("_area"))
    out = agg.select(left_id, right_id, area.alias("piece_area"), F.col("_hit"))
    return out.filter((F.col("piece_area") > 0) | (F.col("_hit") == 1)).select(
        left_id, right_id, "piece_area", (F.col("piece_area") <= 0).alias("touches_only"))


def ring_self_crossings(df: DataFrame, id_col: str, geom: str = "geom", cell: float | None = None) -> DataFrame:
    """Ids of geometries with a ring whose non-adjacent edges meet."""
    polys = with_bounds(df.filter(F.col(geom).isNotNull()), geom)
    cell = cell or choose_cell_size(polys, geom, 0.25)
    e = polygon_edges(polys, id_col, geom)
    n = e.groupBy(id_col, "part", "ring").agg(F.count("*").alias("_n"))
    es = explode_strips(e, cell).join(n.hint("merge"), [id_col, "part", "ring"])
    a = es.select(id_col, "part", "ring", "strip", "_n", *[F.col(c).alias("a" + c) for c in
                                                          ("seq", "x1", "y1", "x2", "y2")])
    b = es.select(id_col, "part", "ring", "strip", *[F.col(c).alias("b" + c) for c in
                                                     ("seq", "x1", "y1", "x2", "y2")])
    j = a.join(b.hint("merge"), [id_col, "part", "ring", "strip"]).filter(F.col("aseq") + 1 < F.col("bseq"))
    adjacent_wrap = (F.col("aseq") == 0) & (F.col("bseq") == F.col("_n") - 1)
    hit = segments_intersect(F.col("ax1"), F.col("ay1"), F.col("ax2"), F.col("ay2"),
                             F.col("bx1"), F.col("by1"), F.col("bx2"), F.col("by2"))
    return j.filter(~adjacent_wrap & hit).select(id_col).distinct()
