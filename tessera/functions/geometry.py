"""Geometry as plain Spark columns, and the column arithmetic that measures and projects it.

A geometry is ``struct<kind:string, srid:int, parts:array<array<array<struct<x:double,y:double>>>>>``
nested as part -> ring -> vertex. A polygon part's first ring is its shell and
the rest are holes; a line part has a single "ring" holding the line. Points
have one part with one one-vertex ring.

Every function here returns a Column built from native expressions (regular
expressions, ``from_json`` and higher-order array functions), so parsing and
measuring stay inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import as_col, bind
from tessera.functions.text import strip

VERTEX = "struct<x:double,y:double>"
PARTS = f"array<array<array<{VERTEX}>>>"

_NUM = r"[-+0-9.eE]+"
_PAIR = rf"({_NUM})\s+({_NUM})(\s+{_NUM})*"

# Canonical kind names by upper-case WKT keyword.
KINDS = {"POINT": "Point", "LINESTRING": "LineString", "MULTILINESTRING": "MultiLineString",
         "POLYGON": "Polygon", "MULTIPOLYGON": "MultiPolygon"}


def _wkt_json(wkt: Column, quote: bool = False) -> Column:
    body = F.regexp_replace(strip(wkt), r"^[A-Za-z]+\s*", "")
    pair = '["$1","$2"]' if quote else "[$1,$2]"
    js = F.regexp_replace(body, _PAIR, pair)
    return F.translate(js, "()", "[]")


def _wkt_kind(wkt: Column) -> Column:
    return F.upper(F.regexp_extract(strip(wkt), r"^([A-Za-z]+)", 1))


def _nest(kind: Column, js: Column, leaf: str) -> Column:
    """Normalise any supported kind to part -> ring -> vertex arrays of ``leaf`` pairs."""
    v = f"array<{leaf}>"
    poly = F.from_json(js, f"array<array<{v}>>")
    multipoly = F.from_json(js, f"array<array<array<{v}>>>")
    line = F.from_json(js, f"array<{v}>")
    multiline = F.from_json(js, f"array<array<{v}>>")
    point = F.from_json(js, v)
    return (
        F.when(kind == "POLYGON", F.array(poly))
        .when(kind == "MULTIPOLYGON", multipoly)
        .when(kind == "LINESTRING", F.array(F.array(line)))
        .when(kind == "MULTILINESTRING", F.transform(multiline, lambda ln: F.array(ln)))
        .when(kind == "POINT", F.array(F.array(F.array(point))))
    )


def _kind_name(kind: Column) -> Column:
    expr = None
    for key, name in KINDS.items():
        expr = F.when(kind == key, F.lit(name)) if expr is None else expr.when(kind == key, F.lit(name))
    return expr


def parse_wkt(col, srid) -> Column:
    """WKT text to a geometry struct; unsupported or malformed text gives NULL."""
    wkt = as_col(col)
    kind = _wkt_kind(wkt)
    nested = _nest(kind, _wkt_json(wkt), "double")
    parts = F.transform(nested, lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))))
    srid_col = srid if isinstance(srid, Column) else F.lit(srid)
    return bind(parts, lambda p: F.when(wkt.isNotNull() & p.isNotNull() & _kind_name(kind).isNotNull(), F.struct(
        _kind_name(kind).alias("kind"), srid_col.cast("int").alias("srid"), p.alias("parts"))))


def parse_wkt_text(col) -> Column:
    """WKT text to part -> ring -> vertex arrays of the coordinate tokens exactly as written."""
    wkt = as_col(col)
    nested = _nest(_wkt_kind(wkt), _wkt_json(wkt, quote=True), "string")
    return F.transform(nested, lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))))


def point(x, y, srid) -> Column:
    """Point geometry; NULL if a coordinate is missing."""
    xc, yc = as_col(x), as_col(y)
    geom = F.struct(F.lit("Point").alias("kind"), F.lit(srid).cast("int").alias("srid"),
                    F.array(F.array(F.array(F.struct(xc.cast("double").alias("x"), yc.cast("double").alias("y")))))
                    .alias("parts"))
    return F.when(xc.isNotNull() & yc.isNotNull(), geom)


def map_vertices(geom, fn, srid: int | None = None) -> Column:
    """Apply ``fn(x, y) -> (x', y')`` to every vertex, optionally relabelling the SRID."""
    g = as_col(geom)

    def move(v):
        nx, ny = fn(v["x"], v["y"])
        return F.struct(nx.alias("x"), ny.alias("y"))

    parts = F.transform(g["parts"], lambda p: F.transform(p, lambda r: F.transform(r, move)))
    new_srid = F.lit(srid).cast("int") if srid is not None else g["srid"]
    return F.when(g.isNotNull(), F.struct(g["kind"].alias("kind"), new_srid.alias("srid"), parts.alias("parts")))


# ------------------------------------------------------------------ projections

EARTH_RADIUS = 6378137.0


def mercator_xy(lon, lat) -> tuple[Column, Column]:
    """Degrees to EPSG:3857 metres on the sphere of radius 6378137."""
    lon, lat = as_col(lon), as_col(lat)
    x = F.lit(EARTH_RADIUS) * F.radians(lon)
    y = F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return x, y


def mercator_inverse_xy(x, y) -> tuple[Column, Column]:
    """EPSG:3857 metres back to degrees."""
    x, y = as_col(x), as_col(y)
    lon = F.degrees(x / F.lit(EARTH_RADIUS))
    lat = F.degrees(2 * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))
    return lon, lat


# EPSG:3435 (NAD83 / Illinois East, US survey feet): transverse Mercator on GRS80.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
STATE_PLANE_LAT0 = 36 + 40 / 60
STATE_PLANE_LON0 = -(88 + 20 / 60)
STATE_PLANE_K0 = 0.999975
STATE_PLANE_FALSE_EASTING_M = 300000.0
US_SURVEY_FOOT_M = 1200 / 3937


def _kruger_constants(f: float):
    n = f / (2 - f)
    big_a = GRS80_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alpha = [
        n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
        13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
        61 * n ** 3 / 240 - 103 * n ** 4 / 140,
        49561 * n ** 4 / 161280,
    ]
    e = math.sqrt(f * (2 - f))
    return big_a, alpha, e


def _conformal_tan(phi: float, e: float) -> float:
    return math.sinh(math.asinh(math.tan(phi)) - e * math.atanh(e * math.sin(phi)))


def transverse_mercator_xy(lon, lat, lon0: float, lat0: float, k0: float, false_easting: float,
                           false_northing: float = 0.0, unit: float = 1.0) -> tuple[Column, Column]:
    """Ellipsoidal transverse Mercator (GRS80) by Krueger's series, as column arithmetic.

    Accurate far from the central meridian, unlike the short Snyder series.
    ``false_easting`` and ``false_northing`` are in metres; output is metres / ``unit``.
    """
    big_a, alpha, e = _kruger_constants(GRS80_F)
    phi = F.radians(as_col(lat))
    lam = F.radians(as_col(lon)) - F.lit(math.radians(lon0))
    t = F.sinh(F.asinh(F.tan(phi)) - F.lit(e) * F.atanh(F.lit(e) * F.sin(phi)))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(1 + t * t))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(alpha, start=1):
        xi = xi + F.lit(a) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + F.lit(a) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    phi0 = math.radians(lat0)
    xi0 = math.atan(_conformal_tan(phi0, e))
    xi0 = xi0 + sum(a * math.sin(2 * j * xi0) for j, a in enumerate(alpha, start=1))
    x = (F.lit(false_easting) + F.lit(k0 * big_a) * eta) / F.lit(unit)
    y = (F.lit(false_northing) + F.lit(k0 * big_a) * (xi - F.lit(xi0))) / F.lit(unit)
    return x, y


def state_plane_xy(lon, lat) -> tuple[Column, Column]:
    """Geographic degrees (NAD83, taken as GRS80) to EPSG:3435 US survey feet."""
    return transverse_mercator_xy(lon, lat, STATE_PLANE_LON0, STATE_PLANE_LAT0, STATE_PLANE_K0,
                                  STATE_PLANE_FALSE_EASTING_M, 0.0, US_SURVEY_FOOT_M)


def to_mercator(geom) -> Column:
    """Geometry in degrees to EPSG:3857; already-projected geometry is returned unchanged."""
    g = as_col(geom)
    return F.when(g["srid"] == 3857, g).otherwise(map_vertices(g, mercator_xy, 3857))


def to_state_plane(geom) -> Column:
    """Geometry in degrees or EPSG:3857 to EPSG:3435 feet."""
    g = as_col(geom)
    from_degrees = map_vertices(g, state_plane_xy, 3435)
    from_mercator = map_vertices(g, lambda x, y: state_plane_xy(*mercator_inverse_xy(x, y)), 3435)
    return F.when(g["srid"] == 3435, g).when(g["srid"] == 3857, from_mercator).otherwise(from_degrees)


# ------------------------------------------------------------------ measures

def _ring_signed_area(r: Column) -> Column:
    """Shoelace signed area of a ring (closed or not), shifted to its first vertex for precision."""
    n = F.size(r)
    x0, y0 = r[0]["x"], r[0]["y"]

    def term(acc, i):
        a = r[i]
        b = r[(i + 1) % n]
        return acc + ((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term) / 2


def ring_signed_area(r: Column) -> Column:
    return F.when(F.size(r) >= 3, _ring_signed_area(r)).otherwise(F.lit(0.0))


def _path_length(r: Column, closed: bool) -> Column:
    n = F.size(r)
    last = n - 1 if closed else n - 2

    def term(acc, i):
        a = r[i]
        b = r[(i + 1) % n]
        return acc + F.hypot(b["x"] - a["x"], b["y"] - a["y"])

    return F.when(n >= 2, F.aggregate(F.sequence(F.lit(0), last), F.lit(0.0), term)).otherwise(F.lit(0.0))


def is_polygonal(geom) -> Column:
    return as_col(geom)["kind"].isin("Polygon", "MultiPolygon")


def area(geom) -> Column:
    """Planar area: per part, |shell| minus the |holes|; lines and points have area 0."""
    g = as_col(geom)

    def part_area(p):
        rings = F.transform(p, lambda r, i: F.when(i == 0, F.abs(ring_signed_area(r)))
                            .otherwise(-F.abs(ring_signed_area(r))))
        return F.aggregate(rings, F.lit(0.0), lambda a, b: a + b)

    total = F.aggregate(F.transform(g["parts"], part_area), F.lit(0.0), lambda a, b: a + b)
    return F.when(g.isNull(), F.lit(None).cast("double")).when(is_polygonal(g), total).otherwise(F.lit(0.0))


def length(geom) -> Column:
    """Planar length of lines, or perimeter of every polygon ring."""
    g = as_col(geom)
    closed = is_polygonal(g)

    def part_len(p):
        return F.aggregate(F.transform(p, lambda r: F.when(closed, _path_length(r, True))
                                       .otherwise(_path_length(r, False))), F.lit(0.0), lambda a, b: a + b)

    return F.when(g.isNotNull(), F.aggregate(F.transform(g["parts"], part_len), F.lit(0.0), lambda a, b: a + b))


def all_vertices(geom) -> Column:
    """Flat array of every vertex."""
    return F.flatten(F.flatten(as_col(geom)["parts"]))


def bounds(geom) -> tuple[Column, Column, Column, Column]:
    """(min_x, min_y, max_x, max_y) over all vertices."""
    v = all_vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def close_rings(geom) -> Column:
    """Append the first vertex to polygon rings whose last vertex differs."""
    g = as_col(geom)

    def close(r):
        first, last = r[0], F.element_at(r, -1)
        same = (first["x"] == last["x"]) & (first["y"] == last["y"])
        return F.when(F.size(r) == 0, r).when(same, r).otherwise(F.concat(r, F.array(first)))

    parts = F.transform(g["parts"], lambda p: F.transform(p, close))
    return F.when(g.isNotNull() & is_polygonal(g),
                  F.struct(g["kind"].alias("kind"), g["srid"].alias("srid"), parts.alias("parts"))).otherwise(g)
