"""Place layers and tract dimensions: loading, cleaning, projecting and measuring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as geo
from tessera.functions.text import fold, strip, tract_key
from tessera.operators import spatial
from tessera.plans.stages import shared_stage
from tessera.sources.outputs import write_result
from tessera.sources.tables import Tables

HOME_STATE_NAME = "lakeland"
HOME_STATE_CODE = "LK"
FOOD_FLAGS = ["Urban", "LILATracts_1And10", "LILATracts_halfAnd10", "LILATracts_1And20", "LILATracts_Vehicle",
              "LowIncomeTracts", "LA1and10", "LAhalfand10", "LA1and20"]
INCOME_COLUMNS = ["median_hh_income", "total_n_hh", "pov_share_under_1_00"]
TRACT_ID_DIGITS = 11


# Reference SQL (DuckDB, tables as views by name) stating what some jobs below return.

TRACT_INCOME_SQL = """
SELECT lpad(CAST(CAST(geoid AS BIGINT) AS VARCHAR), 11, '0') AS tract_id,
       CAST(year AS INTEGER) AS year,
       CASE WHEN median_hh_income >= 0 THEN median_hh_income END AS median_hh_income,
       total_n_hh, pov_share_under_1_00
FROM tract_income
QUALIFY row_number() OVER (PARTITION BY geoid, year ORDER BY
    CASE WHEN median_hh_income >= 0 THEN median_hh_income END NULLS LAST,
    total_n_hh NULLS LAST, pov_share_under_1_00 NULLS LAST) = 1
"""

FOOD_ACCESS_SQL = """
SELECT DISTINCT regexp_replace(trim(CensusTract), '\\.0$', '') AS tract_id,
       Urban AS x_tract_urban, LILATracts_1And10 AS x_tract_lilatracts_1and10,
       LILATracts_halfAnd10 AS x_tract_lilatracts_halfand10, LILATracts_1And20 AS x_tract_lilatracts_1and20,
       LILATracts_Vehicle AS x_tract_lilatracts_vehicle, LowIncomeTracts AS x_tract_lowincometracts,
       LA1and10 AS x_tract_la1and10, LAhalfand10 AS x_tract_lahalfand10, LA1and20 AS x_tract_la1and20
FROM food_access
WHERE lower(trim(State)) = 'lakeland'
"""

TRACT_KEY_SQL = """
SELECT DISTINCT 'food_access' AS source, CensusTract AS raw,
       regexp_replace(trim(CensusTract), '\\.0$', '') AS tract_id FROM food_access
UNION ALL
SELECT DISTINCT 'tract_income', CAST(CAST(geoid AS BIGINT) AS VARCHAR), CAST(CAST(geoid AS BIGINT) AS VARCHAR)
FROM tract_income
UNION ALL
SELECT DISTINCT 'tracts', tract_id, trim(tract_id) FROM tracts
"""

MERCATOR_POINTS_SQL = """
SELECT NCESSCH,
       CASE WHEN LAT IS NOT NULL AND LON IS NOT NULL THEN 6378137.0 * radians(LON) END AS x,
       CASE WHEN LAT IS NOT NULL AND LON IS NOT NULL THEN 6378137.0 * ln(tan(pi() / 4 + radians(LAT) / 2)) END AS y
FROM school_locations
"""


# ------------------------------------------------------------------ layers

def tract_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Tract polygons in their stored degrees (srid from the table), parsed once per session and folder."""
    return shared_stage(spark, folder, "tract_layer", lambda: Tables(spark, folder).tracts.select(
        strip("tract_id").alias("tract_id"), "tract_label", "pop20",
        geo.parse_wkt(F.col("wkt"), F.col("srid")).alias("geom")), written=False)


def zone_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance-zone polygons in their stored coordinates, parsed once; NULL wkt gives NULL geometry."""
    return shared_stage(spark, folder, "zone_layer", lambda: Tables(spark, folder).zones.select(
        "ncessch", "schnam", "stAbbrev", "wkt", geo.parse_wkt(F.col("wkt"), F.col("srid")).alias("geom")), written=False)


def route_layer(spark: SparkSession, folder: str, srid: int = 4326) -> DataFrame:
    """Transit routes parsed from WKT in degrees."""
    r = Tables(spark, folder).routes
    return r.select("route_id", "route_name", geo.parse_wkt(F.col("the_geom"), srid).alias("geom"))


# ------------------------------------------------------------------ dimensions

def food_access_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Home-state food-access flags, one row per tract, flag values validated to 0/1."""
    fa = Tables(spark, folder).food_access
    home = fa.filter(fold("State") == HOME_STATE_NAME).withColumn("tract_id", tract_key("CensusTract"))
    flags = [F.col(c).cast("int") for c in FOOD_FLAGS]
    invalid = None
    for c in FOOD_FLAGS:
        bad = ~F.coalesce(F.col(c).isin(0, 1), F.lit(False))
        invalid = bad if invalid is None else (invalid | bad)
    checked = home.filter(F.when(invalid, F.raise_error(F.lit("food access: flag outside 0/1"))).otherwise(F.lit(True)))
    payload = F.struct(*[f.alias("x_tract_" + c.lower()) for f, c in zip(flags, FOOD_FLAGS)])
    per_tract = checked.groupBy("tract_id").agg(F.min(payload).alias("_v"))
    return per_tract.select("tract_id", "_v.*")


def tract_income_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Tract income per survey year: negative income is NULL; repeated rows collapse to one.

    Of differing rows the one with the smallest values wins; a known value beats NULL.
    """
    ti = Tables(spark, folder).tract_income
    tid = F.lpad(F.col("geoid").cast("long").cast("string"), TRACT_ID_DIGITS, "0")
    income = F.when(F.col("median_hh_income") >= 0, F.col("median_hh_income"))
    payload = F.struct(income.alias("median_hh_income"), F.col("total_n_hh").alias("total_n_hh"),
                       F.col("pov_share_under_1_00").alias("pov_share_under_1_00"))
    order = F.struct(*[c for f in INCOME_COLUMNS for c in (F.col(f"_v.{f}").isNull().alias(f"no_{f}"), F.col(f"_v.{f}"))])
    per_key = ti.select(tid.alias("tract_id"), F.col("year").cast("int").alias("year"), payload.alias("_v")) \
        .groupBy("tract_id", "year").agg(F.min_by("_v", order).alias("_v"))
    return per_key.select("tract_id", "year", "_v.*")


def income_years(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct published survey years."""
    return Tables(spark, folder).tract_income.select(F.col("year").cast("int").alias("year")).distinct()


# ------------------------------------------------------------------ registered jobs

def load_food_access(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Home-state food-access flags per tract, written to ``out``."""
    return write_result(food_access_dimension(spark, folder), "food-access", out)


def load_tract_income(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tract income per tract and survey year."""
    return tract_income_dimension(spark, folder)


def tract_key_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Tract ids reconciled across the three tables that carry them."""
    t = Tables(spark, folder)
    fa = t.food_access.select(F.lit("food_access").alias("source"), F.col("CensusTract").alias("raw"),
                              tract_key("CensusTract").alias("tract_id"))
    ti = t.tract_income.select(F.lit("tract_income").alias("source"),
                               F.col("geoid").cast("long").cast("string").alias("raw"),
                               tract_key("geoid", numeric=True).alias("tract_id"))
    tr = t.tracts.select(F.lit("tracts").alias("source"), F.col("tract_id").alias("raw"),
                         strip("tract_id").alias("tract_id"))
    return fa.unionByName(ti).unionByName(tr).distinct()


def mercator_points(spark: SparkSession, folder: str) -> DataFrame:
    """School locations in EPSG:3857 metres."""
    s = Tables(spark, folder).school_locations
    x, y = geo.mercator_xy(F.col("LON"), F.col("LAT"))
    ok = F.col("LON").isNotNull() & F.col("LAT").isNotNull()
    return s.select("NCESSCH", F.when(ok, x).alias("x"), F.when(ok, y).alias("y"))


def state_plane_points(spark: SparkSession, folder: str) -> DataFrame:
    """School locations in EPSG:3435 US survey feet."""
    s = Tables(spark, folder).school_locations
    x, y = geo.state_plane_xy(F.col("LON"), F.col("LAT"))
    ok = F.col("LON").isNotNull() & F.col("LAT").isNotNull()
    return s.select("NCESSCH", F.when(ok, x).alias("x"), F.when(ok, y).alias("y"))


def parse_route_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """One row per route vertex: part, position in part, coordinates as written."""
    r = route_layer(spark, folder)
    verts = F.flatten(F.transform(F.col("geom.parts"), lambda p, pi: F.flatten(F.transform(
        p, lambda ring: F.transform(ring, lambda v, i: F.struct(pi.alias("part"), i.alias("seq"),
                                                                v["x"].alias("x"), v["y"].alias("y")))))))
    return r.select("route_id", F.col("geom.kind").alias("kind"), F.col("geom.srid").alias("srid"), F.inline(verts))


def layer_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Planar area and length of every tract, zone and route in its stored units."""
    tr = tract_layer(spark, folder).select(F.lit("tracts").alias("layer"), F.col("tract_id").alias("feature_id"), "geom")
    zn = zone_layer(spark, folder).select(F.lit("zones").alias("layer"), F.col("ncessch").alias("feature_id"), "geom")
    rt = route_layer(spark, folder).select(F.lit("routes").alias("layer"), F.col("route_id").alias("feature_id"), "geom")
    allf = tr.unionByName(zn).unionByName(rt)
    return allf.select("layer", "feature_id", geo.area("geom").alias("area"), geo.length("geom").alias("length"))


def routes_by_tract(spark: SparkSession, folder: str) -> DataFrame:
    """Every tract with each transit route that meets it (degrees); NULL route when none."""
    tracts = tract_layer(spark, folder)
    hits = spatial.lines_touching_polygons(route_layer(spark, folder), "route_id", tracts, "tract_id")
    return tracts.select("tract_id").join(hits, "tract_id", "left").select("tract_id", "route_id")


def route_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-route length in EPSG:3857 metres, all parts summed."""
    r = route_layer(spark, folder)
    return r.select("route_id", geo.length(geo.to_mercator(F.col("geom"))).alias("route_length"))


def transit_length_by_tract(spark: SparkSession, folder: str) -> DataFrame:
    """Summed whole length and count of the routes meeting each tract; 0 when none."""
    pairs = routes_by_tract(spark, folder)
    lengths = route_lengths(spark, folder)
    j = pairs.join(lengths, "route_id", "left")
    return j.groupBy("tract_id").agg(
        F.coalesce(F.sum("route_length"), F.lit(0.0)).alias("x_tract_transit_length"),
        F.count("route_id").cast("long").alias("x_tract_transit_count"))
