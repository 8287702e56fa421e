"""Tie panel schools to places and star-join the tract dimensions onto the panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as geo
from tessera.functions.grades import grade_label
from tessera.functions.text import fold, strip
from tessera.operators import quality, spatial
from tessera.plans import places
from tessera.plans.panel import ANCHOR_YEAR, school_panel
from tessera.plans.segregation import segregation_table
from tessera.sources.schema import ENTITY, PANEL_COLUMNS, PERIOD
from tessera.sources.outputs import write_result
from tessera.sources.tables import Tables
from tessera.plans.stages import shared_stage

TRACT_INCOME_COLUMNS = ["x_tract_median_hh_income", "x_tract_total_n_hh", "x_tract_pov_share_under_1_00"]
ENRICHED_COLUMNS = PANEL_COLUMNS + [
    "acs_end_year", "TRACTID", "LAT", "LON", *TRACT_INCOME_COLUMNS,
    "x_tract_transit_length", "x_tract_urban", "x_tract_lilatracts_1and10",
]


def locate(panel: DataFrame, locations: DataFrame, patches: DataFrame, anchor: int = ANCHOR_YEAR) -> DataFrame:
    """Coordinates per school by name: home-state points (smallest id per name), then patches.

    Names are trimmed and case-folded before de-duplication. A patch overwrites
    the coordinates even when a point matched.
    """
    names = panel.filter(F.col(PERIOD) == anchor).select(ENTITY, "school_name").withColumn("_name", fold("school_name"))
    pts = locations.filter(F.upper(strip("STATE")) == places.HOME_STATE_CODE).withColumn("_name", fold("NAME"))
    pts = pts.groupBy("_name").agg(F.min_by(F.struct("NCESSCH", "LAT", "LON"), "NCESSCH").alias("_p"))
    fixes = patches.withColumn("_name", fold("school_name")).groupBy("_name") \
        .agg(F.min(F.struct("lat", "lon")).alias("_f"))
    j = names.join(pts, "_name", "left").join(fixes, "_name", "left")
    patched = F.col("_f").isNotNull()
    return j.select(
        ENTITY, "school_name", F.col("_p.NCESSCH").alias("ncessch"),
        F.when(patched, F.col("_f.lat")).otherwise(F.col("_p.LAT")).cast("double").alias("lat"),
        F.when(patched, F.col("_f.lon")).otherwise(F.col("_p.LON")).cast("double").alias("lon"))


def located_schools(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return locate(school_panel(spark, folder), t.school_locations, t.coord_patches)


def locate_schools(spark: SparkSession, folder: str) -> DataFrame:
    """One row per panel school with its matched location id and coordinates."""
    return located_schools(spark, folder)


def school_tracts(located: DataFrame, tracts: DataFrame) -> DataFrame:
    """(school_id, tract_id) for each tract a school point lies in or on; one NULL row if none."""
    pts = located.select(ENTITY, F.col("lon").alias("px"), F.col("lat").alias("py"))
    hits = spatial.points_in_polygons(pts, ENTITY, tracts, "tract_id")
    return located.select(ENTITY).join(hits, ENTITY, "left").select(ENTITY, "tract_id")


def tract_of_school(spark: SparkSession, folder: str) -> DataFrame:
    """The census tracts containing each located school (shared edges give several rows)."""
    return school_tracts(located_schools(spark, folder), places.tract_layer(spark, folder))


def schools_near_tracts(spark: SparkSession, folder: str, distance_m: float = 1.0) -> DataFrame:
    """Tracts each school lies in, on, or within ``distance_m`` metres of, in EPSG:3857."""
    located = located_schools(spark, folder)
    x, y = geo.mercator_xy(F.col("lon"), F.col("lat"))
    pts = located.select(ENTITY, x.alias("px"), y.alias("py"))
    tracts = places.tract_layer(spark, folder).withColumn("geom", geo.to_mercator(F.col("geom")))
    hits = spatial.points_in_polygons(pts, ENTITY, tracts, "tract_id", distance=distance_m)
    return located.select(ENTITY).join(hits, ENTITY, "left").select(ENTITY, "tract_id")


def _placed_schools(spark: SparkSession, folder: str) -> DataFrame:
    """One row per school: coordinates, tract, the tract's measures and ``_income``, its income by survey year.

    Schools' tracts and the tracts' transit lengths each come from a spatial join. Both are
    written once, so that no later plan holds the expressions of a spatial join.
    """
    t = Tables(spark, folder)
    located = locate(school_panel(spark, folder), t.school_locations, t.coord_patches)
    tract = shared_stage(spark, folder, "school_tracts", lambda: school_tracts(
        located, places.tract_layer(spark, folder)).groupBy(ENTITY).agg(F.min("tract_id").alias("TRACTID")))
    values = F.struct(*[F.col(c).alias("x_tract_" + c) for c in places.INCOME_COLUMNS])
    income = places.tract_income_dimension(spark, folder).filter(F.col("year").isNotNull()) \
        .groupBy(F.col("tract_id").alias("TRACTID")) \
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("year"), values))).alias("_income"))
    food = places.food_access_dimension(spark, folder).withColumnRenamed("tract_id", "TRACTID")
    transit = shared_stage(spark, folder, "tract_transit", lambda: places.transit_length_by_tract(spark, folder)) \
        .withColumnRenamed("tract_id", "TRACTID")
    coords = located.select(ENTITY, F.col("lat").alias("LAT"), F.col("lon").alias("LON"))
    return tract.join(income, "TRACTID", "left").join(food, "TRACTID", "left").join(transit, "TRACTID", "left") \
        .join(coords, ENTITY, "left")


def _placed_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with the places of its schools.

    Tract tables are first joined to schools, one short row each, so that the wide panel
    rows are shuffled once. Never adds rows.
    """
    year_map = Tables(spark, folder).year_map.select(F.col("school_year").cast("int").alias(PERIOD),
                                                     F.col("acs_end_year").cast("int").alias("acs_end_year"))
    schools = shared_stage(spark, folder, "placed_schools", lambda: _placed_schools(spark, folder))
    out = school_panel(spark, folder).join(schools, ENTITY, "left").join(F.broadcast(year_map), PERIOD, "left")
    out = out.select(*[c for c in ENRICHED_COLUMNS if c not in TRACT_INCOME_COLUMNS], "_income")
    return quality.require_unique(out, [ENTITY, PERIOD], "enriched panel (row growth)")


def _income_of(year: str) -> dict[str, Column]:
    """The tract income columns of the survey year in column ``year``; NULL where none was published."""
    return {c: F.try_element_at("_income", F.col(year))[c] for c in TRACT_INCOME_COLUMNS}


def enriched_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with tract, tract-year income, food access, transit and coordinates; never adds rows."""
    return _placed_panel(spark, folder).withColumns(_income_of("acs_end_year")).select(*ENRICHED_COLUMNS)


def enrich_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every panel row once, with its tract and tract-level measures, written to ``out``."""
    return write_result(enriched_panel(spark, folder), "enriched-panel", out)


def school_roster_match(spark: SparkSession, folder: str) -> DataFrame:
    """Names of panel schools and of the location roster side by side, unmatched ones included.

    Names are compared trimmed and in lower case; schools and locations without a name
    share one row.
    """
    t = Tables(spark, folder)
    named = lambda column: F.nullif(fold(column), F.lit(""))
    schools = school_panel(spark, folder).filter(F.col(PERIOD) == ANCHOR_YEAR) \
        .groupBy(named("school_name").alias("_s")).agg(F.countDistinct(ENTITY).alias("n_schools"))
    places_ = t.school_locations.filter(F.col("STATE") == places.HOME_STATE_CODE) \
        .groupBy(named("NAME").alias("_l")).agg(F.countDistinct("NCESSCH").alias("n_locations"))
    patches = t.coord_patches.select(named("school_name").alias("name")).distinct().withColumn("_patch", F.lit(True))
    both = schools.join(places_, F.col("_s").eqNullSafe(F.col("_l")), "full").select(
        F.coalesce("_s", "_l").alias("name"), F.coalesce("n_schools", F.lit(0)).alias("n_schools"),
        F.coalesce("n_locations", F.lit(0)).alias("n_locations"))
    status = F.when(F.col("name").isNull(), "no_name").when(F.col("n_locations") == 0, "panel_only") \
        .when(F.col("n_schools") == 0, "roster_only").otherwise("matched")
    return both.join(patches, "name", "left").select(
        "name", "n_schools", "n_locations", status.alias("status"), F.coalesce("_patch", F.lit(False)).alias("patched"))


def latest_available(wanted: DataFrame, available: DataFrame, wanted_col: str, avail_col: str) -> DataFrame:
    """Backward as-of over periods: the greatest available period at or below each wanted one.

    Both inputs are distinct period lists (small); the running ``last`` runs over their union.
    """
    u = wanted.select(F.col(wanted_col).alias("_p"), F.lit(None).cast("int").alias("_a"), F.lit(1).alias("_w")) \
        .unionByName(available.select(F.col(avail_col).alias("_p"), F.col(avail_col).cast("int").alias("_a"),
                                      F.lit(0).alias("_w")))
    w = Window.orderBy("_p", "_w").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return u.withColumn("_asof", F.last("_a", ignorenulls=True).over(w)).filter("_w = 1") \
        .select(F.col("_p").alias(wanted_col), F.col("_asof").alias("asof")).distinct()


def aligned_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched panel with income re-pointed to the latest published survey year (persisted)."""
    return shared_stage(spark, folder, "aligned_panel", lambda: _aligned_panel(spark, folder))


def _aligned_panel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    wanted = t.year_map.select(F.col("acs_end_year").cast("int").alias("acs_end_year")).distinct()
    asof = latest_available(wanted, places.income_years(spark, folder), "acs_end_year", "year")
    j = _placed_panel(spark, folder).join(F.broadcast(asof.withColumnRenamed("asof", "_new_acs")), "acs_end_year", "left")
    j = j.withColumn("acs_carried", ~F.col("acs_end_year").eqNullSafe(F.col("_new_acs"))).withColumns(_income_of("_new_acs"))
    cols = [F.col("_new_acs").alias("acs_end_year") if c == "acs_end_year" else F.col(c) for c in ENRICHED_COLUMNS]
    return j.select(*cols, "acs_carried")


def align_income_years(spark: SparkSession, folder: str) -> DataFrame:
    """Income year and income columns after as-of alignment, with the carried flag."""
    a = aligned_panel(spark, folder)
    return a.select(ENTITY, PERIOD, "acs_end_year", "acs_carried", "TRACTID", *TRACT_INCOME_COLUMNS)


def carry_from_source_year(aligned: DataFrame, year_map: DataFrame, cols: list[str]) -> DataFrame:
    """Where the income year was carried, copy ``cols`` from the same school's row whose
    year maps to the new income year, if exactly one exists (a donor NULL included)."""
    ym = year_map.select(F.col("school_year").cast("int").alias(PERIOD), F.col("acs_end_year").cast("int").alias("_src"))
    donors = aligned.join(F.broadcast(ym), PERIOD, "inner").groupBy(ENTITY, "_src").agg(
        F.count("*").alias("_nd"), F.first(F.struct(*[F.col(c) for c in cols])).alias("_d"))
    j = aligned.join(donors.withColumnRenamed("_src", "acs_end_year"), [ENTITY, "acs_end_year"], "left")
    use = F.coalesce(F.col("acs_carried") & (F.col("_nd") == 1), F.lit(False))
    out = j
    for c in cols:
        out = out.withColumn(c, F.when(use, F.col("_d")[c]).otherwise(F.col(c)))
    return out.drop("_nd", "_d")


def latest_income_carry(spark: SparkSession, folder: str) -> DataFrame:
    """Income after copying it from the source-year row for carried school-years."""
    a = aligned_panel(spark, folder)
    carried = carry_from_source_year(a, Tables(spark, folder).year_map, TRACT_INCOME_COLUMNS)
    return carried.select(ENTITY, PERIOD, "x_tract_median_hh_income")


def modeling_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The table that models start from: the aligned panel with all tract and segregation features.

    Every school-year occurs once; features without a match are NULL. The table is
    written to ``out``; a repeated school-year stops the job.
    """
    aligned = aligned_panel(spark, folder)
    food = places.food_access_dimension(spark, folder).withColumnRenamed("tract_id", "TRACTID")
    tracts = places.tract_layer(spark, folder).select(F.col("tract_id").alias("TRACTID"), F.col("pop20").alias("x_tract_pop20"))
    features = segregation_table(spark, folder)
    indices = [c for c in features.columns if c.startswith(("d_", "rr_", "exp_"))]
    features = features.select(ENTITY, PERIOD, *[F.col(c).alias(f"x_{c}") for c in indices])
    flags = [c for c in food.columns if c != "TRACTID"]
    by_school = aligned.select(ENTITY, "TRACTID").filter(F.col("TRACTID").isNotNull()).distinct() \
        .join(tracts, "TRACTID", "left").join(food, "TRACTID", "left").drop("TRACTID")
    rows = aligned.drop(*flags).join(by_school, ENTITY, "left").join(features, [ENTITY, PERIOD], "left") \
        .withColumns({"grades_served": grade_label("grades_served"), "school_type": F.upper(strip("school_type"))})
    texts = [c for c in PANEL_COLUMNS if not c.startswith(("x_", "y_", PERIOD))]
    columns = [ENTITY, PERIOD, *texts[1:], *[c for c in PANEL_COLUMNS if c.startswith(("y_", "x_"))],
               "acs_end_year", "acs_carried", "TRACTID", "LAT", "LON", *TRACT_INCOME_COLUMNS, "x_tract_transit_length",
               "x_tract_pop20", *flags, *[f"x_{c}" for c in indices]]
    return write_result(quality.require_unique(rows.select(*columns), [ENTITY, PERIOD], "modelling table"),
                        "modelling-panel", out)
