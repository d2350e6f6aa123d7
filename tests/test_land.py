"""Project area migration and checks: made-up areas, and the reports against each other."""

from permitmap.operators.migrate import PROJECT_FIELD_DOMAINS, PROJECT_FIELD_MAP
from permitmap.plans import land
from permitmap.plans.land import build_land_projects


def test_invalid_fields_are_named_in_order(spark):
    fields = [source for source, _ in PROJECT_FIELD_MAP if source != "Region"]
    schema = "area_id long, shape array<array<struct<x:double,y:double>>>, Region long, " + ", ".join(f"{f} string" for f in fields)

    def area(area_id, region, **values):
        return (area_id, None, region, *[values.get(f) for f in fields])

    areas = spark.createDataFrame([
        area(1, 1, Tract="Oak", ProjectType="Road", Comments=""), area(2, 2, Tract="Oak", ProjectType="road", ProjectSizeUnits="Acres "),
        area(3, None, Tract=""), area(4, 9, ProtectionType="Fence"),
    ], schema)
    tracts = spark.createDataFrame([(1, "Oak"), (1, "Oak"), (2, "Elm")], "Region long, Tract string")
    got = {r.area_id: r for r in build_land_projects(areas, tracts).collect()}
    assert {k: r.invalid_fields for k, r in got.items()} == {1: None, 2: "Tract,Type,Units", 3: None, 4: "Region,ProtectionType"}
    assert got[1].Comments is None and got[1].Type == "Road"


def test_reports_agree_with_the_migration(spark, sf001, tmp_path):
    areas, tracts = (spark.read.parquet(f"{sf001}/{table}.parquet") for table in ("land_area", "land_tract"))
    flagged = {(r.area_id, f) for r in build_land_projects(areas, tracts).where("invalid_fields IS NOT NULL").collect() for f in r.invalid_fields.split(",")}
    coded = {(r.feature_key, r.field) for r in land.domain_check(spark, sf001).collect()}
    assert coded and coded == {(key, field) for key, field in flagged if field in PROJECT_FIELD_DOMAINS}
    misplaced = {(r.feature_key, "Tract") for r in land.subtype_domain_check(spark, sf001).collect()}
    assert misplaced and misplaced == {(key, field) for key, field in flagged if field == "Tract"}
    copied = land.field_map_copy(spark, sf001, str(tmp_path))
    assert copied.columns == ["area_id", "shape", *[target for _, target in PROJECT_FIELD_MAP]]
    back = copied.select("area_id", "shape", *[copied[target].alias(source) for source, target in PROJECT_FIELD_MAP])
    assert back.exceptAll(areas.select(back.columns)).isEmpty() and copied.count() == areas.count()
