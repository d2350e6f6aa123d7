"""Declared schemas of the published point layers and the checks that fit rows
to them.

Every layer has ``objectid`` and a point in NAD83 / UTM zone 16N (EPSG 26916),
stored as ``shape_x``/``shape_y`` (both NULL when unlocated), followed by its
attributes. Text attributes carry a declared width; :func:`conform` casts each
column to its declared type and fails the job when a value is wider than its
column, so an over-long value can never reach a published snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SRID = 26916

_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "smallint": T.ShortType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    width: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return _TYPES[self.type]


@dataclass(frozen=True)
class LayerSpec:
    name: str
    attributes: tuple[Field, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        head = (Field("objectid", "bigint"), Field("shape_x", "double"), Field("shape_y", "double"))
        return head + self.attributes

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(f.name, f.spark_type, True,
                          {"width": f.width} if f.width is not None else {})
            for f in self.fields
        ])


def _fields(spec: str) -> tuple[Field, ...]:
    """Parse ``name:type[:width]`` entries separated by whitespace."""
    out = []
    for item in spec.split():
        parts = item.split(":")
        out.append(Field(parts[0], parts[1], int(parts[2]) if len(parts) > 2 else None))
    return tuple(out)


# Attribute lists of the published layers: name, type and text width, in order.
ERP_SITE = LayerSpec("erp_site", _fields("""
    site_id:double permit_number:double project_number:string:50
    permit_type:string:8 county_fips:string:8 official_permit_number:string:8
    sequence_number:string:8 application_status:string:100 rule_code:string:100
    rule_description:string:200 project_name:string:200 project_county:string:20
    site_location:string:1000 party_role:string:100 party_company_name:string:150
    party_first_name:string:30 party_last_name:string:30
    expiration_date:timestamp_ntz issue_date:timestamp_ntz review_date:timestamp_ntz
    legacy_permit_number:string:35 item_number:double item_type:string:100
    item_stage:string:100
"""))

ERP_SUBSET_ATTRIBUTES = tuple(
    f for f in ERP_SITE.attributes
    if f.name not in ("party_role", "party_company_name", "party_first_name", "party_last_name")
)

# The four subset layers and the test each row must pass, on the master's
# rule_code or rule_description (exact, case-sensitive).
ERP_SUBSETS: dict[str, tuple[str, tuple[str, ...]]] = {
    "40a_4": ("rule_code", ("40A-4",)),
    "62_330": ("rule_code", ("62-330",)),
    "40a_44": ("rule_description", ("44 ERP General", "44 ERP Individual")),
    "forestry": ("rule_description", ("Forestry Authorization",)),
}

ERP_SUBSET_LAYERS = {k: LayerSpec(f"erp_{k}", ERP_SUBSET_ATTRIBUTES) for k in ERP_SUBSETS}

REG_STATION = LayerSpec("reg_station", _fields("""
    station_id:string:50 project_number:string:50 permit_type:string:8
    county_fips:string:8 official_permit_number:string:8 sequence_number:string:8
    fluwid:string:50 station_type:string:100 monitoring_well_type:string:100
    station_name:string:50 station_status:string:100 water_source_type:string:100
    water_source_name:string:100 meter_type:string:100 diameter:double
    casing_depth:double well_depth:double pump_rate:double pumping_report:string:7
    wq_mi:string:7 wq_lp:string:7 wl_gw:string:7 station_county:string:20
    station_location:string:1000 location_method:string:16
    project_primary_use:string:100 project_secondary_use:string:100
    water_use_level_1:string:100 water_use_level_2:string:100
    water_use_level_3:string:100 water_use_level_4:string:100
    station_allocation_gpd:string:100 project_allocation_gpd:double
    project_allocation_monthly:double application_status:string:100
    expiration_date:timestamp_ntz owner_company_name:string:150
    owner_first_name:string:30 owner_last_name:string:30 legacy_apnum:double
    legacy_permit_number:string:35 wi_id:double wps_permit:string:50
"""))

WELL_INVENTORY = LayerSpec("well_inventory", _fields("""
    wi_id:bigint site_id:string:15 site_type:string:1 well_name:string:50
    first_name:string:30 last_name:string:50 well_depth:bigint casing_depth:bigint
    use_permit:bigint cps_permit:string:10 state_id:string:7 spcap:double
    calc_trans:bigint loc_method:string:30
"""))

WELL_PERMIT = LayerSpec("well_permit", _fields("""
    permit_number:string:50 legacy_permit_number:string:35 related_permit_1:string:50
    related_permit_2:string:50 job_type:string:100 status:string:200 official_id:bigint
    issue_date:timestamp_ntz expiration_date:timestamp_ntz completion_date:timestamp_ntz
    exemption:string:7 owner_first:string:30 owner_last:string:30 well_use:string:100
    diameter:double appl_well_depth:double appl_casing_depth:double
    wcr_well_depth:double wcr_casing_depth:double open_hole_from:double
    open_hole_to:double screen_from:double screen_to:double well_street:string:60
    well_street_2:string:50 well_city:string:30 well_county:string:20
    parcel_id:string:50 latitude:double longitude:double township:string:3
    range:string:3 section:smallint cu_permit:string:50 fluwid:string:50
    location_method:string:16 contractor_license:bigint contractor_name:string:70
    wrca:string:7 arc:string:7 grout_line:string:100 construction_method:string:100
    w62_524:string:7 stn_id:bigint
"""))

ALL_LAYERS: dict[str, LayerSpec] = {
    "erp_site": ERP_SITE,
    **{spec.name: spec for spec in ERP_SUBSET_LAYERS.values()},
    "reg_station": REG_STATION,
    "well_inventory": WELL_INVENTORY,
    "well_permit": WELL_PERMIT,
}

# Columns by which staff and maps look up single features. Files are sorted by the first;
# every publication also writes an index from each value to the files that hold it.
DIAGNOSTIC_KEYS = ("row_id", "permit_number", "fluwid")
LOOKUP_KEYS: dict[str, tuple[str, ...]] = {
    "erp_site": ("project_number", "site_id"),
    "reg_station": ("fluwid", "station_id", "project_number"),
    "well_inventory": ("wi_id", "state_id"),
    "well_permit": ("permit_number", "fluwid"),
    "state_well_records": ("well_id",),
    **{f"well_permit_{part}": DIAGNOSTIC_KEYS for part in ("new", "old", "salvage", "export", "movement")},
}


def _checked_sql(f: Field, layer: str) -> str:
    c = f"CAST(`{f.name}` AS {f.type.upper()})"
    if f.width is None:
        return c
    msg = f"'{layer}.{f.name} exceeds width {f.width}: length '"
    return (f"CASE WHEN length({c}) > {f.width} THEN raise_error(concat({msg}, CAST(length({c}) AS STRING))) "
            f"ELSE {c} END")


def conform(df: DataFrame, spec: LayerSpec, check_widths: bool = True,
            extra: tuple[str, ...] = ()) -> DataFrame:
    """Select ``spec``'s columns in order, cast to the declared types, and fail the
    job on any text wider than its declared width. Without ``check_widths`` the values stay
    as they are, for :func:`width_violations` to judge. ``extra`` columns are kept
    unchecked in front (for keys such as ``cur_id``)."""
    cols = [f"`{c}`" for c in extra]
    for f in spec.fields:
        expr = _checked_sql(f, spec.name) if check_widths else f"`{f.name}`"
        cols.append(f"{expr} AS `{f.name}`")
    return df.selectExpr(*cols)


def width_violations(df: DataFrame, spec: LayerSpec, key: str) -> DataFrame:
    """One row per (row, column) whose value the layer cannot hold as it is:
    ``layer, row_key, column_name, width, length, value``.

    That is text wider than declared, or (``width`` is NULL) a value that the declared type
    changes, such as an id with more digits than a double keeps. ``key`` is the column by
    which staff can find the row, as text."""
    types = dict(df.dtypes)
    checks = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.width).cast("int").alias("width"), F.col(f.name).cast("string").alias("value"),
                 F.expr(f"length(CAST(`{f.name}` AS STRING)) > {f.width}" if f.width is not None else
                        f"NOT (try_cast(try_cast(`{f.name}` AS {f.type}) AS {types[f.name]}) <=> `{f.name}`)").alias("misfit"))
        for f in spec.attributes if f.width is not None or types[f.name] != f.type
    ]
    if not checks:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    return (
        df.select(F.col(key).cast("string").alias("row_key"), F.explode(F.array(*checks)).alias("v"))
        .where("v.misfit")
        .select(F.lit(spec.name).alias("layer"), "row_key", "v.column_name", "v.width",
                F.length("v.value").cast("int").alias("length"), "v.value")
    )


VIOLATION_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("width", T.IntegerType()),
    T.StructField("length", T.IntegerType()), T.StructField("value", T.StringType()),
])


def empty_layer(spark, spec: LayerSpec) -> DataFrame:
    """An empty DataFrame with the layer's declared schema (widths in metadata)."""
    return spark.createDataFrame([], spec.schema)


def layer_catalog(spark) -> DataFrame:
    """One row per declared field of every layer: name, position, type, width,
    spatial reference."""
    rows = [
        (spec.name, i, f.name, f.type, f.width, SRID)
        for spec in ALL_LAYERS.values() for i, f in enumerate(spec.fields)
    ]
    return spark.createDataFrame(
        rows, "layer string, position int, field string, type string, width int, srid int")


def create_empty_layers(spark, store) -> str:
    """Publish every declared layer, empty and with its
    declared schema (widths in the field metadata), as one snapshot run."""
    return store.publish({name: empty_layer(spark, spec) for name, spec in ALL_LAYERS.items()})
