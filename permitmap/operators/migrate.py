"""Land-management data model jobs: field-mapped copies and coded-value checks.

A coded-value domain lists the values a field may hold. Checks unpivot the
domain fields of a layer into (field, value) pairs and anti-join them with the
broadcast domain table, so the work is one pass over the layer whatever the
number of fields; NULL is always allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Source field -> target field of the project area copy; six fields are renamed.
PROJECT_FIELD_MAP: tuple[tuple[str, str], ...] = (
    ("Region", "Region"), ("WMA", "WMA"), ("Tract", "Tract"), ("ProjectType", "Type"),
    ("Name", "Name"), ("EstimatedProjSize", "SizeEstimate"), ("ProjectSizeUnits", "Units"),
    ("SiteType", "SiteType"), ("ProjectStatus", "ProjectStatus"), ("ScheduleStart", "ScheduleStart"),
    ("ScheduleEnd", "ScheduleEnd"), ("ScheduleStatus", "ScheduleStatus"), ("Priority", "Priority"),
    ("EstimatedMonths", "EstimatedMonths"), ("Deadline", "Deadline"),
    ("ProjectStartDate", "ProjectStart"), ("ProjectEndDate", "ProjectEnd"),
    ("ProtectionNeeded", "NeedsProtection"), ("ProtectionType", "ProtectionType"),
    ("IsPermitRequired", "IsPermitRequired"), ("IsPermitted", "IsPermitted"),
    ("PermitNotes", "PermitNotes"), ("EstimatedCost", "EstimatedCost"), ("ActualCost", "ActualCost"),
    ("FundingSource", "FundingSource"), ("FundingAgency", "FundingAgency"),
    ("Contractor", "Contractor"), ("ConstructionDetails", "ConstructionDetails"),
    ("ContractNumber", "ContractNumber"), ("UplandWetland", "UplandWetland"),
    ("ProjectLocation", "ProjectLocation"), ("LastReviewDate", "LastReviewDate"),
    ("HasNotification", "HasNotification"), ("Comments", "Comments"),
)

# Coded-value domains of the project layer (code and description are equal).
DOMAINS: dict[str, tuple[str, ...]] = {
    "Protection Type": ("Berm", "Fenced", "Flagged", "Posted", "Multiple", "Other"),
    "Party Type 8": ("County", "District", "Federal", "Municipality", "State", "Multiple", "Other"),
    "Project Schedule": ("Ahead", "On Track", "Behind"),
    "Project Site Type": ("Conservation Easement", "District Fee", "Government", "Migration", "Private"),
    "Project Type": ("Access", "Facility", "Forestry", "Land Management", "Mitigation", "Recreation",
                     "Restoration", "Road", "Storm Debris Cleanup", "Other"),
    "Units 4": ("Acres", "Feet", "Square Feet", "Square Miles", "Yards"),
}

# Fields of the project layer governed by a domain.
PROJECT_FIELD_DOMAINS: dict[str, str] = {
    "Type": "Project Type",
    "Units": "Units 4",
    "SiteType": "Project Site Type",
    "ScheduleStatus": "Project Schedule",
    "ProtectionType": "Protection Type",
}

# Region subtypes of the project layer; the allowed Tract values depend on them.
REGION_SUBTYPES: dict[int, str] = {1: "West", 2: "Central", 3: "East"}


def copy_with_field_map(df: DataFrame, mapping: tuple[tuple[str, str], ...] = PROJECT_FIELD_MAP,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Copy features through a field map (source -> target), keeping ``keep``
    columns (e.g. the geometry) as they are."""
    return df.select(*keep, *[F.col(f"`{s}`").alias(t) for s, t in mapping])


def domain_table(spark: SparkSession, field_domains: dict[str, str] = PROJECT_FIELD_DOMAINS,
                 domains: dict[str, tuple[str, ...]] = DOMAINS) -> DataFrame:
    """(field, value) pairs allowed by each field's domain - a fixed, small table."""
    rows = [(f, v) for f, d in field_domains.items() for v in domains[d]]
    return spark.createDataFrame(rows, "field string, value string")


def check_domains(df: DataFrame, key: str, field_domains: dict[str, str] = PROJECT_FIELD_DOMAINS,
                  domains: dict[str, tuple[str, ...]] = DOMAINS) -> DataFrame:
    """One row per (feature, field) whose non-NULL value is outside the field's domain."""
    fields = list(field_domains)
    stack = ", ".join(f"'{f}', CAST(`{f}` AS STRING)" for f in fields)
    pairs = df.selectExpr(f"`{key}` AS feature_key", f"stack({len(fields)}, {stack}) AS (field, value)")
    allowed = F.broadcast(domain_table(df.sparkSession, field_domains, domains))
    bad = pairs.where("value IS NOT NULL").join(allowed, ["field", "value"], "left_anti")
    return bad.withColumn("domain", F.element_at(F.create_map(
        *[x for f, d in field_domains.items() for x in (F.lit(f), F.lit(d))]), F.col("field")))


def check_subtype_domains(df: DataFrame, key: str, subtype: str, field: str, allowed: DataFrame) -> DataFrame:
    """Features whose ``field`` value is not allowed for their ``subtype``.

    ``allowed`` holds (subtype, value) pairs; NULL values pass; a feature whose
    subtype has no list fails with every non-NULL value.
    """
    pairs = df.select(F.col(key).alias("feature_key"), F.col(subtype).alias("subtype"),
                      F.col(field).cast("string").alias("value")).where("value IS NOT NULL")
    ok = allowed.select(F.col(allowed.columns[0]).alias("subtype"), F.col(allowed.columns[1]).alias("value"))
    bad = pairs.join(ok, ["subtype", "value"], "left_anti")
    names = F.create_map(*[x for k, v in REGION_SUBTYPES.items() for x in (F.lit(k), F.lit(v))])
    return bad.withColumn("subtype_name", F.element_at(names, F.col("subtype").cast("int")))
