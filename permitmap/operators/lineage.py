"""Column lineage catalog: three stages of columns and the edges between them.

``source`` columns are mapped to ``target`` columns (hop 1), which feed
``derived`` columns (hop 2). The catalog is a node table (``col_id``, ``stage``,
names, description, comments) and an edge table (``from_id``, ``to_id``,
comments). Every report is a join, semi-join or anti-join on column ids, so all
of them shuffle on ids only and never gather a stage in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitmap.operators.relational import skew_safe_join

SOURCE, TARGET, DERIVED = "source", "target", "derived"
NODE_COLUMNS = ("col_id", "owner_name", "table_name", "column_name", "description", "comments")
NAME_PARTS = ("owner_name", "table_name", "column_name", "description", "comments")


def stage(cols: DataFrame, name: str) -> DataFrame:
    return cols.where(F.col("stage") == F.lit(name))


def hop_edges(cols: DataFrame, maps: DataFrame, from_stage: str) -> DataFrame:
    """Edges whose ``from_id`` is a column of ``from_stage`` (the other end may be missing)."""
    starts = stage(cols, from_stage).select(F.col("col_id").alias("from_id"))
    return maps.join(starts, "from_id", "left_semi")


def mapping(cols: DataFrame, maps: DataFrame, from_stage: str, to_stage: str,
            from_prefix: str, to_prefix: str) -> DataFrame:
    """One row per edge from a ``from_stage`` column to a ``to_stage`` column, with
    both ends' names, descriptions and comments and the edge's comments."""
    a = stage(cols, from_stage).select(
        F.col("col_id").alias("from_id"), *[F.col(c).alias(f"{from_prefix}_{c}") for c in NAME_PARTS])
    b = stage(cols, to_stage).select(
        F.col("col_id").alias("to_id"), *[F.col(c).alias(f"{to_prefix}_{c}") for c in NAME_PARTS])
    joined = maps.join(a, "from_id").join(b, "to_id")
    return joined.select(
        *[f"{from_prefix}_{c}" for c in NAME_PARTS], *[f"{to_prefix}_{c}" for c in NAME_PARTS],
        F.col("comments").alias("map_comments"),
    )


def unmatched(cols: DataFrame, maps: DataFrame, node_stage: str, hop_from_stage: str, end: str) -> DataFrame:
    """Columns of ``node_stage`` that no edge of the hop starting at
    ``hop_from_stage`` touches at ``end`` (``from_id`` or ``to_id``)."""
    hop = hop_edges(cols, maps, hop_from_stage).select(F.col(end).alias("col_id"))
    return stage(cols, node_stage).join(hop, "col_id", "left_anti").select(*NODE_COLUMNS)


def end_to_end(cols: DataFrame, maps: DataFrame) -> DataFrame:
    """Every source column traced through a target column to a derived column."""
    def full_name(prefix: str) -> F.Column:
        # owner.table.column; NULL when any part is missing
        return F.expr(_names_sql(f"{prefix}."))

    src = stage(cols, SOURCE).alias("s")
    tgt = stage(cols, TARGET).alias("t")
    der = stage(cols, DERIVED).alias("d")
    hop1 = maps.alias("m1").join(src, F.col("m1.from_id") == F.col("s.col_id")).join(
        tgt, F.col("m1.to_id") == F.col("t.col_id")).select(
        F.col("s.col_id").alias("source_col_id"), F.col("t.col_id").alias("target_col_id"),
        full_name("s").alias("source_name"), full_name("t").alias("target_name"))
    tgt2 = stage(cols, TARGET).select(F.col("col_id").alias("target_col_id"))
    hop2 = maps.alias("m2").join(der, F.col("m2.to_id") == F.col("d.col_id")).select(
        F.col("m2.from_id").alias("target_col_id"), F.col("d.col_id").alias("derived_col_id"),
        full_name("d").alias("derived_name")).join(tgt2, "target_col_id", "left_semi")
    # every pair through a target column is part of the answer; a target column
    # with very many sources has them salted over several tasks
    return skew_safe_join(hop1, hop2, "target_col_id").select(
        "source_col_id", "target_col_id", "derived_col_id", "source_name", "target_name", "derived_name")


def _names_sql(prefix: str = "") -> str:
    return f"concat({prefix}owner_name, '.', {prefix}table_name, '.', {prefix}column_name)"


def constraint_violations(cols: DataFrame, maps: DataFrame) -> DataFrame:
    """Rows that break the catalog's keys.

    ``duplicate_name``: a (stage, owner, table, column) held by several columns;
    ``duplicate_edge``: an edge stored more than once; ``dangling_from`` /
    ``dangling_to``: an edge end that is no column; ``wrong_stage``: an edge whose
    ends exist but that goes neither source to target nor target to derived.
    ``rows`` counts the rows involved.
    """
    names = (
        cols.where(" AND ".join(f"{c} IS NOT NULL" for c in ("stage", "owner_name", "table_name", "column_name")))
        .groupBy("stage", "owner_name", "table_name", "column_name").agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .selectExpr("'duplicate_name' AS rule", f"concat(stage, ':', {_names_sql()}) AS ref", "rows")
    )
    edges = maps.groupBy("from_id", "to_id").agg(F.count(F.lit(1)).alias("rows"))
    dup_edges = edges.where("rows > 1").selectExpr(
        "'duplicate_edge' AS rule", "concat(CAST(from_id AS STRING), '>', CAST(to_id AS STRING)) AS ref", "rows")
    st = cols.select("col_id", "stage")
    ends = (
        edges.join(st.withColumnsRenamed({"col_id": "from_id", "stage": "from_stage"}), "from_id", "left")
        .join(st.withColumnsRenamed({"col_id": "to_id", "stage": "to_stage"}), "to_id", "left")
    )
    dangling_from = ends.where("from_stage IS NULL").groupBy("from_id").agg(F.sum("rows").alias("rows")) \
        .selectExpr("'dangling_from' AS rule", "CAST(from_id AS STRING) AS ref", "rows")
    dangling_to = ends.where("to_stage IS NULL").groupBy("to_id").agg(F.sum("rows").alias("rows")) \
        .selectExpr("'dangling_to' AS rule", "CAST(to_id AS STRING) AS ref", "rows")
    wrong = ends.where(
        "from_stage IS NOT NULL AND to_stage IS NOT NULL AND NOT ("
        f"(from_stage = '{SOURCE}' AND to_stage = '{TARGET}') OR (from_stage = '{TARGET}' AND to_stage = '{DERIVED}'))"
    ).selectExpr("'wrong_stage' AS rule", "concat(CAST(from_id AS STRING), '>', CAST(to_id AS STRING)) AS ref", "rows")
    return (
        names.unionByName(dup_edges).unionByName(dangling_from).unionByName(dangling_to).unionByName(wrong)
        .withColumn("rows", F.col("rows").cast("bigint"))
    )


def new_columns(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """A batch of new columns as the catalog stores them.

    Owner, table and column names are upper-cased (Unicode rules, no trimming);
    each batch row gets a fresh id, distinct and above the catalog's largest. A
    batch row that carries its own ``col_id`` fails the job.
    """
    top = catalog.agg(F.max("col_id")).first()[0] or 0
    given = F.raise_error(F.concat(F.lit("a registered column may not carry an id: "), F.col("col_id").cast("string")))
    fresh = F.lit(top + 1) + F.monotonically_increasing_id()
    return batch.select(
        F.when(F.col("col_id").isNotNull(), given.cast("bigint")).otherwise(fresh).alias("col_id"), "stage",
        F.upper("owner_name").alias("owner_name"), F.upper("table_name").alias("table_name"),
        F.upper("column_name").alias("column_name"), "description", "comments",
    )


def register_columns(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """The catalog with the :func:`new_columns` of a batch."""
    fresh = new_columns(catalog, batch)
    return catalog.select(*fresh.columns).unionByName(fresh)


def update_columns(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply edits keyed by ``col_id``; ``new_col_id``, when given, must equal
    ``col_id`` (an id may not change), and a column may be edited once only. Edited names
    are upper-cased; a NULL in an edit leaves that field unchanged. Columns without an edit
    are unchanged."""
    upper = ("owner_name", "table_name", "column_name")
    once = changes.groupBy("col_id").agg(F.count(F.lit(1)).alias("edits"), *(F.max(c).alias(c) for c in ("new_col_id", *NAME_PARTS)))
    name = F.col("col_id").cast("string")
    edits = once.select(
        F.when(F.col("edits") > 1, F.raise_error(F.concat(F.lit("a column is edited more than once: "), name)).cast("bigint"))
        .when(F.col("new_col_id") != F.col("col_id"), F.raise_error(F.concat(F.lit("a column id may not change: "), name)).cast("bigint"))
        .otherwise(F.col("col_id")).alias("col_id"),
        *[(F.upper(c) if c in upper else F.col(c)).alias(f"__new_{c}") for c in NAME_PARTS],
        F.lit(True).alias("__edited"),
    )
    joined = catalog.join(edits, "col_id", "left")
    return joined.select(
        "col_id", "stage",
        *[F.coalesce(f"__new_{c}", c).alias(c) for c in NAME_PARTS],
        F.coalesce("__edited", F.lit(False)).alias("edited"),
    )


def repaired(cols: DataFrame, maps: DataFrame) -> dict[str, DataFrame]:
    """The catalog's tables with all keys holding, and what had to leave them.

    Names are upper-cased. Columns of one stage with the same three names are one column:
    the smallest id stays and takes over the others' edges. Columns with a missing name
    are never merged. An edge stays if both its ends exist and it leads from source to
    target or from target to derived; edges between the same columns become one, whose
    ``rows`` says how many there were. ``quarantined_cols`` holds the merged columns with
    the id that replaced them, ``quarantined_maps`` the broken edges as they were.
    """
    names = ["stage", "owner_name", "table_name", "column_name"]
    upper = cols.withColumns({c: F.upper(c) for c in names[1:]})
    first = upper.dropna(subset=names).groupBy(*names).agg(F.min("col_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    known = upper.join(first.drop("n"), names, "left").withColumn("kept_id", F.coalesce("kept_id", "col_id"))
    rows = maps if "rows" in maps.columns else maps.withColumn("rows", F.lit(1).cast("bigint"))
    for end in ("from", "to"):
        side = known.select(F.col("col_id").alias(f"{end}_id"), F.col("kept_id").alias(f"{end}_kept"), F.col("stage").alias(f"{end}_stage"))
        rows = rows.join(side, f"{end}_id", "left")
    rows = rows.withColumn("holds", F.coalesce(F.expr(
        f"(from_stage = '{SOURCE}' AND to_stage = '{TARGET}') OR (from_stage = '{TARGET}' AND to_stage = '{DERIVED}')"), F.lit(False)))
    edges = rows.where("holds").groupBy(F.col("from_kept").alias("from_id"), F.col("to_kept").alias("to_id")).agg(
        F.min("comments").alias("comments"), F.sum("rows").alias("rows"))
    return {
        "lineage_cols": known.where("kept_id = col_id").select(cols.columns),
        "lineage_maps": edges,
        "quarantined_cols": known.where("kept_id <> col_id").select(*cols.columns, "kept_id"),
        "quarantined_maps": rows.where("NOT holds").select("from_id", "to_id", "comments", "rows"),
    }
