"""Catalog maintenance on made-up catalog rows."""

import pytest

from permitmap.operators import lineage as LG

SCHEMA = "col_id bigint, stage string, owner_name string, table_name string, column_name string, " \
         "description string, comments string"


def test_register_upper_cases_and_assigns_fresh_ids(spark):
    catalog = spark.createDataFrame([(10, "source", "A", "T", "C", None, None)], SCHEMA)
    batch = spark.createDataFrame(
        [(None, "derived", "gis", "straße ", "naïve_col", "d", "c"), (None, "derived", "x", "y", "z", None, None)],
        SCHEMA)
    out = LG.register_columns(catalog, batch).collect()
    new = [r for r in out if r.stage == "derived"]
    assert len(out) == 3 and len({r.col_id for r in out}) == 3
    assert all(r.col_id > 10 for r in new)
    assert {(r.owner_name, r.table_name, r.column_name) for r in new} == {("GIS", "STRASSE ", "NAÏVE_COL"), ("X", "Y", "Z")}


def test_register_rejects_supplied_ids(spark):
    catalog = spark.createDataFrame([(10, "source", "A", "T", "C", None, None)], SCHEMA)
    batch = spark.createDataFrame([(99, "derived", "a", "b", "c", None, None)], SCHEMA)
    with pytest.raises(Exception, match="may not carry an id"):
        LG.register_columns(catalog, batch).collect()


def test_update_applies_edits_and_rejects_id_changes(spark):
    catalog = spark.createDataFrame([(1, "target", "A", "T", "C", "old", None), (2, "target", "A", "T", "D", None, None)],
                                    SCHEMA)
    changes = spark.createDataFrame([(1, None, None, None, "new_name ", "new", None)],
                                    "col_id bigint, new_col_id bigint, owner_name string, table_name string, "
                                    "column_name string, description string, comments string")
    out = {r.col_id: r for r in LG.update_columns(catalog, changes).collect()}
    assert out[1].column_name == "NEW_NAME " and out[1].description == "new" and out[1].edited
    assert out[2].column_name == "D" and not out[2].edited
    bad = changes.withColumn("new_col_id", changes.col_id + 5)
    with pytest.raises(Exception, match="may not change"):
        LG.update_columns(catalog, bad).collect()
