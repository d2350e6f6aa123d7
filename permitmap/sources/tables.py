"""Declared schemas of the permitting extracts and how to load them.

Every source is read with its declared schema rather than an inferred one, so a
changed upstream type fails the read instead of silently changing a layer.
``load_sources`` returns a :class:`Sources` object that hands out one DataFrame
per table; jobs ask it for tables, and Catalyst prunes each scan to the columns
and rows the job actually uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_SH = T.ShortType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "reg_proj": _schema(
        ("cur_id", _L), ("full_app_no", _S), ("lgcy_app_no", _S), ("proj_nm", _S),
        ("proj_stg_cd", _L), ("proj_rcmmd_cd", _L), ("fac_rule_id", _L),
        ("prmry_cnty_id", _L), ("offcl_id", _L), ("expir_dt", _TS), ("dcsn_dt", _TS),
        ("proj_use_tp_cd", _L), ("proj_use_sub_1_tp_cd", _L),
        ("prmt_wtr_alloc_qty", _D), ("new_wtr_alloc_qty", _D),
        ("rltd_cur_id", _L), ("rltd_txt", _S), ("cup_cur_id", _L),
        ("app_tp_cd", _L), ("well_use_cd", _L), ("exmpt_cd", _L), ("wrca_cd", _L),
        ("arc_cd", _L), ("delin_cd", _L), ("grout_ln_tp_cd", _L),
        ("well_constr_mthd_cd", _L), ("ownr_frst_nm", _S), ("ownr_last_nm", _S),
        ("prmry_csng_dmtr_qty", _D), ("est_well_dpth_qty", _D), ("est_csng_dpth_qty", _D),
        ("top_opn_intrvl_dpth_val", _D), ("btm_opn_intrvl_dpth_val", _D),
        ("top_scrn_intrvl_dpth_val", _D), ("btm_scrn_intrvl_dpth_val", _D),
        ("loc_frst_addr_txt", _S), ("loc_scnd_addr_txt", _S), ("loc_city_nm", _S),
        ("prcl_id", _S), ("dep_lic_no", _L),
        ("wp_long_no", _D), ("wp_lat_no", _D), ("wp_crdnt_cd", _L),
    ),
    "proj_site": _schema(
        ("site_id", _L), ("cur_id", _L), ("long_no", _D), ("lat_no", _D),
        ("crdnt_cd", _L), ("loc_dsc", _S),
    ),
    "prty_role": _schema(
        ("cur_id", _L), ("prty_addr_id", _L), ("prty_role_tp_cd", _L),
        ("bsns_nm", _S), ("frst_nm", _S), ("last_nm", _S),
    ),
    "cmplnc_item": _schema(
        ("cmplnc_item_id", _L), ("cur_id", _L), ("cmplnc_item_tp_cd", _L),
        ("item_stg_cd", _L), ("revw_due_dt", _TS), ("sbmt_stn_id", _L),
        ("cmplt_dt", _TS), ("totl_well_dpth_qty", _D), ("csd_dpth_qty", _D),
    ),
    "stn": _schema(
        ("stn_id", _L), ("stn_nm", _S), ("stn_tp_cd", _L), ("stn_stts_cd", _L),
        ("long_no", _D), ("lat_no", _D), ("org_long_no", _D), ("org_lat_no", _D),
        ("crdnt_cd", _L), ("mthd_dtrmn_cd", _L), ("fl_unq_well_id", _S),
        ("pnt_loc_dsc", _S), ("cnty_id", _L), ("wi_id", _L), ("twnshp_id", _S),
        ("rng_id", _S), ("sect_id", _SH), ("nomnl_csng_dmtr_qty", _D),
        ("totl_well_csng_dpth_qty", _D), ("cur_well_dpth_qty", _D),
    ),
    "proj_stn": _schema(
        ("cur_id", _L), ("stn_id", _L), ("site_id", _L), ("proj_wtr_srce_id", _L),
        ("srce_tp_cd", _L), ("srce_nm", _S), ("mon_well_tp_cd", _L),
        ("acct_mthd_tp_cd", _L), ("pmp_intk_dmtr", _D), ("pmp_max_cap_qty", _D),
        ("en50_cd", _L), ("wtr_qual_mi_cd", _L), ("wtr_qual_lp_cd", _L),
        ("wtr_lvl_gw_cd", _L), ("well_prmt_no", _S),
    ),
    "proj_alloc": _schema(
        ("alloc_id", _L), ("alloc_yr", _SH), ("site_id", _L), ("proj_wtr_srce_id", _L),
        ("stn_id", _L), ("use_lvl_1_tp_cd", _L), ("use_lvl_2_tp_cd", _L),
        ("use_lvl_3_tp_cd", _L), ("use_lvl_4_tp_cd", _L), ("alloc_qty", _D),
    ),
    "well_inv": _schema(
        ("wi_id", _L), ("site_id", _S), ("site_type", _S), ("well_name", _S),
        ("first_name", _S), ("last_name", _S), ("depth_of_well", _L),
        ("depth_of_casing", _L), ("use_permit", _L), ("construction_permit", _S),
        ("state_id", _S), ("spcap", _D), ("calc_trans", _L), ("loc_method", _L),
        ("longitude", _D), ("latitude", _D),
    ),
    "ref_codes": _schema(
        ("tp_id", _L), ("tp_grp", _S), ("tp_dsc", _S), ("alias_tp_dsc", _S),
    ),
    "basins": T.StructType([
        T.StructField("basin_id", _L, True),
        T.StructField("basin_nm", _S, True),
        T.StructField(
            "shape",
            T.ArrayType(T.ArrayType(T.StructType([
                T.StructField("x", _D, True), T.StructField("y", _D, True),
            ]))),
            True,
        ),
    ]),
    "lineage_cols": _schema(
        ("col_id", _L), ("stage", _S), ("owner_name", _S), ("table_name", _S),
        ("column_name", _S), ("description", _S), ("comments", _S),
    ),
    "lineage_maps": _schema(("from_id", _L), ("to_id", _L), ("comments", _S)),
}

# Tables whose size does not grow with the data set: the code dictionary and the
# basin polygons. Their row counts are checked before they are broadcast.
FIXED_TABLES = ("ref_codes", "basins")


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Treat empty strings as missing, as the operational database does.

    Only string columns change; other text is kept exactly as stored.
    """
    names = set(columns) if columns is not None else None
    out: list[str] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and (names is None or f.name in names):
            out.append(f"nullif(`{f.name}`, '') AS `{f.name}`")
        else:
            out.append(f"`{f.name}`")
    return df.selectExpr(*out)


class Sources:
    """One consistent read of the permitting extracts.

    ``cleaned=True`` applies :func:`blank_to_null` to every table, which is what
    the published layers expect; reports that show values "as stored" use the
    raw tables.
    """

    def __init__(self, spark: SparkSession, location: str, cleaned: bool = True):
        self.spark = spark
        self.location = location
        self.cleaned = cleaned
        self._cache: dict[str, DataFrame] = {}
        self._overrides: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            df = read_table(self.spark, self.location, name)
            if self.cleaned:
                df = blank_to_null(df)
            self._cache[name] = df
        return self._cache[name]

    __getitem__ = table

    def codebook(self):
        """The code dictionary prepared for decoding (size checked once)."""
        if "__codebook" not in self._cache:
            from permitmap.operators.relational import CodeBook

            self._cache["__codebook"] = CodeBook(self.table("ref_codes"))
        return self._cache["__codebook"]

    def with_table(self, name: str, df: DataFrame) -> Sources:
        """A copy of these sources in which ``name`` is replaced by ``df``."""
        other = Sources(self.spark, self.location, self.cleaned)
        stale = {name, "__codebook"} if name == "ref_codes" else {name}
        other._cache = {k: v for k, v in self._cache.items() if k not in stale}
        other._overrides = dict(self._overrides)
        other._overrides[name] = df
        return other


def load_sources(spark: SparkSession, location: str, cleaned: bool = True) -> Sources:
    return Sources(spark, location, cleaned)
