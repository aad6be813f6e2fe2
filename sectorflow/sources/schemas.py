"""Declared schemas of every input and cleaned table.

Inputs are always read with these schemas, never inferred: inference would
read product codes such as ``0101.30`` as numbers and lose leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Cleaned trade: one row per flow, year, partner and HS6 product.
TRADE = _struct(
    ("indicator", S), ("year", L), ("partner_name", S), ("product_code", S), ("value", D)
)

# A rate schedule: ``partner_name`` WORLD applies to every partner.
TARIFFS = _struct(("indicator", S), ("partner_name", S), ("product_code", S), ("value", D))
TARIFF_COLUMNS = ("indicator", "partner_name", "product_code", "value")

# HS6-to-CPC correspondence, many-to-many.
CONCORDANCE = _struct(("hs6", S), ("cpc", S))

# Sector mappings: the CPC prefixes each sector claims, in file order.
SECTOR_MAPS = _struct(
    ("map_id", S), ("sector_pos", I), ("sam", S), ("cpc_prefixes", T.ArrayType(S))
)

# Deployed end-use code lists.
END_USE_LISTS = _struct(("category", S), ("hs6_codes", T.ArrayType(S)))

# End-use categories and the BEC codes they list, in file order.
USE_CATEGORIES = _struct(("category", S), ("category_pos", I), ("bec4_codes", T.ArrayType(S)))

# Raw deliveries: every text column stays text.
TRADE_EXTRACT = _struct(
    ("line_id", L), ("trd_desc_en", S), ("trd_yr", S), ("country_desc_en", S),
    ("commodtiy_code", S), ("commodity_desc_en", S), ("port_desc_en", S), ("value_sr", S),
    ("extract_ts", T.TimestampType()),
)
BOUND_TARIFF_LINES = _struct(("product_code", S), ("value", D), ("line_note", S))
HS_CPC_LINES = _struct(("hs_2017", S), ("cpc_ver_21", S))
HS_BEC_LINES = _struct(("hs17", S), ("bec4", S), ("sitc4", S))

# Sector-level result rows and their nested document form.
SECTOR_ROWS = _struct(
    ("indicator", S), ("year", L), ("partner_name", S), ("sam", S),
    ("trade_value", D), ("tariff", D),
)

# Input tables by their file name in a tables folder.
INPUTS: dict[str, T.StructType] = {
    "trade_flows": TRADE,
    "tariff_schedule": TARIFFS,
    "hs_cpc_links": CONCORDANCE,
    "sector_maps": SECTOR_MAPS,
    "activity_maps": SECTOR_MAPS,
    "end_use_lists": END_USE_LISTS,
    "use_categories": USE_CATEGORIES,
    "trade_extract": TRADE_EXTRACT,
    "bound_tariff_lines": BOUND_TARIFF_LINES,
    "bound_tariff_update": BOUND_TARIFF_LINES,
    "hs_cpc_lines": HS_CPC_LINES,
    "hs_bec_lines": HS_BEC_LINES,
}
