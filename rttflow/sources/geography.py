"""Geography lookup: sub-location -> care board (ICB) -> region.

The lookup is a fixed-size reference table (about a hundred rows). A care
board is identified by its short code ``icb_ref``, which is what providers
carry as their parent code; a region by ``region_ref``. Where a code repeats,
the row with the lowest ``object_id`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _first_by_object(geo: DataFrame, key: str, attrs: dict[str, str], key_as: str) -> DataFrame:
    first = F.min_by(F.struct(*[F.col(s).alias(d) for s, d in attrs.items()]), "object_id")
    return geo.groupBy(F.col(key).alias(key_as)).agg(first.alias("_f")).select(key_as, "_f.*")


def region_dimension(geo: DataFrame) -> DataFrame:
    """``region_code, region_name``: one row per ``region_ref``, name as first written."""
    return _first_by_object(geo, "region_ref", {"region_name": "region_name"}, "region_code")


def icb_region_map(geo: DataFrame) -> DataFrame:
    """``icb_code, icb_name, region_code``: one row per ``icb_ref``."""
    return _first_by_object(geo, "icb_ref", {"icb_name": "icb_name", "region_ref": "region_code"}, "icb_code")


def icb_regions(geo: DataFrame) -> DataFrame:
    """``icb_code, region_name``: each care board with the name of its region."""
    return icb_region_map(geo).join(region_dimension(geo), "region_code").select("icb_code", "region_name")


# Column names of the published sub-location lookup file and their table names.
LOOKUP_CSV_COLUMNS = {
    "SICBL26CD": "sub_location_code",
    "SICBL26CDH": "sub_location_ref",
    "SICBL26NM": "sub_location_name",
    "ICB26CD": "icb_code",
    "ICB26CDH": "icb_ref",
    "ICB26NM": "icb_name",
    "NHSER26CD": "region_code",
    "NHSER26CDH": "region_ref",
    "NHSER26NM": "region_name",
    "ObjectId": "object_id",
}


def read_geo_lookup_csv(spark, path: str) -> DataFrame:
    """Read the lookup CSV (UTF-8 with BOM, quoted commas) into the ``geo_lookup`` shape."""
    raw = spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)
    cols = []
    for src, dst in LOOKUP_CSV_COLUMNS.items():
        c = F.col(f"`{src}`")
        cols.append((c.cast("long") if dst == "object_id" else c).alias(dst))
    return raw.select(*cols)
