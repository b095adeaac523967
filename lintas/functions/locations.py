"""Free-text city names to a province / city / district / subdistrict hierarchy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import chain_when

# Known cities (stripped, upper-cased) and their province, city/regency, district, subdistrict.
KNOWN_CITIES = {
    "BANDUNG": ("Jawa Barat", "Kota Bandung", "Coblong", "Dago"),
    "JAKARTA": ("DKI Jakarta", "Kota Jakarta Selatan", "Kebayoran Baru", "Selong"),
    "SURABAYA": ("Jawa Timur", "Kota Surabaya", "Gubeng", "Gubeng"),
}
UNKNOWN = "Unknown"
LEVELS = ("province", "city_kabupaten", "district_kecamatan", "subdistrict_kelurahan")


def normalized_location(raw_city: Column) -> Column:
    """struct(province, city_kabupaten, district_kecamatan, subdistrict_kelurahan)."""
    text = F.when(raw_city.isNull() | (raw_city == ""), F.lit(UNKNOWN)).otherwise(raw_city)
    m = F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
    words = F.split(m, r"(?U)\s+")
    other_province = F.when(m.contains("BDG") | m.contains("BANDUNG"), F.lit("Jawa Barat")) \
        .otherwise(F.lit(UNKNOWN))
    other_city = F.when(F.array_contains(words, "KOTA"), text).otherwise(F.concat(F.lit("Kota "), text))
    fallback = (other_province, other_city, F.lit(UNKNOWN), F.lit(UNKNOWN))
    fields = []
    for i, level in enumerate(LEVELS):
        pairs = [(m == name, F.lit(values[i])) for name, values in KNOWN_CITIES.items()]
        fields.append(chain_when(pairs, fallback[i]).alias(level))
    return F.struct(*fields)
