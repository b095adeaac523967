"""Free-text cities to the location hierarchy."""

from pyspark.sql import functions as F

from lintas.functions.locations import normalized_location


def test_city_rules(spark):
    cities = [None, "", " bandung ", "Kota Bandung", "Kab. BDG", "Kotabaru", "\tSURABAYA ", "Jakarta",
              "Medan"]
    df = spark.createDataFrame([(c,) for c in cities], "c string")
    got = {r.c: r.l for r in df.select("c", normalized_location(F.col("c")).alias("l")).collect()}
    assert got[None].city_kabupaten == "Kota Unknown" and got[None].province == "Unknown"
    assert got[""].city_kabupaten == "Kota Unknown"
    assert tuple(got[" bandung "]) == ("Jawa Barat", "Kota Bandung", "Coblong", "Dago")
    assert tuple(got["Kota Bandung"]) == ("Jawa Barat", "Kota Bandung", "Unknown", "Unknown")
    assert tuple(got["Kab. BDG"]) == ("Jawa Barat", "Kota Kab. BDG", "Unknown", "Unknown")
    assert got["Kotabaru"].city_kabupaten == "Kota Kotabaru"
    assert tuple(got["\tSURABAYA "]) == ("Jawa Timur", "Kota Surabaya", "Gubeng", "Gubeng")
    assert got["Jakarta"].province == "DKI Jakarta"
    assert tuple(got["Medan"]) == ("Unknown", "Kota Medan", "Unknown", "Unknown")
