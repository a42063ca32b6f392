"""Column names and schemas of the locality tables."""

from pyspark.sql import types as T

# Raw postal file columns, in file order.
CODE_INSEE = "code_commune_insee"
NAME = "nom_de_la_commune"
CODE_POSTAL = "code_postal"
LINE_5 = "ligne_5"
ROUTING_LABEL = "libelle_d_acheminement"
GPS = "coordonnees_gps"

RAW_COLUMNS = [CODE_INSEE, NAME, CODE_POSTAL, LINE_5, ROUTING_LABEL, GPS]

# Derived columns.
DEPARTMENT = "departement"
LATITUDE = "latitude"
LONGITUDE = "longitude"
SEAT_GPS = "geoloc_prefecture"
DISTANCE = "distance"
COUNT = "nb_localites"

# Columns kept by the cleaning projection, in output order.
CLEAN_COLUMNS = [CODE_POSTAL, CODE_INSEE, NAME, GPS]

# Entry key of the change feed: identifies one routing entry.
ENTRY_KEY = [CODE_INSEE, CODE_POSTAL, LINE_5]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField(DEPARTMENT, T.StringType(), True),
        T.StructField(COUNT, T.LongType(), True),
    ]
)

STATS_SCHEMA = T.StructType(
    [
        T.StructField(DEPARTMENT, T.StringType(), True),
        T.StructField("dist_mean", T.DoubleType(), True),
        T.StructField("dist_avg", T.DoubleType(), True),
    ]
)

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("FirstName", T.StringType(), True),
        T.StructField("LastName", T.StringType(), True),
        T.StructField("Age", T.LongType(), True),
        T.StructField("ZipCode", T.LongType(), True),
    ]
)

CHANGE_COLUMNS = [
    "change_id",
    "delivery_id",
    "delivered_at",
    "changed_at",
    "change_type",
] + RAW_COLUMNS

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("change_type", T.StringType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
)
