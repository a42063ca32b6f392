"""Sites for further offices that shorten people's way most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import postal
from postalytics.operators import people as P

_SITES = "step long, code_postal string, latitude double, longitude double, nb_people long, dist_avg double"
_AT_ONCE = 4_000_000  # distances held at a time


def _distances(lat, lon, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    return np.sqrt((lat - lats) ** 2 + (lon - lons) ** 2)


def new_office_sites(people: DataFrame, localities: DataFrame, sites: int = 10) -> DataFrame:
    """The postal codes whose places, one after another, are worth most as a further office.

    Every prefecture has an office.  Each of the ``sites`` steps opens one
    where the sum of all people's distances to their nearest office falls
    most, ties to the smallest code, and ends early where it cannot fall.
    People are counted per postal code, so however many there are, at most
    99,000 codes are shared with the tasks, which weigh the candidates.
    """
    spark = people.sparkSession
    places = P.postal_code_places(localities).select(S.CODE_POSTAL, S.LATITUDE, S.LONGITUDE)
    homes = people.groupBy(postal.zip_to_postal_code("ZipCode").alias(S.CODE_POSTAL)).agg(F.count(F.lit(1)).alias("n"))
    homes = homes.join(places, S.CODE_POSTAL).toPandas().sort_values(S.CODE_POSTAL)
    lats, lons, count = homes[S.LATITUDE].to_numpy(), homes[S.LONGITUDE].to_numpy(), homes["n"].to_numpy()
    way = np.full(len(homes), np.inf)
    for seat in P.prefectures(places):
        way = np.minimum(way, _distances(seat["lat"], seat["lon"], lats, lons))
    candidates, found = places.repartition(spark.sparkContext.defaultParallelism, S.CODE_POSTAL), []
    for step in range(1, sites + 1 if len(homes) else 1):
        shared = spark.sparkContext.broadcast((lats, lons, count, way))

        def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lats, lons, count, way = shared.value
            for batch in batches:
                points, saved = batch[[S.LATITUDE, S.LONGITUDE]].to_numpy(), []
                for some in np.array_split(points, len(points) * len(way) // _AT_ONCE + 1):
                    shorter = np.maximum(way - _distances(some[:, :1], some[:, 1:], lats, lons), 0) * count
                    saved.append(shorter.sum(axis=1))
                yield batch.assign(saved=np.concatenate(saved))

        weighed = candidates.mapInPandas(weigh, "code_postal string, latitude double, longitude double, saved double")
        best = weighed.where("saved > 0").orderBy(F.desc("saved"), S.CODE_POSTAL).first()
        shared.destroy()
        if best is None:
            break
        distance = _distances(best[S.LATITUDE], best[S.LONGITUDE], lats, lons)
        nearer = int(count[distance < way].sum())
        way = np.minimum(way, distance)
        found.append((step, best[S.CODE_POSTAL], best[S.LATITUDE], best[S.LONGITUDE], nearer, float(way @ count / count.sum())))
    return spark.createDataFrame(found, _SITES)
