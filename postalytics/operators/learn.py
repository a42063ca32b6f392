"""Models of where departments lie: clustering, classification, suspect codes.

Training and scoring run on Spark ML or on native expressions.  Department
centres stay a table, however many labels dirty postal codes produce.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import geo, postal
from postalytics.operators import spatial
from postalytics.operators.quantiles import group_quantile
from postalytics.runtime import bounded_broadcast, materialize

LAT, LON = S.LATITUDE, S.LONGITUDE

# A random forest keeps counts per class in every node.  Beyond this many labels (departments
# number about a hundred) only the nearest-centre model is fitted.
FOREST_LABELS = 500
# Quantiles of each coordinate that a forest tells apart, and about how many points it is fitted on, in so many tasks.
FOREST_BINS = 32
FOREST_POINTS = 200_000
FOREST_TASKS = 8

# Up to this many centres are compared with every row.
FEW_CENTRES = 500

# Rows whose points one task holds while k-means goes over them again and again.
CLUSTER_ROWS = 500_000


def labelled_rows(df: DataFrame) -> DataFrame:
    """Located rows labelled with their department under the corrected ranges."""
    rows = spatial.located(df).withColumn(
        S.DEPARTMENT, postal.department(S.CODE_POSTAL, postal.CORRECTED_CORSICA_RANGES)
    )
    return rows.where(F.col(S.DEPARTMENT).isNotNull())


def kmeans_clusters(
    df: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 30, task_rows: int = CLUSTER_ROWS
) -> DataFrame:
    """Every located row with ``cluster``, one of ``k`` geographic groups.

    K-means is fitted on distinct points weighted by their row counts, which
    is equivalent to fitting on all rows but cheaper, then applied to rows.
    The number of tasks follows the table, at most about ``task_rows`` each.
    """
    points = spatial.weighted_points(df).withColumnRenamed("lat", LAT).withColumnRenamed("lon", LON)
    parts = -(-df.count() // task_rows)
    if parts > 1:
        points = points.repartition(parts, LAT, LON)
    assembler = VectorAssembler(inputCols=[LAT, LON], outputCol="_features")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", weightCol="w").fit(
        assembler.transform(points)
    )
    rows = assembler.transform(spatial.located(df))
    out = model.setPredictionCol("cluster").transform(rows)
    return out.select(*S.RAW_COLUMNS, LAT, LON, F.col("cluster").cast("int"))


def fit_centres(rows: DataFrame, label_col: str, how: str = "mean") -> DataFrame:
    """Per label, its mean (or lower-median) point: ``label``, ``clat``, ``clon``."""
    if how == "mean":
        centres = rows.groupBy(label_col).agg(F.avg(LAT).alias("clat"), F.avg(LON).alias("clon"))
    else:
        mlat = group_quantile(rows, [label_col], LAT, 0.5, name="clat")
        mlon = group_quantile(rows, [label_col], LON, 0.5, name="clon").withColumnRenamed(label_col, "_l2")
        centres = mlat.join(mlon, mlat[label_col] == mlon["_l2"])
    return materialize(centres.select(F.col(label_col).alias("label"), "clat", "clon"))


def nearest_centre_predictions(df: DataFrame, centres: DataFrame, out_col: str = "predicted") -> DataFrame:
    """Append the label of the centre nearest to each located row, however many centres there are.

    Every row is compared with up to ``FEW_CENTRES`` centres; more are searched on grids.
    """
    few = centres.limit(FEW_CENTRES + 1).collect()
    if 0 < len(few) <= FEW_CENTRES:
        few.sort(key=lambda c: c["label"])  # ties go to the smallest label
        labels = np.array([c["label"] for c in few], object)
        clat, clon = (np.array([c[name] for c in few]) for name in ("clat", "clon"))

        @F.pandas_udf("string")
        def nearest(lat: pd.Series, lon: pd.Series) -> pd.Series:
            dlat, dlon = lat.to_numpy()[:, None] - clat, lon.to_numpy()[:, None] - clon
            return pd.Series(labels[np.argmin(dlat * dlat + dlon * dlon, axis=1)])

        return df.withColumn(out_col, nearest(LAT, LON))
    near = spatial.nearest_centres(df.select(F.col(LAT).alias("lat"), F.col(LON).alias("lon")), centres)
    near = materialize(near.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.col("label").alias(out_col)))
    return df.join(near, (df[LAT] == near["_lat"]) & (df[LON] == near["_lon"])).drop("_lat", "_lon")


def training_points(cells: DataFrame, most: int) -> DataFrame:
    """Counted rows as points for a forest: each of the ``trained`` rows of a cell, or equal groups of them.

    A forest draws its points at random for every tree.  A cell therefore
    gives one point per row as long as all cells have at most ``most`` rows.
    Beyond that a point stands for several rows and has their number as its
    weight ``w``; there are at most ``most`` points and one more per cell.
    """
    total = cells.agg(F.sum("trained")).first()[0] or 0
    points = F.ceil(F.col("trained") / max(1.0, total / most))
    return cells.where("trained > 0").withColumn("w", F.col("trained") / points).withColumn(
        "_point", F.explode(F.sequence(F.lit(1), points))
    ).drop("_point")


def classify_departments(
    df: DataFrame, num_trees: int = 20, max_depth: int = 12, seed: int = 11, forest_points: int = FOREST_POINTS
) -> DataFrame:
    """Predict each labelled row's department from its coordinates.

    A random forest over (latitude, longitude) is fitted on four fifths of
    the labelled rows and compared, on the held-out fifth, with a
    nearest-department-centre model; the more accurate one scores every
    labelled row.  With more than ``FOREST_LABELS`` labels the nearest centre
    decides alone.

    A forest tells coordinates apart only by the quantiles between which they
    lie.  With more than ``forest_points`` rows these are counted per such
    cell and label, so the forest's work does not grow with the table, and
    each cell is scored once.
    """
    rows = materialize(labelled_rows(df))
    columns = [*S.RAW_COLUMNS, S.DEPARTMENT, "predicted"]
    centres = fit_centres(rows, S.DEPARTMENT)
    if centres.count() > FOREST_LABELS:
        return nearest_centre_predictions(rows, centres).select(*columns)
    counted = rows.count() > forest_points
    train, held = (rows.select(S.DEPARTMENT, LAT, LON) if counted else rows).randomSplit([0.8, 0.2], seed=seed)
    place, points = [LAT, LON], train.withColumn("w", F.lit(1.0))
    if counted:
        place = ["_lat", "_lon"]
        quantiles = QuantileDiscretizer(
            numBuckets=FOREST_BINS, inputCols=[LAT, LON], outputCols=place, relativeError=0.001, handleInvalid="keep"
        ).fit(train)
        cells = materialize(quantiles.transform(train).groupBy(*place, S.DEPARTMENT).agg(F.count("*").alias("trained")))
        points = materialize(training_points(cells, forest_points).repartition(FOREST_TASKS))
    indexer = StringIndexer(inputCol=S.DEPARTMENT, outputCol="_label", handleInvalid="keep").fit(points)
    assembler = VectorAssembler(inputCols=place, outputCol="_features")
    rf = RandomForestClassifier(
        labelCol="_label", featuresCol="_features", weightCol="w", numTrees=num_trees, maxDepth=max_depth, maxBins=FOREST_BINS,
        seed=seed, predictionCol="_pred", rawPredictionCol="_raw", probabilityCol="_prob",
    )
    back = IndexToString(inputCol="_pred", outputCol="predicted", labels=indexer.labels)
    forest = Pipeline(stages=[indexer, assembler, rf, back]).fit(points)
    predict = forest.transform
    if counted:
        bins = df.sparkSession.range(FOREST_BINS + 1).select(F.col("id").cast("double"))  # the last is for NaN
        every = bins.toDF("_lat").crossJoin(bins.toDF("_lon"))
        scores = F.broadcast(materialize(forest.transform(every).select(*place, "predicted")))

        def predict(table: DataFrame) -> DataFrame:
            return quantiles.transform(table).join(scores, place)

    def accuracy(pred: DataFrame) -> float:
        r = pred.agg(F.avg((F.col("predicted") == F.col(S.DEPARTMENT)).cast("double"))).first()[0]
        return r or 0.0

    rf_acc = accuracy(predict(held))
    nc_acc = accuracy(nearest_centre_predictions(held, fit_centres(train, S.DEPARTMENT)))
    if rf_acc >= nc_acc:
        scored = predict(rows)
    else:
        scored = nearest_centre_predictions(rows, centres)
    return scored.select(*columns)


def suspect_postal_codes(df: DataFrame, factor: float = 3.0, min_offset: float = 0.5) -> DataFrame:
    """Located rows whose postal code probably names the wrong department.

    The model places each department at the lower-median point of its rows
    and measures its spread as the median distance to that point.  A row
    is suspect when it lies more than ``factor`` spreads (and at least
    ``min_offset`` degrees) from its own department's point and nearer to
    another department's point.
    """
    rows = materialize(labelled_rows(df))
    centres = fit_centres(rows, S.DEPARTMENT, how="median")
    table = bounded_broadcast(centres, materialized=True)
    own = rows.join(table, rows[S.DEPARTMENT] == table["label"]).withColumn(
        "offset", geo.planar_distance(LAT, LON, "clat", "clon")
    )
    spread = group_quantile(own, [S.DEPARTMENT], "offset", 0.5, name="spread").withColumnRenamed(
        S.DEPARTMENT, "_s_dept"
    )
    spread = bounded_broadcast(spread)
    scored = own.join(spread, own[S.DEPARTMENT] == spread["_s_dept"])
    # Few rows lie that far out; only these are compared with other departments.
    far = materialize(scored.where(F.col("offset") > F.greatest(F.col("spread") * factor, F.lit(min_offset))))
    likely = nearest_centre_predictions(far, centres, "likely_departement")
    return likely.where(F.col("likely_departement") != F.col(S.DEPARTMENT)).select(
        *S.RAW_COLUMNS, S.DEPARTMENT, "likely_departement", "offset", "spread"
    )
