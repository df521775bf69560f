"""Which broadband lines lose their router or decoder next month.

Examples are (line, month) pairs.  A line has a router or decoder in a month when it was
sighted in that month's first days, as many in each month, so the answer follows the dated sightings and not the device that
the history attaches to every month.  An example counts when the line had a device and is still
present next month; the label says whether a device it had is no longer seen then.
Lines that leave are no examples: that would be churn.

Features are known by the end of the month: brand, tariff text, months present so
far, snapshot days and tariff texts this month, and days on which devices were seen.

A logistic regression is trained on every transition but the last and scored
on the last one, whose true outcome is known, so the reported AUC is held-out.
The fitted model then scores the newest month, whose outcome is not yet known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineledger.functions import month_of, try_compact_date, upper_key
from lineledger.sources import workspace_root
from lineledger.sources.store import new_commit_id

CATEGORICAL = ("FAMILY", "brand_ds")
NUMERIC = (
    "HAS_CPE",
    "HAS_STB",
    "MONTHS_SO_FAR",
    "BASE_DAYS",
    "TARIFFS",
    "DECODER_DAYS",
    "ROUTER_DAYS",
)


def line_months(
    snapshots: DataFrame, qualifying: DataFrame, tv: DataFrame, routers: DataFrame, days: int = 31
) -> DataFrame:
    """One feature row per (FAMILY, PK, MES) with a non-NULL key, with what becomes of its devices next month.

    ``tv`` has FAMILY, customer_id, brand_ds, data_day_dt of decoder sightings;
    ``routers`` has FAMILY, provcode_id, data_day_dt of router sightings.  Only the first ``days`` days of each
    month count, so that a month still under way compares with whole ones.
    """
    tv, routers = (seen.where(F.dayofmonth("data_day_dt") <= days) for seen in (tv, routers))
    qualifying = qualifying.where(F.dayofmonth(try_compact_date("fecha_datos")) <= days)
    rows = snapshots.where(F.col("PK").isNotNull()).select(
        "FAMILY", "PK", "MES", "brand_ds", "customer_id", "PROVISIONING_CODE", "tariff_ds"
    )
    activity = (
        qualifying.where(F.col("PK").isNotNull())
        .groupBy("FAMILY", "PK", "MES")
        .agg(
            F.countDistinct(try_compact_date("fecha_datos")).alias("BASE_DAYS"),
            F.countDistinct("tariff_ds").alias("TARIFFS"),
        )
    )
    dec_days = (
        tv.where(F.col("customer_id").isNotNull())
        .groupBy("FAMILY", "customer_id", "brand_ds", month_of("data_day_dt").alias("MES"))
        .agg(F.countDistinct("data_day_dt").alias("DECODER_DAYS"))
    )
    router_days = (
        routers.where(F.col("provcode_id").isNotNull())
        .groupBy("FAMILY", upper_key("provcode_id").alias("code"), month_of("data_day_dt").alias("MES"))
        .agg(F.countDistinct("data_day_dt").alias("ROUTER_DAYS"))
    )
    w = Window.partitionBy("FAMILY", "PK").orderBy("MES")
    feats = (
        rows.join(activity, ["FAMILY", "PK", "MES"], "left")
        .join(dec_days, ["FAMILY", "customer_id", "brand_ds", "MES"], "left")
        .withColumn("code", upper_key("PROVISIONING_CODE"))
        .join(router_days, ["FAMILY", "code", "MES"], "left")
        .withColumn("MONTHS_SO_FAR", F.row_number().over(w).cast("double"))
    )
    feats = feats.withColumns({"cpe": F.col("ROUTER_DAYS").isNotNull(), "stb": F.col("DECODER_DAYS").isNotNull()})
    stays = F.lead("MES").over(w) == F.add_months("MES", 1)
    lost = (F.col("cpe") & ~F.lead("cpe").over(w)) | (F.col("stb") & ~F.lead("stb").over(w))
    return feats.select(
        "FAMILY", "PK", "MES", "brand_ds",
        F.coalesce("tariff_ds", F.lit("")).alias("tariff_ds"),
        F.col("cpe").cast("double").alias("HAS_CPE"),
        F.col("stb").cast("double").alias("HAS_STB"),
        "MONTHS_SO_FAR",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("BASE_DAYS", "TARIFFS", "DECODER_DAYS", "ROUTER_DAYS")],
        (F.col("cpe") | F.col("stb")).alias("has_device"),
        F.coalesce(stays, F.lit(False)).alias("has_next"),
        F.when(stays, lost.cast("double")).alias("label"),
    )


def _pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    tokens = RegexTokenizer(inputCol="tariff_ds", outputCol="tariff_tokens", pattern=r"[^\p{L}\p{N}]+")
    tariff = CountVectorizer(inputCol="tariff_tokens", outputCol="tariff_tf")
    assemble = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["tariff_tf", *NUMERIC], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, tokens, tariff, assemble, model])


def device_loss_model(examples: DataFrame, last_known: dt.date, newest: dt.date) -> DataFrame:
    """Fit on transitions before ``last_known``, report held-out AUC on it, score ``newest``.

    Returns FAMILY, PK, MES, P_LOSS (probability of losing a device next month),
    LABEL (known outcome, NULL for the newest month), SPLIT ('train', 'heldout'
    or 'score') and HELDOUT_AUC.
    """
    usable = examples.where(F.col("has_device"))
    labelled = usable.where("has_next")
    train = labelled.where(F.col("MES") < F.lit(last_known))
    heldout = labelled.where(F.col("MES") == F.lit(last_known))
    score = usable.where(F.col("MES") == F.lit(newest))
    folder = f"{workspace_root(examples.sparkSession)}/device-loss-{new_commit_id()}"
    _pipeline().fit(train).save(folder)
    # The stored model is free of its training summary.  That holds the session, which Spark can't send to tasks
    # once any job of the session has used DataFrame.observe.
    fitted = PipelineModel.load(folder)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    scored_heldout = fitted.transform(heldout)
    auc = evaluator.evaluate(scored_heldout)

    def probs(df: DataFrame, split: str, with_label: bool) -> DataFrame:
        return fitted.transform(df).select(
            "FAMILY", "PK", "MES",
            vector_to_array("probability")[1].alias("P_LOSS"),
            (F.col("label") if with_label else F.lit(None).cast("double")).alias("LABEL"),
            F.lit(split).alias("SPLIT"),
        )

    out = probs(train, "train", True).unionByName(probs(heldout, "heldout", True)).unionByName(
        probs(score, "score", False)
    )
    return out.withColumn("HELDOUT_AUC", F.lit(float(auc)))
