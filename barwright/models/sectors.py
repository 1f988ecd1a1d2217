"""Sector prediction from descriptions, for symbols without an industry code."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.snapshots import sector_from_sic_code
from barwright.session import checkpoint_frame

# Size of the hashed feature space. The model holds one weight per sector and feature.
NUM_FEATURES = 2**15

# Descriptions whose length is a multiple of this are held out, so duplicates share a split.
HOLDOUT_MODULUS = 5


def predict_sectors(profiles: DataFrame) -> DataFrame:
    """Predict a sector for every symbol with a description, using a bag of words of the full text.

    `split` is 'train' for training rows, 'test' for rows held out for evaluation, and 'unlabelled'
    for rows without an industry code.
    """
    split = (
        F.when(F.isnull("sic_code"), "unlabelled")
        .when(F.length("description") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    words = F.split(F.lower("description"), r"\P{L}+")
    documents = checkpoint_frame(
        profiles.filter("description != ''").select(
            "ticker",
            split.alias("split"),
            sector_from_sic_code(F.col("sic_code")).alias("sector"),
            words.alias("words"),
        )
    )
    train_df = documents.filter("split = 'train'")
    # A stored industry code fits in 16 bits, so at most 656 sectors are collected.
    sectors = sorted(
        row.sector for row in train_df.select("sector").distinct().collect()
    )
    if not sectors:
        return documents.drop("words").withColumn(
            "predicted_sector", F.lit(None).cast("int")
        )

    label = F.array_position(F.lit(sectors), F.col("sector")) - 1
    model = _build_classifier().fit(train_df.withColumn("label", label))
    predicted_sector = F.get(F.lit(sectors), F.col("prediction").cast("int")).alias(
        "predicted_sector"
    )
    return model.transform(documents).select(
        "ticker", "split", "sector", predicted_sector
    )


def _build_classifier() -> Pipeline:
    """Build a complement naive Bayes pipeline on L2-normalized TF-IDF (Rennie et al., 2003).

    Unlike plain naive Bayes, it is robust to class imbalance and to a few very long documents.
    """
    return Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="counts", numFeatures=NUM_FEATURES),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            NaiveBayes(modelType="complement"),
        ]
    )
