"""Streaming jobs that score readings with a precomputed threshold or a pretrained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.columns import POWER
from meterwise.models.classifiers import fit_classifier, with_probability
from meterwise.models.logistic import LogisticClassifier
from meterwise.operators import cleaning
from meterwise.operators.features import (
    ENERGY_PROFILE,
    compute_mean_threshold,
    with_time_features,
)
from meterwise.plans import inputs
from meterwise.sources.outputs import Run
from meterwise.streaming.runner import N_BATCHES, StreamingJob


def stream_high_consumption(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Append a row to ``alerts`` for every reading above the high-consumption threshold.

    The threshold is the mean power of the readings available on the first run. Later runs reuse it.
    """
    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    threshold_run = job.prepared(
        "threshold",
        lambda run: run.write(
            "mean", compute_mean_threshold(inputs.clean(spark, data_dir))
        ),
    )
    threshold = F.lit(threshold_run.read("mean").first().threshold).cast("double")
    alerts_df = cleaning.clean(job.source("meter_readings")).filter(
        F.col(POWER) > threshold
    )
    columns = (
        "reading_id",
        "meter_id",
        "ts",
        "received_at",
        POWER,
        threshold.alias("threshold"),
    )
    read_alerts = job.append("alerts", alerts_df.select(*columns))
    job.run()
    return read_alerts()


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Append each reading's probability of high consumption to ``scores``.

    The logistic model is fitted on the readings available on the first run and saved. Every run,
    including the first, loads the saved model.
    """

    def train_model(run: Run) -> None:
        classifier = LogisticClassifier(inputCols=ENERGY_PROFILE.features)
        if model := fit_classifier(classifier, inputs.training_rows(spark, data_dir)):
            run.save_model("model", model)

    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    training_run = job.prepared("classifier", train_model)
    model = training_run.load_model("model") if training_run.has("model") else None
    readings_df = with_time_features(cleaning.clean(job.source("meter_readings")))
    scored_df = with_probability(model, readings_df).select(
        "reading_id", "meter_id", "ts", "probability"
    )
    read_scores = job.append("scores", scored_df)
    job.run()
    return read_scores()
