"""Predicting episode ratings from series, position, votes and credits.

Features are built with joins and aggregations only:

* the mean ratings of the series and of the season, each drawn towards the
  wider mean where there are few ratings, the episode's position in its season
  and the series' mean (log) votes.  An episode's own votes are no feature, as
  the episodes to predict have none;
* the mean rating of its directors' and writers' other episodes.

Priors come from a set of labelled episodes.  For an episode inside that set
its own rating is left out of every prior (leave-one-out), so training rows
see the same kind of evidence as the unrated episodes they will score.  A
gradient-boosted tree regressor from Spark ML learns the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.functions.stats import join_on_group
from episodic.operators.effects import usable_rating
from episodic.session import checkpoint_root

# Pseudo-rows of the catalogue mean added to every series mean, and of the series mean added to every season mean.
SERIES_SHRINKAGE = 0.5
SEASON_SHRINKAGE = 2.0

# An episode's own rating is missing from its priors, which gives it away where many episodes share a prior: the
# lower the prior, the higher the rating.  So the trees never see the series' and season's means, and people's means
# only with this much noise, which covers the difference that one rating makes.
NOISE = 0.2

FEATURES = ["season_no", "episode_no", "season_share", "log_votes", "director_prior",
            "writer_prior", "director_count", "writer_count"]


def valid_labels(facts: DataFrame) -> DataFrame:
    """One labelled row per rated episode whose rating is usable (1 to 10, not NaN)."""
    usable = F.col("rating").between(1.0, 10.0) & ~F.isnan("rating")
    return facts.where(usable).groupBy("episode_id", "series_id").agg(
        F.avg("rating").alias("label"),
        F.max("votes").alias("votes"))


def _leave_one_out(total: str, count: str, own: F.Column, own_count: F.Column, prior: F.Column | None = None,
                   weight: float = 0.0) -> F.Column:
    """Mean of the other labelled rows, shrunk towards ``prior`` by ``weight`` pseudo-rows."""
    rest_sum = F.coalesce(F.col(total), F.lit(0.0)) - F.coalesce(own, F.lit(0.0))
    rest_n = (F.coalesce(F.col(count), F.lit(0)) - F.coalesce(own_count, F.lit(0))).cast("double")
    if prior is None:
        return F.try_divide(rest_sum, rest_n)
    return F.try_divide(rest_sum + prior * F.lit(weight), rest_n + F.lit(weight))


def _blurred(prior: str) -> F.Column:
    """The prior above the catalogue's mean, with noise that is the same on every run; 0 without one."""
    noise = (F.pmod(F.xxhash64("episode_id", F.lit(prior)), F.lit(2001)) / 1000 - 1) * NOISE
    return F.coalesce(F.col(prior) - F.col("_g") + noise, F.lit(0.0)).alias(prior)


def _credit_prior(credits: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    pairs = credits.where(F.col("person_id") != "").select("episode_id", "person_id").distinct()
    labelled_pairs = pairs.join(labels.select("episode_id", "label"), "episode_id")
    per_person = labelled_pairs.groupBy("person_id").agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
    own = pairs.join(labels.select("episode_id", "label"), "episode_id", "left")
    prior = join_on_group(own, per_person, ["person_id"], "left").select(
        "episode_id", _leave_one_out("_s", "_n", F.col("label"),
                                     F.when(F.col("label").isNotNull(), F.lit(1))).alias("_p"))
    return prior.groupBy("episode_id").agg(F.avg("_p").alias(f"{name}_prior"),
                                           F.count(F.lit(1)).alias(f"{name}_count"))


def episode_features(episodes: DataFrame, facts: DataFrame, directors: DataFrame, writers: DataFrame,
                     labels: DataFrame) -> DataFrame:
    """Feature rows for every distinct episode; ``label`` is set for labelled ones."""
    eps = episodes.select("episode_id", "series_id", "season", "episode").distinct()
    series_sums = labels.groupBy("series_id").agg(F.sum("label").alias("_ss"), F.count(F.lit(1)).alias("_sn"))
    series_votes = (facts.where(F.col("votes") > 0).groupBy("series_id")
                    .agg(F.avg(F.log1p(F.col("votes").cast("double"))).alias("_series_log_votes")))
    series_figures = series_sums.join(series_votes, "series_id", "full")
    season_len = eps.groupBy("series_id", "season").agg(F.max("episode").alias("_season_len"))
    own = labels.select("episode_id", "label")
    season_figures = (eps.join(own, "episode_id").groupBy("series_id", "season")
                      .agg(F.sum("label").alias("_es"), F.count(F.lit(1)).alias("_en"))
                      .join(season_len.withColumnsRenamed({"series_id": "_series", "season": "_season"}),
                            F.col("series_id").eqNullSafe(F.col("_series")) & F.col("season").eqNullSafe(F.col("_season")), "right")
                      .select(F.col("_series").alias("series_id"), F.col("_season").alias("season"), "_es", "_en", "_season_len"))
    # The catalogue mean is one number, fetched as a scalar and used as a literal.
    overall = labels.agg(F.avg("label")).first()[0]
    rows = (join_on_group(join_on_group(eps, series_figures, ["series_id"], "left"), season_figures,
                          ["series_id", "season"], "left")
            .join(own, "episode_id", "left")
            .withColumn("_g", F.lit(overall if overall is not None else 5.5))
            .join(_credit_prior(directors, labels, "director"), "episode_id", "left")
            .join(_credit_prior(writers, labels, "writer"), "episode_id", "left"))
    is_labelled = F.when(F.col("label").isNotNull(), F.lit(1))
    series_prior = _leave_one_out("_ss", "_sn", F.col("label"), is_labelled, prior=F.col("_g"), weight=SERIES_SHRINKAGE)
    season_prior = _leave_one_out("_es", "_en", F.col("label"), is_labelled, prior=series_prior, weight=SEASON_SHRINKAGE)
    return rows.select(
        "episode_id", "series_id", "season", "episode", "label",
        series_prior.alias("series_prior"), season_prior.alias("season_prior"),
        F.coalesce(F.col("season").cast("double"), F.lit(-1.0)).alias("season_no"),
        F.coalesce(F.col("episode").cast("double"), F.lit(-1.0)).alias("episode_no"),
        F.coalesce(F.try_divide(F.col("episode").cast("double"), F.col("_season_len").cast("double")),
                   F.lit(-1.0)).alias("season_share"),
        F.coalesce("_series_log_votes", F.lit(-1.0)).alias("log_votes"),
        _blurred("director_prior"), _blurred("writer_prior"),
        F.coalesce(F.col("director_count"), F.lit(0)).cast("double").alias("director_count"),
        F.coalesce(F.col("writer_count"), F.lit(0)).cast("double").alias("writer_count"),
    )


def fit_rating_model(training: DataFrame, max_iter: int = 20, max_depth: int = 3, seed: int = 7) -> PipelineModel:
    """Fit the assembler and gradient-boosted trees on the residual from the season prior."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="residual", maxIter=max_iter, maxDepth=max_depth,
                       stepSize=0.1, subsamplingRate=0.8, minInstancesPerNode=20, seed=seed)
    labelled = training.where(F.col("label").isNotNull()).withColumn(
        "residual", F.col("label") - F.col("season_prior"))
    return Pipeline(stages=[assembler, gbt]).fit(labelled)


@dataclass
class RatingModel:
    model: PipelineModel
    features: DataFrame

    def score(self, rows: DataFrame) -> DataFrame:
        """Predicted ratings (clipped to 1..10) for feature rows."""
        scored = self.model.transform(rows)
        return scored.select("series_id", "episode_id", "season", "episode",
                             F.greatest(F.lit(1.0), F.least(F.lit(10.0), F.col("season_prior") + F.col("prediction")))
                             .alias("predicted_rating"))


def train_rating_model(episodes: DataFrame, facts: DataFrame, directors: DataFrame, writers: DataFrame,
                       labels: DataFrame | None = None) -> RatingModel:
    """Fit on ``labels`` (default: every usable rating) and keep the feature rows."""
    labels = labels if labels is not None else valid_labels(facts)
    # Fitting reads the features many times and scoring once more, so they are worked out once.
    checkpoint_root(facts.sparkSession)
    features = episode_features(episodes, facts, directors, writers, labels).checkpoint(eager=True)
    return RatingModel(fit_rating_model(features), features)


def predict_unrated(episodes: DataFrame, facts: DataFrame, directors: DataFrame, writers: DataFrame,
                    ratings: DataFrame) -> DataFrame:
    """Predicted ratings of the episodes that have no rating line."""
    trained = train_rating_model(episodes, facts, directors, writers)
    unrated = trained.features.join(ratings.select("episode_id").distinct(), "episode_id", "left_anti")
    return trained.score(unrated)


def prediction_scores(episodes: DataFrame, facts: DataFrame, directors: DataFrame, writers: DataFrame,
                      held_out: F.Column) -> DataFrame:
    """Error of the model on held-out facts, by how many ratings of the series it learnt from.

    Rows for which ``held_out`` is true are kept from the model altogether, their
    votes too.  The baseline predicts the series' mean training rating, or the
    mean of all where the series has none.  Repeated rows count each.

    Returns band ('0', '1-9', '10-99' or '100+' training rows), episode_count,
    baseline_rmse, model_rmse and mean_prediction, for bands with held-out rows.
    """
    usable = facts.where(usable_rating())
    training, hidden = usable.where(~held_out), usable.where(held_out)
    trained = train_rating_model(episodes, training, directors, writers)
    predicted = trained.score(trained.features).groupBy("episode_id").agg(F.first("predicted_rating").alias("predicted"))
    means = training.groupBy("series_id").agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
    overall = training.agg(F.avg("rating")).first()[0]
    n = F.coalesce("n", F.lit(0))
    band = F.when(n == 0, "0").when(n < 10, "1-9").when(n < 100, "10-99").otherwise("100+")
    scored = (join_on_group(hidden, means, ["series_id"], "left").join(predicted, "episode_id")
              .select(band.alias("band"), "rating", "predicted", F.coalesce("mean", F.lit(overall)).alias("mean")))

    def rmse(guess: str) -> F.Column:
        return F.sqrt(F.avg((F.col(guess) - F.col("rating")) ** 2))

    return scored.groupBy("band").agg(
        F.count("*").alias("episode_count"), rmse("mean").alias("baseline_rmse"), rmse("predicted").alias("model_rmse"),
        F.avg("predicted").alias("mean_prediction"))
