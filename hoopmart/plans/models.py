"""Spark ML models trained on match history."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from hoopmart.operators.joins import Lookup, lookup
from hoopmart.plans.statistics import team_games
from hoopmart.sources.scratch import materialize

STYLES = 4
MIN_SHOTS = 10

# Smooth each team's form with a prior of this many draws so that a few results can't dominate.
_PRIOR_GAMES = 4
_POINTS_BY_SHARE_COLUMN = {"share_one": 1, "share_two": 2, "share_three": 3}


def with_form_features(games: DataFrame) -> DataFrame:
    """Return each game with a `home_won` label and home form minus away form as `features`.

    Form is a team's mean margin, normalized by total points scored, over its games on earlier days.
    This prevents leakage from a game's own or later results and limits the effect of outliers.
    """
    games = materialize(games)
    margin = (
        "(points_for - points_against) / (abs(points_for) + abs(points_against) + 1)"
    )
    window = """OVER (PARTITION BY team_id ORDER BY day
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    form = (
        team_games(games)
        .groupBy("team_id", expr("date(starts_at) AS day"))
        .agg(expr("count(*) AS games"), expr(f"sum({margin}) AS margins"))
        .selectExpr(
            "team_id",
            "day",
            f"coalesce(sum(margins) {window} / (sum(games) {window} + {_PRIOR_GAMES}), 0)",
        )
    )
    form_lookups = (
        Lookup(
            form.toDF(f"{side}_team_id", "day", f"{side}_form"),
            [f"{side}_team_id", "day"],
        )
        for side in ("home", "away")
    )
    examples = lookup(
        games.selectExpr("*", "date(starts_at) AS day"), *form_lookups
    ).selectExpr(
        "match_id",
        "starts_at",
        "home_points > away_points AS home_won",
        "array(home_form - away_form) AS features",
    )
    return materialize(examples)


def fit_winner_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a home win classifier on `with_form_features` output. The intercept is home advantage."""
    # One win and one loss between equal teams keep the fit finite on small or single-class data.
    prior = examples.sparkSession.sql(
        "SELECT explode(array(true, false)) AS home_won, array(0D) AS features"
    )
    training = examples.select(*prior.columns).union(prior)
    return LogisticRegression(regParam=0.001, tol=1e-5, family="binomial").fit(
        training.select(expr("double(home_won) AS label"), _as_vector("features"))
    )


def predict_winners(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return `home_win_prob` and the actual outcome for each game from `with_form_features`."""
    predictions = model.transform(
        examples.select("match_id", "home_won", _as_vector("features"))
    )
    home_win_prob = vector_to_array(col("probability"))[1].alias("home_win_prob")
    return predictions.select("match_id", "home_won", home_win_prob)


def cluster_scoring_styles(
    scores: DataFrame, num_clusters: int = STYLES, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Cluster players by their shares of baskets worth one, two and three points, with k-means."""
    shares = (
        expr(f"avg(int(points = {points})) AS {name}")
        for name, points in _POINTS_BY_SHARE_COLUMN.items()
    )
    players = materialize(
        scores.filter("player_id IS NOT NULL AND points BETWEEN 1 AND 3")
        .groupBy("player_id")
        .agg(expr("count(*) AS shots"), *shares)
        .filter(f"shots >= {min_shots}")
    )
    if players.isEmpty():
        return players.selectExpr("*", "int(NULL) AS style")
    features = players.withColumn(
        "features", array_to_vector(array(*_POINTS_BY_SHARE_COLUMN))
    )
    model = KMeans(k=num_clusters, seed=1, tol=1e-3, predictionCol="style").fit(
        features
    )
    return model.transform(features).drop("features")


def _as_vector(column: str) -> Column:
    return array_to_vector(col(column)).alias(column)
