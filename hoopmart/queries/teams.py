"""Graph analyses, ratings and ML models for teams and players."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.times import TimestampLike, timestamp
from hoopmart.plans import models, team_graphs
from hoopmart.plans.history import get_row_versions
from hoopmart.plans.statistics import games
from hoopmart.queries.inputs import build_source_star
from hoopmart.sources.catalog import SCORE, TEAM
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.scratch import new_scratch_path

TRAINING_ENDS_AT = datetime(2025, 7, 1)


def team_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams that have ever shared a name, directly or transitively.

    Reports use the team name as a join key, so they can conflate these teams' statistics.
    """
    source = ScoreboardFolder(spark, data_dir)
    return team_graphs.group_teams_by_shared_name(
        get_row_versions(source, source.changes(), TEAM)
    )


TEAM_NAME_GROUPS_SQL = """
WITH RECURSIVE bearers AS (
    SELECT team_id, nullif(team_name, '') AS team_name FROM src_team
    UNION
    SELECT team_id, nullif(team_name, '') FROM cdc_changes
    WHERE table_name = 'team' AND op IN (2, 4) AND team_id IS NOT NULL
), reached(team_id, other) AS (
    SELECT team_id, team_id FROM bearers
    UNION
    SELECT r.team_id, b.team_id
    FROM reached r JOIN bearers a ON a.team_id = r.other JOIN bearers b USING (team_name)
)
SELECT r.team_id, min(other) AS group_id, count(DISTINCT other) AS group_teams,
       count(DISTINCT team_name) AS group_names
FROM reached r JOIN bearers b ON b.team_id = r.other GROUP BY r.team_id
"""


def competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into the connected components of each season's match graph.

    No load populates a match's tournament, so it is inferred from which teams play each other.
    """
    return team_graphs.group_teams_by_competition(build_source_star(spark, data_dir))


COMPETITION_GROUPS_SQL = """
WITH RECURSIVE fixtures AS (
    SELECT year(starts_at)::INT AS season, home_team_id, away_team_id FROM src_match
    WHERE starts_at IS NOT NULL AND home_team_id <> away_team_id
      AND home_team_id IN (SELECT team_id FROM src_team)
      AND away_team_id IN (SELECT team_id FROM src_team)
), links(season, team_id, other) AS (
    FROM fixtures UNION SELECT season, away_team_id, home_team_id FROM fixtures
), reached(season, team_id, lowest) AS (
    SELECT season, team_id, team_id FROM links
    UNION
    SELECT season, other, lowest FROM reached JOIN links USING (season, team_id)
    WHERE lowest < other
), members AS (
    SELECT season, team_id, min(lowest) AS group_id,
           (SELECT count(*) FROM fixtures f WHERE f.season = r.season AND home_team_id = r.team_id)
               AS home_matches
    FROM reached r GROUP BY season, team_id
)
SELECT season, team_id, group_id, count(*) OVER whole_group AS group_teams,
       (sum(home_matches) OVER whole_group)::BIGINT AS group_matches
FROM members WINDOW whole_group AS (PARTITION BY season, group_id)
"""


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team by its results and strength of schedule.

    Win rate alone overrates teams in weak leagues, so the rating gives equal weight to a team's
    win rate and the mean rating of its opponents.
    """
    return team_graphs.compute_strength_ratings(
        games(build_source_star(spark, data_dir))
    )


def predict_match_winner(
    spark: SparkSession,
    data_dir: str,
    training_ends_at: TimestampLike = TRAINING_ENDS_AT,
) -> DataFrame:
    """Fit and save a model on games before the cutoff; predict home win probability for the rest.

    The model is a logistic regression on the difference in team form, computed only from games on
    previous days. The output includes the actual outcome so the model can be evaluated.
    """
    features = models.with_form_features(games(build_source_star(spark, data_dir)))
    is_training = f"starts_at < {timestamp(training_ends_at)}"
    model = models.fit_winner_model(features.filter(is_training))
    model.save(new_scratch_path(spark, "winner-model"))
    return models.predict_winners(model, features.filter(f"NOT {is_training}"))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular scorer's mix of basket types and scoring style cluster.

    This helps scouts find similar scorers. The four clusters are learned with k-means, so their
    IDs are arbitrary.
    """
    return models.cluster_scoring_styles(ScoreboardFolder(spark, data_dir).read(SCORE))
