"""DuckDB CTEs that implement the load rules, shared by the SQL versions of the queries."""

LOADED_CTES = """
WITH sides AS (
    SELECT match_id, period_id, team_id, period_no,
           count(*) OVER (PARTITION BY match_id, period_id) AS period_rows
    FROM src_period
    QUALIFY row_number() OVER (PARTITION BY match_id, period_id ORDER BY team_id) = 1
), plays AS (
    SELECT 'score' AS kind, * RENAME (points AS measure) FROM src_score
    UNION ALL BY NAME
    SELECT 'foul' AS kind, * RENAME (foul_count AS measure) FROM src_foul
), credited AS (
    SELECT p.*, coalesce(s.team_id, m.home_team_id) AS team_id, s.period_no, s.period_rows,
           m.match_id IS NOT NULL AS has_match, m.starts_at, m.home_team_id, m.away_team_id
    FROM plays p
    LEFT JOIN sides s ON s.match_id = p.match_id AND s.period_id = p.period_id
    LEFT JOIN src_match m ON m.match_id = p.match_id
), facts AS (
    SELECT c.*, coalesce(t.team_name, '') AS team_name
    FROM credited c JOIN src_team t USING (team_id)
    WHERE c.measure IS NOT NULL AND c.starts_at IS NOT NULL
), teams AS (
    SELECT team_id, coalesce(team_name, '') AS team_name, nullif(v.venue_name, '') AS city
    FROM src_team LEFT JOIN src_venue v USING (venue_id)
), players AS (
    SELECT player_id, coalesce(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
           jersey, age, trunc(height)::INT AS height_cm, nationality,
           nullif(team_name, '') AS current_team
    FROM src_player JOIN src_team USING (team_id)
), matches AS (
    SELECT match_id, starts_at, h.team_name AS home_team, a.team_name AS away_team,
           v.venue_name AS venue
    FROM src_match m
    LEFT JOIN src_team h ON h.team_id = m.home_team_id
    LEFT JOIN src_team a ON a.team_id = m.away_team_id
    LEFT JOIN src_venue v ON v.venue_id = m.venue_id
    WHERE starts_at IS NOT NULL
)"""

GAMES_CTES = f"""{LOADED_CTES}, games AS (
    SELECT match_id, starts_at, home_team_id, away_team_id,
           coalesce(sum(measure) FILTER (team_id = home_team_id), 0) AS home_points,
           coalesce(sum(measure) FILTER (team_id = away_team_id), 0) AS away_points
    FROM credited
    WHERE kind = 'score' AND measure IS NOT NULL AND starts_at IS NOT NULL
      AND home_team_id <> away_team_id
      AND home_team_id IN (SELECT team_id FROM src_team)
      AND away_team_id IN (SELECT team_id FROM src_team)
    GROUP BY ALL
), team_games AS (
    SELECT match_id, starts_at, home_team_id AS team_id, away_team_id AS opponent_id,
           home_points AS own, away_points AS other
    FROM games
    UNION ALL
    SELECT match_id, starts_at, away_team_id, home_team_id, away_points, home_points FROM games
)"""

REPLICATED_CTES = f"""{LOADED_CTES}, changes AS (
    SELECT DISTINCT *,
           CASE WHEN table_name = 'venue' THEN venue_id::TEXT
                WHEN table_name = 'team' THEN team_id::TEXT
                WHEN table_name = 'player' THEN player_id::TEXT
                WHEN table_name = 'match' THEN match_id::TEXT
                WHEN table_name = 'period' THEN match_id || ':' || period_id || ':' || team_id
                WHEN table_name IN ('score', 'foul') THEN id::TEXT END AS row_key,
           CASE table_name WHEN 'score' THEN points WHEN 'foul' THEN foul_count END AS measure,
           coalesce(CASE table_name WHEN 'venue' THEN venue_name <> ''
                                    WHEN 'team' THEN team_name <> ''
                                    WHEN 'player' THEN first_name <> ''
                                    WHEN 'match' THEN starts_at IS NOT NULL
                                    WHEN 'period' THEN true
                                    ELSE measure IS NOT NULL END, false) AS is_complete
    FROM cdc_changes
), images AS (
    SELECT * FROM changes WHERE op IN (2, 4) AND row_key IS NOT NULL
), last_images AS (
    SELECT * FROM images
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY lsn DESC, seq DESC) = 1
), last_valid AS (
    SELECT * FROM images WHERE is_complete
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY lsn DESC, seq DESC) = 1
), deleted AS (
    SELECT * FROM changes WHERE row_key IS NOT NULL AND (op = 1 OR op IN (2, 4) AND is_complete)
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY lsn DESC, seq DESC) = 1
        AND op = 1
), table_names AS (
    SELECT unnest(['venue', 'team', 'player', 'match', 'period', 'score', 'foul']) AS table_name
), teams_now AS (
    SELECT *, team_id NOT IN (SELECT team_id FROM deleted WHERE table_name = 'team') AS active
    FROM (SELECT team_id, team_name, nullif(city, '') AS city
          FROM last_valid WHERE table_name = 'team'
          UNION ALL
          SELECT * FROM teams
          WHERE team_id NOT IN (SELECT team_id FROM last_valid WHERE table_name = 'team'))
), matches_now AS (
    SELECT match_id, starts_at, home_team_id, away_team_id
    FROM (FROM src_match UNION ALL BY NAME FROM last_valid WHERE table_name = 'match')
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY lsn IS NULL) = 1
), sides_now AS (
    SELECT match_id, period_id, team_id, period_no
    FROM (FROM src_period UNION ALL BY NAME FROM last_valid WHERE table_name = 'period')
    QUALIFY row_number() OVER (PARTITION BY match_id, period_id
                               ORDER BY team_id, lsn IS NULL) = 1
), plays_now AS (
    SELECT kind, id, match_id, player_id, period_id, measure
    FROM (FROM plays WHERE measure IS NOT NULL
          UNION ALL BY NAME
          SELECT table_name AS kind, * FROM last_valid WHERE table_name IN ('score', 'foul'))
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY lsn IS NULL) = 1
), credited_now AS (
    SELECT p.*, coalesce(s.team_id, m.home_team_id) AS team_id, s.period_no, m.starts_at
    FROM plays_now p
    LEFT JOIN sides_now s ON s.match_id = p.match_id AND s.period_id = p.period_id
    LEFT JOIN matches_now m ON m.match_id = p.match_id
)"""

LIVE_FACTS_CTES = f"""{REPLICATED_CTES}, live AS (
    SELECT kind, id, match_id, measure
    FROM (FROM plays
          UNION ALL BY NAME
          SELECT table_name AS kind, * FROM changes
          WHERE table_name IN ('score', 'foul') AND op IN (1, 2, 4) AND id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY lsn IS NULL, lsn DESC, seq DESC) = 1
        AND op IS DISTINCT FROM 1
)"""

CHECKPOINTS_CTE = """checkpoints AS (
    SELECT * FROM control_log
    QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY id DESC) = 1
)"""
