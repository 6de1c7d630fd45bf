"""Key columns shared by all jobs."""

LEAGUE_WEEK = ["league_id", "season", "week_no"]
# Playoff week numbers restart at 1, so the crawl week key also needs the playoffs flag.
CRAWL_WEEK = [*LEAGUE_WEEK, "playoffs"]
SITE_WEEK = ["site", *CRAWL_WEEK]
PAGE = [*SITE_WEEK, "url"]
GAME = [*LEAGUE_WEEK, "game_id"]
PLAYER_GAME = [*GAME, "player_id"]
# Projection sites have no player IDs, so players are keyed by normalized name and club.
PLAYER_WEEK = [*LEAGUE_WEEK, "name_key", "club"]

CRAWL_WEEK_SCHEMA = "league_id bigint, season int, week_no int, playoffs boolean"
PLAYER_WEEK_SCHEMA = (
    "league_id bigint, season int, week_no int, name_key string, club string"
)

# Sort keys, oldest to newest. The ID breaks timestamp ties.
FETCH_ORDER = ["fetched_at", "page_id"]
SCRAPE_ORDER = ["scraped_at", "row_id"]

# Columns used for data skipping during scans, coarsest first.
SCAN_ORDER = ["season", "week_no", "league_id"]
