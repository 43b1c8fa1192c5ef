import pytest

from trendlens.plans import oracle_sql as O
from trendlens.plans import runs

from oracle_compare import compare

# sentiment shares are rounded to three places; means of them carry that precision
SENTIMENT_TOL = 1e-3

CASES = [
    ("trend_dataset", O.TREND_DATASET_SQL, 1e-9),
    ("clean_posts", O.CLEAN_POSTS_SQL, 1e-9),
    ("post_engagement", O.POST_ENGAGEMENT_SQL, 1e-9),
    ("collect_listings", O.COLLECT_LISTINGS_SQL, 1e-9),
    ("validate_posts", O.VALIDATE_POSTS_SQL, 1e-9),
    ("upsert_latest_posts", O.UPSERT_LATEST_POSTS_SQL, 1e-9),
    ("conform_posts", O.CONFORM_POSTS_SQL, 1e-9),
    ("repeated_post_urls", O.REPEATED_POST_URLS_SQL, 1e-9),
    ("conform_comments", O.CONFORM_COMMENTS_SQL, 1e-9),
    ("resolve_post_key", O.RESOLVE_POST_KEY_SQL, 1e-9),
    ("trend_comments", O.TREND_COMMENTS_SQL, 1e-9),
    ("attach_post_author", O.ATTACH_POST_AUTHOR_SQL, 1e-9),
    ("orphan_comments", O.ORPHAN_COMMENTS_SQL, 1e-9),
    ("user_activity", O.USER_ACTIVITY_SQL, 1e-9),
    ("reply_depth", O.REPLY_DEPTH_SQL, 1e-9),
    ("daily_trend_posts", O.DAILY_TREND_POSTS_SQL, 1e-9),
    ("song_artist_mentions", O.SONG_ARTIST_MENTIONS_SQL, 1e-9),
    ("graph_nodes", O.GRAPH_NODES_SQL, 1e-9),
    ("author_comment_edges", O.AUTHOR_COMMENT_EDGES_SQL, 1e-9),
    ("co_comment_edges", O.CO_COMMENT_EDGES_SQL, 1e-9),
    ("interaction_edges", O.INTERACTION_EDGES_SQL, 1e-9),
    ("graph_size", O.GRAPH_SIZE_SQL, 1e-9),
    ("score_comments", O.SCORE_COMMENTS_SQL, SENTIMENT_TOL),
    ("sentiment_dataset", O.SENTIMENT_DATASET_SQL, SENTIMENT_TOL),
    ("join_trend_sentiment", O.JOIN_TREND_SENTIMENT_SQL, SENTIMENT_TOL),
    ("coerce_numeric", O.COERCE_NUMERIC_SQL, SENTIMENT_TOL),
    ("top_songs", O.TOP_SONGS_SQL, 1e-9),
    ("top_artists", O.TOP_ARTISTS_SQL, 1e-9),
    ("keyword_frequency", O.KEYWORD_FREQUENCY_SQL, 1e-9),
    ("community_avg_score", O.COMMUNITY_AVG_SCORE_SQL, 1e-9),
    ("engagement_scatter", O.ENGAGEMENT_SCATTER_SQL, 1e-9),
    ("sentiment_histogram", O.SENTIMENT_HISTOGRAM_SQL, SENTIMENT_TOL),
    ("engagement_box_stats", O.ENGAGEMENT_BOX_STATS_SQL, 1e-9),
    ("correlation_matrix", O.CORRELATION_MATRIX_SQL, 1e-6),
    ("community_sentiment_summary", O.COMMUNITY_SENTIMENT_SUMMARY_SQL, SENTIMENT_TOL),
    ("keyword_engagement", O.KEYWORD_ENGAGEMENT_SQL, SENTIMENT_TOL),
    ("artist_sentiment", O.ARTIST_SENTIMENT_SQL, SENTIMENT_TOL),
    ("stream_trend_tagging", O.STREAM_TREND_TAGGING_SQL, 1e-9),
    ("ingest_comments_incremental", O.INGEST_COMMENTS_INCREMENTAL_SQL, 1e-9),
    ("stream_post_sentiment", O.STREAM_POST_SENTIMENT_SQL, SENTIMENT_TOL),
    ("comment_sentiment_daily", O.COMMENT_SENTIMENT_DAILY_SQL, SENTIMENT_TOL),
    ("stream_upsert_posts", O.STREAM_UPSERT_POSTS_SQL, 1e-9),
    ("stream_keyword_mentions_daily", O.STREAM_KEYWORD_MENTIONS_DAILY_SQL, 1e-9),
    ("stream_song_mentions_hourly", O.STREAM_SONG_MENTIONS_HOURLY_SQL, 1e-9),
    ("stream_comment_counts_hourly", O.STREAM_COMMENT_COUNTS_HOURLY_SQL, 1e-9),
    ("join_on_title", O.JOIN_ON_TITLE_SQL, SENTIMENT_TOL),
    ("join_on_ordinal", O.JOIN_ON_ORDINAL_SQL, SENTIMENT_TOL),
    ("conform_report_columns", O.CONFORM_REPORT_COLUMNS_SQL, 1e-9),
    ("one_hot_community", O.ONE_HOT_COMMUNITY_SQL, 1e-9),
    ("assemble_features", O.ASSEMBLE_FEATURES_SQL, SENTIMENT_TOL),
    ("sentiment_kde", O.SENTIMENT_KDE_SQL, SENTIMENT_TOL),
    ("weekly_song_chart", O.WEEKLY_SONG_CHART_SQL, 1e-9),
    ("song_spread", O.SONG_SPREAD_SQL, 1e-9),
    ("song_leaders", O.SONG_LEADERS_SQL, 1e-9),
    ("post_growth", O.POST_GROWTH_SQL, 1e-9),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, sql, tol):
    tables_dir = f"{data_root}/{scale}"
    compare(getattr(runs, name)(spark, tables_dir), tables_dir, sql, tol)
