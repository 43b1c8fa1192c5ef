"""One runner per job: each takes a session and a folder of input tables and returns a DataFrame.

Runners that have stage tables to write write them to a fresh folder under the session's output
root (``trendlens.output.dir``, else a folder under ``spark.checkpoint.dir``) and return the
table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import graph as G
from trendlens.operators import joins as J
from trendlens.operators import reports as R
from trendlens.operators import songs as SO
from trendlens.operators.sentiment import score_comments as _score_comments
from trendlens.plans import influencers as I
from trendlens.plans import reports as RP
from trendlens.plans import sentiment as S
from trendlens.plans import trends as TR
from trendlens.session import cut_lineage, new_run_dir
from trendlens.sources import comments as C
from trendlens.sources import posts as P
from trendlens.sources.tables import Tables


# ---- posts -------------------------------------------------------------------------------------

def collect_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the raw post table from the latest listing of each default community and write it."""
    out = new_run_dir(spark, "raw_posts")
    P.collect_listings(Tables(spark, tables_dir).posts()).write.parquet(out)
    return spark.read.parquet(out)


def validate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every listing record; accepted and quarantined records are written apart."""
    from trendlens.plans.quality import write_validated_posts
    posts = Tables(spark, tables_dir).posts()
    paths = write_validated_posts(posts, new_run_dir(spark, "validated_posts"))
    return spark.read.parquet(paths["validity"])


def upsert_latest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every listing snapshot into a persistent current-posts table and return it."""
    from trendlens.plans.current import read_current_posts, upsert_posts
    path = new_run_dir(spark, "current_posts")
    upsert_posts(Tables(spark, tables_dir).posts(), path)
    return read_current_posts(spark, path)


def conform_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.conform_posts(Tables(spark, tables_dir).posts())


def repeated_post_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.activity import repeated_post_urls as run
    return run(Tables(spark, tables_dir).posts())


def post_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.post_engagement(Tables(spark, tables_dir).posts())


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of every current post; the cleaned_posts stage table is written."""
    out = new_run_dir(spark, "cleaned_posts")
    TR.cleaned_posts(Tables(spark, tables_dir).posts()).write.parquet(out)
    return spark.read.parquet(out).select("post_id", "full_text", "clean_text", "song", "artist")


def trend_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleaned_posts and the trend table; return the trend table."""
    out = new_run_dir(spark, "trend_dataset")
    cleaned = TR.cleaned_posts(Tables(spark, tables_dir).posts())
    cleaned.write.parquet(f"{out}/cleaned_posts")
    saved = spark.read.parquet(f"{out}/cleaned_posts")
    TR.trend_dataset_from_cleaned(saved).write.parquet(f"{out}/trend")
    return spark.read.parquet(f"{out}/trend")


def stage_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trend table as header CSV, then read it back as text."""
    from trendlens.sources.stage_io import csv_round_trip
    trend = TR.trend_dataset(Tables(spark, tables_dir).posts())
    return csv_round_trip(trend, new_run_dir(spark, "trend_csv"))


# ---- lazy building blocks shared by the runners --------------------------------------------------

def _trend(t: Tables, columns: list[str] | None = None) -> DataFrame:
    return TR.trend_dataset(t.posts(), columns=columns)


def _sentiment(t: Tables, trend: DataFrame | None = None) -> DataFrame:
    trend = _trend(t) if trend is None else trend
    return S.sentiment_dataset(trend, t.comments(), t.lexicon(), t.modifiers())


def _joined(t: Tables) -> DataFrame:
    trend = _trend(t)
    return J.join_trend_sentiment(trend, _sentiment(t, trend))


def _report_sides(t: Tables) -> tuple[DataFrame, DataFrame]:
    trend = _trend(t)
    return RP.report_sides(trend, _sentiment(t, trend))


# ---- comments and sentiment ----------------------------------------------------------------------

def conform_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.conform_comments(Tables(spark, tables_dir).comments())


def resolve_post_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = C.comment_records(Tables(spark, tables_dir).comments())
    return C.resolve_post_key(records).select("comment_id", "ingested_at", "permalink")


def score_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _score_comments(t.comments(), t.lexicon(), t.modifiers()).select(
        "comment_id", "ingested_at", "post_id", "neg", "neu", "pos", "compound")


def trend_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return J.trend_comments(_trend(t, ["post_id", "permalink"]), t.comments())


def sentiment_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write post_sentiment and comments_raw; return post_sentiment."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "sentiment_dataset")
    paths = S.write_sentiment_stage(_trend(t), t.comments(), t.lexicon(), t.modifiers(), out)
    return spark.read.parquet(paths["post_sentiment"])


def attach_post_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return J.attach_post_author(t.comments(), t.posts())


def join_trend_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _joined(Tables(spark, tables_dir))


def join_on_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    trend = cut_lineage(_trend(t))
    return J.join_on_title(trend, _sentiment(t, trend))


def join_on_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    trend = _trend(t)
    return J.join_on_ordinal(trend, _sentiment(t, trend))


# ---- reports -------------------------------------------------------------------------------------

def conform_report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.conform_report_columns(_joined(Tables(spark, tables_dir))).select(
        "post_id_x", "post_id_y", "song", "artist", "trend_keywords")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.schemas import NUMERIC_FEATURES
    return R.coerce_numeric(_joined(Tables(spark, tables_dir))).select(
        "post_id_x", "post_id_y", *NUMERIC_FEATURES)


def top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_songs(_report_sides(Tables(spark, tables_dir))[0])


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_artists(_report_sides(Tables(spark, tables_dir))[0])


def keyword_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.keyword_frequency(_report_sides(Tables(spark, tables_dir))[0])


def community_avg_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.community_avg_score(_report_sides(Tables(spark, tables_dir))[0])


def sentiment_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_histogram(cut_lineage(_report_sides(Tables(spark, tables_dir))[1]))


def sentiment_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_kde(cut_lineage(_report_sides(Tables(spark, tables_dir))[1]))


def engagement_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.engagement_box_stats(cut_lineage(_report_sides(Tables(spark, tables_dir))[0]))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.correlation_of_sides(*map(cut_lineage, _report_sides(Tables(spark, tables_dir))))


def engagement_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.engagement_scatter(_report_sides(Tables(spark, tables_dir))[0])


def build_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all nine report tables; return an index of (report, rows, path)."""
    t = Tables(spark, tables_dir)
    trend = cut_lineage(_trend(t))
    return RP.write_reports(trend, _sentiment(t, trend), new_run_dir(spark, "reports"))


# ---- graph ---------------------------------------------------------------------------------------

def _trend_graph(t: Tables, min_edge_weight: int = 1):
    return I.trend_graph(t.posts(), _trend(t), t.comments(), min_edge_weight)


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, _ = _trend_graph(Tables(spark, tables_dir))
    return nodes.select("user", "is_author", "is_commenter")


def author_comment_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = J.trend_comments(_trend(t, ["post_id", "permalink"]), t.comments())
    return G.author_comment_edges(G.commenter_counts(rows), I.post_authors(t.posts()))


def co_comment_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = J.trend_comments(_trend(t, ["post_id", "permalink"]), t.comments())
    return G.co_comment_edges(cut_lineage(G.commenter_counts(rows)))


def interaction_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table of the trend-comment graph, written and read back."""
    _, edges = _trend_graph(Tables(spark, tables_dir))
    out = new_run_dir(spark, "edges")
    edges.write.parquet(out, compression="zstd")  # many users share most of their partners
    return spark.read.parquet(out)


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.graph_size(*I.trend_parts(t.posts(), _trend(t), t.comments()))


def _influencer_tables(spark: SparkSession, tables_dir: str) -> dict:
    t = Tables(spark, tables_dir)
    nodes, counts, author_edges = I.trend_parts(t.posts(), _trend(t), t.comments())
    author_edges = cut_lineage(author_edges)
    central = I.detect_influencers(nodes, counts, author_edges)
    return I.write_influencers(central, G.interaction_edges(author_edges, counts), new_run_dir(spark, "influencers"))


def detect_influencers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the centralities, top 50, edges and chart tables; return the centralities."""
    return spark.read.parquet(_influencer_tables(spark, tables_dir)["centralities"])


def top_influencers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_influencer_tables(spark, tables_dir)["top_influencers"])


def influencer_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_influencer_tables(spark, tables_dir)["influencer_edges"])


def betweenness_sampled(spark: SparkSession, tables_dir: str, k: int = 256) -> DataFrame:
    t = Tables(spark, tables_dir)
    nodes, counts, author_edges = I.trend_parts(t.posts(), _trend(t), t.comments())
    nodes = cut_lineage(nodes.select("user"))
    return G.betweenness(nodes, cut_lineage(author_edges), nodes.count(), k=k, counts=counts)


def influencers_all_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.detect_influencers(*I.archive_parts(t.posts(), t.comments()))


def fan_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of users who talk mostly among themselves on trend posts."""
    from trendlens.operators import audience
    t = Tables(spark, tables_dir)
    nodes, counts, ties = I.trend_parts(t.posts(), _trend(t), t.comments())
    return audience.fan_groups(nodes, cut_lineage(ties), counts=counts)


def campaign_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users who together reach most of the trend discussion; '[deleted]' isn't one user and stays out."""
    from trendlens.operators import audience
    t = Tables(spark, tables_dir)
    nodes, counts, edges = I.trend_parts(t.posts(), _trend(t), t.comments())
    return audience.campaign_seeds(nodes.where(F.col("user") != C.DELETED),
                                   cut_lineage(edges.where((F.col("src") != C.DELETED) & (F.col("dst") != C.DELETED))),
                                   counts=counts.where(F.col("commenter") != C.DELETED))


# ---- machine learning ----------------------------------------------------------------------------

def one_hot_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators import ml as M
    joined = _joined(Tables(spark, tables_dir))
    return M.one_hot_community(joined).select("post_id_x", "post_id_y", "subreddit", "community_vec")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators import ml as M
    return M.assemble_features(_joined(Tables(spark, tables_dir)))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators import ml as M
    return M.train_test_split(_joined(Tables(spark, tables_dir))).select("post_id_x", "post_id_y", "split")


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators import ml as M
    from trendlens.schemas import NUMERIC_FEATURES
    rows = cut_lineage(M.train_test_split(M.numeric_features(_joined(Tables(spark, tables_dir)))))
    return M.impute_mean(rows).select("post_id_x", "post_id_y", "split", *NUMERIC_FEATURES)


def random_forest_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.plans.training import predictions_on_test
    return predictions_on_test(_joined(Tables(spark, tables_dir)), "random_forest")


def logistic_regression_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.plans.training import predictions_on_test
    return predictions_on_test(_joined(Tables(spark, tables_dir)), "logistic_regression")


def train_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out metrics of both models; the fitted forest is saved under the run folder."""
    from trendlens.plans.training import train_models as run
    out = new_run_dir(spark, "models")
    return cut_lineage(run(_joined(Tables(spark, tables_dir)), f"{out}/engagement_forest"))


def score_posts_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the forest, reload it from storage, and label every model-input row."""
    from trendlens.plans.training import save_forest, score_with_saved_model
    joined = cut_lineage(_joined(Tables(spark, tables_dir)))
    model_dir = f"{new_run_dir(spark, 'models')}/engagement_forest"
    save_forest(joined, model_dir)
    return score_with_saved_model(model_dir, joined)


def forecast_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast how far the newest posts will rise from their first sighting; the model is saved."""
    from trendlens.plans.training import forecast_engagement as run
    return run(Tables(spark, tables_dir).posts(), f"{new_run_dir(spark, 'models')}/engagement_forecast")


# ---- comment trees -------------------------------------------------------------------------------

def flatten_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.sources.threads import flatten_comments as run
    return run(Tables(spark, tables_dir).threads())


def thread_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.sources.threads import thread_fetch_outcomes as run
    return run(Tables(spark, tables_dir).threads())


def extract_thread_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write thread_comments and its quarantine; return thread_comments."""
    from trendlens.sources.threads import extract_thread_comments as run
    comments, quarantine = run(Tables(spark, tables_dir).threads())
    out = new_run_dir(spark, "thread_comments")
    comments.write.parquet(f"{out}/thread_comments")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/thread_comments")


def backfill_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the comment archive completed with comments that only downloaded trees hold."""
    from trendlens.operators.backfill import backfill_comments as run
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "completed_comments")
    run(t.comments(), t.threads(), t.recrawls()).write.parquet(out)
    return spark.read.parquet(out)


def redact_deleted_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What has been deleted but still stands in older records; all tables are written anew without it."""
    from trendlens.operators.redaction import write_redacted
    t = Tables(spark, tables_dir)
    return write_redacted(t.posts(), t.comments(), t.threads(), t.recrawls(), new_run_dir(spark, "redacted"))


# ---- archive summaries ---------------------------------------------------------------------------

def orphan_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.activity import orphan_comments as run
    t = Tables(spark, tables_dir)
    return run(t.posts(), t.comments())


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.activity import user_activity as run
    t = Tables(spark, tables_dir)
    return run(t.posts(), t.comments())


def reply_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.activity import reply_depth as run
    return run(Tables(spark, tables_dir).comments())


def approx_distinct_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.activity import approx_distinct_commenters as run
    return run(Tables(spark, tables_dir).comments())


def approx_engagement_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.activity import approx_engagement_quartiles as run
    return run(TR.post_engagement(Tables(spark, tables_dir).posts()))


# ---- trend insights ------------------------------------------------------------------------------

def daily_trend_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.insights import daily_trend_posts as run
    return run(_trend(Tables(spark, tables_dir)))


def song_artist_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.insights import song_artist_mentions as run
    return run(_trend(Tables(spark, tables_dir)))


def keyword_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.insights import keyword_engagement as run
    t = Tables(spark, tables_dir)
    trend = _trend(t)
    return run(trend, _sentiment(t, trend))


def community_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.insights import community_sentiment_summary as run
    t = Tables(spark, tables_dir)
    trend = _trend(t)
    sentiment = S.sentiment_dataset(trend, t.comments(), t.lexicon(), t.modifiers(), keep_counts=True)
    return run(trend, sentiment)


def artist_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.insights import artist_sentiment as run
    t = Tables(spark, tables_dir)
    trend = _trend(t)
    sentiment = S.sentiment_dataset(trend, t.comments(), t.lexicon(), t.modifiers(), keep_counts=True)
    return run(trend, sentiment)


def influencer_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.insights import influencer_sentiment as run
    t = Tables(spark, tables_dir)
    trend = cut_lineage(_trend(t))
    top = spark.read.parquet(_influencer_tables(spark, tables_dir)["top_influencers"])
    rows = J.trend_comments(trend, t.comments())
    scored = S.scored_latest_comments(t.comments(), t.lexicon(), t.modifiers(), trend.select("post_id"))
    return run(top, rows, scored)


def post_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.growth import post_growth as run
    return run(Tables(spark, tables_dir).posts())


def weekly_song_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SO.weekly_song_chart(_song_mentions(spark, tables_dir))


def song_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SO.song_spread(_song_mentions(spark, tables_dir))


def song_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SO.song_leaders(_song_mentions(spark, tables_dir))


def related_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs that the same people talk about, for recommendations."""
    return SO.related_songs(_song_mentions(spark, tables_dir))


def emerging_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that surge in each week's posts and comments."""
    from trendlens.operators import words
    t = Tables(spark, tables_dir)
    return words.emerging_words(words.discussion_words(t.posts(), t.comments()))


def _song_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return SO.song_mentions(t.posts(), t.comments())


# ---- streaming -----------------------------------------------------------------------------------

def ingest_comments_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.streaming import jobs
    return jobs.ingest_comments(spark, tables_dir, new_run_dir(spark, "stream_comments"))


def stream_trend_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.streaming import jobs
    return jobs.trend_tagging(spark, tables_dir, new_run_dir(spark, "stream_trends"))


def stream_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.streaming import jobs
    return jobs.post_sentiment(spark, tables_dir, new_run_dir(spark, "stream_sentiment")).select(
        "post_id", "comments", "avg_neg", "avg_neu", "avg_pos", "avg_compound", "sentiment_label")


def stream_comment_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.streaming import jobs
    return jobs.comment_counts_hourly(spark, tables_dir, new_run_dir(spark, "stream_hourly"))


def stream_keyword_mentions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.streaming import jobs
    return jobs.keyword_mentions_daily(spark, tables_dir, new_run_dir(spark, "stream_keywords"))


def stream_song_mentions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.streaming import jobs
    return jobs.song_mentions_hourly(spark, tables_dir, new_run_dir(spark, "stream_songs"))


def stream_upsert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.streaming import jobs
    return jobs.upsert_posts(spark, tables_dir, new_run_dir(spark, "stream_posts"))


def run_all_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole pipeline into a fresh folder; return the index of written stage tables."""
    from trendlens.plans.pipeline import run_pipeline
    return run_pipeline(spark, tables_dir, new_run_dir(spark, "pipeline"))


def pagerank_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of every user of the trend-comment interaction graph."""
    t = Tables(spark, tables_dir)
    return I.trend_pagerank(t.posts(), _trend(t), t.comments())


def comment_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.insights import comment_sentiment_daily as run
    t = Tables(spark, tables_dir)
    return run(t.comments(), t.lexicon(), t.modifiers())


def thread_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, comments in the latest downloaded tree versus the comment archive."""
    from trendlens.operators.activity import thread_coverage as run
    from trendlens.sources.threads import extract_thread_comments as extract
    t = Tables(spark, tables_dir)
    tree, _ = extract(t.threads())
    return run(tree, t.comments())
