"""The user interaction graph and its centralities, as iterative DataFrame jobs.

Nodes are user names. Edges are undirected and stored once with ``src < dst`` (code-point order):

- author_comment: how often one user commented on the other's posts, counted per direction,
  thresholded per direction, then summed;
- co_comment: on how many posts both users commented.

Scale notes:

- Comment rows are first reduced to distinct (post, commenter) pairs with counts, so a megathread
  costs one row per commenter, not one per comment, before any join.
- Pairs of commenters are formed in tiles (see ``pairs``): members are shuffled, pairs never are.
  The edge table itself has a row for every pair, so it can grow with the square of a post's commenters.
- PageRank keeps the directed edge table checkpointed and partitioned by (src, salt); only the
  rank vector moves each round. Sources with many edges are split over several salts.
- Betweenness is Brandes' algorithm. Where the posts of the graph are known, tasks search from their share of
  the users without the edge table (see ``paths``). Otherwise it runs level-synchronously for a batch of sources at once
  (frontier joins, anti-joins against the two previous levels, then a backward sweep), after users
  with equal neighbours have been merged (``merge_twins``), which changes no value. Exact work is
  O(n m) in what is left; ``betweenness(..., k=...)`` samples k sources (Brandes and Pich, 2007).
- Every iteration checkpoints to the cluster's shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.pairs import count_pairs, count_partners, user_pairs
from trendlens.operators.paths import dependency_sums
from trendlens.session import cut_lineage
from trendlens.sources.comments import DELETED

DAMPING = 0.85
#: Total change of all ranks in the last round; keeps every rank within 6e-5 of its limit.
PAGERANK_TOL = 1e-5
PAGERANK_MAX_ITER = 100
EDGES_PER_SALT = 1_000_000
SOURCE_BATCH = 4096
SIZE_SCALE, SIZE_BASE, LABEL_MIN_PAGERANK = 5000.0, 100.0, 0.001

EDGE_SCHEMA = "src string, dst string, weight bigint, type string"
CENTRALITY_SCHEMA = "user string, degree double, betweenness double, pagerank double"


class PageRankNotConverged(RuntimeError):
    """PageRank did not reach the tolerance within the allowed rounds."""


# ---------------------------------------------------------------------------------------------
# graph construction
# ---------------------------------------------------------------------------------------------

def commenter_counts(comment_rows: DataFrame) -> DataFrame:
    """(post_id, commenter, n): comments per commenter per post (partial aggregation)."""
    return (comment_rows.select("post_id", F.col("comment_author").alias("commenter"))
            .groupBy("post_id", "commenter").agg(F.count(F.lit(1)).alias("n")))


def graph_nodes(post_authors: DataFrame, comment_rows: DataFrame) -> DataFrame:
    """Distinct users with flags telling whether they authored a post and/or commented."""
    authors = post_authors.select(F.col("post_author").alias("user"),
                                  F.lit(True).alias("a"), F.lit(False).alias("c"))
    commenters = comment_rows.select(F.col("comment_author").alias("user"),
                                     F.lit(False).alias("a"), F.lit(True).alias("c"))
    return (authors.unionByName(commenters).groupBy("user")
            .agg(F.max("a").alias("is_author"), F.max("c").alias("is_commenter")))


def author_comment_edges(counts: DataFrame, post_authors: DataFrame,
                         min_edge_weight: int = 1, exclude_users=()) -> DataFrame:
    """Undirected (src, dst, weight) from commenter counts joined to each post's author.

    Skips commenters that are '[deleted]', empty or the post author; applies ``min_edge_weight``
    to each direction before summing the two directions.
    """
    per_post = counts.join(post_authors.select("post_id", "post_author"), "post_id", "left").select(
        F.coalesce(F.col("post_author"), F.lit(DELETED)).alias("author"), "commenter", "n")
    if exclude_users:
        per_post = per_post.where(~F.col("author").isin(list(exclude_users)))
    directed = (per_post.where((F.col("commenter") != DELETED) & (F.col("commenter") != "")
                               & (F.col("commenter") != F.col("author")))
                .groupBy("author", "commenter").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= min_edge_weight))
    return (directed.select(F.least("author", "commenter").alias("src"),
                            F.greatest("author", "commenter").alias("dst"), "n")
            .groupBy("src", "dst").agg(F.sum("n").cast("long").alias("weight")))


def co_comment_edges(counts: DataFrame, bucket_size: int | None = None) -> DataFrame:
    """Undirected (src, dst, weight): number of posts on which both users commented.

    ``counts`` is read several times; ``bucket_size`` is the number of users in a block (see ``pairs``).
    """
    return user_pairs(counts, block_size=bucket_size).select("src", "dst", F.col("common").alias("weight"))


def interaction_edges(author_edges: DataFrame, counts: DataFrame) -> DataFrame:
    """Author-comment and co-comment edges with summed weights; type 'author_comment' when the pair is in the former."""
    return user_pairs(counts, author_edges).select(
        "src", "dst", (F.col("common") + F.col("tie")).alias("weight"),
        F.when(F.col("tie") > 0, "author_comment").otherwise("co_comment").alias("type"))


def graph_parts(post_authors: DataFrame, comment_rows: DataFrame, min_edge_weight: int = 1, exclude_users=()):
    """Nodes, (post, commenter) counts and author-comment edges: all of the graph but its user pairs.

    ``exclude_users`` (for example '[deleted]' or known bot accounts) are left out of the graph
    entirely: they form no node and no edge, as commenter or as post author. The counts feed the
    nodes and both edge kinds, so they are materialised once in the checkpoint folder.
    """
    if exclude_users:
        comment_rows = comment_rows.where(~F.col("comment_author").isin(list(exclude_users)))
    counts = cut_lineage(commenter_counts(comment_rows))
    author_edges = author_comment_edges(counts, post_authors, min_edge_weight, exclude_users)
    nodes = graph_nodes(post_authors, counts.select("post_id", F.col("commenter").alias("comment_author")))
    # commenters are users already; only the author of a post missing from the archive can be new
    ends = author_edges.select(F.explode(F.array("src", "dst")).alias("user"))
    nodes = (nodes.unionByName(ends.select("user", F.lit(False).alias("is_author"),
                                           F.lit(False).alias("is_commenter")))
             .groupBy("user").agg(F.max("is_author").alias("is_author"),
                                  F.max("is_commenter").alias("is_commenter")))
    if exclude_users:
        nodes = nodes.where(~F.col("user").isin(list(exclude_users)))
    return nodes, counts, author_edges


def build_graph(post_authors: DataFrame, comment_rows: DataFrame, min_edge_weight: int = 1,
                exclude_users=()):
    """Nodes and edges from per-post authors and (post_id, comment_author) rows; see ``graph_parts``."""
    nodes, counts, author_edges = graph_parts(post_authors, comment_rows, min_edge_weight, exclude_users)
    return nodes, interaction_edges(author_edges, counts)


def graph_size(nodes: DataFrame, counts: DataFrame, author_edges: DataFrame) -> DataFrame:
    """Numbers of nodes and edges of the graph that ``graph_parts`` describes, without forming its edge table."""
    n = nodes.agg(F.count(F.lit(1)).alias("nodes"))
    return n.crossJoin(count_pairs(counts, author_edges).select(F.col("pairs").alias("edges")))


# ---------------------------------------------------------------------------------------------
# centralities
# ---------------------------------------------------------------------------------------------

def _both_directions(edges: DataFrame) -> DataFrame:
    return (edges.select("src", "dst", "weight")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")))


def degree_centrality(nodes: DataFrame, edges: DataFrame, n: int) -> DataFrame:
    """Neighbour count over n - 1 (1.0 for a one-node graph)."""
    deg = _both_directions(edges).groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    denom = float(n - 1) if n > 1 else None
    value = (F.coalesce(F.col("d"), F.lit(0)).cast("double") / F.lit(denom)) if denom else F.lit(1.0)
    return (nodes.select("user").join(deg, nodes.user == deg.src, "left")
            .select("user", value.alias("degree")))


def pagerank(nodes: DataFrame, edges: DataFrame, n: int, damping: float = DAMPING,
             max_iter: int = PAGERANK_MAX_ITER, abs_tol: float = PAGERANK_TOL, edges_per_salt: int = EDGES_PER_SALT,
             checkpoint_every: int = 5) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread over all nodes.

    Stops when the L1 change is below ``abs_tol``, whatever the number of users, raising
    ``PageRankNotConverged`` after ``max_iter`` rounds. All errors together are then below
    ``abs_tol * damping / (1 - damping)``. Returns (user, pagerank).

    Users are replaced by long ids for the iterations. Each round's ranks are cached; every
    ``checkpoint_every`` rounds they are checkpointed to cut the lineage.
    """
    from pyspark import StorageLevel
    spark = nodes.sparkSession
    if n == 0:
        return spark.createDataFrame([], "user string, pagerank double")
    ids, indexed = index_graph(nodes.select("user"), edges)
    directed = _both_directions(indexed)
    out = directed.groupBy("src").agg(F.sum("weight").cast("double").alias("out_w"),
                                      F.count(F.lit(1)).alias("deg"))
    node_info = (ids.select(F.col("uid").alias("node")).join(out, F.col("node") == out.src, "left")
                 .select("node", F.coalesce("out_w", F.lit(0.0)).alias("out_w"),
                         F.greatest(F.lit(1), F.ceil(F.coalesce("deg", F.lit(0)) / F.lit(edges_per_salt)))
                         .cast("int").alias("salts")))
    salts = node_info.select(F.col("node").alias("src"), "out_w", "salts")
    # Directed transition table, partitioned once by (src, salt) and checkpointed.
    transitions = cut_lineage(
        directed.join(salts, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"),
                F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int").alias("salt"))
        .repartition("src", "salt"))
    ranks = cut_lineage(node_info.select("node", "out_w", "salts", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("out_w") == 0).agg(F.sum("rank")).first()[0] or 0.0
    previous = None
    for round_no in range(1, max_iter + 1):
        spread = ranks.select(F.col("node").alias("src"), "rank",
                              F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
        contrib = (spread.join(transitions, ["src", "salt"])
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = damping * dangling / n + (1.0 - damping) / n
        new = (ranks.join(contrib, ranks.node == contrib.dst, "left")
               .select("node", "out_w", "salts", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        if round_no % checkpoint_every == 0:
            new = cut_lineage(new)
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("err"),
                        F.sum(F.when(F.col("out_w") == 0, F.col("rank"))).alias("dangling")).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["err"] < abs_tol:
            return (ranks.join(ids, ranks.node == ids.uid)
                    .select("user", F.col("rank").alias("pagerank")))
    raise PageRankNotConverged(f"PageRank did not converge in {max_iter} rounds")


def pagerank_by_posts(nodes: DataFrame, counts: DataFrame, author_edges: DataFrame, n: int,
                      damping: float = DAMPING, max_iter: int = PAGERANK_MAX_ITER,
                      abs_tol: float = PAGERANK_TOL) -> DataFrame:
    """The ranks that ``pagerank`` gives for the whole graph, without forming pairs of commenters.

    All commenters of a post are tied with weight 1, so a user receives from a post what all its
    commenters send along one such tie, less what the user sends. A round costs one pass over the
    (post, commenter) rows and the author-comment edges (see ``graph_parts``). A round uses the ranks
    several times, so each ends in a checkpoint; otherwise the plan would multiply.
    """
    if n == 0:
        return nodes.sparkSession.createDataFrame([], "user string, pagerank double")
    ids, edges = index_graph(nodes.select("user"), author_edges)
    ties = cut_lineage(_both_directions(edges))
    members = counts.join(ids, counts.commenter == ids.user).select("post_id", F.col("uid").alias("node"))
    sizes = members.groupBy("post_id").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    members = cut_lineage(members.join(sizes, "post_id"))
    weights = (members.select("node", F.col("others").alias("w"))
               .unionByName(ties.select(F.col("src").alias("node"), F.col("weight").alias("w")))
               .groupBy("node").agg(F.sum("w").cast("double").alias("out_w")))
    ranks = cut_lineage(ids.select(F.col("uid").alias("node")).join(weights, "node", "left").select(
        "node", F.coalesce("out_w", F.lit(0.0)).alias("out_w"), F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where("out_w = 0").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        shares = ranks.where("out_w > 0").select("node", (F.col("rank") / F.col("out_w")).alias("share"))
        sent = members.select("post_id", "node").join(shares, "node")
        totals = sent.groupBy("post_id").agg(F.sum("share").alias("total"))
        gained = (sent.join(totals, "post_id").select("node", (F.col("total") - F.col("share")).alias("c"))
                  .unionByName(ties.join(shares, ties.src == shares.node)
                               .select(F.col("dst").alias("node"), (F.col("weight") * F.col("share")).alias("c")))
                  .groupBy("node").agg(F.sum("c").alias("c")))
        base = damping * dangling / n + (1.0 - damping) / n
        new = cut_lineage(ranks.join(gained, "node", "left").select(
            "node", "out_w", F.col("rank").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("err"),
                        F.sum(F.when(F.col("out_w") == 0, F.col("rank"))).alias("dangling")).first()
        ranks, dangling = new.drop("old"), stats["dangling"] or 0.0
        if stats["err"] < abs_tol:
            return ranks.join(ids, ranks.node == ids.uid).select("user", F.col("rank").alias("pagerank"))
    raise PageRankNotConverged(f"PageRank did not converge in {max_iter} rounds")


def merge_twins(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce a graph to one node for all users with equal neighbours; shortest paths stay the same.

    Twins are either all linked with each other (such as those who commented on one post only) or none is.
    No shortest path leads through one twin to or from another. Returns

    - ``twins``: ``node``, its ``twin`` (smallest of its group, which stands for it), ``size`` of the group
      and ``apart`` (its twins are not linked);
    - ``links``: ``node``, ``nbr`` and ``size`` (users that ``nbr`` stands for), in both directions.

    Neighbourhoods are compared by 128 bits of hashes, so no list of neighbours is formed.
    """
    both = cut_lineage(_both_directions(edges).select(F.col("src").alias("node"), F.col("dst").alias("nbr")).distinct().repartition("node"))
    prints = both.groupBy("node").agg(*(F.bit_xor(F.xxhash64("nbr", F.lit(k))).alias(f"open{k}") for k in (1, 2)))
    prints = cut_lineage(prints.withColumns({f"closed{k}": F.col(f"open{k}").bitwiseXOR(F.xxhash64("node", F.lit(k))) for k in (1, 2)}))
    groups = None
    for kind in ("open", "closed"):
        keys = [f"{kind}1", f"{kind}2"]
        shared = prints.groupBy(*keys).agg(F.min("node").alias("twin"), F.count(F.lit(1)).alias("size")).where("size > 1")
        found = prints.join(shared, keys).select("node", "twin", "size", F.lit(kind == "open").alias("apart"))
        groups = found if groups is None else groups.unionByName(found)
    twins = cut_lineage(prints.select("node").join(groups, "node", "left").select(
        "node", F.coalesce("twin", "node").alias("twin"), F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("apart", F.lit(False)).alias("apart")))
    kept = twins.where("node = twin")
    links = both.join(kept.select("node"), "node", "left_semi").join(kept.select(F.col("node").alias("nbr"), "size"), "nbr")
    return twins, cut_lineage(links.select("node", "nbr", "size").repartition("node"))


def _brandes_batch(sources: DataFrame, links: DataFrame) -> DataFrame | None:
    """Dependency sums (node, dep) of one batch of sources; None when the batch is empty.

    ``sources`` has ``node``, ``apart`` and ``times`` (users that it is searched for). A node of a level
    stands for ``size`` users, each reached by ``sigma`` shortest paths from one source.
    """
    level = cut_lineage(sources.select(F.col("node").alias("s"), "node", F.lit(1.0).alias("sigma"),
                                       F.lit(1).cast("long").alias("size"), "apart"))
    if level.isEmpty():
        return None
    # twins of the source that aren't linked with it are met again two steps away
    previous, levels = level.where("not apart"), [level.drop("apart")]
    level = levels[0]
    while True:
        reach = (level.join(links.withColumnRenamed("size", "n"), "node")
                 .groupBy("s", F.col("nbr").alias("node"), "n").agg(F.sum(F.col("sigma") * F.col("size")).alias("sigma")))
        # On an undirected graph the neighbours of level d lie on levels d - 1, d and d + 1.
        seen = previous.select("s", "node")
        if len(levels) > 1:
            seen = seen.unionByName(level.select("s", "node"))
        nxt = cut_lineage(reach.join(seen, ["s", "node"], "left_anti").select(
            "s", "node", "sigma", (F.col("n") - (F.col("s") == F.col("node")).cast("long")).alias("size")))
        if nxt.isEmpty():
            break
        if len(levels) > 1:
            previous = level
        levels.append(nxt)
        level = nxt
    # Backward sweep: delta(v) = sigma(v) * sum over successors w of (1 + delta(w)) / sigma(w).
    # Each level is expanded from whichever side is smaller: pushing from the successors or
    # pulling from the predecessors gives the same sums with fewer joined rows.
    sizes = [lv.count() for lv in levels]
    deps = []
    below = levels[-1].withColumn("delta", F.lit(0.0))
    for d in range(len(levels) - 1, 0, -1):
        coef = below.select("s", F.col("node").alias("w"),
                            (F.col("size") * (1.0 + F.col("delta")) / F.col("sigma")).alias("coef"))
        parents = levels[d - 1]
        if sizes[d - 1] < sizes[d]:
            candidates = parents.select("s", "node").join(links, "node").select(
                "s", "node", F.col("nbr").alias("w"))
            up = candidates.join(coef, ["s", "w"]).select("s", "node", "coef")
        else:
            up = (coef.join(links.select(F.col("node").alias("w"), "nbr"), "w")
                  .select("s", F.col("nbr").alias("node"), "coef"))
        agg = up.groupBy("s", "node").agg(F.sum("coef").alias("csum"))
        current = cut_lineage(
            parents.join(agg, ["s", "node"], "left")
            .select("s", "node", "sigma", "size",
                    (F.col("sigma") * F.coalesce("csum", F.lit(0.0))).alias("delta")))
        deps.append(below.select("s", "node", "delta"))
        below = current
    if not deps:
        return None
    out = deps[0]
    for extra in deps[1:]:
        out = out.unionByName(extra)
    # a batch has a bounded number of sources
    times = F.broadcast(sources.select(F.col("node").alias("s"), "times"))
    return out.join(times, "s").groupBy("node").agg(F.sum(F.col("delta") * F.col("times")).alias("dep"))


def index_graph(nodes: DataFrame, edges: DataFrame):
    """Dense long ids for the users and the edge table rewritten on them.

    Iterative steps join and shuffle ids instead of user names: smaller rows, cheaper hashing and
    comparison. The id table is checkpointed so the ids stay fixed for the whole computation.
    """
    ids = cut_lineage(nodes.select("user").withColumn("uid", F.monotonically_increasing_id()))
    indexed = (edges.join(ids.select(F.col("user").alias("src"), F.col("uid").alias("a")), "src")
               .join(ids.select(F.col("user").alias("dst"), F.col("uid").alias("b")), "dst")
               .select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight"))
    return ids, cut_lineage(indexed)


def betweenness(nodes: DataFrame, edges: DataFrame, n: int, k: int | None = None,
                seed: int = 42, batch_size: int = SOURCE_BATCH, counts: DataFrame | None = None) -> DataFrame:
    """Unweighted shortest-path betweenness, normalised over (n - 1)(n - 2) ordered pairs.

    With ``k < n`` only k sources are used, chosen by a seeded hash (a uniform sample), and the
    dependency sums are scaled by n / k. Returns (user, betweenness, sources).

    Users who commented on the same post share an edge, too, if ``counts`` (post_id, commenter) is given; those
    edges aren't stored unless the graph is too large for ``paths``. Both tables are then read several times.
    """
    spark = nodes.sparkSession
    users = nodes.select("user")
    if n == 0:
        return spark.createDataFrame([], "user string, betweenness double, sources int")
    sampled = k is not None and k < n
    if sampled:
        sources = (users.withColumn("_h", F.xxhash64("user", F.lit(seed)))
                   .orderBy("_h", "user").limit(k).select("user"))
        n_sources = k
    else:
        sources = users
        n_sources = n
    scale = 0.0 if n <= 2 else 1.0 / ((n - 1) * (n - 2))
    if sampled:
        scale *= n / k
    total = None
    if n > 2 and counts is not None:
        total = dependency_sums(users, sources, counts, edges)
        if total is None:
            edges = cut_lineage(interaction_edges(edges, counts))
    if n > 2 and total is None and not edges.isEmpty():
        ids, indexed = index_graph(users, edges)
        twins, links = merge_twins(indexed)
        # one search serves all sources with equal neighbours
        searched = cut_lineage(sources.join(ids, "user").select(F.col("uid").alias("node")).join(twins, "node")
                               .groupBy(F.col("twin").alias("node"), "apart").agg(F.count(F.lit(1)).alias("times"), F.max("size").alias("size")))
        searched = searched.select("node", (F.col("apart") & (F.col("size") > 1)).alias("apart"), "times")
        batches = max(1, -(-searched.count() // batch_size))
        for b in range(batches):
            part = _brandes_batch(searched.where(F.pmod(F.xxhash64("node", F.lit(seed + 1)), F.lit(batches)) == b), links)
            if part is None:
                continue
            total = part if total is None else cut_lineage(
                total.unionByName(part).groupBy("node").agg(F.sum("dep").alias("dep")))
        if total is not None:
            total = (twins.select(F.col("node").alias("uid"), F.col("twin").alias("node")).join(total, "node")
                     .join(ids, "uid").select("user", "dep"))
    if total is None:
        total = spark.createDataFrame([], "user string, dep double")
    return (users.join(total, "user", "left")
            .select("user", (F.coalesce("dep", F.lit(0.0)) * F.lit(scale)).alias("betweenness"),
                    F.lit(n_sources).cast("int").alias("sources")))


def centralities(nodes: DataFrame, edges: DataFrame, pagerank_abs_tol: float = PAGERANK_TOL,
                 betweenness_k: int | None = None, counts: DataFrame | None = None) -> DataFrame:
    """One row per node: degree, betweenness and pagerank. An empty graph gives no rows.

    With ``counts`` (post_id, commenter), ``edges`` are those between authors and commenters only (see
    ``graph_parts``); the edges between commenters of a post are then counted where they are formed.
    """
    spark = nodes.sparkSession
    nodes = cut_lineage(nodes.select("user"))
    edges = cut_lineage(edges.select("src", "dst", "weight"))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], CENTRALITY_SCHEMA)
    if counts is None:
        deg = degree_centrality(nodes, edges, n)
        pr = pagerank(nodes, edges, n, abs_tol=pagerank_abs_tol)
    else:
        partners = F.coalesce("partners", F.lit(0)).cast("double") / F.lit(float(n - 1)) if n > 1 else F.lit(1.0)
        deg = nodes.join(count_partners(counts, edges), "user", "left").select("user", partners.alias("degree"))
        pr = pagerank_by_posts(nodes, counts, edges, n, abs_tol=pagerank_abs_tol)
    bc = betweenness(nodes, edges, n, k=betweenness_k, counts=counts).select("user", "betweenness")
    return (deg.join(bc, "user").join(pr, "user")
            .select("user", "degree", "betweenness", "pagerank"))


def ranking_order():
    """Descending pagerank, degree, betweenness (each rounded to six places), then user."""
    return [F.round("pagerank", 6).desc(), F.round("degree", 6).desc(),
            F.round("betweenness", 6).desc(), F.col("user").asc()]


def top_influencers(central: DataFrame, top_n: int = 50) -> DataFrame:
    """The first ``top_n`` users of the ranking, numbered from 1."""
    from pyspark.sql import Window
    top = central.orderBy(*ranking_order()).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*ranking_order())).cast("int").alias("rank"),
                      "user", "degree", "betweenness", "pagerank")


def influencer_nodes(top: DataFrame) -> DataFrame:
    """Chart node table of the top users: size 5000 x pagerank + 100, label when pagerank > 0.001."""
    return top.select("user",
                      (F.lit(SIZE_SCALE) * F.col("pagerank") + F.lit(SIZE_BASE)).alias("size"),
                      F.when(F.col("pagerank") > LABEL_MIN_PAGERANK, F.col("user")).alias("label"))


def influencer_subgraph(top: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose two ends are both top users, with chart sizes and labels of both ends.

    ``top`` has at most ``top_n`` rows, so broadcasting it is safe.
    """
    nodes = F.broadcast(influencer_nodes(top))
    s = nodes.select(F.col("user").alias("src"), F.col("size").alias("src_size"),
                     F.col("label").alias("src_label"))
    d = nodes.select(F.col("user").alias("dst"), F.col("size").alias("dst_size"),
                     F.col("label").alias("dst_label"))
    return (edges.join(s, "src").join(d, "dst")
            .select("src", "dst", "weight", "type", "src_size", "dst_size", "src_label", "dst_label"))
