"""Team ratings and player graphs: Elo, Bradley-Terry strengths, assist PageRank, teammate components
and similar players.

Sequential or iterative rules are kept distributed where the algorithm allows: PageRank and connected
components iterate DataFrame joins over all seasons at once, cutting lineage with reliable checkpoints;
Elo streams each season's games in date order through one ordered pass holding only a rating per team;
Bradley-Terry and similarity work on aggregated inputs (win counts per team pair, player blocks).
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.components import connected_components
from courtline.operators.games import is_regular_season
from courtline.session import checkpoint_dir

CHECKPOINT_EVERY = 10
EDGES_PER_PARTITION = 1_000_000


# --- Elo ------------------------------------------------------------------------------------------


def _elo_pass(initial: float, k_factor: float, home_edge: float):
    """A per-partition function replaying games in order; defined inside so workers get its code."""

    def replay(batches):
        ratings: dict[tuple[int, int], float] = {}
        games: dict[tuple[int, int], int] = {}
        for pdf in batches:
            for season, home, visitor, home_won in zip(
                pdf["season"].to_numpy(), pdf["home_team_id"].to_numpy(), pdf["visitor_team_id"].to_numpy(),
                pdf["home_won"].to_numpy(),
            ):
                kh, kv = (int(season), int(home)), (int(season), int(visitor))
                rh, rv = ratings.get(kh, initial), ratings.get(kv, initial)
                expected = 1.0 / (1.0 + 10.0 ** ((rv - rh - home_edge) / 400.0))
                delta = k_factor * ((1.0 if home_won else 0.0) - expected)
                ratings[kh], ratings[kv] = rh + delta, rv - delta
                games[kh] = games.get(kh, 0) + 1
                games[kv] = games.get(kv, 0) + 1
        if ratings:
            keys = list(ratings)
            yield pd.DataFrame(
                {
                    "season": [k[0] for k in keys],
                    "team_id": [k[1] for k in keys],
                    "rating": [ratings[k] for k in keys],
                    "games": [games[k] for k in keys],
                }
            )

    return replay


def team_elo_ratings(scores: DataFrame, initial: float = 1500.0, k_factor: float = 20.0,
                     home_edge: float = 100.0) -> DataFrame:
    """End-of-season Elo rating of every team, updated game by game in date order.

    Games are clustered by season and sorted by (game_date, game_id) inside each partition, then one
    ordered pass per partition replays them; the pass holds one rating per team, not the games.
    """
    games = scores.filter(
        F.col("season").isNotNull() & F.col("home_score").isNotNull() & F.col("visitor_score").isNotNull()
        & (F.col("home_score") != F.col("visitor_score"))
    ).select(
        "season", "game_date", "game_id", "home_team_id", "visitor_team_id",
        (F.col("home_score") > F.col("visitor_score")).alias("home_won"),
    )
    ordered = games.repartition("season").sortWithinPartitions("season", "game_date", "game_id")
    return ordered.mapInPandas(
        _elo_pass(initial, k_factor, home_edge), "season int, team_id bigint, rating double, games bigint"
    )


# --- Bradley-Terry ---------------------------------------------------------------------------------


def _bradley_terry_fit(max_iter: int, tol: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        season = int(pdf["season"].iloc[0])
        teams = np.unique(np.concatenate([pdf["winner"].to_numpy(), pdf["loser"].to_numpy()]))
        index = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        wins_matrix = np.zeros((n, n))
        for w, l, c in zip(pdf["winner"], pdf["loser"], pdf["n"]):
            wins_matrix[index[w], index[l]] += c
        wins = wins_matrix.sum(axis=1)
        losses = wins_matrix.sum(axis=0)
        adjacency = wins_matrix > 0

        def reach(adj):
            seen = np.zeros(n, bool)
            seen[0] = True
            frontier = [0]
            while frontier:
                nxt = np.where(adj[frontier].any(axis=0) & ~seen)[0]
                seen[nxt] = True
                frontier = list(nxt)
            return seen.all()

        strongly_connected = n > 0 and reach(adjacency) and reach(adjacency.T)
        log_s = np.full(n, np.nan)
        if strongly_connected:
            games = wins_matrix + wins_matrix.T
            s = np.ones(n)
            for _ in range(max_iter):
                denom = (games / (s[:, None] + s[None, :])).sum(axis=1)
                new = wins / denom
                new = new / np.exp(np.mean(np.log(new)))
                done = np.max(np.abs(np.log(new) - np.log(s))) < tol
                s = new
                if done:
                    break
            else:
                raise RuntimeError(f"the strengths of season {season} did not settle in {max_iter} steps")
            log_s = np.log(s) - np.mean(np.log(s))
        return pd.DataFrame(
            {
                "season": season,
                "team_id": teams.astype("int64"),
                "log_strength": log_s,
                "wins": wins.astype("int64"),
                "losses": losses.astype("int64"),
            }
        )

    return fit


def bradley_terry_strength(scores: DataFrame, max_iter: int = 100000, tol: float = 1e-12) -> DataFrame:
    """Maximum-likelihood Bradley-Terry strengths per season from regular-season results.

    Games are first reduced to win counts per (season, winner, loser); each season's table of team pairs
    is then fitted with the minorise-maximise iteration.  The maximum exists only when the season's
    win graph is strongly connected; otherwise every strength of that season is null.
    """
    decided = scores.filter(is_regular_season(F.col("game_id")) & F.col("winner_team_id").isNotNull() & F.col("season").isNotNull())
    loser = F.when(F.col("winner_team_id") == F.col("home_team_id"), F.col("visitor_team_id")).otherwise(
        F.col("home_team_id")
    )
    pairs = decided.groupBy("season", F.col("winner_team_id").alias("winner"), loser.alias("loser")).agg(
        F.count("*").alias("n")
    )
    return pairs.groupBy("season").applyInPandas(
        _bradley_terry_fit(max_iter, tol), "season int, team_id bigint, log_strength double, wins bigint, losses bigint"
    )


# --- PageRank --------------------------------------------------------------------------------------


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 400,
             block: int = 10) -> DataFrame:
    """Weighted PageRank per season by distributed power iteration.

    ``edges`` has (season, src, dst, weight).  With uniform teleport and rank of nodes without
    out-edges spread uniformly, the ranks are the normalised solution of x = d * M x + (1 - d) / N,
    so each step only needs every node's inflow: one join of the vector with the out-weight-normalised
    edges and one aggregation, for all seasons at once.  Steps are chained ``block`` at a time between
    reliable checkpoints, and the loop stops when a block changes no normalised rank by ``tol`` or more.
    """
    checkpoint_dir(edges.sparkSession)
    nodes = edges.select("season", F.col("src").alias("node")).union(
        edges.select("season", F.col("dst").alias("node"))
    ).distinct()
    counts = nodes.groupBy("season").agg(F.count("*").alias("n"))
    base = nodes.join(counts, "season").checkpoint(eager=True)
    out_weight = edges.groupBy("season", "src").agg(F.sum("weight").alias("out_w"))
    norm = edges.join(out_weight, ["season", "src"]).join(counts, "season").select(
        "season", "src", "dst", "n", (F.col("weight") / F.col("out_w")).alias("share")
    ).checkpoint(eager=True)
    # Nodes nobody links to keep the teleport share on every step.
    unlinked = base.join(norm.select("season", F.col("dst").alias("node")).distinct(), ["season", "node"], "left_anti")
    unlinked = unlinked.select("season", "node", "n", ((1 - damping) / F.col("n")).alias("x")).checkpoint(eager=True)

    # Each step shuffles the edges once; size that shuffle to the graph (about a million edges per
    # partition) rather than to the session default, which small graphs would pay for on every step.
    step_partitions = max(1, -(-norm.count() // EDGES_PER_PARTITION))

    def step(x: DataFrame) -> DataFrame:
        contributions = norm.join(x.select("season", F.col("node").alias("src"), "x"), ["season", "src"]).select(
            "season", F.col("dst").alias("node"), "n", (F.col("x") * F.col("share")).alias("part")
        )
        inflow = contributions.repartition(step_partitions, "season", "node").groupBy("season", "node", "n").agg(
            F.sum("part").alias("inflow")
        )
        linked = inflow.select("season", "node", "n", ((1 - damping) / F.col("n") + damping * F.col("inflow")).alias("x"))
        return linked.unionByName(unlinked)

    def normalised(x: DataFrame) -> DataFrame:
        total = x.groupBy("season").agg(F.sum("x").alias("total"))
        return x.join(total, "season").select("season", "node", (F.col("x") / F.col("total")).alias("rank"))

    x = base.select("season", "node", "n", (1.0 / F.col("n")).alias("x")).checkpoint(eager=True)
    previous = normalised(x).checkpoint(eager=True)
    for _ in range(0, max_iter, block):
        for _ in range(block):
            x = step(x)
        x = x.checkpoint(eager=True)
        current = normalised(x).checkpoint(eager=True)
        change = current.join(previous.withColumnRenamed("rank", "old"), ["season", "node"]).select(
            F.max(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        previous = current
        if change is None or change < tol:
            return previous
    raise RuntimeError(f"the ranks did not settle in {max_iter} steps")


def assist_network_pagerank(pairs: DataFrame) -> DataFrame:
    edges = pairs.select("season", F.col("passer_id").alias("src"), F.col("scorer_id").alias("dst"),
                         F.col("assists").cast("double").alias("weight"))
    ranks = pagerank(edges)
    received = pairs.groupBy("season", F.col("scorer_id").alias("node")).agg(
        F.sum("assists").cast("bigint").alias("assists_received")
    )
    return ranks.join(received, ["season", "node"], "left").select(
        "season", F.col("node").alias("player_id"), F.col("rank").alias("pagerank"),
        F.coalesce(F.col("assists_received"), F.lit(0)).cast("bigint").alias("assists_received"),
    )


def assist_network_by_team(pairs: DataFrame) -> DataFrame:
    """Centrality of each player in the assist network of each team and season they passed or scored for."""
    network = F.struct("season", "team_id").alias("season")
    ranks = pagerank(pairs.select(network, F.col("passer_id").alias("src"), F.col("scorer_id").alias("dst"),
                                  F.col("assists").cast("double").alias("weight")))
    ends = F.array(
        F.struct(F.col("passer_id").alias("node"), F.col("assists").alias("given"), F.lit(0).cast("bigint").alias("received")),
        F.struct(F.col("scorer_id").alias("node"), F.lit(0).cast("bigint").alias("given"), F.col("assists").alias("received")),
    )
    totals = pairs.select(network, F.inline(ends)).groupBy("season", "node").agg(
        F.sum("given").alias("assists_given"), F.sum("received").alias("assists_received"))
    return ranks.join(totals, ["season", "node"]).select(
        "season.season", "season.team_id", F.col("node").alias("player_id"), F.col("rank").alias("pagerank"),
        "assists_given", "assists_received",
    )


# --- connected components ---------------------------------------------------------------------------


def shared_group_components(memberships: DataFrame) -> DataFrame:
    """(node, component) of nodes linked through shared groups; ``memberships`` has (node, group).

    Each member is linked to the smallest node of its group, so no pairs of members are made.
    """
    least = memberships.groupBy("group").agg(F.min("node").alias("b"))
    return connected_components(memberships.join(least, "group").select(F.col("node").alias("a"), "b"))


def teammate_components(plays: DataFrame) -> DataFrame:
    """Connected components of the teammate graph (players sharing a team in a game)."""
    players = plays.filter(F.col("pid") != 0).select(F.col("pid").alias("node")).distinct()
    memberships = plays.filter((F.col("pid") != 0) & (F.col("tid") != 0)).select(
        F.col("pid").alias("node"), F.struct("game_id", "tid").alias("group")
    )
    labels = shared_group_components(memberships).withColumnRenamed("component", "label")
    all_labels = players.join(labels, "node", "left").select(
        F.col("node").alias("player_id"), F.coalesce(F.col("label"), F.col("node")).alias("component_id")
    )
    # Usually one component spans the league, so sizes come from a partial aggregate joined back, not
    # a window that would put that component's players in one task.
    sizes = all_labels.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return all_labels.join(sizes, "component_id").select("player_id", "component_id", "component_size")


# --- similar players -------------------------------------------------------------------------------

SIMILARITY_FEATURES = ["ppg", "rpg", "apg", "fga_pg", "tpa_pg", "fta_pg"]


def _block_top_k(k: int):
    def top(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"season": [], "player_id": [], "other_id": [], "similarity": []})
        a = np.vstack(left["unit"].to_numpy())
        b = np.vstack(right["unit"].to_numpy())
        sims = a @ b.T
        left_ids = left["player_id"].to_numpy()
        right_ids = right["player_id"].to_numpy()
        rows = []
        order = np.argsort(right_ids, kind="stable")
        sims, right_ids = sims[:, order], right_ids[order]
        for i, pid in enumerate(left_ids):
            mask = right_ids != pid
            cand_sims, cand_ids = sims[i][mask], right_ids[mask]
            pick = np.lexsort((cand_ids, -cand_sims))[:k]
            for j in pick:
                rows.append((int(left["season"].iloc[0]), int(pid), int(cand_ids[j]), float(cand_sims[j])))
        return pd.DataFrame(rows, columns=["season", "player_id", "other_id", "similarity"])

    return top


def similar_players(totals: DataFrame, min_games: int = 5, k: int = 5, block_size: int = 2048) -> DataFrame:
    """The k most similar players of the same season by cosine of standardised per-game stats.

    Players of a season are split into blocks of about ``block_size``; every pair of blocks is compared
    in one vectorised task (a cogroup), which keeps only each player's k best per block pair, and the
    per-block candidates are merged to the final k.  No task holds more than two blocks and no pair of
    players becomes a row.
    """
    eligible = totals.filter(F.col("games") >= min_games).select(
        "season", "player_id", "ppg", "rpg", "apg",
        (F.col("fga") / F.col("games")).alias("fga_pg"),
        (F.col("tpa") / F.col("games")).alias("tpa_pg"),
        (F.col("fta") / F.col("games")).alias("fta_pg"),
    )
    # One row per player and season, read by the statistics and the standardisation: written once.
    checkpoint_dir(totals.sparkSession)
    eligible = eligible.checkpoint(eager=True)
    stats = eligible.groupBy("season").agg(
        F.count("*").alias("n"),
        *[F.avg(c).alias(f"{c}_mean") for c in SIMILARITY_FEATURES],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in SIMILARITY_FEATURES],
    )
    z = [
        F.when(F.col(f"{c}_sd") > 0, (F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_sd")).otherwise(F.lit(0.0))
        for c in SIMILARITY_FEATURES
    ]
    standardised = eligible.join(stats, "season").select("season", "player_id", "n", F.array(*z).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.when(norm > 0, F.transform("v", lambda x: x / norm)).otherwise(F.transform("v", lambda x: x * 0.0))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / block_size)).cast("int")
    vectors = standardised.select(
        "season", "player_id", unit.alias("unit"), blocks.alias("blocks"),
        F.pmod(F.xxhash64("player_id"), blocks).cast("int").alias("block"),
    )
    def side(own: str, other: str) -> DataFrame:
        # Fresh aliases give each side its own column identities for the cogroup.
        return vectors.select(
            F.col("season").alias("season"), F.col("player_id").alias("player_id"), F.col("unit").alias("unit"),
            F.col("block").alias(own), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(other),
        )

    left, right = side("a", "b"), side("b", "a")
    candidates = left.groupBy("season", "a", "b").cogroup(right.groupBy("season", "a", "b")).applyInPandas(
        _block_top_k(k), "season int, player_id bigint, other_id bigint, similarity double"
    )
    order = Window.partitionBy("season", "player_id").orderBy(F.desc("similarity"), F.asc("other_id"))
    return candidates.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k).select(
        "season", "player_id", "rank", "other_id", "similarity"
    )
