"""Exact k-nearest-neighbour search and voting, without an all-pairs join.

``knn_join`` finds, for every query row, the k training rows nearest in Euclidean
distance (ties by smaller training key). It is exact and avoids the
queries x training cross product with a multi-level grid:

1. Training rows are grouped by feature vector and each vector keeps only its k
   smallest keys (more could never be among the k nearest); query rows are reduced to
   their distinct vectors, which share one answer.
2. Up to three features with the widest spread are cut into a grid. Each query vector
   is equi-joined with the training entries of its own and the adjacent cells
   (3^g cells), and the k best candidates are kept per query with a window limit.
3. The answer is proven exact when k candidates were found and the k-th distance is
   smaller than the distance from the query to the edge of the searched block: any
   row outside the block is farther. An unproven query that did find k rows knows a
   radius holding its answer (its k-th distance); it moves straight to the level whose
   cells are wider than that radius, where it is settled. There it meets only the cells
   that its radius reaches, and keeps only rows within it. A query that found fewer than
   k rows moves up one level (cells twice as wide); the top level's block spans all
   data. Each pass's answers are written to the shared work folder, which also cuts
   the lineage between passes.

The join is an equi-join on cell coordinates, shuffled by cell: a query stands in up to 3^g cells, so its
side is many times larger than the stored vectors and is never broadcast. Cells of higher levels hold many
entries; one with more than ``ENTRIES_PER_PART`` is cut into parts by a salt. A query meets all
parts, and each task keeps only its k best candidates before they are brought together.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.session import new_run_dir

GROWTH = 2
# levels a query climbs at once when its block held fewer than k rows (cells 8x wider)
LONELY_STEP = 3
TARGET_ENTRIES_PER_CELL = 2.0
MAX_GRID_DIMS = 3
REFINE_ROUNDS = 3
# entries of one cell that one task compares; a cell with more is cut into parts
ENTRIES_PER_PART = 50_000


def _greatest(*cols):
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def _feature_names(n: int) -> list:
    return [f"_f{i}" for i in range(n)]


def _grid_plan(spark: SparkSession, q: DataFrame, t: DataFrame, dims: int) -> dict:
    """Small summary of both sides: per-dimension spread and bounds, and the entry count."""
    names = _feature_names(dims)
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in names:
        aggs += [F.percentile_approx(f, [0.01, 0.99], 1000).alias(f"{f}_p"), F.min(f).alias(f"{f}_min"),
                 F.max(f).alias(f"{f}_max")]
    tstat = t.agg(*aggs).collect()[0]
    qstat = q.agg(*[F.min(f).alias(f"{f}_min") for f in names], *[F.max(f).alias(f"{f}_max") for f in names]).collect()[0]
    n = tstat["n"]
    spreads, lows, highs = [], [], []
    for f in names:
        lo = min([v for v in (tstat[f"{f}_min"], qstat[f"{f}_min"]) if v is not None] or [0.0])
        hi = max([v for v in (tstat[f"{f}_max"], qstat[f"{f}_max"]) if v is not None] or [0.0])
        p = tstat[f"{f}_p"] or [lo, hi]
        spread = (p[1] - p[0]) or (hi - lo) or 1.0
        spreads.append(spread)
        lows.append(lo)
        highs.append(hi)
    grid = sorted(range(dims), key=lambda i: -spreads[i])[:MAX_GRID_DIMS]
    # cubic cells: the distance is isotropic, and the proven radius of a block is limited by
    # its narrowest side, so every gridded dimension gets the same cell width
    cells = max(1.0, max(n, 1) / TARGET_ENTRIES_PER_CELL)
    volume = 1.0
    for i in grid:
        volume *= spreads[i]
    width = (volume / cells) ** (1.0 / len(grid))
    base = {i: width for i in grid}
    # clustered data crowds some cells: measure the occupancy an average entry sees and
    # refine the grid while that helps (values on a lattice stop improving below its step)
    def occupancy(width):
        cells = t.groupBy(*[F.floor(F.col(names[i]) / F.lit(width)) for i in grid]).agg(F.count(F.lit(1)).alias("c"))
        found = cells.agg((F.sum(F.col("c") * F.col("c")) / F.sum("c")).alias("o"), F.max("c").alias("m")).collect()[0]
        return found["o"] or 0.0, found["m"] or 0

    seen, most = occupancy(width)
    for _ in range(REFINE_ROUNDS):
        if seen <= 2 * TARGET_ENTRIES_PER_CELL:
            break
        finer = width / (seen / TARGET_ENTRIES_PER_CELL) ** (1.0 / len(grid))
        now, now_most = occupancy(finer)
        if now > 0.7 * seen:
            break
        width, seen, most = finer, now, now_most
    base = {i: width for i in grid}
    return {"n": n, "most": most, "grid": grid, "base": base, "ranges": {i: highs[i] - lows[i] for i in grid}}


def _in_parts(q_cells: DataFrame, t_cells: DataFrame, place: list, path: str) -> tuple:
    """Both sides with ``_part``: entries of a crowded cell dealt to parts by their key, queries repeated for each part."""
    sizes = t_cells.groupBy(*place).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > ENTRIES_PER_PART)
    sizes.select(*place, F.ceil(F.col("_c") / ENTRIES_PER_PART).cast("int").alias("_parts")).write.mode("errorifexists").parquet(path)
    crowded = t_cells.sparkSession.read.parquet(path)  # one row per crowded cell
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    entries = t_cells.join(crowded, place, "left").withColumn("_part", F.pmod(F.xxhash64("_tid"), parts).cast("int")).drop("_parts")
    asked = q_cells.join(crowded, place, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return asked, entries


def _in_same_cell(q_cells: DataFrame, t_cells: DataFrame, place: list) -> DataFrame:
    """Queries with the entries of their cells; shuffled, as size estimates miss how often a query is repeated."""
    return q_cells.hint("merge").join(t_cells, place)


def knn_join(queries: DataFrame, train: DataFrame, key: str, features: list, k: int = 3,
             label: str = "label", work_dir: str | None = None, query_key: str | None = None,
             decimals: int | None = None) -> DataFrame:
    """The k nearest training rows of every query row.

    ``queries`` and ``train`` must have ``key`` and the ``features`` columns, all present;
    ``train`` also has ``label``. Returns (``query_key``, rank, neighbour_id,
    neighbour_label, distance) with rank counting from 1; fewer than k rows when the
    training set is smaller than k. With ``decimals``, distances are rounded before they are compared.
    """
    spark = queries.sparkSession
    query_key = query_key or key
    d = len(features)
    names = _feature_names(d)
    q_rows = queries.select(F.col(key).alias("_qid"),
                            *[F.col(c).cast("double").alias(f) for c, f in zip(features, names)])
    t_rows = train.select(F.col(key).alias("_tid"), F.col(label).alias("_tlabel"),
                          *[F.col(c).cast("double").alias(f) for c, f in zip(features, names)])
    # at most k entries per distinct training vector: the k smallest keys
    per_vector = Window.partitionBy(*names).orderBy("_tid")
    entries = t_rows.withColumn("_r", F.row_number().over(per_vector)).where(F.col("_r") <= k).drop("_r")
    qvec = q_rows.select(*names).distinct()

    root = new_run_dir(spark, "knn", work_dir)
    entries.write.mode("errorifexists").parquet(f"{root}/entries")
    entries = spark.read.parquet(f"{root}/entries")
    qvec.write.mode("errorifexists").parquet(f"{root}/pending-0")
    pending = spark.read.parquet(f"{root}/pending-0")

    plan = _grid_plan(spark, pending, entries, d)
    if plan["n"] == 0:
        # no training rows: no query has a neighbour
        types = t_rows.schema
        return q_rows.limit(0).select(
            F.col("_qid").alias(query_key), F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast(types["_tid"].dataType).alias("neighbour_id"),
            F.lit(None).cast(types["_tlabel"].dataType).alias("neighbour_label"),
            F.lit(None).cast("double").alias("distance"))
    grid, base, ranges = plan["grid"], plan["base"], plan["ranges"]
    # the first level whose block around any query spans all data
    cover = 0
    while not all(base[i] * GROWTH ** cover >= 1.01 * ranges[i] for i in grid):
        cover += 1
    dist = F.sqrt(reduce(lambda a, b: a + b, [(F.col(f"q{f}") - F.col(f)) * (F.col(f"q{f}") - F.col(f))
                                             for f in names]))
    if decimals is not None:
        dist = F.round(dist, decimals)
    rounding = 0.0 if decimals is None else 10.0 ** -decimals
    qkeys = [f"q{f}" for f in names]
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=len(grid))]
    size = {i: F.lit(base[i]) * F.pow(F.lit(float(GROWTH)), F.col("_lvl")) for i in grid}
    pending = pending.withColumn("_lvl", F.lit(0)).withColumn("_within", F.lit(float("inf")))
    settled = []
    step = 0
    levels = [0]
    while levels:
        t_cells = reduce(lambda a, b: a.unionByName(b), [
            entries.select(F.lit(lv).alias("_lvl"), *[F.floor(F.col(names[i]) / F.lit(base[i] * GROWTH ** lv))
                                                     .alias(f"_c{i}") for i in grid], "_tid", "_tlabel", *names)
            for lv in levels])
        q_cells = pending.select(*[F.col(f).alias(f"q{f}") for f in names], "_lvl", "_within",
                                 F.explode(F.array(*[F.array(*[F.lit(x) for x in o]) for o in offsets])).alias("_o"))
        q_cells = q_cells.select("*", *[(F.floor(F.col(f"q{names[i]}") / size[i]) + F.col("_o")[j]).alias(f"_c{i}")
                                        for j, i in enumerate(grid)]).drop("_o")
        # how far the query lies outside a cell, along each gridded dimension
        outside = [F.greatest(F.col(f"_c{i}") * size[i] - F.col(f"q{names[i]}"),
                              F.col(f"q{names[i]}") - (F.col(f"_c{i}") + 1) * size[i], F.lit(0.0)) for i in grid]
        q_cells = q_cells.where(F.sqrt(reduce(lambda a, b: a + b, [x * x for x in outside])) <= F.col("_within"))
        place = ["_lvl"] + [f"_c{i}" for i in grid]
        # a cell of a level is made of so many cells of the base level, which are known to hold at most plan["most"]
        if min(plan["n"], plan["most"] * GROWTH ** (max(levels) * len(grid))) > ENTRIES_PER_PART:
            q_cells, t_cells = _in_parts(q_cells, t_cells, place, f"{root}/crowded-{step}")
            place = [*place, "_part"]
        cand = _in_same_cell(q_cells, t_cells, place).where(dist <= F.col("_within")).select(
            *qkeys, "_lvl", "_tid", "_tlabel", dist.alias("distance"))
        ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy(*qkeys).orderBy("distance", "_tid")))
        top = ranked.where(F.col("rank") <= k)
        edge = []
        for i in grid:
            qv = F.col(f"q{names[i]}")
            c = F.floor(qv / size[i])
            edge += [qv - (c - 1) * size[i], (c + 2) * size[i] - qv]
        margin = F.least(*edge) * F.lit(1 - 1e-9) - F.lit(rounding)
        # a query's candidates share one partition (by query vector): summarise them with window
        # aggregates over the same partitioning instead of an aggregate joined back
        per_query = Window.partitionBy(*qkeys)
        top = top.withColumn("_found", F.count(F.lit(1)).over(per_query)).withColumn(
            "_kth", F.max("distance").over(per_query))
        ok = (F.col("_lvl") >= cover) | ((F.col("_found") >= k) & (F.col("_kth") < margin))
        # unsettled queries that found k rows know a radius that holds their answer: jump to
        # the first level whose cells are wider than it; the others grow one level
        radius = F.col("_kth") * F.lit(1 + 1e-6) + F.lit(rounding)
        jump = _greatest(*[F.floor(F.log(float(GROWTH), F.greatest(radius / F.lit(base[i]), F.lit(1e-300))))
                            + 1 for i in grid])
        nxt_lvl = F.least(F.lit(cover), F.greatest(F.col("_lvl") + 1,
                                                  F.when(F.col("_found") >= k, jump)
                                                  .otherwise(F.col("_lvl") + LONELY_STEP)))
        within = F.when(F.col("_found") >= k, radius).otherwise(F.lit(float("inf")))
        level_out = top.select(*qkeys, "_lvl", "_tid", "_tlabel", "distance", "rank", ok.alias("_ok"),
                               nxt_lvl.cast("int").alias("_next"), within.alias("_within"))
        level_out.write.mode("errorifexists").parquet(f"{root}/pass-{step}")
        level_out = spark.read.parquet(f"{root}/pass-{step}")
        settled.append(level_out.where("_ok").drop("_ok", "_next", "_within", "_lvl"))
        moves = level_out.where(~F.col("_ok")).select(*[F.col(f"q{f}").alias(f) for f in names], "_next", "_within").distinct()
        # queries without a single candidate are absent from the pass output: they grow one level
        lonely = pending.join(level_out.select(*[F.col(f"q{f}").alias(f) for f in names]).distinct(), names, "left_anti")
        nxt = moves.select(*names, F.col("_next").alias("_lvl"), "_within").unionByName(
            lonely.select(*names, F.least(F.col("_lvl") + LONELY_STEP, F.lit(cover)).alias("_lvl"), "_within"))
        nxt.write.mode("errorifexists").parquet(f"{root}/pending-{step + 1}")
        pending = spark.read.parquet(f"{root}/pending-{step + 1}")
        # the levels still pending (none: every query is settled)
        levels = sorted(r[0] for r in pending.select("_lvl").distinct().collect())
        step += 1

    answers = reduce(lambda a, b: a.unionByName(b), settled)
    answers = answers.select(*[F.col(f"q{f}").alias(f) for f in names], "rank", "_tid", "_tlabel", "distance")
    result = q_rows.join(answers, names)
    return result.select(F.col("_qid").alias(query_key), F.col("rank").cast("int").alias("rank"),
                         F.col("_tid").alias("neighbour_id"), F.col("_tlabel").alias("neighbour_label"),
                         "distance")


def majority_vote(neighbours: DataFrame, query_key: str, label: str = "neighbour_label",
                  k: int | None = None, out: str = "predicted") -> DataFrame:
    """Most common label among each query's first k neighbours; ties go to the smallest label."""
    rows = neighbours if k is None else neighbours.where(F.col("rank") <= k)
    votes = rows.groupBy(query_key, label).agg(F.count(F.lit(1)).alias("_v"))
    best = votes.groupBy(query_key).agg(F.min(F.struct((-F.col("_v")).alias("v"), F.col(label).alias("l"))).alias("_b"))
    return best.select(query_key, F.col("_b.l").alias(out))




def k_sweep_accuracy(neighbours: DataFrame, truth: DataFrame, query_key: str, max_k: int,
                     label: str = "neighbour_label", actual: str = "actual") -> DataFrame:
    """Accuracy of the majority vote for every k = 1..max_k, from one neighbour ranking.

    ``neighbours`` holds each query's first ``max_k`` neighbours with ``rank``. Votes only
    grow with k, so the winner at k is the running minimum of (-votes so far, label)
    over ranks <= k: the label that reached the top count, ties to the smallest label.
    One window pass per query, no k x label grid. When the training set is smaller than
    ``max_k``, larger k vote over all neighbours, as the classifier does.
    """
    spark = neighbours.sparkSession
    nb = neighbours.select(query_key, F.col("rank").cast("int").alias("rank"), F.col(label).alias("_l"))
    votes = nb.withColumn("_v", F.count(F.lit(1)).over(
        Window.partitionBy(query_key, "_l").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)))
    winner = votes.withColumn("_w", F.min(F.struct((-F.col("_v")).alias("v"), F.col("_l").alias("l"))).over(
        Window.partitionBy(query_key).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)))
    judged = winner.join(truth.select(query_key, actual), query_key)
    per_rank = judged.groupBy("rank").agg(F.count(F.lit(1)).alias("_n"),
                                         F.count_if(F.col("_w.l") == F.col(actual)).alias("_ok"))
    n_test = truth.agg(F.count(F.lit(1)).alias("_t"))
    ks = spark.range(1, max_k + 1).select(F.col("id").cast("int").alias("k"))
    last = per_rank.agg(F.max("rank").alias("_last"))
    filled = ks.crossJoin(last).withColumn("rank", F.least(F.col("k"), F.col("_last")))  # max_k rows
    out = filled.join(per_rank, "rank").crossJoin(n_test)
    return out.select("k", F.try_divide(F.col("_ok").cast("double"), F.col("_t").cast("double")).alias("accuracy"))
