"""Learning jobs over human reviews: reviewer leniency, reviewer/agent groups, dispute risk.

All three are iterative or model-fitting jobs expressed as Spark joins and aggregations (or
Spark ML), so their work is spread over the cluster. Iterative jobs cut their lineage with
reliable checkpoints every few rounds, in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import rating_to_score
from ticketlens.plans.staging import NOT_APPLICABLE_RATING
from ticketlens.session import checkpoint_root

# Penalty on agent and reviewer effects in the leniency fit.
LENIENCY_PENALTY = 5.0


def _cut(df: DataFrame) -> DataFrame:
    """Materialise one round of an iterative job and drop its lineage (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reviewer_leniency(
    manual_reviews: DataFrame, penalty: float = LENIENCY_PENALTY, tolerance: float = 1e-6, max_rounds: int = 500
) -> DataFrame:
    """Reviewer effects b of score ≈ mu + a[reviewee] + b[reviewer], ridge-penalised.

    Minimises Σ(score − mu − a − b)² + penalty·(Σa² + Σb²). Given b, the best mu and a follow
    directly, so b alone solves a positive definite system. Conjugate gradients solve it, scaled by
    each reviewer's number of reviews. People with very many reviews slow them down far less than
    updating a, b and mu in turn. The data enter only through per-(reviewee, reviewer) counts and
    sums, so each round is two joins of that pair table. The rounds end when no effect would
    move by ``tolerance`` if it were fitted anew with all others fixed.
    """
    rows = manual_reviews.distinct().where(
        F.col("score").isNotNull() & F.col("reviewer_id").isNotNull() & F.col("reviewee_id").isNotNull()
    )
    pairs = _cut(
        rows.groupBy(F.col("reviewee_id").alias("i"), F.col("reviewer_id").alias("j")).agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.sum("score").alias("s")
        )
    )
    total = pairs.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    if not total or not total.n:
        return rows.sparkSession.createDataFrame([], "reviewer_id bigint, reviews bigint, leniency double")
    pairs = pairs.withColumn("s", F.col("s") - F.col("n") * F.lit(total.s / total.n))

    # What agents explain of the scores (s) and of a constant (n) leaves the rest to reviewers and mu.
    held = F.sum("n") + penalty
    agents = pairs.groupBy("i").agg((F.sum("s") / held).alias("si"), (F.sum("n") / held).alias("ni"))
    rest = agents.agg((penalty * F.sum("si")).alias("s"), (penalty * F.sum("ni")).alias("n")).first()
    mu_scale = 1 / rest.n if rest.n else 0.0
    state = _cut(
        pairs.join(agents, "i")
        .groupBy("j")
        .agg(
            F.sum("n").alias("nj"),
            F.sum(F.col("n") * (1 - F.col("ni"))).alias("v"),
            F.sum(F.col("s") - F.col("n") * F.col("si")).alias("r"),
        )
        .select("j", "nj", "v", (F.col("r") - F.col("v") * F.lit(rest.s * mu_scale)).alias("r"))
    ).select("*", F.lit(0.0).alias("b"), F.lit(0.0).alias("p"))

    def through_agents(values: DataFrame) -> DataFrame:
        """Per reviewer: how far its agents' effects take up the direction p of all their reviewers."""
        taken = pairs.join(values.select("j", "p"), "j").groupBy("i").agg((F.sum(F.col("n") * F.col("p")) / held).alias("a"))
        return pairs.join(taken, "i").groupBy("j").agg(F.sum(F.col("n") * F.col("a")).alias("taken"))

    step = F.col("r") / (F.col("nj") + penalty)
    before = None
    for _ in range(max_rounds):
        now = state.agg(F.sum(F.col("r") * step).alias("size"), F.max(F.abs(step)).alias("step")).first()
        if now.step < tolerance:
            break
        state = state.withColumn("p", step + F.col("p") * F.lit(now.size / before if before else 0.0))
        curve = (F.col("nj") + penalty) * F.col("p") - F.col("taken")
        state = _cut(state.join(through_agents(state), "j").withColumn("q", curve).drop("taken"))
        along = state.agg(F.sum(F.col("p") * F.col("q")).alias("pq"), F.sum(F.col("v") * F.col("p")).alias("vp")).first()
        length = now.size / (along.pq - along.vp**2 * mu_scale)
        state = state.select(
            "j",
            "nj",
            "v",
            (F.col("r") - length * (F.col("q") - F.col("v") * F.lit(along.vp * mu_scale))).alias("r"),
            (F.col("b") + length * F.col("p")).alias("b"),
            "p",
        )
        before = now.size
    else:
        raise RuntimeError(f"reviewer_leniency did not converge to {tolerance} in {max_rounds} rounds")
    return state.select(F.col("j").alias("reviewer_id"), F.col("nj").cast("long").alias("reviews"), F.col("b").alias("leniency"))


def connected_components(edges: DataFrame) -> DataFrame:
    """user_id and component_id (smallest id in its component) for an undirected edge list (u, v).

    Each round, every node takes the smallest label among itself and its neighbours, then
    jumps to its label's label (pointer jumping), which shortens long chains quickly. The
    rounds stop when no label changes; labels only ever decrease, so they always stop.
    """
    both = _cut(
        edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    )
    labels = _cut(both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("label")))
    changed = 1
    while changed:
        spread = (
            both.join(labels.withColumnRenamed("node", "u"), "u")
            .groupBy(F.col("v").alias("node"))
            .agg(F.min("label").alias("nl"))
        )
        step = _cut(
            labels.join(spread, "node", "left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"), "label"
            ).toDF("node", "label", "old")
        )
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("pl"))
        jumped = _cut(
            step.join(parent, "label", "left").select(
                "node",
                F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label"))).alias("label"),
                "old",
            )
        )
        changed = jumped.where(F.col("label") != F.col("old")).count()
        labels = jumped.select("node", "label")
    return labels.select(F.col("node").alias("user_id"), F.col("label").alias("component_id"))


def review_graph(manual_reviews: DataFrame) -> DataFrame:
    rows = manual_reviews.where(F.col("reviewer_id").isNotNull() & F.col("reviewee_id").isNotNull())
    return rows.select(F.col("reviewer_id").alias("u"), F.col("reviewee_id").alias("v")).distinct()


# Features of a review used to predict a dispute.
DISPUTE_FEATURES = [
    "score_filled",
    "score_missing",
    "low_score",
    "review_time",
    "seen_flag",
    "assignment_flag",
    "has_comment",
    "n_ratings",
    "mean_rating_pct",
    "min_rating_pct",
    "n_zero_ratings",
    "n_critical",
    "n_not_applicable",
]


def dispute_features(manual_reviews: DataFrame, manual_ratings: DataFrame) -> DataFrame:
    """One feature row per distinct review row with a known dispute label."""
    reviews = manual_reviews.distinct().where(F.col("disputed").isNotNull())
    pct = rating_to_score(
        F.when(F.col("rating") == NOT_APPLICABLE_RATING, None).otherwise(F.col("rating")),
        F.when(F.col("rating_max") > 0, F.col("rating_max")),
    )
    ratings = (
        manual_ratings.distinct()
        .where(~((F.col("rating_max") == 0) & F.col("rating").isNotNull() & (F.col("rating") != NOT_APPLICABLE_RATING)))
        .groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg(pct).alias("mean_rating_pct"),
            F.min(pct).alias("min_rating_pct"),
            F.count(F.when(F.col("rating") == 0, 1)).alias("n_zero_ratings"),
            F.count(F.when(F.col("critical"), 1)).alias("n_critical"),
            F.count(F.when(F.col("rating") == NOT_APPLICABLE_RATING, 1)).alias("n_not_applicable"),
        )
    )
    joined = reviews.join(ratings, "review_id", "left")
    return joined.select(
        "review_id",
        F.col("disputed").cast("double").alias("label"),
        F.coalesce(F.col("score"), F.lit(50.0)).alias("score_filled"),
        F.col("score").isNull().cast("double").alias("score_missing"),
        (F.coalesce(F.col("score"), F.lit(100.0)) < 50).cast("double").alias("low_score"),
        F.log1p(F.coalesce(F.col("review_time_seconds"), F.lit(0)).cast("double")).alias("review_time"),
        F.coalesce(F.col("seen"), F.lit(False)).cast("double").alias("seen_flag"),
        F.coalesce(F.col("assignment_review"), F.lit(False)).cast("double").alias("assignment_flag"),
        F.col("comment_id").isNotNull().cast("double").alias("has_comment"),
        F.coalesce(F.col("n_ratings"), F.lit(0)).cast("double").alias("n_ratings"),
        F.coalesce(F.col("mean_rating_pct"), F.lit(50.0)).alias("mean_rating_pct"),
        F.coalesce(F.col("min_rating_pct"), F.lit(50.0)).alias("min_rating_pct"),
        F.coalesce(F.col("n_zero_ratings"), F.lit(0)).cast("double").alias("n_zero_ratings"),
        F.coalesce(F.col("n_critical"), F.lit(0)).cast("double").alias("n_critical"),
        F.coalesce(F.col("n_not_applicable"), F.lit(0)).cast("double").alias("n_not_applicable"),
    )


def dispute_model() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=DISPUTE_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        ]
    )


def dispute_prediction(manual_reviews: DataFrame, manual_ratings: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Train on reviews with review_id % m != 0; score the held-out reviews (one row per id)."""
    features = dispute_features(manual_reviews, manual_ratings)
    held = (F.col("review_id") % holdout_modulus) == 0
    model = dispute_model().fit(features.where(~held))
    scored = model.transform(features.where(held))
    return scored.groupBy("review_id").agg(
        F.max(vector_to_array("probability")[1]).alias("dispute_probability")
    )
