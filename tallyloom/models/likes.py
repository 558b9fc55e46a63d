"""Predict the probability that a user likes a viewed post.

The model has two stages. The first computes historical like rates per user, post, author and topic.
The second is a logistic regression on those rates, trained on the last days before the cutoff. Its
training features use only rates from before that period, matching what is available when scoring.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.periods import day_of
from tallyloom.models.linear import LinearModel, save_and_load
from tallyloom.operators.lookup import join_lookup
from tallyloom.sources.formats import write_table
from tallyloom.sources.scratch import store

# Grouping columns for each like rate.
RATES = {
    "user": ["user_id"],
    "taste": ["user_id", "topic"],
    "post": ["post_id"],
    "author": ["author_id"],
    "topic": ["topic"],
}
# Smooth each group's rate with this many pseudo-views at the global like rate.
SMOOTHING_VIEWS = 20

LIKE_MODEL = LinearModel(
    "binomial",
    numbers={
        **{name: f"{name}_lift" for name in RATES},
        "age": "if(age BETWEEN 14 AND 100, (age - 30) / 10, 0)",
    },
    ridge=4.0,
)


def get_viewed_pairs(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each viewed user-post pair with the dates of its first view and first like."""
    pairs = (
        feed.filter(
            "user_id IS NOT NULL AND post_id IS NOT NULL AND action IN ('view', 'like')"
        )
        .withColumn("day", day_of("ts"))
        .groupBy("user_id", "post_id")
        .agg(
            F.expr("min(day) FILTER (WHERE action = 'view') AS viewed_on"),
            F.expr("min(day) FILTER (WHERE action = 'like') AS liked_on"),
        )
    )
    post_metadata = posts.selectExpr(
        "post_id", "author_id", "lower(trim(topic)) AS topic"
    )
    return join_lookup(
        pairs.filter("viewed_on IS NOT NULL"),
        post_metadata,
        "post_id",
        "user_id",
        "left",
    )


def compute_like_rates(pairs: DataFrame, **cutoffs: date) -> DataFrame:
    """Compute the smoothed log-odds lift over the global like rate, per ``rate`` and ``group``.

    Each keyword argument names an output column, computed from data before the given date.
    """
    flags = {
        f"{name}_{outcome}": condition
        for name, cutoff in cutoffs.items()
        for outcome, condition in zip(("likes", "passes"), _outcomes(cutoff))
    }
    flagged = pairs.withColumns(flags)
    global_counts = flagged.agg(
        *((F.count_if(flag) + 1).alias(flag) for flag in flags)
    ).first()

    def log_count_ratio(name: str, outcome: str) -> Column:
        views = global_counts[f"{name}_likes"] + global_counts[f"{name}_passes"]
        prior = SMOOTHING_VIEWS * global_counts[f"{name}_{outcome}"] / views
        return F.log1p(F.count_if(f"{name}_{outcome}") / prior)

    stack_args = ", ".join(f"'{name}', {_group_key_expr(name)}" for name in RATES)
    stacked = flagged.selectExpr(
        *flags, f"stack({len(RATES)}, {stack_args}) AS (rate, group)"
    )
    return stacked.groupBy("rate", "group").agg(
        *(
            (log_count_ratio(name, "likes") - log_count_ratio(name, "passes")).alias(
                name
            )
            for name in cutoffs
        )
    )


def score_new_views(
    feed: DataFrame,
    posts: DataFrame,
    profiles: DataFrame,
    cutoff: date,
    model_path: str,
    training_days: int = 14,
) -> DataFrame:
    """Train on the feed before ``cutoff``, save the model, and score pairs first viewed since."""
    pairs = store(get_viewed_pairs(feed, posts))
    training_start = cutoff - timedelta(days=training_days)
    rates = compute_like_rates(pairs, training_lift=training_start, lift=cutoff)
    rates = write_table(rates, f"{model_path}/rates", partition_by=["rate"])
    user_features, post_features = build_lift_tables(pairs, rates, profiles)

    liked, not_liked = _outcomes(cutoff)
    examples = pairs.filter(
        (liked | not_liked) & (F.col("viewed_on") >= training_start)
    )
    examples = with_features(
        examples, rates, user_features, post_features, "training_lift"
    )
    model = LIKE_MODEL.fit(examples.withColumn("liked", liked), "liked")
    model = save_and_load(model, f"{model_path}/weights")

    new_pairs = pairs.filter(F.col("viewed_on") >= cutoff)
    scoring_features = with_features(
        new_pairs, rates, user_features, post_features, "lift"
    )
    return LIKE_MODEL.predict(model, scoring_features, "like_probability").selectExpr(
        "user_id", "post_id", "liked_on IS NOT NULL AS liked", "like_probability"
    )


def build_lift_tables(
    pairs: DataFrame, rates: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build feature tables for users (age, user lifts) and posts (post, author and topic lifts)."""
    users = pairs.select("user_id").distinct()
    users = users.join(profiles.select("user_id", "age"), "user_id", "left")
    posts = pairs.select("post_id", "author_id", "topic").distinct()
    for rate in ("post", "author", "topic"):
        posts = _with_lifts(posts, rates, rate, "post_id")
    users = _with_lifts(users, rates, "user", "user_id")
    return store(users), store(posts.drop("author_id", "topic"))


def with_features(
    pairs: DataFrame,
    rates: DataFrame,
    user_features: DataFrame,
    post_features: DataFrame,
    lift_col: str,
) -> DataFrame:
    """Add each rate's ``lift_col`` to the pairs. All joins handle skewed user and post keys."""
    enriched = _with_lifts(pairs, rates, "taste", "post_id")
    enriched = join_lookup(enriched, user_features, "user_id", "post_id")
    enriched = join_lookup(enriched, post_features, "post_id", "user_id")
    return enriched.withColumns(
        {f"{rate}_lift": F.col(f"{rate}_lifts")[lift_col] for rate in RATES}
    )


def _outcomes(cutoff: date) -> tuple[Column, Column]:
    """Return the (viewed and liked, viewed only) conditions, using events before ``cutoff``."""
    viewed = F.col("viewed_on") < cutoff
    liked = F.coalesce(F.col("liked_on") < cutoff, F.lit(False))
    return viewed & liked, viewed & ~liked


def _group_key_expr(rate: str) -> str:
    return f"xxhash64({', '.join(RATES[rate])})"


def _with_lifts(df: DataFrame, rates: DataFrame, rate: str, salt_col: str) -> DataFrame:
    lifts = F.struct(*rates.drop("rate", "group").columns).alias(f"{rate}_lifts")
    lookup = rates.filter(F.col("rate") == rate).select("group", lifts)
    keyed = df.withColumn("group", F.expr(_group_key_expr(rate)))
    return join_lookup(keyed, lookup, "group", salt_col, "left").drop("group")
