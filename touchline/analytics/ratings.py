"""Club ratings adjusted for opponent strength."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import null_to_zero
from touchline.functions.football import explode_home_away
from touchline.jobs import job
from touchline.operators.graphs import iterate
from touchline.operators.keys import lookup, union_all
from touchline.sources.dataset import read_table
from touchline.sources.records import played_matches
from touchline.sources.workspace import materialize, resolve_work_dir

ELO_INITIAL_RATING = 1500.0
ELO_SCALE = 400
ELO_K_FACTOR = 20


def _aggregate_monthly_fixtures(matches: DataFrame) -> DataFrame:
    """Count matches and sum the home club's Elo score per month and club pair, sorted for data skipping by month.

    The month is a string because a date filter would compile new generated code for each month; a string one does not.
    """
    home_score = (F.signum(F.col("home_club_goals") - F.col("away_club_goals")) + 1) / 2
    fixture_keys = ["month", "home_club_id", "away_club_id"]
    return (
        matches.withColumn("month", F.trunc("date", "month").cast("string"))
        .groupBy(*fixture_keys)
        .agg(F.count("*").alias("matches"), F.sum(home_score).alias("home_score"))
        .orderBy(*fixture_keys)
    )


def build_elo(matches: DataFrame, k_factor: float = ELO_K_FACTOR) -> DataFrame:
    """Compute each club's Elo rating at the end of every month in which it played, without home advantage.

    All matches in a month use the start-of-month ratings, so they are processed as one batch and only the months run
    sequentially. Cumulative rating changes are written to Parquet after each month, which also truncates the lineage.
    """
    spark = matches.sparkSession
    fixtures = materialize(_aggregate_monthly_fixtures(matches))
    months = sorted(row.month for row in fixtures.select("month").distinct().collect())

    rating_diff = null_to_zero("home_gain") - null_to_zero("away_gain")
    home_delta = k_factor * (
        F.col("home_score")
        - F.col("matches") / (1 + F.pow(10.0, -rating_diff / ELO_SCALE))
    )
    club_deltas = F.inline(
        F.array(
            F.struct(
                F.col("home_club_id").alias("club_id"),
                home_delta.alias("gain"),
                "matches",
            ),
            F.struct(
                F.col("away_club_id").alias("club_id"),
                (-home_delta).alias("gain"),
                "matches",
            ),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("gain", "matches")]

    work_dir = resolve_work_dir(spark)
    state = fixtures.select(
        F.col("home_club_id").alias("club_id"), F.lit(0.0).alias("gain"), "matches"
    ).limit(0)
    reader = spark.read.schema(state.schema)
    for month in months:
        batch = fixtures.filter(F.col("month") == month)
        prior_gains = state.drop("matches")
        for side in ("home", "away"):
            batch = batch.join(
                prior_gains.toDF(f"{side}_club_id", f"{side}_gain"),
                f"{side}_club_id",
                "left",
            )
        path = f"{work_dir}/month_start={month}"
        union_all([batch.select(club_deltas), prior_gains]).groupBy("club_id").agg(
            *sum_exprs
        ).write.parquet(path)
        state = reader.parquet(path)

    history = (
        reader.parquet(work_dir)
        if months
        else state.withColumn("month_start", F.lit(None))
    )
    rating = (ELO_INITIAL_RATING + F.col("gain")).alias("rating")
    return history.dropna(subset=["matches"]).select(
        "club_id", F.col("month_start").cast("date"), "matches", rating
    )


def build_strength(matches: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate each club's ``attack`` and ``defence`` as multipliers of mean goals; a lower defence is better.

    Attack is goals scored divided by the goals expected against the defences faced, and defence is the converse. They
    are fitted by alternating updates. Add-one smoothing of each ratio keeps clubs with few matches near 1.
    """
    matchups = materialize(
        matches.filter(F.least("home_club_goals", "away_club_goals") >= 0)
        .select(explode_home_away())
        .groupBy("club_id", "opponent_id")
        .agg(
            F.count("*").alias("matches"),
            *(F.sum(name).alias(name) for name in ("goals_for", "goals_against")),
        )
    )
    mean_goals = matchups.agg(F.sum("goals_for") / F.sum("matches")).first()[0] or 0.0
    expected_goals = mean_goals * F.sum(F.col("matches") * F.col("factor"))
    attack = ((1 + F.sum("goals_for")) / (1 + expected_goals)).alias("attack")
    defence = ((1 + F.sum("goals_against")) / (1 + expected_goals)).alias("defence")

    def fit_factors(opponents: DataFrame, factor_expr: Column) -> DataFrame:
        # A broadcast join would collect every club's factor on the driver twice per iteration.
        joined = lookup(
            matchups,
            opponents.toDF("opponent_id", "factor").hint("shuffle_hash"),
            ["opponent_id"],
            "inner",
        )
        return joined.groupBy("club_id").agg(factor_expr)

    def update_attack_factors(attack_factors: DataFrame) -> DataFrame:
        return fit_factors(fit_factors(attack_factors, defence), attack)

    clubs = matchups.groupBy("club_id").agg(F.sum("matches").alias("matches"))
    initial_attack_factors = fit_factors(clubs.select("club_id", F.lit(1.0)), attack)
    attack_factors = materialize(
        iterate(
            initial_attack_factors, update_attack_factors, iterations - 1, cut_every=4
        )
    )
    return clubs.join(attack_factors, "club_id").join(
        fit_factors(attack_factors, defence), "club_id"
    )


@job
def club_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's Elo rating after every month in which it played."""
    return build_elo(played_matches(read_table(spark, data_dir, "games")))


@job
def club_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each club's attack and defence ratings, adjusted for opponent strength."""
    return build_strength(played_matches(read_table(spark, data_dir, "games")))
