"""Uses of the additive model fitted on every rating: recommendations and genre effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennel import store
from fennel.functions.timebuckets import week_of
from fennel.operators import effects as fx
from fennel.plans.ratings import catalogue, fact

PENALTY = 5.0
N_RECOMMENDED = 10


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return fact(spark, folder).withColumn("week", week_of(F.col("rated_at")))


def _effects(spark: SparkSession, folder: str) -> fx.Effects:
    return store.remember("all_rating_effects", store.source_key(folder),
                          lambda: fx.fit_effects(_rows(spark, folder), fx.FOUR_STAGES, [PENALTY]))


def movie_genre_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken effect of each single genre, next to the effect of its movies' whole genre strings.

    A rating counts fully for each genre of its movie. Residuals are summed per genre string
    before the strings are split, so ratings are never multiplied.
    """
    eff = _effects(spark, folder)
    before_genre = fx.Effects(lambdas=eff.lambdas, mu=eff.mu, stages=eff.stages[:-1], sums={s.name: eff.sums[s.name] for s in eff.stages[:-1]})
    strings = fx.predict(_rows(spark, folder), before_genre).groupBy("genres").agg(
        F.count("*").alias("n"), F.sum(F.col("rating") - F.col("pred_0")).alias("residual"))
    strings = strings.join(eff.table("genre").select("genres", F.col("b_0").alias("whole")), "genres")
    parts = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda part: part != ""))
    single = strings.select("n", "residual", "whole", F.explode(
        F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit("")))).alias("genre"))
    return single.groupBy("genre").agg(
        F.sum("n").alias("n"), (F.sum("residual") / (F.sum("n") + PENALTY)).alias("effect"),
        (F.sum(F.col("n") * F.col("whole")) / F.sum("n")).alias("whole_effect"))


def recommend_unseen_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies that each user has not rated and should like most.

    The order of movies is the same for all users, so the movies are ranked once. Among the
    first ``n + 10`` places there are ten that a user of ``n`` rated movies has not seen: no
    user is paired with the whole catalogue.
    """
    def build():
        eff = _effects(spark, folder)
        movies = (eff.table("movie").select("movie_id", F.col("b_0").alias("b_m"))
                  .join(catalogue(spark, folder).select("movie_id", "title", "genres"), "movie_id")
                  .join(eff.table("genre").select("genres", F.col("b_0").alias("b_g")), "genres")
                  .select("movie_id", "title", (F.col("b_m") + F.col("b_g")).alias("liked")))
        # One row per movie of the catalogue.
        order = Window.orderBy(F.round("liked", 6).desc(), "movie_id")
        places = store.materialise(spark, "movie_places", store.source_key(folder),
                                   lambda: movies.withColumn("place", F.row_number().over(order)))
        last = places.count()
        seen = (fact(spark, folder).select("user_id", "movie_id").join(places.select("movie_id", "place"), "movie_id")
                .groupBy("user_id").agg(F.collect_set("place").alias("seen")))
        unseen = F.array_except(F.sequence(F.lit(1), F.least(F.lit(last), F.size("seen") + N_RECOMMENDED)), "seen")
        chosen = seen.select("user_id", F.posexplode(F.slice(F.array_sort(unseen), 1, N_RECOMMENDED)).alias("at", "place"))
        pred = F.col("mu") + F.col("b_u") + F.col("liked")
        return (chosen.join(places, "place").join(eff.table("user").select("user_id", F.col("b_0").alias("b_u")), "user_id")
                .crossJoin(F.broadcast(eff.mu.select("mu")))
                .select("user_id", (F.col("at") + 1).alias("rank"), "movie_id", "title",
                        F.greatest(F.lit(0.0), F.least(F.lit(5.0), pred)).alias("pred")))

    return store.materialise(spark, "recommendations", store.source_key(folder), build)
