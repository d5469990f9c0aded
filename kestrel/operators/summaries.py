"""Keyed summaries and rankings: ratings, people, purchases and weather readings.

Every summary is an algebraic aggregate, so Spark combines rows inside each task
before the shuffle; a hot key (one movie, user, customer or station holding a
large share of rows) costs one partial row per task, not a skewed partition.
Titles are attached after aggregation, joining one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.measures import exact_sum, tenths_c_to_f, valid_rating
from kestrel.operators.joins import ROWS_PER_TASK, broadcast_if_small, deal


# ---------------------------------------------------------------- ratings
def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose user, movie and rating are present and the rating is 1-5 whole stars."""
    return ratings.where(valid_rating(F.col("user_id"), F.col("movie_id"), F.col("rating")))


def titles(movies: DataFrame) -> DataFrame:
    """``(movie_id, title)`` of the catalogue."""
    return movies.select("movie_id", "title")


def attach_titles(df: DataFrame, movies: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Adds the catalogue title of ``id_col``; null when the id is not catalogued."""
    names = titles(movies).withColumnRenamed("movie_id", "__title_id")
    return df.join(names, df[id_col] == names["__title_id"], "left").drop("__title_id")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value, as stored (null and out-of-range values included), ascending."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_last("rating"))


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie, whatever the rating; rows without a movie id are left out."""
    return ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rated movie with its title and row count, least rated first."""
    counts = item_popularity(ratings)
    return attach_titles(counts, movies).select("movie_id", "title", "n").orderBy("n", "movie_id")


def top_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies; a tie at the cut goes to the smaller id.

    The cut is a per-partition top-k plus a merge; titles are joined to the ``k`` rows only.
    """
    top = item_popularity(ratings).orderBy(F.desc("n"), "movie_id").limit(k)
    return attach_titles(top, movies).select("movie_id", "title", "n").orderBy(F.desc("n"), "movie_id")


def monthly_charts(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with most rating rows of every UTC month, with the rank each held the month before.

    Whole months are ranked, not only their first ``k``, so that a newcomer's old
    rank is known; that takes one row per movie and month.
    """
    utc = F.to_utc_timestamp("rated_at", F.current_timezone())
    month = F.trunc(utc, "month").alias("month")
    counts = ratings.where("movie_id is not null").groupBy(month, "movie_id").agg(F.count("*").alias("n_ratings"))
    order = Window.partitionBy("month").orderBy(F.desc("n_ratings"), "movie_id")
    ranked = counts.withColumn("rank", F.row_number().over(order))
    before = ranked.select(F.add_months("month", 1).alias("month"), "movie_id", F.col("rank").alias("previous_rank"))
    found = ranked.where(F.col("rank") <= k).join(before, ["month", "movie_id"], "left")
    return attach_titles(found, movies).select("month", "rank", "movie_id", "title", "n_ratings", "previous_rank")


def user_rating_history(ratings: DataFrame, movies: DataFrame, user_id: int) -> DataFrame:
    """Every rating row of one user with a movie id, with titles; repeats kept."""
    rows = ratings.where((F.col("user_id") == F.lit(user_id)) & F.col("movie_id").isNotNull())
    return attach_titles(rows, movies).select("movie_id", "title", "rating", "rated_at")


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with the title of its movie."""
    return attach_titles(ratings, movies).select("user_id", "movie_id", "rating", "rated_at", "title")


def distinct_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rating rows with exact repeats collapsed (re-ratings stay)."""
    return valid_ratings(ratings).select("user_id", "movie_id", "rating", "rated_at").distinct()


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie: distinct valid rows, distinct raters and mean rating, with title."""
    rows = distinct_valid_ratings(ratings)
    stats = rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    return attach_titles(stats, movies).select("movie_id", "title", "n_ratings", "n_users", "mean_rating")


def user_activity(ratings: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Per user: distinct valid rows, distinct movies, mean rating, first and last rating time."""
    rows = distinct_valid_ratings(deal(ratings, ratings.count(), "user_id", "movie_id", rows_per_task=rows_per_task))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: valid rating rows, rated movies and mean rating (a movie counts in each of its genres).

    Ratings are first reduced to one row per movie (count and sum), so the join
    with the catalogue sees one row per movie however popular it is.
    """
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    genres = movies.select("movie_id", F.explode("genres").alias("genre")).where(F.col("genre").isNotNull())
    return (
        per_movie.join(genres, "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_movies"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )


def movie_yearly_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie and calendar year of rating: valid rating rows and their mean, with title.

    Repeated rows count, as in the other per-movie counts; the title is joined
    to the aggregated rows, one per movie and year.
    """
    per_year = (
        valid_ratings(ratings)
        .where(F.col("rated_at").isNotNull())
        .groupBy("movie_id", F.year("rated_at").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    return attach_titles(per_year, movies).select("movie_id", "title", "year", "n_ratings", "mean_rating")


def movie_genres(movies: DataFrame) -> DataFrame:
    """``(movie_id, genre)``: one row per distinct non-null genre of each catalogued movie."""
    return movies.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre")).where(F.col("genre").isNotNull())


def user_top_genres(ratings: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` most-rated genres, ranked 1..k.

    A valid rating row counts once in every genre of its movie; a tie in count
    goes to the genre that sorts first.  Users whose rated movies carry no
    genre are absent.

    The genre list is one row per (movie, genre), so it is broadcast after a
    count proves it small and the ratings are never shuffled for the join (a
    very popular movie cannot make a skewed join partition).  Counting per
    (user, genre) runs partially inside each task, so even the heaviest user
    leaves each task as at most one row per genre, and the ranking window sees
    at most one row per genre for each user.
    """
    genres = broadcast_if_small(movie_genres(movies))
    per_genre = (
        valid_ratings(ratings)
        .select("user_id", "movie_id")
        .join(genres, "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("n_ratings"), F.asc("genre"))
    ranked = per_genre.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "genre", "n_ratings")


# ---------------------------------------------------------------- people
def filter_age_range(people: DataFrame, lo: int = 13, hi: int = 19) -> DataFrame:
    """People whose age lies in ``[lo, hi]``, both ends included."""
    return people.where(F.col("age").between(lo, hi))


def count_by_age(people: DataFrame) -> DataFrame:
    """Head count per age (null age as its own row), ascending with null first."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_first("age"))


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """Mean friend count per age over rows with both values."""
    rows = people.where(F.col("age").isNotNull() & F.col("num_friends").isNotNull())
    return rows.groupBy("age").agg(F.avg("num_friends").alias("avg_friends"))


# ---------------------------------------------------------------- purchases
def customer_spend(purchases: DataFrame) -> DataFrame:
    """Exact decimal total of the non-null amounts per customer (null when all are null)."""
    return purchases.groupBy("customer_id").agg(exact_sum(F.col("amount")).alias("total"))


def customer_spend_sorted(purchases: DataFrame) -> DataFrame:
    """Total spent per customer, lowest first (null totals first), ties by customer id."""
    return customer_spend(purchases).orderBy(F.asc_nulls_first("total"), "customer_id")


# ---------------------------------------------------------------- weather
def with_fahrenheit(obs: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``temp_f``: the reading in tenths of a degree Celsius, in Fahrenheit."""
    return obs.withColumn("temp_f", tenths_c_to_f(F.col(value_col)))


def filter_kind(obs: DataFrame, token: str) -> DataFrame:
    """Readings whose kind contains ``token`` (case-sensitive) and have a value."""
    return obs.where(F.col("kind").contains(token) & F.col("value").isNotNull())


def station_extreme(obs: DataFrame, token: str, lowest: bool) -> DataFrame:
    """Lowest (or highest) reading per station in Fahrenheit.

    The conversion is increasing, so the extreme reading is found on the raw
    value and converted once per station.
    """
    agg = F.min("value") if lowest else F.max("value")
    return (
        filter_kind(obs, token)
        .groupBy("station_id")
        .agg(agg.alias("value"))
        .select("station_id", tenths_c_to_f(F.col("value")).alias("temp_f"))
    )


def station_min_temp(obs: DataFrame) -> DataFrame:
    """Lowest TMIN reading per station, in Fahrenheit."""
    return station_extreme(obs, "TMIN", lowest=True)


def station_max_temp(obs: DataFrame) -> DataFrame:
    """Highest TMAX reading per station, in Fahrenheit."""
    return station_extreme(obs, "TMAX", lowest=False)


def station_monthly_means(obs: DataFrame) -> DataFrame:
    """Per station and calendar month: mean TMIN and TMAX in Fahrenheit from quality-controlled readings.

    Months come from the ``yyyymmdd`` text; means are over readings, repeats
    counted, and null where the station has no reading of that kind that month.
    """
    rows = obs.where(F.col("value").isNotNull() & F.col("q_flag").isNull() & F.col("kind").isin("TMIN", "TMAX"))
    month = F.to_date(F.concat(F.substring("obs_date", 1, 6), F.lit("01")), "yyyyMMdd")
    agg = rows.groupBy("station_id", month.alias("month")).agg(
        F.avg(F.when(F.col("kind") == "TMIN", F.col("value"))).alias("tmin"),
        F.avg(F.when(F.col("kind") == "TMAX", F.col("value"))).alias("tmax"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return agg.select(
        "station_id",
        "month",
        tenths_c_to_f(F.col("tmin")).alias("mean_min_f"),
        tenths_c_to_f(F.col("tmax")).alias("mean_max_f"),
        "n_readings",
    )


def station_temperature_range(obs: DataFrame) -> DataFrame:
    """Per station, from readings that passed quality control: lowest TMIN, highest TMAX, spread, days."""
    rows = obs.where(F.col("value").isNotNull() & F.col("q_flag").isNull() & F.col("kind").isin("TMIN", "TMAX"))
    agg = rows.groupBy("station_id").agg(
        F.min(F.when(F.col("kind") == "TMIN", F.col("value"))).alias("tmin"),
        F.max(F.when(F.col("kind") == "TMAX", F.col("value"))).alias("tmax"),
        F.countDistinct("obs_date").alias("n_days"),
    )
    min_f = tenths_c_to_f(F.col("tmin"))
    max_f = tenths_c_to_f(F.col("tmax"))
    return agg.select(
        "station_id",
        min_f.alias("min_f"),
        max_f.alias("max_f"),
        (max_f - min_f).alias("spread_f"),
        "n_days",
    )


def station_yearly_extremes(obs: DataFrame) -> DataFrame:
    """Per station and calendar year: lowest TMIN and highest TMAX that passed quality control, in Fahrenheit."""
    rows = obs.where(F.col("value").isNotNull() & F.col("q_flag").isNull() & F.col("kind").isin("TMIN", "TMAX"))
    year = F.substring("obs_date", 1, 4).cast("int")
    return rows.groupBy("station_id", year.alias("year")).agg(
        tenths_c_to_f(F.min(F.when(F.col("kind") == "TMIN", F.col("value")))).alias("min_f"),
        tenths_c_to_f(F.max(F.when(F.col("kind") == "TMAX", F.col("value")))).alias("max_f"),
    )


def station_anomalies(obs: DataFrame) -> DataFrame:
    """How far each month's mean temperature lies from the station's normal for that calendar month, in Fahrenheit.

    Repeated rows count once.  Every year weighs the same in a normal, which is
    a mean over monthly means: a window over one row per station, kind and month,
    as short as the years recorded.
    """
    rows = obs.where(F.col("value").isNotNull() & F.col("q_flag").isNull() & F.col("kind").isin("TMIN", "TMAX")).distinct()
    date = F.col("obs_date")
    months = rows.groupBy(
        "station_id", "kind", F.substring(date, 1, 4).cast("int").alias("year"), F.substring(date, 5, 2).cast("int").alias("month")
    ).agg(tenths_c_to_f(F.avg("value")).alias("mean_f"))
    normal = F.avg("mean_f").over(Window.partitionBy("station_id", "kind", "month"))
    return months.withColumn("normal_f", normal).withColumn("anomaly_f", F.col("mean_f") - F.col("normal_f"))


def station_hot_spells(obs: DataFrame, least: int = 300) -> DataFrame:
    """Every unbroken run of days that reached ``least`` tenths of a degree Celsius, per station.

    Readings shrink to one row per station and hot day before they are put in order.
    """
    hot = obs.where((F.col("kind") == "TMAX") & F.col("q_flag").isNull() & (F.col("value") >= least))
    days = hot.groupBy("station_id", F.to_date("obs_date", "yyyyMMdd").alias("day")).agg(F.max("value").alias("value"))
    # Within a run, the day and its place in the order rise together.
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (
        days.withColumn("run", F.date_sub("day", place))
        .groupBy("station_id", "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            tenths_c_to_f(F.max("value")).alias("peak_f"),
        )
        .drop("run")
    )
