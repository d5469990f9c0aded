"""Jobs over the ratings log and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ingest, similarity, sketches, summaries
from kestrel.operators.learning import recommend_for_user, train_als
from kestrel.operators.recommend import recommend_from_neighbours, search_als_parameters
from kestrel.operators.upsert import LatestRatings
from kestrel.session import run_dir
from kestrel.sources.sinks import write_and_read, write_table
from kestrel.sources.tables import read_table
from kestrel.sources.text_formats import read_rating_lines, read_titles


def _ratings(spark, data_dir):
    return read_table(spark, data_dir, "ratings")


def _movies(spark, data_dir):
    return read_table(spark, data_dir, "movies")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per rating value, as stored."""
    return summaries.rating_histogram(_ratings(spark, data_dir))


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated movie with its title and row count, least rated first."""
    return summaries.movie_popularity(_ratings(spark, data_dir), _movies(spark, data_dir))


def top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies with titles."""
    return summaries.top_movies(_ratings(spark, data_dir), _movies(spark, data_dir), k)


def user_rating_history(spark: SparkSession, data_dir: str, user_id: int = 42) -> DataFrame:
    """Everything one user rated, with titles."""
    return summaries.user_rating_history(_ratings(spark, data_dir), _movies(spark, data_dir), user_id)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: distinct valid ratings, distinct raters and mean rating, with title."""
    return summaries.movie_rating_stats(_ratings(spark, data_dir), _movies(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: valid rating rows, rated movies and mean rating."""
    return summaries.genre_rating_summary(_ratings(spark, data_dir), _movies(spark, data_dir))


def movie_yearly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating rows and mean rating per movie and calendar year, with titles, for trend reports."""
    return summaries.movie_yearly_ratings(_ratings(spark, data_dir), _movies(spark, data_dir))


def user_top_genres(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each user's ``k`` most-rated genres, ranked."""
    return summaries.user_top_genres(_ratings(spark, data_dir), _movies(spark, data_dir), k)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct valid ratings, distinct movies, mean rating, first and last rating time."""
    return summaries.user_activity(_ratings(spark, data_dir))


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with the title of its movie."""
    return summaries.ratings_with_titles(_ratings(spark, data_dir), _movies(spark, data_dir))


def co_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of movies rated by the same user, with both ratings."""
    return similarity.co_rated_pairs(_ratings(spark, data_dir))


def movie_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity and strength of every co-rated movie pair."""
    return similarity.item_similarity(_ratings(spark, data_dir))


def similar_movies(
    spark: SparkSession, data_dir: str, movie_id: int = 50, min_score: float = 0.97, min_strength: int = 50, k: int = 10
) -> DataFrame:
    """The ``k`` movies most similar to ``movie_id`` above both thresholds, with titles."""
    return similarity.similar_items(_ratings(spark, data_dir), _movies(spark, data_dir), movie_id, min_score, min_strength, k)


def similarity_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    movie_id: int = 50,
    min_score: float = 0.97,
    min_strength: int = 1000,
    k: int = 10,
) -> DataFrame:
    """Scores all co-rated pairs, saves them ordered by pair, and reports one movie's best matches.

    Each run publishes a new snapshot of the pair table at ``out_dir``; a run
    that stops half way leaves an uncommitted folder that readers skip, so the
    table always holds exactly one row per pair.  The report reads the saved
    pairs back instead of recomputing them.
    """
    out = out_dir or run_dir(spark, "similarity_export")
    folder = similarity.write_similarities(similarity.item_similarity(_ratings(spark, data_dir)), out)
    saved = spark.read.parquet(folder)
    return similarity.best_matches(saved, _movies(spark, data_dir), movie_id, min_score, min_strength, k)


def movie_neighbors_top10(spark: SparkSession, data_dir: str, min_score: float = 0.97, min_strength: int = 50, k: int = 10) -> DataFrame:
    """For every movie, its ``k`` most similar movies above both thresholds."""
    sims = similarity.item_similarity(_ratings(spark, data_dir), min_strength)
    return similarity.neighbours_top_k(sims, min_score, min_strength, k)


def item_based_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` best unseen movies among the neighbours of those rated."""
    neighbours = write_and_read(spark, movie_neighbors_top10(spark, data_dir), run_dir(spark, "neighbours"))
    return recommend_from_neighbours(_ratings(spark, data_dir), neighbours, k)


def similarities_from_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Loads ``user::movie::rating::time`` lines and scores every pair of co-rated movies.

    Complete lines with a rating of 1 to 5 go to the ``clean`` table under
    ``out_dir``, once each, all others with a reason to ``quarantine``.
    """
    out = out_dir or run_dir(spark, "rating_files")
    clean, rejected = ingest.ingest_rating_lines(read_rating_lines(spark, path))
    write_table(rejected, f"{out}/quarantine")
    return similarity.item_similarity(write_and_read(spark, clean, f"{out}/clean"))


def charts_from_files(spark: SparkSession, ratings_path: str, titles_path: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies of every month, from ``user::movie::rating::time`` and ``movie::title`` lines."""
    movies = read_titles(spark, titles_path, "::").select("movie_id", F.nullif("title", F.lit("")).alias("title"))
    return summaries.monthly_charts(read_rating_lines(spark, ratings_path), movies, k)


def approx_movie_similarities(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Movie-pair similarity with very active users thinned to about ``cap`` ratings each."""
    return similarity.capped_item_similarity(_ratings(spark, data_dir), cap)


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: valid rows and an estimate of distinct raters."""
    return sketches.approx_distinct_raters(_ratings(spark, data_dir))


def approx_rating_median_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: valid rows and an approximate median rating."""
    return sketches.approx_rating_median(_ratings(spark, data_dir))


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes ``clean`` and ``quarantine`` tables under ``out_dir``; returns the clean table."""
    out = out_dir or run_dir(spark, "ingest_ratings")
    clean, rejected = ingest.ingest_ratings(_ratings(spark, data_dir))
    write_table(rejected, f"{out}/quarantine")
    return write_and_read(spark, clean, f"{out}/clean")


def ingest_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the catalogue as a titles table with ASCII-only, trimmed titles."""
    out = out_dir or run_dir(spark, "ingest_movies")
    return write_and_read(spark, ingest.ingest_movies(_movies(spark, data_dir)), f"{out}/titles")


def ratings_latest_upsert(spark: SparkSession, data_dir: str, target: str | None = None, merge_id: int | None = None) -> DataFrame:
    """Merges the ratings table into a latest-rating table and returns the merged table."""
    table = LatestRatings(spark, target or run_dir(spark, "ratings_latest"))
    table.merge(_ratings(spark, data_dir), merge_id)
    return table.read()


def als_recommendations(spark: SparkSession, data_dir: str, user_id: int = 42, k: int = 10, seed: int = 7) -> DataFrame:
    """Trains the factor model, prints the user's rating history, returns the top ``k`` movies."""
    ratings, movies = _ratings(spark, data_dir), _movies(spark, data_dir)
    model = train_als(ratings, seed=seed)
    history = summaries.user_rating_history(ratings, movies, user_id).orderBy(F.desc("rated_at"))
    print(f"Ratings of user {user_id}:")
    for row in history.toLocalIterator():
        print(*row, sep="\t")
    return recommend_for_user(model, movies, user_id, k)


def als_recommend_all_users(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, seed: int = 7) -> DataFrame:
    """Trains the factor model once and writes ``k`` recommendations per user."""
    out = out_dir or run_dir(spark, "als_recommendations")
    model = train_als(_ratings(spark, data_dir), seed=seed)
    return write_and_read(spark, model.recommend(k), out)


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the factor model on each user's latest rating, for six settings of rank and regularisation."""
    return search_als_parameters(_ratings(spark, data_dir))


# SQL stating the same results over tables registered under their own names.
_VALID = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)"

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS LAST"
MOVIE_POPULARITY_SQL = """
SELECT c.movie_id, m.title, c.n FROM (
  SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
) c LEFT JOIN movies m ON c.movie_id = m.movie_id ORDER BY c.n, c.movie_id
"""
TOP_MOVIES_SQL = """
SELECT c.movie_id, m.title, c.n FROM (
  SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
  ORDER BY n DESC, movie_id LIMIT 10
) c LEFT JOIN movies m ON c.movie_id = m.movie_id ORDER BY c.n DESC, c.movie_id
"""
USER_RATING_HISTORY_SQL = """
SELECT r.movie_id, m.title, r.rating, r.rated_at FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE r.user_id = 42 AND r.movie_id IS NOT NULL
"""
MOVIE_RATING_STATS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE {_VALID})
SELECT s.movie_id, m.title, s.n_ratings, s.n_users, s.mean_rating FROM (
  SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
  FROM v GROUP BY movie_id
) s LEFT JOIN movies m ON s.movie_id = m.movie_id
"""
USER_ACTIVITY_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE {_VALID})
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM v GROUP BY user_id
"""
GENRE_RATING_SUMMARY_SQL = f"""
WITH m AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings WHERE {_VALID} GROUP BY movie_id),
g AS (SELECT movie_id, unnest(genres) AS genre FROM movies)
SELECT genre, sum(n) AS n_ratings, count(*) AS n_movies, sum(total) / sum(n) AS mean_rating
FROM m JOIN g USING (movie_id) WHERE genre IS NOT NULL GROUP BY genre
"""
MOVIE_YEARLY_RATINGS_SQL = f"""
WITH y AS (
  SELECT movie_id, CAST(year(rated_at) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS mean_rating
  FROM ratings WHERE {_VALID} AND rated_at IS NOT NULL GROUP BY 1, 2
)
SELECT y.movie_id, m.title, y.year, y.n_ratings, y.mean_rating FROM y LEFT JOIN movies m ON y.movie_id = m.movie_id
"""
USER_TOP_GENRES_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genres) AS genre FROM movies) WHERE genre IS NOT NULL),
v AS (SELECT user_id, movie_id FROM ratings WHERE {_VALID}),
c AS (SELECT v.user_id, g.genre, count(*) AS n_ratings FROM v JOIN g ON v.movie_id = g.movie_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, genre) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, genre, n_ratings FROM ranked WHERE rank <= 3
"""
RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
"""
CO_RATED_PAIRS_SQL = f"""
WITH v AS (SELECT user_id, movie_id, rating FROM ratings WHERE {_VALID})
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS rating_a, b.rating AS rating_b
FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""
MOVIE_SIMILARITIES_SQL = f"""
WITH v AS (SELECT user_id, movie_id, rating FROM ratings WHERE {_VALID}),
p AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.rating * b.rating) AS sxy,
         sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy, count(*) AS strength
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
)
SELECT movie_a, movie_b,
       CASE WHEN sqrt(sxx) * sqrt(syy) <> 0 THEN sxy / (sqrt(sxx) * sqrt(syy)) ELSE 0 END AS score, strength
FROM p
"""
_ONE_MOVIE_PAIRS = f"""
WITH v AS (SELECT user_id, movie_id, rating FROM ratings WHERE {_VALID}),
p AS (
  SELECT b.movie_id AS similar_movie_id, sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx,
         sum(b.rating * b.rating) AS syy, count(*) AS strength
  FROM v a JOIN v b ON a.user_id = b.user_id AND b.movie_id <> a.movie_id
  WHERE a.movie_id = 50 GROUP BY 1
), s AS (
  SELECT similar_movie_id,
         CASE WHEN sqrt(sxx) * sqrt(syy) <> 0 THEN sxy / (sqrt(sxx) * sqrt(syy)) ELSE 0 END AS score, strength
  FROM p
)
"""
SIMILAR_MOVIES_SQL = (
    _ONE_MOVIE_PAIRS
    + """
SELECT s.similar_movie_id, m.title, s.score, s.strength FROM (
  SELECT * FROM s WHERE score > 0.97 AND strength > 50
  ORDER BY score DESC, strength DESC, similar_movie_id LIMIT 10
) s LEFT JOIN movies m ON s.similar_movie_id = m.movie_id
ORDER BY s.score DESC, s.strength DESC, s.similar_movie_id
"""
)
SIMILARITY_EXPORT_SQL = (
    _ONE_MOVIE_PAIRS
    + """
SELECT s.similar_movie_id, m.title, s.score, s.strength FROM (
  SELECT * FROM s WHERE score > 0.97 AND strength > 1000
  ORDER BY score DESC, strength DESC, similar_movie_id LIMIT 10
) s LEFT JOIN movies m ON s.similar_movie_id = m.movie_id
ORDER BY s.score DESC, s.strength DESC, s.similar_movie_id
"""
)
MOVIE_NEIGHBORS_TOP10_SQL = f"""
WITH sims AS ({MOVIE_SIMILARITIES_SQL}),
kept AS (SELECT * FROM sims WHERE score > 0.97 AND strength > 50),
both_sides AS (
  SELECT movie_a AS movie_id, movie_b AS neighbor_id, score, strength FROM kept
  UNION ALL SELECT movie_b, movie_a, score, strength FROM kept
),
ranked AS (
  SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, strength DESC, neighbor_id) AS INTEGER) AS rank,
         neighbor_id, score, strength
  FROM both_sides
)
SELECT * FROM ranked WHERE rank <= 10
"""
INGEST_RATINGS_SQL = f"""
SELECT DISTINCT user_id, movie_id, CAST(rating AS INTEGER) AS rating, rated_at FROM ratings WHERE {_VALID}
"""
RATINGS_LATEST_UPSERT_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE {_VALID})
SELECT user_id, movie_id, CAST(arg_max(rating, (rated_at, rating)) AS INTEGER) AS rating, max(rated_at) AS rated_at,
       count(*) AS n_versions
FROM v GROUP BY user_id, movie_id
"""
INGEST_MOVIES_SQL = """
SELECT movie_id,
       nullif(regexp_replace(regexp_replace(title, '[^\\x00-\\x7F]', '', 'g'), '^[\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]+|[\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]+$', '', 'g'), '') AS title,
       release_date, genres
FROM movies
"""
APPROX_DISTINCT_RATERS_EXACT_SQL = f"""
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS exact_users FROM ratings WHERE {_VALID} GROUP BY movie_id
"""
_LATEST = f"""
latest AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating FROM ratings WHERE {_VALID} GROUP BY user_id, movie_id
)
"""
ITEM_BASED_RECOMMENDATIONS_SQL = f"""
WITH near AS ({MOVIE_NEIGHBORS_TOP10_SQL}), {_LATEST},
c AS (
  SELECT l.user_id, n.neighbor_id AS movie_id, sum(n.score * l.rating) AS score, count(*) AS n_sources
  FROM latest l JOIN near n USING (movie_id)
  WHERE (l.user_id, n.neighbor_id) NOT IN (SELECT (user_id, movie_id) FROM latest) GROUP BY 1, 2
), ranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS rank,
         movie_id, score, n_sources FROM c
)
SELECT * FROM ranked WHERE rank <= 10
"""
