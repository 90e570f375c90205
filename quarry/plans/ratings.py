"""Movie ratings: genre tags and averages, title repair, deduplication and
stored layouts.

A movie's genres are the tags of all its catalogue rows: the pipe-separated
list is split, tags are trimmed, empty tags dropped, and 'Sci-Fi' is
renamed 'Science Fiction'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import year_of
from quarry.functions.text import remap_values, split_tags
from quarry.operators.aggregates import agg_dedup_audit, agg_duplicate_keys, ratio
from quarry.operators.cleaning import drop_nulls
from quarry.session import use_utc, work_dir
from quarry.sources.files import read_avro, read_partitioned, write_avro, write_csv, write_partitioned
from quarry.tables import SCHEMAS, read_table

GENRE_ALIASES = {"Sci-Fi": "Science Fiction"}
YEAR_PATTERN = r"\(\d{4}\)"
RATINGS_YEAR_SCHEMA = "userId bigint, movieId bigint, rating double, year int"


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movieId, genre) over all catalogue rows."""
    tags = split_tags(movies.select("movieId", "genres"), "genres", "|", "genre")
    return tags.select("movieId", remap_values(F.col("genre"), GENRE_ALIASES).alias("genre")).distinct()


def tag_average(facts: DataFrame, tags: DataFrame, on: str, keys: list[str], measure: str) -> DataFrame:
    """Mean of ``measure`` per tag, each fact counting once per tag of its item.

    Facts are reduced to sum and count per (item, keys) before the join, so a
    popular item is one row, not one row per rating, when its tags multiply it.
    """
    per_item = facts.groupBy(on, *keys).agg(F.sum(measure).alias("__s"), F.count(F.lit(1)).alias("__n"))
    j = per_item.join(tags, on)
    tag_cols = [c for c in tags.columns if c != on]
    return j.groupBy(*tag_cols, *keys).agg(F.sum("__s").alias("__s"), F.sum("__n").alias("rating_count")) \
        .withColumn("avg_rating", ratio(F.col("__s"), F.col("rating_count"))).drop("__s")


def genre_tags(spark: SparkSession, base: str) -> DataFrame:
    """One row per movie and normalized genre tag."""
    return movie_genres(read_table(spark, base, "movies"))


def genre_average_rating(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating per genre; a rating counts once for every genre of its movie."""
    ratings = read_table(spark, base, "ratings").where(F.col("rating").isNotNull())
    out = tag_average(ratings, movie_genres(read_table(spark, base, "movies")), "movieId", [], "rating")
    return out.select("genre", "avg_rating", "rating_count")


def genre_rating_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating per genre and rating year."""
    use_utc(spark)
    ratings = read_table(spark, base, "ratings").where(F.col("rating").isNotNull())
    ratings = ratings.withColumn("year", year_of(F.col("timestamp"))).where(F.col("year").isNotNull())
    out = tag_average(ratings, movie_genres(read_table(spark, base, "movies")), "movieId", ["year"], "rating")
    return out.select("genre", "year", "rating_count", "avg_rating")


def movie_ratings_joined(spark: SparkSession, base: str) -> DataFrame:
    """Ratings of catalogued movies with their titles.

    The catalogue side is reduced to distinct (movieId, title). Spark sends it
    to every task while it is small, and splits popular movies beyond that.
    """
    titles = read_table(spark, base, "movies").select("movieId", "title").distinct()
    ratings = read_table(spark, base, "ratings")
    return ratings.join(titles, "movieId").select("userId", "movieId", "rating", "timestamp", "title")


def repair_titles(movies: DataFrame, metadata: DataFrame) -> DataFrame:
    """Append ' (release_date)' to titles without a bracketed four-digit year.

    The year pattern is not anchored; a null release date leaves the title
    unchanged (no null titles are produced).
    """
    meta = metadata.select("movieId", "release_date")
    j = movies.join(meta, "movieId", "left")
    fixed = F.when(F.col("title").rlike(YEAR_PATTERN) | F.col("release_date").isNull(), F.col("title")) \
        .otherwise(F.concat(F.col("title"), F.lit(" ("), F.col("release_date"), F.lit(")")))
    return j.select("movieId", fixed.alias("title"), "genres")


def movie_title_repair(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue with repaired titles, stored as Parquet and read back."""
    out = work_dir(spark, "movies_repaired")
    repair_titles(read_table(spark, base, "movies"), read_table(spark, base, "movie_metadata")) \
        .write.mode("overwrite").parquet(out)
    return spark.read.schema(SCHEMAS["movies"]).parquet(out)


def movie_distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Whole-row deduplication of the catalogue."""
    return read_table(spark, base, "movies").distinct()


def movie_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """(movieId, title) pairs occurring in more than one row."""
    return agg_duplicate_keys(read_table(spark, base, "movies"), ["movieId", "title"])


def movie_dedup_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows before and after deduplication, and how many were removed."""
    return agg_dedup_audit(read_table(spark, base, "movies"))


def movie_avro_export(spark: SparkSession, base: str) -> DataFrame:
    """Store the deduplicated catalogue as Avro (and the raw one as CSV with a
    header); return the Avro copy read back."""
    out = work_dir(spark, "movies_export")
    movies = read_table(spark, base, "movies")
    write_avro(movies.distinct(), f"{out}/avro")
    write_csv(movies, f"{out}/raw_csv")
    return read_avro(spark, f"{out}/avro", SCHEMAS["movies"])


def ratings_by_user_layout(spark: SparkSession, base: str) -> DataFrame:
    """Complete rating rows stored in one folder per user, read back."""
    cols = ["userId", "movieId", "rating", "timestamp"]
    ratings = drop_nulls(read_table(spark, base, "ratings"), cols)
    out = work_dir(spark, "ratings_by_user")
    write_partitioned(ratings, out, ["userId"])
    return read_partitioned(spark, out, SCHEMAS["ratings"]).select(*cols)


def ratings_by_year_layout(spark: SparkSession, base: str) -> DataFrame:
    """Ratings with the timestamp replaced by its year, one folder per year."""
    use_utc(spark)
    r = read_table(spark, base, "ratings")
    r = r.select("userId", "movieId", "rating", year_of(F.col("timestamp")).alias("year"))
    out = work_dir(spark, "ratings_by_year")
    write_partitioned(r, out, ["year"])
    return spark.read.schema(RATINGS_YEAR_SCHEMA).parquet(out).select("userId", "movieId", "rating", "year")


def movie_catalogue_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean and store the catalogue and the ratings, and report each movie with its genres and mean rating.

    Below one folder are stored: how many repeated catalogue rows were removed
    (``removed``), the catalogue with repaired titles (``catalogue``), and the
    ratings by year (``ratings``). The report reads the stored tables, with one
    row for each movie on every side before they are joined.
    """
    use_utc(spark)
    out, movies = work_dir(spark, "movie_catalogue"), read_table(spark, base, "movies")
    agg_dedup_audit(movies).write.mode("overwrite").json(f"{out}/removed")
    repair_titles(movies.distinct(), read_table(spark, base, "movie_metadata")).write.mode("overwrite").parquet(f"{out}/catalogue")
    ratings = read_table(spark, base, "ratings").withColumn("year", year_of(F.col("timestamp"))).drop("timestamp")
    write_partitioned(ratings, f"{out}/ratings", ["year"])

    catalogue = spark.read.schema(SCHEMAS["movies"]).parquet(f"{out}/catalogue")
    genres = movie_genres(catalogue).groupBy("movieId").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    rated = spark.read.schema(RATINGS_YEAR_SCHEMA).parquet(f"{out}/ratings").where(F.col("rating").isNotNull()).groupBy("movieId").agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating"))
    titles = catalogue.groupBy("movieId").agg(F.min("title").alias("title"))
    return titles.join(genres, "movieId", "left").join(rated, "movieId", "left").select(
        "movieId", "title", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "avg_rating")


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), checked by the tests

_TAGS_SQL = """tags AS (
  SELECT DISTINCT movieId, CASE WHEN g = 'Sci-Fi' THEN 'Science Fiction' ELSE g END AS genre
  FROM (SELECT movieId, trim(unnest(string_split(genres, '|'))) AS g FROM movies WHERE genres IS NOT NULL)
  WHERE g <> '')"""

GENRE_TAGS_SQL = f"WITH {_TAGS_SQL} SELECT movieId, genre FROM tags"

GENRE_AVERAGE_RATING_SQL = f"""
WITH {_TAGS_SQL}
SELECT t.genre, AVG(r.rating) AS avg_rating, COUNT(*) AS rating_count
FROM ratings r JOIN tags t ON r.movieId = t.movieId
WHERE r.rating IS NOT NULL GROUP BY t.genre
"""

GENRE_RATING_BY_YEAR_SQL = f"""
WITH {_TAGS_SQL},
r AS (SELECT movieId, rating, CAST(year(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS year
      FROM ratings WHERE rating IS NOT NULL)
SELECT t.genre, r.year, COUNT(*) AS rating_count, AVG(r.rating) AS avg_rating
FROM r JOIN tags t ON r.movieId = t.movieId WHERE r.year IS NOT NULL
GROUP BY t.genre, r.year
"""

MOVIE_RATINGS_JOINED_SQL = """
SELECT r.userId, r.movieId, r.rating, r.timestamp, m.title
FROM ratings r JOIN (SELECT DISTINCT movieId, title FROM movies) m ON r.movieId = m.movieId
"""

MOVIE_TITLE_REPAIR_SQL = """
SELECT m.movieId,
  CASE WHEN regexp_matches(m.title, '\\(\\d{4}\\)') OR md.release_date IS NULL THEN m.title
       ELSE m.title || ' (' || md.release_date || ')' END AS title,
  m.genres
FROM movies m LEFT JOIN movie_metadata md ON m.movieId = md.movieId
"""

MOVIE_DISTINCT_ROWS_SQL = "SELECT DISTINCT movieId, title, genres FROM movies"

MOVIE_DUPLICATE_KEYS_SQL = """
SELECT movieId, title, COUNT(*) AS count FROM movies GROUP BY movieId, title HAVING COUNT(*) > 1
"""

MOVIE_DEDUP_AUDIT_SQL = """
SELECT (SELECT COUNT(*) FROM movies) AS rows_before,
       (SELECT COUNT(*) FROM (SELECT DISTINCT movieId, title, genres FROM movies)) AS rows_after,
       (SELECT COUNT(*) FROM movies) - (SELECT COUNT(*) FROM (SELECT DISTINCT movieId, title, genres FROM movies)) AS rows_removed
"""

MOVIE_AVRO_EXPORT_SQL = MOVIE_DISTINCT_ROWS_SQL

RATINGS_BY_USER_LAYOUT_SQL = """
SELECT userId, movieId, rating, timestamp FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
"""

RATINGS_BY_YEAR_LAYOUT_SQL = """
SELECT userId, movieId, rating, CAST(year(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS year
FROM ratings
"""

MOVIE_CATALOGUE_JOB_SQL = f"""
WITH {_TAGS_SQL},
titles AS (SELECT movieId, MIN(title) AS title FROM ({MOVIE_TITLE_REPAIR_SQL}) GROUP BY movieId),
g AS (SELECT movieId, list(genre ORDER BY genre) AS genres FROM tags GROUP BY movieId),
r AS (SELECT movieId, COUNT(*) AS rating_count, AVG(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movieId)
SELECT movieId, title, COALESCE(g.genres, []) AS genres, COALESCE(r.rating_count, 0) AS rating_count, r.avg_rating
FROM titles LEFT JOIN g USING (movieId) LEFT JOIN r USING (movieId)
"""
