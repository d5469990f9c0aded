"""Jobs over the people roster, shop purchases and weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import baskets, ingest, sketches, summaries
from kestrel.session import run_dir
from kestrel.sources.sinks import write_and_read, write_table
from kestrel.sources.tables import read_table


# ---------------------------------------------------------------- people
def teen_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the roster as the ``people`` view and selects ages 13 to 19 with SQL."""
    read_table(spark, data_dir, "people").createOrReplaceTempView("people")
    return spark.sql("SELECT person_id, name, age, num_friends FROM people WHERE age >= 13 AND age <= 19")


def people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count per age of the roster, youngest first."""
    return summaries.count_by_age(read_table(spark, data_dir, "people"))


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of friends per age."""
    return summaries.avg_friends_by_age(read_table(spark, data_dir, "people"))


def ingest_people(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes valid, de-duplicated people to ``clean`` and rejected rows with a reason to ``quarantine``."""
    out = out_dir or run_dir(spark, "ingest_people")
    clean, rejected = ingest.ingest_people(read_table(spark, data_dir, "people"))
    write_table(rejected, f"{out}/quarantine")
    return write_and_read(spark, clean, f"{out}/clean")


# ---------------------------------------------------------------- purchases
def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total spent per customer."""
    return summaries.customer_spend(read_table(spark, data_dir, "purchases"))


def customer_spend_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spent per customer, every customer listed from lowest to highest total."""
    return summaries.customer_spend_sorted(read_table(spark, data_dir, "purchases"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy on the same day, with lift."""
    return baskets.products_bought_together(read_table(spark, data_dir, "purchases"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each starting month buy again in later months."""
    return baskets.customer_retention(read_table(spark, data_dir, "purchases"))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every customer from 1 to 5 by how recently, how often and for how much they bought."""
    return baskets.customer_value_scores(read_table(spark, data_dir, "purchases"))


def ingest_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes distinct purchase lines with an amount to ``clean`` and the rest to ``quarantine``."""
    out = out_dir or run_dir(spark, "ingest_purchases")
    clean, rejected = ingest.ingest_purchases(read_table(spark, data_dir, "purchases"))
    write_table(rejected, f"{out}/quarantine")
    return write_and_read(spark, clean, f"{out}/clean")


# ---------------------------------------------------------------- weather
def station_min_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum-temperature reading per station, in Fahrenheit."""
    return summaries.station_min_temp(read_table(spark, data_dir, "observations"))


def station_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest maximum-temperature reading per station, in Fahrenheit."""
    return summaries.station_max_temp(read_table(spark, data_dir, "observations"))


def station_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar month, in Fahrenheit, from quality-controlled readings."""
    return summaries.station_monthly_means(read_table(spark, data_dir, "observations"))


def station_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each month's mean temperature from the station's normal for that calendar month."""
    return summaries.station_anomalies(read_table(spark, data_dir, "observations"))


def station_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, from quality-controlled readings: lowest TMIN, highest TMAX, spread and days."""
    return summaries.station_temperature_range(read_table(spark, data_dir, "observations"))


def station_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum and highest maximum temperature per station and calendar year, quality-controlled."""
    return summaries.station_yearly_extremes(read_table(spark, data_dir, "observations"))


def station_hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of days of 30 degrees Celsius or more at each station."""
    return summaries.station_hot_spells(read_table(spark, data_dir, "observations"))


def approx_station_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of daily TMAX per station, in Fahrenheit."""
    return sketches.approx_station_percentiles(read_table(spark, data_dir, "observations"))


def ingest_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes typed readings with Fahrenheit values and a quality flag to ``clean``; rows without a value to ``quarantine``."""
    out = out_dir or run_dir(spark, "ingest_observations")
    clean, rejected = ingest.ingest_observations(read_table(spark, data_dir, "observations"))
    write_table(rejected, f"{out}/quarantine")
    return write_and_read(spark, clean, f"{out}/clean")


# SQL stating the same results over tables registered under their own names.
TEEN_PEOPLE_SQL = "SELECT person_id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19"
PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age ORDER BY age NULLS FIRST"
FRIENDS_BY_AGE_SQL = """
SELECT age, avg(num_friends) AS avg_friends FROM people
WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age
"""
INGEST_PEOPLE_SQL = """
SELECT DISTINCT person_id,
       regexp_replace(name, '^[\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]+|[\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]+$', '', 'g') AS name,
       age, num_friends
FROM people
WHERE age IS NOT NULL AND num_friends IS NOT NULL AND age BETWEEN 0 AND 120 AND num_friends >= 0
"""
CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(22,6))) AS DOUBLE) AS total FROM purchases GROUP BY customer_id
"""
CUSTOMER_SPEND_SORTED_SQL = CUSTOMER_SPEND_SQL.strip() + " ORDER BY total NULLS FIRST, customer_id"
INGEST_PURCHASES_SQL = """
SELECT DISTINCT customer_id, product_id, amount, purchased_at FROM purchases WHERE amount IS NOT NULL
"""
STATION_MIN_TEMP_SQL = """
SELECT station_id, min(value * 0.1 * 1.8 + 32) AS temp_f FROM observations
WHERE contains(kind, 'TMIN') AND value IS NOT NULL GROUP BY station_id
"""
STATION_MAX_TEMP_SQL = """
SELECT station_id, max(value * 0.1 * 1.8 + 32) AS temp_f FROM observations
WHERE contains(kind, 'TMAX') AND value IS NOT NULL GROUP BY station_id
"""
STATION_TEMPERATURE_RANGE_SQL = """
WITH r AS (
  SELECT station_id, obs_date, kind, CAST(value AS DOUBLE) * 0.1 * 1.8 + 32 AS temp_f FROM observations
  WHERE value IS NOT NULL AND q_flag IS NULL AND kind IN ('TMIN', 'TMAX')
)
SELECT station_id, min(temp_f) FILTER (WHERE kind = 'TMIN') AS min_f, max(temp_f) FILTER (WHERE kind = 'TMAX') AS max_f,
       max(temp_f) FILTER (WHERE kind = 'TMAX') - min(temp_f) FILTER (WHERE kind = 'TMIN') AS spread_f,
       count(DISTINCT obs_date) AS n_days
FROM r GROUP BY station_id
"""
STATION_YEARLY_EXTREMES_SQL = """
SELECT station_id, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year,
       min(value) FILTER (WHERE kind = 'TMIN') * 0.1 * 1.8 + 32 AS min_f,
       max(value) FILTER (WHERE kind = 'TMAX') * 0.1 * 1.8 + 32 AS max_f
FROM observations
WHERE value IS NOT NULL AND q_flag IS NULL AND kind IN ('TMIN', 'TMAX')
GROUP BY ALL
"""
INGEST_OBSERVATIONS_SQL = """
SELECT station_id, CAST(strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, kind, value,
       CASE WHEN kind IN ('TMIN', 'TMAX', 'TAVG') THEN CAST(value AS DOUBLE) * 0.1 * 1.8 + 32 END AS temp_f,
       q_flag IS NULL AS passed_qc
FROM (SELECT DISTINCT * FROM observations WHERE value IS NOT NULL)
"""
STATION_EXTREMES_SQL = """
SELECT station_id,
       min(value * 0.1 * 1.8 + 32) FILTER (WHERE contains(kind, 'TMIN')) AS min_f,
       max(value * 0.1 * 1.8 + 32) FILTER (WHERE contains(kind, 'TMAX')) AS max_f
FROM observations
WHERE value IS NOT NULL AND (contains(kind, 'TMIN') OR contains(kind, 'TMAX'))
GROUP BY station_id
"""
STATION_MONTHLY_MEANS_SQL = """
SELECT station_id, CAST(strptime(substr(obs_date, 1, 6) || '01', '%Y%m%d') AS DATE) AS month,
       avg(value) FILTER (WHERE kind = 'TMIN') * 0.1 * 1.8 + 32 AS mean_min_f,
       avg(value) FILTER (WHERE kind = 'TMAX') * 0.1 * 1.8 + 32 AS mean_max_f,
       count(*) AS n_readings
FROM observations
WHERE value IS NOT NULL AND q_flag IS NULL AND kind IN ('TMIN', 'TMAX')
GROUP BY 1, 2
"""
_BASKETS = "SELECT DISTINCT customer_id, CAST(purchased_at AS DATE) AS day, product_id FROM purchases WHERE amount >= 0"
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS ({_BASKETS}), held AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_baskets
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.day = y.day AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, n_baskets, n_baskets * (SELECT count(*) FROM (SELECT DISTINCT customer_id, day FROM b)) / (ha.n * hb.n) AS lift
FROM p JOIN held ha ON product_a = ha.product_id JOIN held hb ON product_b = hb.product_id
"""
CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month FROM purchases WHERE amount >= 0),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS n_customers,
       count(*) / first_value(count(*)) OVER (PARTITION BY cohort_month ORDER BY month) AS share
FROM c GROUP BY cohort_month, month
"""
STATION_TEMPERATURE_ANOMALIES_SQL = """
WITH m AS (
  SELECT station_id, kind, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year, CAST(substr(obs_date, 5, 2) AS INTEGER) AS month,
         avg(value * 0.1 * 1.8 + 32) AS mean_f
  FROM (SELECT DISTINCT * FROM observations WHERE value IS NOT NULL AND q_flag IS NULL AND kind IN ('TMIN', 'TMAX')) GROUP BY ALL
), n AS (SELECT *, avg(mean_f) OVER (PARTITION BY station_id, kind, month) AS normal_f FROM m)
SELECT *, mean_f - normal_f AS anomaly_f FROM n
"""
CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, max(purchased_at) AS last_purchase, count(DISTINCT CAST(purchased_at AS DATE)) AS n_days,
         CAST(round(sum(CAST(amount AS DECIMAL(22,6))), 2) AS DOUBLE) AS total
  FROM (SELECT DISTINCT * FROM purchases WHERE amount >= 0) GROUP BY 1
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY n_days) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS total_score
FROM c
"""
STATION_HOT_SPELLS_SQL = """
WITH d AS (
  SELECT station_id, CAST(strptime(obs_date, '%Y%m%d') AS DATE) AS day, max(value) AS value FROM observations
  WHERE kind = 'TMAX' AND q_flag IS NULL AND value IS NOT NULL GROUP BY 1, 2 HAVING max(value) >= 300
), r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run FROM d)
SELECT station_id, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days, max(value) * 0.1 * 1.8 + 32 AS peak_f
FROM r GROUP BY station_id, run
"""
