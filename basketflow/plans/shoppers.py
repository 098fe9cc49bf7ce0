"""Shopper jobs: standardized attributes, Customer_Behavior, locations, demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.functions.standardize import (
    EDUCATION_LABELS, INDUSTRY_LABELS, OCCUPATION_LABELS, age_band, recode, standardize_phone)
from basketflow.operators import shoppers as ops
from basketflow.sources.tables import Tables


def standardize_phone_job(spark: SparkSession, root: str) -> DataFrame:
    """Shopper phones in one ``+1 AAA-EEE-LLLL`` layout; unparseable text passes through."""
    return Tables(spark, root).shoppers.select("CustomerID", standardize_phone("Phone").alias("Phone"))


def age_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Census age-band text shortened to ``18-24`` / ``75+`` bands."""
    return Tables(spark, root).shoppers.select("CustomerID", age_band("Age").alias("Age"))


def recode_education_occupation_job(spark: SparkSession, root: str) -> DataFrame:
    """Education and occupation codes as display labels; unknown codes null."""
    return Tables(spark, root).shoppers.select(
        "CustomerID", recode("Education", EDUCATION_LABELS).alias("Education"),
        recode("Occupation", OCCUPATION_LABELS).alias("Occupation"))


def recode_industry_job(spark: SparkSession, root: str) -> DataFrame:
    """Industry codes as display labels; unknown codes null."""
    return Tables(spark, root).shoppers.select("CustomerID", recode("Industry", INDUSTRY_LABELS).alias("Industry"))


def customer_behavior_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer_Behavior: every logged action of a known shopper with standardized attributes."""
    t = Tables(spark, root)
    return ops.customer_behavior(t.shoppers, t.behavior_events)


def geocode_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shopper locations resolved against the gazetteer; misses reported, not raised."""
    t = Tables(spark, root)
    return ops.geocode_locations(t.shoppers, t.places)


def approx_distinct_shoppers_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    """Events and acting customers per shopper location (exact, one pass over the log)."""
    t = Tables(spark, root)
    return ops.shoppers_by_location(t.behavior_events, t.shoppers)


def revenue_by_demographic_job(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers, buyers, orders and revenue per age band, gender and education group."""
    t = Tables(spark, root)
    return ops.revenue_by_demographic(t.shoppers, t.order_headers)


# DuckDB statement of the phone rewrite, used to check the Spark expression.
STANDARDIZE_PHONE_SQL = r"""
WITH s AS (
  SELECT CustomerID, regexp_replace(Phone, '^001', '+1') AS p FROM shoppers
), e AS (
  SELECT CustomerID, p,
         regexp_matches(p, '^(.*?)\s*(?:ext\.?|x)\s*(\d+)\s*$') AS has_ext,
         regexp_extract(p, '^(.*?)\s*(?:ext\.?|x)\s*(\d+)\s*$', 1) AS body,
         regexp_extract(p, '^(.*?)\s*(?:ext\.?|x)\s*(\d+)\s*$', 2) AS ext
  FROM s
), d AS (
  SELECT *, regexp_replace(CASE WHEN has_ext THEN body ELSE p END, '[\s.()\-]', '', 'g') AS digits FROM e
)
SELECT CustomerID,
  CASE WHEN regexp_matches(digits, '^(?:\+?1)?(\d{3})(\d{3})(\d{4})$')
       THEN '+1 ' || regexp_extract(digits, '^(?:\+?1)?(\d{3})(\d{3})(\d{4})$', 1) || '-'
                  || regexp_extract(digits, '^(?:\+?1)?(\d{3})(\d{3})(\d{4})$', 2) || '-'
                  || regexp_extract(digits, '^(?:\+?1)?(\d{3})(\d{3})(\d{4})$', 3)
                  || CASE WHEN has_ext THEN ' ext. ' || ext ELSE '' END
       ELSE p END AS Phone
FROM d
"""

# DuckDB statement of the age-band rule.
AGE_BAND_SQL = r"""
SELECT CustomerID,
  CASE WHEN Age IS NULL THEN NULL
       WHEN contains(Age, 'over') THEN string_split(Age, ' ')[1] || '+'
       WHEN len(string_split(Age, ' ')) >= 3 THEN string_split(Age, ' ')[1] || '-' || string_split(Age, ' ')[3]
  END AS Age
FROM shoppers
"""

# DuckDB statement of the gazetteer lookup per distinct location.
GEOCODE_LOCATIONS_SQL = r"""
WITH l AS (
  SELECT City || ', ' || State || ', ' || Country AS Location, count(*) AS shoppers
  FROM shoppers WHERE City IS NOT NULL AND State IS NOT NULL AND Country IS NOT NULL GROUP BY 1
)
SELECT l.Location, p.latitude, p.longitude, l.shoppers,
       (p.Location IS NOT NULL AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL) AS found
FROM l LEFT JOIN places p ON p.Location = l.Location
"""

# DuckDB statement of the per-group shopper/order rollup.
REVENUE_BY_DEMOGRAPHIC_SQL = r"""
WITH c AS (
  SELECT CustomerID, count(*) AS o, sum(TotalAmount) AS r FROM order_headers GROUP BY 1
), g AS (
  SELECT CustomerID,
    CASE WHEN Age IS NULL THEN NULL
         WHEN contains(Age, 'over') THEN string_split(Age, ' ')[1] || '+'
         WHEN len(string_split(Age, ' ')) >= 3 THEN string_split(Age, ' ')[1] || '-' || string_split(Age, ' ')[3]
    END AS Age,
    CASE Gender WHEN 'female' THEN 'F' WHEN 'male' THEN 'M' END AS Gender,
    CASE Education
      WHEN 'bachelors_degree' THEN 'Bachelor''s Degree'
      WHEN 'graduate_or_professional_degree' THEN 'Graduate or Professional Degree'
      WHEN 'high_school_graduate' THEN 'High School Graduate'
      WHEN 'less_than_high_school_diploma' THEN 'Less than High School Diploma'
      WHEN 'some_college_or_associates_degree' THEN 'Some College or Associate''s Degree'
    END AS Education
  FROM shoppers
)
SELECT Age, Gender, Education, count(*) AS shoppers, count(c.o) AS buyers,
       coalesce(sum(c.o), 0)::BIGINT AS orders, coalesce(sum(c.r), 0)::DECIMAL(28,2) AS revenue
FROM g LEFT JOIN c USING (CustomerID) GROUP BY 1, 2, 3
"""

# DuckDB statement of events and distinct customers per location.
APPROX_DISTINCT_SHOPPERS_BY_LOCATION_SQL = r"""
SELECT s.City || ', ' || s.State || ', ' || s.Country AS Location, count(*) AS events,
       count(DISTINCT e.CustomerID) AS approx_shoppers
FROM behavior_events e JOIN shoppers s USING (CustomerID) GROUP BY 1
"""


def _case_sql(column: str, mapping: dict) -> str:
    """A DuckDB CASE expression of an exact code -> label mapping."""
    quoted = " ".join("WHEN '{}' THEN '{}'".format(k, str(v).replace("'", "''")) for k, v in mapping.items())
    return f"CASE {column} {quoted} END"


# DuckDB statement of the education and occupation labels.
RECODE_EDUCATION_OCCUPATION_SQL = f"""
SELECT CustomerID, {_case_sql("Education", EDUCATION_LABELS)} AS Education,
       {_case_sql("Occupation", OCCUPATION_LABELS)} AS Occupation
FROM shoppers
"""

# DuckDB statement of the industry labels.
RECODE_INDUSTRY_SQL = f"""
SELECT CustomerID, {_case_sql("Industry", INDUSTRY_LABELS)} AS Industry FROM shoppers
"""

# DuckDB statement of Customer_Behavior: the shopper rules above joined to every event.
CUSTOMER_BEHAVIOR_SQL = f"""
WITH phone AS ({STANDARDIZE_PHONE_SQL}),
age AS ({AGE_BAND_SQL}),
ev AS (
  SELECT CustomerID, ProductID, ActionType, ReceivedAt,
    TRY_CAST(CASE WHEN regexp_matches(Timestamp, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
                  THEN replace(Timestamp, 'T', ' ')
                  WHEN regexp_matches(Timestamp, '^\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}$')
                  THEN regexp_replace(Timestamp, '^(\\d{{2}})/(\\d{{2}})/(\\d{{4}}) (\\d{{2}}):(\\d{{2}})$', '\\3-\\1-\\2 \\4:\\5:00')
             END AS TIMESTAMP) AS Timestamp
  FROM behavior_events
)
SELECT s.CustomerID, phone.Phone, age.Age,
       CASE s.Gender WHEN 'female' THEN 'F' WHEN 'male' THEN 'M' END AS Gender,
       {_case_sql("s.Education", EDUCATION_LABELS)} AS Education,
       CASE s.EmploymentStatus WHEN 'employed' THEN 1 WHEN 'unemployed' THEN 0 END AS EmploymentStatus,
       {_case_sql("s.Industry", INDUSTRY_LABELS)} AS Industry,
       {_case_sql("s.Occupation", OCCUPATION_LABELS)} AS Occupation,
       s.City, s.State, s.Country, ev.ProductID, ev.ActionType, ev.Timestamp, ev.ReceivedAt
FROM shoppers s JOIN phone USING (CustomerID) JOIN age USING (CustomerID) JOIN ev USING (CustomerID)
"""
