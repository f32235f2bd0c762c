"""Estimated ratings: how many stars a user will give a business, learned from earlier reviews."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.calendar import strict_date


def _leaning(reviews: DataFrame, by: str, damping: float) -> DataFrame:
    """How far the stars of each ``by`` lie from what was expected, drawn towards 0 where there are few reviews."""
    return reviews.groupBy(by).agg((F.sum(F.col("stars") - F.col("expected")) / (F.count("*") + damping)).alias(f"{by}_leaning"))


def predict_ratings(reviews: DataFrame, split: datetime.date, damping: float = 10.0) -> DataFrame:
    """``(review_id, user_id, business_id, stars, predicted)`` of the reviews dated on or after ``split``.

    The estimate is the mean of all earlier reviews, plus how far the business lies from it, plus how far the user
    lies from the means of the businesses they reviewed. ``damping`` acts like so many average reviews of each, so
    that a single one says little; users and businesses without earlier reviews count as average. Reviews without
    stars or a valid date take no part. Everything is a sum by user or business, so busy ones are summed up in parts.
    """
    dated = reviews.withColumn("day", strict_date("date")).filter("stars is not null and day is not null")
    earlier, later = dated.filter(F.col("day") < F.lit(split)), dated.filter(F.col("day") >= F.lit(split))
    mean = earlier.agg(F.avg("stars")).first()[0]
    average = F.lit(3.0 if mean is None else mean)
    businesses = _leaning(earlier.withColumn("expected", average), "business_id", damping)
    of_business = average + F.coalesce("business_id_leaning", F.lit(0.0))
    users = _leaning(earlier.join(businesses, "business_id", "left").withColumn("expected", of_business), "user_id", damping)
    estimate = of_business + F.coalesce("user_id_leaning", F.lit(0.0))
    return later.join(businesses, "business_id", "left").join(users, "user_id", "left").select(
        "review_id", "user_id", "business_id", "stars",
        F.least(F.greatest(estimate, F.lit(1.0)), F.lit(5.0)).alias("predicted"))
