"""Which buyers come back: a model of later purchases, learnt from earlier behaviour.

A buyer is a user at one merchant. The model looks at what buyers did before a
day and learns which of them bought again in the days after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.time import utc_date

# UTC dates over which a purchase counts as a return.
RETURN_DAYS = 4

PAIR = ["merchant_id", "user_id"]


def daily_behaviour(actions: DataFrame) -> DataFrame:
    """Actions and purchases of each user at each merchant, per UTC day."""
    return actions.groupBy(*PAIR, utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("action_type") == "2").alias("buys"),
        F.count_if(F.col("action_type").isin("1", "3")).alias("wishes"))


def buyers_before(daily: DataFrame, day: dt.date) -> DataFrame:
    """Everyone who bought from a merchant before a day, with features of what happened before it.

    ``returned`` tells whether they bought there again on that day or in the
    ``RETURN_DAYS`` after it began. The features are the buyer's own actions,
    the user's at all merchants, and how the merchant's other buyers behave.
    """
    start, end = F.lit(day), F.lit(day + dt.timedelta(days=RETURN_DAYS))
    past, bought = F.col("day") < start, F.col("buys") > 0
    pairs = daily.where(F.col("day") < end).groupBy(*PAIR).agg(
        *[F.sum(F.when(past, F.col(c)).otherwise(0)).alias(c) for c in ("actions", "buys", "wishes")],
        F.count_if(past & bought).alias("buying_days"), F.count_if(past).alias("days"),
        F.datediff(start, F.max(F.when(past & bought, F.col("day")))).alias("since_buy"),
        F.datediff(start, F.max(F.when(past, F.col("day")))).alias("since_action"),
        F.max(~past & bought).alias("returned")).where("days > 0")
    users = pairs.groupBy("user_id").agg(
        F.sum("actions").alias("user_actions"), F.sum("buys").alias("user_buys"), F.count_if(F.col("buys") > 0).alias("user_merchants"))
    merchants = pairs.where("buys > 0").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("buying_days") > 1).alias("loyal"), F.sum("buys").alias("merchant_buys"))
    buyers = pairs.where("buys > 0").join(users, "user_id").join(merchants, "merchant_id")
    counts = ["actions", "buys", "wishes", "buying_days", "days", "since_buy", "since_action",
              "user_actions", "user_buys", "user_merchants", "buyers", "merchant_buys"]
    # The buyer itself is left out of the merchant's share of loyal buyers; one in twenty stands in for merchants with few.
    loyal = (F.col("loyal") - (F.col("buying_days") > 1).cast("int") + 0.5) / (F.col("buyers") + 9)
    features = F.array(*[F.log1p(F.col(c).cast("double")) for c in counts], F.log(loyal))
    return buyers.select(*PAIR, "returned", features.alias("features"))


def return_probabilities(daily: DataFrame, since: dt.date) -> DataFrame:
    """merchant_id, user_id, returned and probability of everyone who bought before a day.

    ``returned`` is what happened from that day on; the probability is learnt
    from the ``RETURN_DAYS`` before it and rests on earlier days alone. If none
    or all of the earlier buyers returned, everyone gets that share.
    ``daily`` is read several times and should be a stored table.
    """
    def with_vector(rows: DataFrame) -> DataFrame:
        return rows.withColumn("features", array_to_vector("features"))

    known = buyers_before(daily.where(F.col("day") < F.lit(since)), since - dt.timedelta(days=RETURN_DAYS))
    known = known.select("features", F.col("returned").cast("double").alias("label")).checkpoint()
    kinds = [r.label for r in known.select("label").distinct().collect()]
    buyers = buyers_before(daily, since)
    if len(kinds) < 2:
        return buyers.select(*PAIR, "returned", F.lit(kinds[0] if kinds else 0.0).alias("probability"))
    model = LogisticRegression(regParam=1e-3).fit(with_vector(known))
    return model.transform(with_vector(buyers)).select(*PAIR, "returned", F.round(vector_to_array("probability")[1], 6).alias("probability"))


def repeat_buyers(actions: DataFrame) -> DataFrame:
    """Who of the earlier buyers came back in the latest ``RETURN_DAYS`` dates, beside the chance they were given.

    An empty table gives an empty result. The session needs a checkpoint folder.
    """
    daily = daily_behaviour(actions).checkpoint()
    latest = daily.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    return return_probabilities(daily, latest - dt.timedelta(days=RETURN_DAYS - 1))
