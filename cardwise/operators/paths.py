"""Orders in which customers move through product categories."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.common import share
from cardwise.operators.lines import category_name, distinct_lines, document_owners
from cardwise.session import checkpoint_root

SEPARATOR = " > "
PATHS = "path string, steps int, customers long, share double"


def next_category_paths(lines: DataFrame, receipts: DataFrame, least_customers: int = 10, least_percent: int = 5) -> DataFrame:
    """Category orders that at least ``least_customers``, and ``least_percent`` % of all buyers, went through.

    A customer follows a path by buying its categories in this order on later
    and later dates; other purchases may lie between. ``share`` tells how many
    of those who came as far as the last category but one went on to the last.
    """
    category = F.replace(category_name(), F.lit(">"), F.lit("/"))
    bought = distinct_lines(lines).filter("quantity >= 1").select("doc_id", category.alias("category"))
    # A set per day and a row per customer: both stay within categories times days.
    days = bought.join(document_owners(receipts), "doc_id").groupBy("card", "day").agg(F.collect_set("category").alias("categories"))
    history = F.array_sort(F.collect_list(F.struct("day", "categories")))
    histories = days.groupBy("card").agg(history.alias("days")).select(F.col("days.categories").alias("sequence"))
    checkpoint_root(lines.sparkSession)
    histories = histories.checkpoint()

    buyers = histories.count()
    least = max(least_customers, -(-buyers * least_percent // 100))
    if buyers < least:
        return lines.sparkSession.createDataFrame([], PATHS)
    # Half a customer less: the fraction then can't round up past the limit.
    miner = PrefixSpan(minSupport=(least - 0.5) / buyers, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(histories).filter(F.forall("sequence", lambda step: F.size(step) == 1))
    paths = found.select(F.flatten("sequence").alias("steps"), F.col("freq").alias("customers"))
    shorter = paths.select(F.col("steps").alias("start"), F.col("customers").alias("started"))
    start = F.slice("steps", 1, F.size("steps") - 1)
    longer = paths.filter(F.size("steps") > 1).withColumn("start", start).join(shorter, "start")
    return longer.select(
        F.array_join("steps", SEPARATOR).alias("path"), F.size("steps").alias("steps"), "customers", share(F.col("customers"), F.col("started")).alias("share")
    )
